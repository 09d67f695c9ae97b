"""Products to recommend, from what buyers of the same products buy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.text import normalize_identifier
from tillroll.session import cut_lineage

#: Pairs of codes that a task holds at once, as 4-byte counts or 8-byte similarities.
BLOCK_CELLS = 4_000_000
#: Customers that are scored together against one block.
CUSTOMERS_TOGETHER = 20_000


def product_recommendations(clean: DataFrame, top: int = 10, cells: int = BLOCK_CELLS, together: int = CUSTOMERS_TOGETHER) -> DataFrame:
    """For each customer the ``top`` codes they never bought that are most similar to those they did.

    Two codes are as similar as customers who bought both, over the root of the product
    of each one's buyers. A code's score is the sum of its similarities to all codes of
    the customer. Codes without a buyer in common with the customer are not recommended.

    The table of all pairs of codes is cut into blocks of ``cells`` pairs. Tasks count
    customers into one block after another and score customers against one block at a
    time, so no customer's pairs become rows, and memory doesn't grow with the
    catalogue. Only the list of codes with their buyers passes through Spark's driver.
    """
    spark = clean.sparkSession
    bought = clean.select("customer_id", normalize_identifier(F.col("stock_code")).alias("stock_code"))
    bought = cut_lineage(bought.where("customer_id is not null and stock_code is not null").distinct(), "bought")
    catalogue = sorted((r.stock_code, r.buyers) for r in bought.groupBy("stock_code").agg(F.count("*").alias("buyers")).collect())
    numbers = spark.createDataFrame([(code, n) for n, (code, _) in enumerate(catalogue)], "stock_code string, number int")
    buyers = np.array([n for _, n in catalogue], np.float64)
    size = len(catalogue)
    width = max(1, min(size, cells // max(size, 1)))
    blocks = max(1, -(-size // width))

    baskets = bought.join(numbers, "stock_code").groupBy("customer_id").agg(F.collect_list("number").alias("codes"))
    baskets = cut_lineage(baskets, "baskets")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")

    # Defined here, so that executors need NumPy and PyArrow but not this package.
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Customers who bought both codes, for all pairs of a block. Rows come block by block."""
        at, counts = None, None
        for batch in batches:
            for block, codes in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if block != at:
                    if counts is not None:
                        yield packed(at, counts)
                    at, counts = block, np.zeros((width, size), np.int32)
                codes = codes.values.to_numpy()
                own = codes[codes // width == block] - block * width
                for few in range(0, len(own), 64):
                    counts[own[few : few + 64, None], codes] += 1
        if counts is not None:
            yield packed(at, counts)

    def packed(block: int, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([counts.tobytes()], pa.binary())], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                counts = np.frombuffer(counts.as_buffer(), np.int32)
                totals[block] = totals[block] + counts if block in totals else counts
        for block, counts in totals.items():
            yield packed(block, counts)

    def score(customers: pa.Table, pairs: pa.Table) -> pa.Table:
        """The best codes of one block for each customer."""
        found: list[tuple[int, int, float]] = []
        if len(customers):
            low = pairs.column("block")[0].as_py() * width
            counts = np.frombuffer(pairs.column("counts")[0].as_buffer(), np.int32).reshape(width, size)[: size - low]
            similar = np.ascontiguousarray((counts / np.sqrt(np.outer(buyers[low : low + width], buyers))).T)
            for customer, codes in zip(customers.column("customer_id").to_pylist(), customers.column("codes"), strict=True):
                codes = codes.values.to_numpy()
                scores = np.round(sum(similar[codes[few : few + 512]].sum(axis=0) for few in range(0, len(codes), 512)), 6)
                scores[codes[codes // width == low // width] - low] = 0
                # Codes are numbered in order, so a stable sort settles ties by code.
                best = np.argsort(-scores, kind="stable")[:top]
                found += [(customer, low + int(n), float(scores[n])) for n in best if scores[n] > 0]
        columns = list(zip(*found, strict=True)) or [[], [], []]
        return pa.table({"customer_id": pa.array(columns[0], pa.int64()), "number": pa.array(columns[1], pa.int32()), "score": pa.array(columns[2], pa.float64())})

    schema = "block int, counts binary"
    counted = baskets.select(every_block, "codes").sortWithinPartitions("block").mapInArrow(count, schema)
    pairs = cut_lineage(counted.repartitionById(blocks, "block").mapInArrow(add, schema), "pairs")
    parts = 1 + baskets.count() // together
    part = F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("int").alias("part")
    customers = baskets.select(every_block, part, "customer_id", "codes")
    pairs = pairs.select("block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "counts")
    scored = customers.groupBy("block", "part").cogroup(pairs.groupBy("block", "part")).applyInArrow(score, "customer_id bigint, number int, score double")
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "number"))
    best = scored.withColumn("rank", rank).where(F.col("rank") <= top)
    return best.join(numbers, "number").select("customer_id", "rank", "stock_code", "score")
