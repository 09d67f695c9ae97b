"""Token files: all documents' ids in ascending document order, in Simple-8b blocks.

A file set is a Parquet folder. One row holds the ids of some successive documents,
with the offsets of its blocks, so any row can be decoded alone and in one go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import simple8b
from tillroll.llm import words as W
from tillroll.llm.bpe import default_tokenizer, encode_array, load_tokenizer
from tillroll.session import scratch_path

ROW_TOKENS = 1 << 18
_FILE = "part int, before long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, words binary, blocks binary"
_TOKENS = "doc_id long, before long, n_tokens long, ids binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encodes every whole text, ends it with ``end_id`` and writes all ids in ascending document order.

    A null text counts as empty. Rows with the same document id stay apart, in no fixed order.
    Documents without an id come first.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at, texts in W.slices(batch.column(1), 16 << 20):
                ids, offsets = encode_array(load_tokenizer(tokenizer_file), texts)
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
                names, low = batch.column(0).slice(at, len(texts)), 0
                while low < len(texts):
                    high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + ROW_TOKENS, side="right")) - 1)
                    words, blocks = simple8b.pack(ids[offsets[low] : offsets[high]])
                    n = int(offsets[high] - offsets[low])
                    values = [part, before, n, names.slice(low, high - low).to_pylist(), np.diff(offsets[low : high + 1]).tolist(), words.tobytes(), blocks.astype(np.uint32).tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, _arrow_types(), strict=True)], names=_names(_FILE))
                    before, low = before + n, high

    ordered = docs.select(F.col(doc_id).cast("long"), F.col(text)).toDF("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, _FILE).write.parquet(path)


def _names(schema: str) -> list[str]:
    return [column.split(" ")[0] for column in schema.split(", ")]


def _arrow_types() -> list[pa.DataType]:
    longs = pa.list_(pa.int64())
    return [pa.int32(), pa.int64(), pa.int64(), longs, longs, pa.binary(), pa.binary()]


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start (ids of all documents before it), n_tokens, and ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                _, before, n, doc_ids, counts, words, blocks = (batch.column(k)[row] for k in range(7))
                ids = simple8b.unpack(np.frombuffer(words.as_buffer(), np.uint64), np.frombuffer(blocks.as_buffer(), np.uint32).astype(np.int64), n.as_py())
                counts = counts.values.to_numpy()
                ends = np.cumsum(counts)
                size = len(counts)
                data = pa.Array.from_buffers(pa.binary(), size, [None, pa.py_buffer((np.append(0, ends) * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.values, pa.array(before.as_py() + ends - counts), pa.array(counts), data],
                    names=_names(_TOKENS),
                )

    rows = spark.read.parquet(path)
    # One row for each written partition, so this window and the broadcast are small at any size.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    parts = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("part_start"))
    rows = rows.join(F.broadcast(parts), "part").withColumn("before", F.col("part_start") + F.col("before"))
    return rows.select(*_names(_FILE)).mapInArrow(run, _TOKENS).select("doc_id", F.col("before").alias("start"), "n_tokens", "ids")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents as token files and returns, read back, each one's place, length and checksum."""
    path = scratch_path(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path, default_tokenizer("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
