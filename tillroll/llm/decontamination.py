"""Finds short benchmark items inside long documents by MinHash containment search.

Items are partitioned by size. Each item is known by its smallest shingle hashes, as
many as its size class could lack at the wanted containment and one more. So every
document that contains enough of an item holds at least one of them, however long the
document is. Documents that are too short for a size class skip it. What is found that
way is verified by counting the item's shingles in the document's words.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import words as W

SHINGLE = 5
CONTAINMENT = 0.8
BLOCK_BYTES = 16 << 20  # text of items that one pass over the documents searches for


@dataclass
class ItemIndex:
    """Items by the smallest hashes of their size class."""

    items: list[tuple[object, list[bytes]]]  # id and distinct shingles
    hashes: np.ndarray  # sorted sketch hashes
    owner: np.ndarray  # item of each
    least: np.ndarray  # shingles that a document needs at least, by item
    maybe: np.ndarray  # for the first bits of a hash, if any sketch hash has them
    shift: np.uint64
    lengths: tuple[int, ...]  # words in a shingle: five, and fewer for items that are shorter


def _words(text: bytes) -> list[bytes]:
    data = np.frombuffer(text, np.uint8)
    starts, ends, _ = W.find_plain_words(data, np.array([0, len(data)]))
    lower = W.LOWER_CASE[data].tobytes()
    return [lower[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


def index_items(rows: list[tuple[object, str]], containment: float) -> ItemIndex:
    """An item with fewer than five words is one shingle. Items without words are never found."""
    items, hashes, owner, least, lengths = [], [], [], [], set()
    for name, text in rows:
        words = _words((text or "").encode())
        if not words:
            continue
        length = min(SHINGLE, len(words))
        lengths.add(length)
        shingles = sorted({b" ".join(words[i : i + length]) for i in range(len(words) - length + 1)})
        size_class = 1 << len(shingles).bit_length()  # above all sizes of its class
        data = np.frombuffer(b" ".join(words), np.uint8)
        starts, ends, first = W.find_words(data, np.array([0, len(data)]))
        own = np.unique(W.shingle_hashes(W.word_hashes(data, starts, ends), first, length)[0])
        sketch = own[: math.floor((1 - containment) * size_class + 1e-9) + 1]
        hashes.append(sketch)
        owner.append(np.full(len(sketch), len(items)))
        least.append(math.ceil(containment * (size_class // 2) - 1e-9))
        items.append((name, shingles))
    all_hashes = np.concatenate(hashes) if hashes else np.empty(0, np.uint64)
    order = np.argsort(all_hashes, kind="stable")
    bits = min(26, max(16, len(all_hashes).bit_length() + 6))
    maybe, shift = np.zeros(1 << bits, dtype=bool), np.uint64(64 - bits)
    maybe[all_hashes >> shift] = True
    owners = np.concatenate(owner)[order] if owner else np.empty(0, np.int64)
    return ItemIndex(items, all_hashes[order], owners, np.array(least, dtype=np.int64), maybe, shift, tuple(sorted(lengths)))


def find_items(index: ItemIndex, texts: pa.Array, containment: float) -> Iterator[tuple[int, object, float]]:
    """(row, item id, containment) of each item that a text contains."""
    for at, part in W.slices(texts):
        data, offsets = W.text_bytes(part)
        starts, ends, first = W.find_plain_words(data, offsets)
        words, pairs = W.word_hashes(W.LOWER_CASE[data], starts, ends), [np.empty(0, np.int64)]
        for length in index.lengths:
            shingles, begin = W.shingle_hashes(words, first, length)
            hit = np.flatnonzero(index.maybe[shingles >> index.shift])
            low = np.searchsorted(index.hashes, shingles[hit], side="left")
            many = np.searchsorted(index.hashes, shingles[hit], side="right") - low
            row = np.searchsorted(begin, np.repeat(hit, many), side="right") - 1
            item = index.owner[W.spans(low, many)]
            fits = np.diff(begin)[row] >= index.least[item]
            pairs.append(row[fits] * max(len(index.items), 1) + item[fits])
        last, padded = -1, b""
        for pair in np.unique(np.concatenate(pairs)).tolist():
            row, item = divmod(pair, len(index.items))
            if row != last:
                last, padded = row, b" " + b" ".join(_words(data[offsets[row] : offsets[row + 1]].tobytes())) + b" "
            name, wanted = index.items[item]
            share = sum(b" " + s + b" " in padded for s in wanted) / len(wanted)
            if share >= containment:
                yield at + row, name, share


def _item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[object, str]]]:
    """The items, in blocks of about BLOCK_BYTES of text."""
    items = items.where(F.col(text).isNotNull()).select(F.col(item_id).alias("id"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES)
    for k in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()]


def contained_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text", containment: float = CONTAINMENT) -> DataFrame:
    """(doc_id, item_id, containment): each item of which a document holds that share of distinct five-word shingles.

    An item with fewer words has to be there as a whole. Case and ASCII punctuation don't count. Each character of a script without spaces, such
    as Chinese or Thai, is a word. Null and empty texts contain nothing. An
    item that occurs twice is found twice. Without items or documents there are no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kinds = [rows.schema["doc_id"].dataType.simpleString(), items.schema[item_id].dataType.simpleString()]
    schema = "doc_id {}, item_id {}, containment double".format(*kinds)
    found = spark.createDataFrame([], schema)
    for block in _item_blocks(items, item_id, text):
        index = spark.sparkContext.broadcast(index_items(block, containment))

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = list(find_items(index.value, batch.column(1), containment))
                row, name, share = zip(*hits, strict=True) if hits else ((), (), ())
                names = pa.array(name) if hits else pa.array([], pa.string())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row, pa.int64())), names.cast(item_type), pa.array(share, pa.float64())], names=["doc_id", "item_id", "containment"])

        item_type = _arrow_type(items, item_id)
        found = found.union(rows.mapInArrow(run, schema))
    return found


def _arrow_type(df: DataFrame, column: str) -> pa.DataType:
    return df.select(column).limit(0).toArrow().schema.field(0).type


def without_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", containment: float = CONTAINMENT) -> DataFrame:
    """The documents that contain no item, with all their columns. Null and empty texts stay."""
    spark = docs.sparkSession
    for block in _item_blocks(items, item_id, "text"):
        docs = docs.where(_is_clean(spark.sparkContext.broadcast(index_items(block, containment)), containment)(F.col(text)))
    return docs


def _is_clean(index: Broadcast, containment: float) -> Callable[[Column], Column]:
    @F.arrow_udf("boolean")
    def clean(texts: pa.Array) -> pa.Array:
        keep = np.ones(len(texts), dtype=bool)
        keep[[row for row, _, _ in find_items(index.value, texts, containment)]] = False
        return pa.array(keep)

    return clean


def document_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain, to keep evaluations honest."""
    return contained_items(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
