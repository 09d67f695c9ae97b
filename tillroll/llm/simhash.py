"""Near-duplicate documents by SimHash fingerprints, linked through vantage-point trees.

Fingerprints are split by their Hamming distance from vantage points. By the triangle
bound, two fingerprints within the limit lie on one side of a split, or both reach into
a margin next to the boundary. The outer side also takes that margin, so each pair meets
in at least one shard. Every shard builds a tree of its own the same way and compares
only what its leaves hold. What leaves a shard is one link for each fingerprint, not one
for each pair, so families of copies stay linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.session import cut_lineage

SHARD = 20_000  # fingerprints that a shard should hold
LEAF = 256
SAMPLE = 50_000  # fingerprints from which the splits between shards are chosen
_SEED = 42


def fingerprint(text: bytes, shingle: int) -> int:
    """The majority of the bits of the XXH64 hashes of all word shingles; zero without words."""
    words = text.lower().split()  # A-Z, and the six ASCII white spaces
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[: max(0, len(words) - shingle)]]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a : b - 1], _SEED) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :], strict=True)])
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 255 * 8):  # sums of 255 bits fit a byte
        bits = np.unpackbits(np.frombuffer(hashes[at : at + 255 * 8], np.uint8)).reshape(-1, 64)
        ones += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint as a signed long) of each whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], names=["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def _split(points: np.ndarray, limit: int, random: np.random.Generator) -> tuple[np.uint64, int, np.ndarray] | None:
    """The vantage point and radius with the smallest larger side, and all distances from it; none if no split helps."""
    best = None
    for point in random.choice(points, min(8, len(points)), replace=False):
        distance = np.bitwise_count(points ^ point)
        upto = np.cumsum(np.bincount(distance, minlength=65)) / len(points)
        outer = 1 - np.concatenate((np.zeros(limit), upto))[: len(upto)]  # those farther than radius - limit
        larger = np.maximum(upto, outer)
        radius = int(np.argmin(larger))
        if best is None or larger[radius] < best[0]:
            best = larger[radius], point, radius, distance
    return best[1:] if best and best[0] < 0.9 else None


def _sides(distance: np.ndarray, radius: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
    return np.flatnonzero(distance <= radius), np.flatnonzero(distance.astype(np.int64) > radius - limit)


def build_tree(points: np.ndarray, limit: int, size: float, seed: int = 7) -> tuple | None:
    """Nested (vantage point, radius, inner tree, outer tree) over a sample, until a part has at most ``size`` points."""
    random = np.random.default_rng(seed)

    def grow(part: np.ndarray) -> tuple | None:
        if len(part) <= max(size, 16) or (split := _split(part, limit, random)) is None:
            return None
        point, radius, distance = split
        inner, outer = _sides(distance, radius, limit)
        return point, radius, grow(part[inner]), grow(part[outer])

    return grow(points)


def shards(tree: tuple | None, points: np.ndarray, limit: int) -> Iterator[tuple[str, np.ndarray]]:
    """The path of each leaf that points reach, with those points."""
    stack = [("r", tree, points)]
    while stack:
        path, node, part = stack.pop()
        if node is None:
            yield path, part
        elif len(part):
            inner, outer = _sides(np.bitwise_count(part ^ node[0]), node[1], limit)
            stack += [(path + "i", node[2], part[inner]), (path + "o", node[3], part[outer])]


def link(points: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all distinct points within the limit of each other, at most one for each point of a leaf."""
    random, stack, found = np.random.default_rng(1), [points], []
    while stack:
        part = stack.pop()
        split = _split(part, limit, random) if len(part) > LEAF else None
        if split is not None:
            stack += [part[side] for side in _sides(split[2], split[1], limit)]
            continue
        if len(part) <= 4 * LEAF:
            found.append(_link_leaf(part, limit))
            continue
        # A dense family that no split parts: every two blocks of it.
        blocks = [part[a : a + 2 * LEAF] for a in range(0, len(part), 2 * LEAF)]
        found += [_link_leaf(np.concatenate((x, y)), limit) for i, x in enumerate(blocks) for y in blocks[i + 1 :]]
    return tuple(np.concatenate([f[k] for f in found]) if found else np.empty(0, np.uint64) for k in (0, 1))


def _link_leaf(part: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    near = np.bitwise_count(part[:, None] ^ part[None, :]) <= limit
    rows = np.flatnonzero(near.sum(axis=1) > 1)
    near, part = near[np.ix_(rows, rows)], part[rows]
    label = np.arange(len(part))
    while len(part):
        least = np.where(near, label, len(part)).min(axis=1)
        least = least[least]
        if (least == label).all():
            break
        label = least
    other = np.flatnonzero(label != np.arange(len(part)))
    return part[other], part[label[other]]


def near_duplicates(docs: DataFrame, shingle: int, max_bits: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id): documents linked by fingerprints at most ``max_bits`` apart share a component.

    component_id is the smallest doc_id that links reach. Equal texts have equal
    fingerprints. Texts without words have fingerprint zero and are linked as any other.
    Repeated rows stay; a null doc_id is never a component's name unless it is alone.
    """
    prints = cut_lineage(fingerprints(docs, shingle, doc_id, text), "fingerprints")
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct")
    total = distinct.count()
    share = min(1.0, SAMPLE / max(total, 1))
    # A bounded sample chooses the splits; every fingerprint is then searched.
    sample = distinct.where(F.pmod(F.xxhash64("fingerprint", F.lit(1)), F.lit(1 << 30)) < int(share * (1 << 30))).select("fingerprint").toPandas()
    tree = build_tree(np.sort(sample["fingerprint"].to_numpy(np.int64)).view(np.uint64), max_bits, SHARD * share)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, part in shards(tree, batch.column(0).to_numpy().view(np.uint64), max_bits):
                yield pa.RecordBatch.from_arrays([pa.array([path] * len(part), pa.string()), pa.array(part.view(np.int64))], names=["shard", "fingerprint"])

    def search(shard: pa.Table) -> pa.Table:
        a, b = link(shard.column("fingerprint").to_numpy().view(np.uint64), max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    links = distinct.select("fingerprint").mapInArrow(deal, "shard string, fingerprint long").groupBy("shard").applyInArrow(search, "a long, b long")
    members = connected_components(cut_lineage(links.distinct(), "links")).toDF("fingerprint", "component")
    named = members.join(distinct, "fingerprint")
    names = named.groupBy("component").agg(F.min("least").alias("name"))
    names = named.join(names, "component").select("fingerprint", "name")
    own = prints.join(distinct, "fingerprint").join(names, "fingerprint", "left")
    return own.select("doc_id", "fingerprint", F.coalesce("name", "least").alias("component_id"))


def without_near_duplicates(docs: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """One document of each component, the one with the smallest doc_id, with all its columns.

    Rows with one doc_id stay or go together; rows without a doc_id stay.
    """
    found = near_duplicates(docs, shingle, max_bits)
    return docs.join(found.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of near-duplicate documents: three-word shingles, at most two differing bits."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
