"""Word phrases that occur together more often than their parts would make them.

Phrases are counted length by length. Each task sorts the phrases of a shard of texts and
writes their counts as weighted automata, one for each range of prefixes; the automata of
a range are then united and their weights added up. A longer phrase can only be frequent
if both its ends are, so each round reads just the phrases that the round before leaves
possible. Counts of a phrase's parts are looked up in the automaton of the part's range.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.count_automata import Automaton, Counts, build, count_rows, union
from tillroll.session import cut_lineage

SLICE_BYTES = 8 << 20
UNKNOWN_LANGUAGE = "und"
#: A prefix with at least this share of all phrases is cut by its next word; so there are few such prefixes.
FREQUENT_SHARE = 1000
#: Most bits of the set of frequent phrases. Beyond that, it lets more rare phrases through, which costs time only.
MOST_BITS = 1 << 27

_TABLE = "size int, range int, automaton binary, phrases long, total long"


def _table(letters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(letters)] = True
    return table


_BREAKS = _table(b".,;:!?\n\x0b\x0c\r")
_GAPS = _BREAKS | _table(b" \t")


@dataclass
class Known:
    """What earlier rounds tell: hashed frequent phrases, and the most frequent prefixes with their counts."""

    bits: np.ndarray | None = None
    marks: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    counts: dict[int, Automaton] = field(default_factory=dict)

    def may_be_frequent(self, marks: np.ndarray) -> np.ndarray:
        at = marks & np.uint64(len(self.bits) * 64 - 1)
        return self.bits[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1) == 1


def _marks(words: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """A hash for each prefix of the phrases: language and first word, then with the second one, and so on."""
    out = [W.mix(words[rows[:, 0]])]
    for k in range(1, rows.shape[1]):
        out.append(W.mix(out[-1] * np.uint64(0x9E3779B97F4A7C15) + words[rows[:, k]]))
    return out[1:]


def _word_marks(words: pa.Array) -> np.ndarray:
    data, offsets = W.text_bytes(words)
    return W.word_hashes(data, offsets[:-1], offsets[1:]) if len(words) else np.empty(0, np.uint64)


def _ranges(marks: list[np.ndarray], known: Known, ranges: int) -> np.ndarray:
    """The range of each phrase: that of its first word, or of a longer prefix if that is too frequent."""
    chosen, open_end = marks[0].copy(), np.isin(marks[0], known.marks)
    for mark in marks[1:]:
        chosen[open_end] = mark[open_end]
        open_end &= np.isin(mark, known.marks)
    return (chosen % np.uint64(ranges)).astype(np.int32)


def count_shard(texts: pa.Array, langs: pa.Array, size: int, known: Known) -> Counts:
    """Counts the phrases of ``size`` words of some texts, behind the texts' language.

    Phrases whose ends are known to be rare are left out.
    """
    data, offsets = W.text_bytes(texts)
    data = W.LOWER_CASE[data]
    starts, ends, first = W.find_words(data, offsets, _GAPS)
    langs = pc.fill_null(langs, UNKNOWN_LANGUAGE).cast(pa.large_string())
    coded = pa.chunked_array([W.string_array(data, starts, ends), langs]).combine_chunks().dictionary_encode()
    number = coded.indices.to_numpy().astype(np.int64)
    word, lang = number[: len(starts)], np.repeat(number[len(starts) :], np.diff(first))
    piece = np.searchsorted(np.flatnonzero(_BREAKS[data]), starts) + np.repeat(np.arange(len(texts)), np.diff(first))
    n = max(0, len(word) - size + 1)
    at = np.flatnonzero(piece[:n] == piece[size - 1 : size - 1 + n])
    if size > 1 and n:
        rows = np.column_stack([lang[: n + 1], *(word[k : n + 1 + k] for k in range(size - 1))])
        good = known.may_be_frequent(_marks(_word_marks(coded.dictionary), rows)[-1])
        at = at[good[at] & good[at + 1]]
    return count_rows(coded.dictionary, np.column_stack([lang[at], *(word[at + k] for k in range(size))]))


def _by_range(counts: Counts, known: Known, ranges: int) -> Iterator[tuple[int, Counts]]:
    if len(counts.rows) == 0:
        return
    chosen = _ranges(_marks(_word_marks(counts.words), counts.rows), known, ranges)
    order = np.argsort(chosen, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(chosen[order])) + 1):
        yield int(chosen[at[0]]), counts.where(at)


def _count(docs: DataFrame, size: int, least: int, known: Known, ranges: int) -> DataFrame:
    """One automaton for each range with the phrases that occur ``least`` times or more.

    Rows of size 0 have the number of words of each language.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in W.slices(batch.column(0), SLICE_BYTES):
                counts = count_shard(texts, batch.column(1).slice(at, len(texts)), size, known)
                cut = [(r, build(c).to_bytes()) for r, c in _by_range(counts, known, ranges)]
                if cut:
                    yield pa.RecordBatch.from_arrays([pa.array([r for r, _ in cut], pa.int32()), pa.array([a for _, a in cut], pa.binary())], names=["range", "automaton"])

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole: dict[int, list[Counts]] = {}
        for batch in batches:
            for number, automaton in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                parts = whole.setdefault(number, [])
                parts.append(Automaton.from_bytes(automaton).expand())
                if len(parts) > 1 and sum(len(p.rows) for p in parts[1:]) > max(100_000, len(parts[0].rows)):
                    whole[number] = [union(parts)]
        for number, parts in whole.items():
            counts = union(parts)
            out = [(size, counts.where(counts.counts >= least))]
            if size == 1:
                out.append((0, count_rows(counts.words, counts.rows[:, :1], counts.counts)))
            columns = [[s for s, _ in out], [number] * len(out), [build(c).to_bytes() for _, c in out], [len(c.rows) for _, c in out], [int(counts.counts.sum())] * len(out)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.int64(), pa.int64()), strict=True)], names=["size", "range", "automaton", "phrases", "total"])

    shard = docs.mapInArrow(shards, "range int, automaton binary")
    return cut_lineage(shard.repartitionById(ranges, "range").mapInArrow(unite, _TABLE), f"phrases-{size}")


def _learn(counted: DataFrame, size: int, known: Known, total: int) -> Known:
    """What the next round needs to know; both parts have a bounded size."""
    counted = counted.where(F.col("size") == size)
    phrases = counted.agg(F.sum("phrases")).first()[0] or 0
    bits = min(MOST_BITS, max(1 << 16, 1 << (16 * phrases).bit_length()))

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for automaton in batch.column(0).to_pylist():
                counts = Automaton.from_bytes(automaton).expand()
                at = np.unique(_marks(_word_marks(counts.words), counts.rows)[-1] & np.uint64(bits - 1))
                place, begins = np.unique(at >> np.uint64(6), return_index=True)
                masks = np.bitwise_or.reduceat(np.uint64(1) << (at & np.uint64(63)), begins) if len(at) else at
                yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int64)), pa.array(masks.view(np.int64))], names=["place", "mask"])

    def most_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for automaton in batch.column(0).to_pylist():
                counts = Automaton.from_bytes(automaton).expand()
                top = counts.where(counts.counts * FREQUENT_SHARE >= total)
                if len(top.rows):
                    yield pa.RecordBatch.from_arrays([pa.array([build(top).to_bytes()], pa.binary())], names=["automaton"])

    masks = counted.select("automaton").mapInArrow(set_bits, "place long, mask long").groupBy("place").agg(F.bit_or("mask").alias("mask")).toArrow()
    table = np.zeros(bits // 64, np.uint64)
    table[masks.column("place").to_numpy()] = masks.column("mask").to_numpy().view(np.uint64)
    top = [Automaton.from_bytes(r.automaton).expand() for r in counted.select("automaton").mapInArrow(most_frequent, "automaton binary").collect()]
    if not top:
        return Known(table, known.marks, known.counts)
    counts = union(top)
    marks = _marks(_word_marks(counts.words), counts.rows)[-1]
    return Known(table, np.union1d(known.marks, marks), known.counts | {size: build(counts)})


_PART = "range int, automaton binary, size int, lang string, phrase string, a long, cut int, side string, part string, found long"


def _part_counts(counted: DataFrame, known: Known, most: int, ranges: int) -> DataFrame:
    """For each frequent phrase and each cut of it, how often its two parts occur: (lang, phrase, size, a, cut, l, r)."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, automaton in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = Automaton.from_bytes(automaton).expand()
                columns = [counts.words.take(pa.array(counts.rows[:, k])) for k in range(size + 1)]
                hashes = _word_marks(counts.words)
                for cut in range(1, size):
                    for side, (a, b) in {"l": (1, cut + 1), "r": (cut + 1, size + 1)}.items():
                        found = np.zeros(len(counts.rows), np.int64)
                        if b - a in known.counts:  # parts that many phrases share are known everywhere
                            found = known.counts[b - a].look_up([columns[0], *columns[a:b]])
                        rows = counts.rows[:, [0, *range(a, b)]]
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(_ranges(_marks(hashes, rows), known, ranges)),
                                pa.nulls(len(rows), pa.binary()),
                                pa.array(np.full(len(rows), size, np.int32)),
                                columns[0].cast(pa.string()),
                                _joined(columns[1:]),
                                pa.array(counts.counts),
                                pa.array(np.full(len(rows), cut, np.int32)),
                                pa.array([side] * len(rows), pa.string()),
                                _joined(columns[a:b]),
                                pa.array(found, mask=found == 0),
                            ],
                            names=[f.split()[0] for f in _PART.split(", ")],
                        )

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata: dict[tuple[int, int], Automaton] = {}
        for batch in batches:
            for number, automaton, size in zip(*(batch.column(k).to_pylist() for k in range(3)), strict=True):
                if automaton is not None:
                    automata[number, size] = Automaton.from_bytes(automaton)
            batch = batch.filter(batch.column(1).is_null())
            number, words = batch.column(0).to_numpy(), pc.split_pattern(batch.column(8), " ")
            lengths, found = pc.list_value_length(words).to_numpy(), np.zeros(len(batch), np.int64)
            for range_, size in {*zip(number.tolist(), lengths.tolist(), strict=True)}:
                at = np.flatnonzero((number == range_) & (lengths == size))
                part = words.take(pa.array(at))
                found[at] = automata[range_, size].look_up([batch.column(3).take(pa.array(at)), *(pc.list_element(part, k) for k in range(size))])
            yield pa.RecordBatch.from_arrays([*batch.columns[:9], pa.array(found)], names=batch.schema.names)

    asked = counted.where("size >= 2").select("size", "automaton").mapInArrow(ask, _PART)
    asked = cut_lineage(asked, "phrase-parts")
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in (f.split() for f in _PART.split(", ")[3:])]
    automata = counted.where(F.col("size").between(1, most - 1)).select("range", "automaton", "size", *empty)
    looked_up = automata.unionByName(asked.where("found is null")).repartitionById(ranges, "range").sortWithinPartitions(F.col("automaton").isNull()).mapInArrow(answer, _PART)
    both = asked.where("found is not null").unionByName(looked_up)
    side = {s: F.max(F.when(F.col("side") == s, F.col("found"))).alias(s) for s in ("l", "r")}
    return both.groupBy("lang", "phrase", "size", "a", "cut").agg(*side.values())


def _joined(columns: list[pa.Array]) -> pa.Array:
    return pc.binary_join_element_wise(*columns, pa.scalar(" ", pa.large_string())).cast(pa.string())


def find_collocations(docs: DataFrame, most: int = 3, least: int = 10, top: int = 2000, text: str = "text", lang: str = "lang", ranges: int | None = None) -> DataFrame:
    """The ``top`` phrases of 2 to ``most`` words of each language: (lang, rank, phrase, a, l, r, n, score).

    a: how often the phrase occurs, ``least`` times or more. l, r: how often the two parts
    occur at the cut with the lowest score. n: all words of the language. score: millionths
    of a * a / (l * r), cut off. A phrase is left out if a longer one accounts for half of it.

    A null text has no words, and a null language counts as ``und``. Repeated rows count
    each time, other columns don't matter, and tables without frequent phrases give no rows.
    ranges: how many parts the counts are kept in; each has to fit in a task.
    """
    ranges = ranges or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs, known, counted = docs.select(text, lang), Known(), []
    for size in range(1, most + 1):
        counted.append(_count(docs, size, least, known, ranges))
        if size == 1:
            total = counted[0].where("size = 1").agg(F.sum("total")).first()[0] or 0
        if size < most:
            known = _learn(counted[-1], size, known, total)
    tables = counted[0]
    for more in counted[1:]:
        tables = tables.unionByName(more)

    score = F.expr("(cast(a as decimal(18,0)) * a * 1000000) div (cast(l as decimal(18,0)) * r)")
    cuts = _part_counts(tables, known, most, ranges).withColumn("score", score)
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("low")
    found = cut_lineage(cuts.groupBy("lang", "phrase", "size", "a").agg(lowest).select("lang", "phrase", "size", "a", "low.l", "low.r", "low.score"), "phrase-scores")

    inner = F.expr("filter(flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), k -> array_join(slice(split(phrase, ' '), k, n), ' ')))), p -> p != phrase)")
    longer = found.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = found.join(longer, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = Window.partitionBy("lang", F.crc32("phrase") % ranges).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.join(F.broadcast(_language_sizes(counted[0])), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _language_sizes(counted: DataFrame) -> DataFrame:
    """The number of words of each language."""

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for automaton in batch.column(0).to_pylist():
                counts = Automaton.from_bytes(automaton).expand()
                yield pa.RecordBatch.from_arrays([counts.words.take(pa.array(counts.rows[:, 0])).cast(pa.string()), pa.array(counts.counts)], names=["lang", "n"])

    return counted.where("size = 0").select("automaton").mapInArrow(expand, "lang string, n long").groupBy("lang").agg(F.sum("n").alias("n"))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of two and three words of each language of the documents."""
    return find_collocations(spark.read.parquet(f"{root}/documents.parquet"))
