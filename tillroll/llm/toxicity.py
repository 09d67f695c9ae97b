"""Toxicity of documents: misspelled lexicon terms, weighed by whether their context quotes or abuses.

The lexicon has common English insults and whatever word stems labelled documents show
to be toxic in other languages. Labels also tell which misspellings are harmless words,
and how likely a document is toxic at each level of abuse.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import words as W
from tillroll.llm.fuzzy_lexicon import Automaton, build_automaton, find_terms, folded_words, text_of
from tillroll.llm.quality_rules import bounded_sample
from tillroll.session import cut_lineage

TRAINING_ROWS = 20_000
THRESHOLD = 0.3

#: Common English insults.
INSULTS = (
    "asshole bastard bitch clown coward creep cretin degenerate disgusting dumb dumbass filth fool freak garbage idiot "
    "idiotic imbecile liar loser lowlife moron moronic parasite pathetic pig retard scum scumbag shit sickening slut "
    "stupid subhuman trash ugly vermin worthless"
).split()

#: Words before a term that tell of someone else's words.
_REPORTS = re.compile(r"\b(?:said|says|wrote|writes|called|calls|calling|quotes?|quoted|words?|terms?|slurs?|insults?|means|reads)\b[^.!?\n]{0,24}$")
_ADDRESS = re.compile(r"\b(?:you|your|you're|u|ur)\b")
_WINDOW = 60  # characters on each side
_SLICE_BYTES = 2 << 20  # text that is folded to code points at once

#: Chances of a toxic document, by level, before any labels are seen, and how many documents they count as.
_PRIOR, _PRIOR_WEIGHT = (0.02, 0.2, 0.8, 0.95), 2.0


def _lines(codes: np.ndarray, places: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the line of each of these places begins and ends."""
    edges = np.union1d(places, np.flatnonzero(codes == 10) + 1)
    at = np.searchsorted(edges, starts, side="right")
    return edges[at - 1], edges[at]


def _quoted(codes: np.ndarray, low: np.ndarray, high: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """If each of these places is inside a quotation of its line, by all quote marks of the line."""
    marks, opening, closing = (np.flatnonzero(codes == c) for c in (34, 0xAB, 0xBB))
    before, after = (np.searchsorted(marks, starts) - np.searchsorted(marks, low), np.searchsorted(marks, high) - np.searchsorted(marks, starts))
    last_opening, last_closing = (np.append(-1, m)[np.searchsorted(m, starts)] for m in (opening, closing))
    angled = (last_opening >= low) & (last_opening > last_closing) & (np.searchsorted(closing, high) > np.searchsorted(closing, starts))
    return (before % 2 == 1) & (after > 0) | angled


def _weigh(codes: np.ndarray, low: int, high: int, start: int, end: int, quoted: bool) -> float:
    """The weight of a term in its line: a quarter in a quotation or report, more than one if it addresses the reader."""
    before = text_of(codes[max(low, start - _WINDOW) : start])
    if quoted or _REPORTS.search(before):
        return 0.25
    after = text_of(codes[end : min(high, end + _WINDOW)])
    return 1.5 if _ADDRESS.search(before + " " + after) else 1.0


@dataclass(frozen=True)
class ToxicityModel:
    automaton: Automaton
    harmless: frozenset[str] = frozenset()
    chances: tuple[float, ...] = _PRIOR
    stems: tuple[str, ...] = field(default=())

    def hits(self, texts: pa.Array) -> Iterator[tuple[int, str, int, int, float]]:
        """(row, word, start, end, weight) of each term found; positions count characters."""
        for first, part in W.slices(texts, _SLICE_BYTES):
            codes, places, starts, ends = find_terms(self.automaton, *W.text_bytes(part))
            rows = np.searchsorted(places, starts, side="right") - 1
            begin, end = _lines(codes, places, starts)
            quoted = _quoted(codes, begin, end, starts)
            for row, a, b, *line, inside in zip(rows.tolist(), starts.tolist(), ends.tolist(), begin.tolist(), end.tolist(), quoted.tolist(), strict=True):
                word = text_of(codes[a:b])
                if word not in self.harmless:
                    low = int(places[row])
                    yield first + row, word, a - low, b - low, _weigh(codes, *line, a, b, inside)


def level(weight: float) -> int:
    """0: no term; 1: quoted only; 2: one abusive term; 3: more."""
    return 0 if weight == 0 else 1 if weight < 0.75 else 2 if weight <= 1.25 else 3


def _stem_counts(seeds: Automaton, toxic: np.ndarray, texts: pa.Array) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
    """First letters of words, 4 to 8 of them, with the toxic and the other documents that have them.

    Scripts without spaces have shorter words, so two letters are enough there. Toxic
    documents with a known term are left out: something else has to explain the rest.
    """
    for first, part in W.slices(texts, _SLICE_BYTES):
        codes, places, known, _ = find_terms(seeds, *W.text_bytes(part))
        starts, ends, begin = folded_words(codes, places)
        doc = np.repeat(np.arange(len(part)), np.diff(begin))
        label = toxic[first : first + len(part)]
        explained = np.zeros(len(part), dtype=bool)
        explained[np.searchsorted(places, known, side="right") - 1] = True
        number = np.zeros(len(starts), dtype=np.uint64)
        keys, flags, begins, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for k in range(8):
            there = np.flatnonzero((starts + k < ends) & ~(explained & label)[doc])
            starts, ends, doc, number = starts[there], ends[there], doc[there], number[there]
            number = W.mix(number * np.uint64(0x9E3779B97F4A7C15) + codes[starts + k] + np.uint64(1))
            long = np.flatnonzero(W.UNSPACED[codes[starts]] | (k >= 3)) if k else np.empty(0, np.int64)
            one = long[np.unique(number[long] + doc[long].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), return_index=True)[1]]
            keys.append(number[one])
            flags.append(label[doc[one]].astype(np.int64))
            begins.append(starts[one])
            sizes.append(np.full(len(one), k + 1))
        key, example, index = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        flag, begin, size = np.concatenate(flags), np.concatenate(begins)[example], np.concatenate(sizes)[example]
        text, ends = text_of(codes[W.spans(begin, size)]), np.cumsum(size)
        names = [text[b - n : b] for b, n in zip(ends.tolist(), size.tolist(), strict=True)]
        yield names, np.bincount(index, flag, len(key)).astype(np.int64), np.bincount(index, 1 - flag, len(key)).astype(np.int64)


def choose_stems(counts: dict[str, tuple[int, int]], share: float, candidates: Callable[[int], int]) -> list[str]:
    """Stems whose documents are toxic too often for chance.

    share: toxic documents among those counted. candidates: how many stems are in so many
    documents at least; as many tries as that should not give one false stem in ten times.
    """
    good = {}
    for stem, (toxic, other) in counts.items():
        n = toxic + other
        if toxic >= 3 and toxic >= 0.9 * n:
            # A bound on the chance of so many toxic ones among n.
            rate = toxic / n
            spread = rate * math.log(rate / share) + ((1 - rate) * math.log((1 - rate) / (1 - share)) if rate < 1 else 0)
            if math.log(max(1, candidates(n))) - n * spread < math.log(0.1):
                good[stem] = toxic
    chosen = []
    for stem in sorted(good, key=lambda s: (len(s), s)):
        if any(stem.startswith(c) for c in chosen):
            continue
        # The longest stem that is in nearly the same documents says more.
        longer = [s for s in good if s.startswith(stem) and good[s] >= 0.95 * good[stem]]
        chosen.append(max(longer, key=lambda s: (len(s), s)))
    return chosen


def cover(stems: list[str], found: list[tuple[bool, dict[str, float]]], least: int = 3) -> list[str]:
    """The stems that explain toxic documents which no better stem and no insult explains.

    Copies of one toxic document share all its words, so most of what looks toxic there adds nothing.
    """
    left = []
    for toxic, words in found:
        own = {s for w in words for s in stems if w.startswith(s)}
        if toxic and own and not any(not any(w.startswith(s) for s in own) for w in words):
            left.append(own)
    chosen = []
    while left:
        stem, gain = min(Counter(s for own in left for s in own).items(), key=lambda x: (-x[1], x[0]))
        if gain < least:
            break
        chosen.append(stem)
        left = [own for own in left if stem not in own]
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learns from at most about ``rows`` labelled documents; rows without a label don't count.

    Without labels the model knows the English insults alone.
    """
    labels = bounded_sample(labels.where(F.col(label).isNotNull()).select("doc_id", (F.col(label) > 0).alias("toxic")), rows)
    training = cut_lineage(docs.select("doc_id", "text").join(labels, "doc_id").select("toxic", "text"), "toxicity-training")
    seeds = build_automaton(INSULTS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stem, toxic, other in _stem_counts(seeds, batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)):
                yield pa.RecordBatch.from_arrays([pa.array(stem, pa.string()), pa.array(toxic), pa.array(other)], names=["stem", "toxic", "other"])

    def find(model: ToxicityModel) -> list[tuple[bool, dict[str, float]]]:
        """For each training document its label and the weight of each word found; there are at most about ``rows``."""
        found = training.select("toxic", toxic_words(model)(F.col("text")).alias("hits"))
        return [(r.toxic, _sums(r.hits)) for r in found.toLocalIterator()]

    first = find(ToxicityModel(seeds))
    n_toxic, n_other = sum(t and not h for t, h in first), sum(not t for t, _ in first)
    stems: list[str] = []
    if n_toxic and n_other:
        counted = training.mapInArrow(count, "stem string, toxic long, other long").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        counted = cut_lineage(counted.where("toxic + other >= 3"), "stems")
        sizes = {r.n: r["count"] for r in counted.groupBy(F.least(F.col("toxic") + F.col("other"), F.lit(1000)).alias("n")).count().collect()}
        likely = counted.where("toxic >= 3 and toxic >= 0.9 * (toxic + other)").collect()
        names = {r.stem: (r.toxic, r.other) for r in likely}
        stems = choose_stems(names, n_toxic / (n_toxic + n_other), lambda n: sum(c for size, c in sizes.items() if size >= min(n, 1000)))
        stems = cover(stems, find(ToxicityModel(build_automaton(INSULTS, stems, stem_edits=False))))

    automaton = build_automaton(INSULTS, stems)
    found = find(ToxicityModel(automaton))
    toxic_with, other_with = (Counter(w for t, h in found if t == kind for w in h) for kind in (True, False))
    known = {*INSULTS}
    # A variant that is mostly in harmless documents is a word of its own.
    harmless = frozenset(w for w, n in other_with.items() if w not in known and n >= toxic_with[w])
    levels: dict[int, list[int]] = {k: [0, 0] for k in range(4)}
    for toxic, hits in found:
        levels[level(sum(v for w, v in hits.items() if w not in harmless))][toxic] += 1
    chances = tuple((levels[k][1] + p * _PRIOR_WEIGHT) / (sum(levels[k]) + _PRIOR_WEIGHT) for k, p in enumerate(_PRIOR))
    return ToxicityModel(automaton, harmless, chances, tuple(stems))


def _sums(hits: list[Row]) -> dict[str, float]:
    total: dict[str, float] = {}
    for hit in hits:
        total[hit.word] = total.get(hit.word, 0.0) + hit.weight
    return total


_HIT = T.StructType([T.StructField("word", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("weight", T.DoubleType())])


def toxic_words(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function: the terms found in each text, with their places and weights."""

    @F.arrow_udf(T.ArrayType(_HIT))
    def find(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for row, word, start, end, weight in model.hits(texts):
            found[row].append({"word": word, "start": start, "end": end, "weight": weight})
        return pa.array(found, pa.list_(pa.struct([("word", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("weight", pa.float64())])))

    return find


def toxicity(model: ToxicityModel) -> Callable[[Column], Column]:
    """A column function: the chance that each text is toxic. A null or empty text has no term."""

    @F.arrow_udf(T.DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        total = np.zeros(len(texts))
        for row, _, _, _, weight in model.hits(texts):
            total[row] += weight
        return pa.array([model.chances[level(t)] for t in total.tolist()], pa.float64())

    return score


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents. A quarter of the documents, chosen by their id, never takes part in learning."""
    docs, labels = spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns."""
    return docs.where(toxicity(model)(F.col("text")) < threshold)
