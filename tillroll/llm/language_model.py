"""Language-model scores of whole documents.

Bit predictors run over the words of each text in order. They mix plain word counts with
what followed the one and two words before in training, and with the counts of the kind
of text, such as its language, that the words so far speak for. Rare words share one
number there; their own counts and their spelling, which also covers words that training
never saw, tell them apart. Words that a text has used become likelier in it. Documents
are read into slices that name each distinct word once; counts and spellings come back
to them by slice.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm import words as W
from tillroll.llm.context_mixing import END, REST, RunningText, Spelling, prefix_code
from tillroll.session import cut_lineage

_SLICES = "slice long, doc_id {}, training boolean, n_bytes long, places binary, place int, word string"
_SCORES = "doc_id {}, training boolean, n_bytes long, n_tokens long, n_known long, base_score double, score double"


KINDS = 8  # kinds of text with counts of their own: the most frequent ones, and the rest
_OWN = 0.95  # weight of a kind's own counts against those of all texts
COMMON = 1 << 14  # words with a number of their own
_BLOCK = 1 << 19  # numbers of an array that travel together
_MEMORY = (math.inf, 3000.0, 300.0)  # words that the model counts for against the text's own words


def _slice(texts: pa.Array, kind: np.ndarray, kinds: int) -> tuple[list[bytes], pa.Array, np.ndarray]:
    """Each text's words in order, as places in the slice's list of distinct words, that list, and their counts in each kind of training text.

    kind: a number for each training text, and -1 for all others. The end of a text is an empty word at place 0.
    """
    data, offsets = W.text_bytes(texts)
    starts, ends, first = W.find_words(data, offsets)
    words = W.string_array(W.LOWER_CASE[data], starts, ends).dictionary_encode()
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    index = words.indices.to_numpy().astype(np.int64) + 1
    used, size = kind[doc] >= 0, len(words.dictionary) + 1
    counts = np.bincount(index[used] * kinds + kind[doc][used], minlength=size * kinds).reshape(size, kinds)
    counts[0] = np.bincount(kind[kind >= 0], minlength=kinds)
    places = [_pack(index[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return places, pa.concat_arrays([pa.array([""], pa.large_string()), words.dictionary]), counts


def _pack(places: np.ndarray) -> bytes:
    """All low bytes first, then all higher ones, which are mostly zero and compress well."""
    return np.ascontiguousarray(places.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view("<u4").reshape(-1).astype(np.int64)


def _read_slices(docs: DataFrame, training: Column, kind: Column, names: list[str]) -> DataFrame:
    """For each document a row with its places in its slice's distinct words, and for each of these words a row with its counts.

    A slice is a run of documents of some MB. names: the columns for the counts in each kind of text.
    """
    rows = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"), kind.alias("kind"))
    schema = ", ".join([_SLICES.format(rows.schema["doc_id"].dataType.simpleString()), *[f"{c} long" for c in names]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, texts in W.slices(batch.column(1), 6 << 20):
                n = len(texts)
                used, ids = batch.column(2).slice(at, n), batch.column(0).slice(at, n)
                kind_of = np.where(used.to_numpy(zero_copy_only=False), batch.column(3).slice(at, n).to_numpy(), -1)
                places, words, counts = _slice(texts, kind_of, len(names))
                size = np.diff(W.text_bytes(texts)[1])
                columns = {"slice": pa.array(np.full(n, number)), "doc_id": ids, "training": used, "n_bytes": pa.array(size), "places": pa.array(places, pa.binary())}
                yield _filled(columns, n, ids.type, names)
                m = len(words)
                columns = {"slice": pa.array(np.full(m, number)), "place": pa.array(np.arange(m, dtype=np.int32)), "word": words.cast(pa.string())}
                yield _filled(columns | {c: pa.array(counts[:, k]) for k, c in enumerate(names)}, m, ids.type, names)
                number += 1
            W.give_back()

    return cut_lineage(rows.mapInArrow(run, schema), "slices")


def _filled(columns: dict[str, pa.Array], n: int, id_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    """A batch with all columns of a slice, null where none are given."""
    types = {"slice": pa.int64(), "doc_id": id_type, "training": pa.bool_(), "n_bytes": pa.int64(), "places": pa.binary(), "place": pa.int32(), "word": pa.string()}
    types |= dict.fromkeys(names, pa.int64())
    return pa.RecordBatch.from_arrays([columns[c] if c in columns else pa.nulls(n, t) for c, t in types.items()], names=list(types))


def _bytes_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return W.text_bytes(batch.column("word"))


def _sum(rows: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray:
    """Adds up the arrays that ``make`` gives in each task. All have one size, and are zero without rows.

    They travel in blocks, and each block has a task of its own that adds it up. The
    shuffle between also keeps each task to one Python worker.
    """
    total = make(iter(())).reshape(-1)
    kind, blocks = total.dtype, -(-len(total) // _BLOCK)

    def block(number: int, sums: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([sums.tobytes()], pa.binary())], names=["block", "sums"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = make(batches).reshape(-1)
        for number in range(blocks):
            yield block(number, sums[number * _BLOCK : (number + 1) * _BLOCK])
        del sums
        W.give_back()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, sums in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                totals[number] = np.frombuffer(sums.as_buffer(), kind) + totals.get(number, 0)
        for number, sums in totals.items():
            yield block(number, sums.astype(kind))

    schema = "block int, sums binary"
    for row in rows.mapInArrow(run, schema).repartitionById(blocks, "block").mapInArrow(add, schema).toLocalIterator():
        total[row.block * _BLOCK : (row.block + 1) * _BLOCK] += np.frombuffer(row.sums, kind)
    return total


def _set_weights(model: Spelling | RunningText, sums: np.ndarray) -> None:
    """Takes the tasks' mean weights. sums: weights times size, refinement, and size, of all tasks together."""
    size = model.weights.size
    if sums[-1]:
        model.weights = (sums[:size] / sums[-1]).reshape(model.weights.shape)
        model.refined = sums[size:-1].reshape(model.refined.shape)


def _fit_spelling(words: DataFrame) -> Spelling:
    """Learns the spelling of all distinct training words."""

    def letters(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(256)
        for data, offsets in map(_bytes_of, batches):
            total += np.bincount(data, minlength=256)
            total[END] += len(offsets) - 1
        return total

    model = Spelling(prefix_code(_sum(words, letters)))

    def contexts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        own = Spelling(model.code)
        for batch in batches:
            own.count(*_bytes_of(batch))
        return own.seen

    model.seen = _sum(words, contexts).reshape(model.seen.shape)
    shared = words.sparkSession.sparkContext.broadcast(model)

    def weights(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        own = Spelling(shared.value.code, shared.value.seen)
        n = 0
        for batch in batches:
            own.learn(*_bytes_of(batch))
            n += len(batch)
        return np.concatenate((own.weights.reshape(-1) * n, own.refined.reshape(-1), [n]))

    _set_weights(model, _sum(words, weights))
    return model


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent training words by their hash, and how much each speaks for each kind of text."""

    hashes: np.ndarray  # sorted
    numbers: np.ndarray  # of each; REST is for all other words
    evidence: np.ndarray  # log of the chance of each number in each kind of text
    shares: np.ndarray  # log of each kind's share

    def find(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), REST)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], REST)

    def kinds(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The likeliest kind of text at each word, by the words before it."""
        best, kind = np.full(len(words), -np.inf), np.zeros(len(words), np.int64)
        begin, sizes = first[:-1][np.diff(first) > 0], np.diff(first)[np.diff(first) > 0]
        for k, share in enumerate(self.shares):
            own = self.evidence[:, k].take(words)
            before = np.cumsum(own) - own
            before += share - np.repeat(before[begin], sizes)
            better = before > best
            best[better], kind[better] = before[better], k
        return kind


def _fit_text(docs: DataFrame, learnt: DataFrame, names: list[str], totals: np.ndarray) -> tuple[Vocabulary, RunningText, np.ndarray]:
    """Learns from the training texts in order. Gives the vocabulary, the model, and how many words of each kind are rare."""
    count = sum((F.col(c) for c in names[1:]), F.col(names[0]))
    common = learnt.orderBy(count.desc(), "word").limit(COMMON).select("word", *names).collect()
    data, offsets = W.text_bytes(pa.array([r.word for r in common], pa.string()))
    hashes = W.word_hashes(data, offsets[:-1], offsets[1:])
    counts = np.array([r[1:] for r in common], np.float64).reshape(-1, len(names))
    rare = np.maximum(totals - counts.sum(axis=0), 0)
    counts = np.concatenate((rare[None], counts))
    order = np.argsort(hashes)
    evidence = np.log((counts + 0.5 * (counts.sum(axis=1, keepdims=True) + 1) / (totals.sum() + 1)) / (totals + 0.5))
    words = Vocabulary(hashes[order], order + 1, evidence, np.log((totals + 1e-9) / (totals.sum() + 1e-9)))
    model = RunningText(prefix_code(counts.sum(axis=1)))
    shared = docs.sparkSession.sparkContext.broadcast((words, model.code))

    def texts(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        words = shared.value[0]
        for batch in batches:
            for _, part in W.slices(batch.column("text"), size):
                data, offsets = W.text_bytes(part)
                starts, ends, first = W.find_words(data, offsets)
                found = words.find(W.word_hashes(W.LOWER_CASE[data], starts, ends))
                # Every text ends with an empty word.
                found = np.insert(found, first[1:], words.find(np.zeros(1, np.uint64))[0])
                first = first + np.arange(len(first))
                yield found, first, words.kinds(found, first)

    def contexts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        own = RunningText(shared.value[1])
        for text in texts(batches, 2 << 20):
            own.count(*text)
        return own.seen

    # A few tasks for each core, as each sends all its counts.
    few = 2 * docs.sparkSession.sparkContext.defaultParallelism
    model.seen = _sum(docs.select("text").coalesce(few), contexts).reshape(model.seen.shape)
    counted = docs.sparkSession.sparkContext.broadcast(model)

    def weights(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        own = RunningText(counted.value.code, counted.value.seen)
        n = 0
        for text in texts(batches, 4 << 20):
            own.learn(*text)
            n += len(text[0])
        return np.concatenate((own.weights.reshape(-1) * n, own.refined.reshape(-1), [n]))

    _set_weights(model, _sum(docs.select("text").coalesce(few), weights))
    return words, model, rare


def _kinds(docs: DataFrame, column: str | None) -> tuple[Column, int]:
    """The number of each text's kind, and how many kinds there are."""
    if column is None:
        return F.lit(0), 1
    value = F.coalesce(F.col(column).cast("string"), F.lit(""))
    common = [r.kind for r in docs.groupBy(value.alias("kind")).count().orderBy(F.desc("count"), "kind").limit(KINDS - 1).collect()]
    number = F.lit(len(common))
    for k, name in enumerate(common):
        number = F.when(value == name, F.lit(k)).otherwise(number)
    return number, len(common) + 1


def _rare_chances(counts: np.ndarray, spelled: np.ndarray, rare: np.ndarray, new: float, places: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """log10 of the chance of each word among the rare ones, by its counts in this kind of text and its spelling."""
    every = counts.sum(axis=1)[places] / max(rare.sum(), 1)
    known = (1 - new) * (_OWN * counts[places, kind] / np.maximum(rare, 1)[kind] + (1 - _OWN) * every)
    with np.errstate(divide="ignore"):
        return np.logaddexp(np.log(known), spelled[places] * math.log(10) + math.log(new)) / math.log(10)


def _repeats(chances: np.ndarray, places: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 of each text's probability: a mixture over how fast texts repeat themselves.

    chances: log10 of each word's chance by the model. It rises with the word's earlier uses in the text.
    """
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    index = np.arange(len(places))
    order = np.argsort(text * (int(places.max(initial=0)) + 1) + places, kind="stable")
    begins = np.concatenate(([True], (places[order][1:] != places[order][:-1]) | (text[order][1:] != text[order][:-1])))[: len(places)]
    earlier = np.empty(len(places))
    earlier[order] = index - np.maximum.accumulate(np.where(begins, index, 0))
    position = index - first[:-1][text]
    results = []
    for memory in _MEMORY:
        value = chances
        if not math.isinf(memory):
            with np.errstate(divide="ignore"):
                value = np.logaddexp(chances * math.log(10) + math.log(memory), np.log(earlier)) / math.log(10) - np.log10(memory + position)
        results.append(np.bincount(text, value, len(sizes)) - math.log10(len(_MEMORY)))
    table = np.stack(results)
    best = table.max(axis=0)
    return best + np.log10((10.0 ** (table - best)).sum(axis=0))


def score_documents(docs: DataFrame, training: Column, kind: str | None = None) -> DataFrame:
    """Scores all documents (columns doc_id and text), learning from those where ``training`` is true.

    kind: a column that tells kinds of training text apart, such as the language. It is
    not read for a text's own score, which goes by the kind that its words so far speak for.

    Words are parted by ASCII white space and compared in lower case (A-Z). Every text
    ends with one more token. Returns doc_id, training, n_bytes, n_tokens, n_known (tokens
    that training has), base_score (log10 by add-one word counts), score (the model's
    log10 probability of the text), train_tokens and bits_per_byte (null without bytes).
    A null text counts as empty. Without training texts all words are scored by a
    spelling that has learnt nothing.
    """
    number, kinds = _kinds(docs, kind)
    names = [f"c{k}" for k in range(kinds)]
    slices = _read_slices(docs, training, number, names)
    # The hash comes first because numbers sort faster; the word itself decides.
    same = Window.partitionBy("hash", "word").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    known = slices.where("word is not null").withColumn("hash", F.xxhash64("word")).select("slice", "place", "word", *[F.sum(c).over(same).alias(c) for c in names], (F.first("slice").over(same) == F.col("slice")).alias("first"))
    known = cut_lineage(known, "words")
    count = sum((F.col(c) for c in names[1:]), F.col(names[0]))
    learnt = known.where(F.col("first") & (count > 0))
    distinct, once, *totals = learnt.agg(F.count("*"), F.count_if(count == 1), *[F.coalesce(F.sum(c), F.lit(0)) for c in names]).first()
    totals, total = np.array(totals), sum(totals)
    model = known.sparkSession.sparkContext.broadcast(_fit_spelling(learnt.select("word")))
    texts = docs.where(F.coalesce(training, F.lit(False))).select("doc_id", "text")
    vocabulary, running, rare = _fit_text(texts, learnt, names, totals)
    text_model = known.sparkSession.sparkContext.broadcast((vocabulary, running))
    # As in Good and Turing's estimate, new words are as likely as words seen once.
    new = min(0.5, max(once, 1) / rare.sum()) if rare.sum() else 1.0
    base = math.log10(total + distinct + 1)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word = batch.column("word").dictionary_encode()
            spelled = model.value.score(*W.text_bytes(word.dictionary))[word.indices.to_numpy()]
            data, offsets = W.text_bytes(word.dictionary)
            number = text_model.value[0].find(W.word_hashes(data, offsets[:-1], offsets[1:])).astype(np.int32)[word.indices.to_numpy()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("slice", "place", *names)), pa.array(spelled), pa.array(number)], names=["slice", "place", *names, "spelled", "number"])
        W.give_back()

    schema = ", ".join(["slice long, place int", *[f"{c} long" for c in names], "spelled double, number int"])
    spelled = known.select("slice", "place", "word", *names).mapInArrow(spell, schema)

    def gather(documents: pa.Table, words: pa.Table) -> pa.Table:
        place = words.column("place").to_numpy()
        counts, letters, number = np.empty((len(place), kinds), np.int64), np.empty(len(place)), np.empty(len(place), np.int64)
        counts[place] = np.stack([words.column(c).to_numpy() for c in names], axis=1)
        letters[place] = words.column("spelled").to_numpy()
        number[place] = words.column("number").to_numpy()
        # Every text also has its end, at place 0.
        lists = [np.append(_unpack(packed), 0) for packed in documents.column("places").to_pylist()]
        first = np.concatenate(([0], np.cumsum([len(x) for x in lists])))
        places = np.concatenate(lists)
        every = counts.sum(axis=1)
        text = np.repeat(np.arange(len(lists)), np.diff(first))
        words_of, model = text_model.value
        running = number[places]
        kind = words_of.kinds(running, first)
        chances = model.score(running, first, kind)
        others = np.flatnonzero(running == REST)
        chances[others] += _rare_chances(counts, letters, rare, new, places[others], kind[others])
        values = {
            "n_tokens": np.diff(first),
            "n_known": np.bincount(text, every[places] > 0).astype(np.int64),
            "base_score": np.bincount(text, (np.log10(every + 1.0) - base)[places]),
            "score": _repeats(chances, places, first),
        }
        W.give_back()
        own = {c: documents.column(c) for c in ("doc_id", "training", "n_bytes")}
        return pa.table(own | values)

    documents = slices.where("places is not null").select("slice", "doc_id", "training", "n_bytes", "places")
    result = documents.groupBy("slice").cogroup(spelled.groupBy("slice")).applyInArrow(gather, _SCORES.format(documents.schema["doc_id"].dataType.simpleString()))
    bits = F.when(F.col("n_bytes") > 0, -F.col("score") / math.log10(2) / F.col("n_bytes"))
    return result.withColumns({"train_tokens": F.lit(total).cast("long"), "bits_per_byte": bits})


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all documents; a seventh of them, chosen by their id, is held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scored = score_documents(spark.read.parquet(f"{root}/documents.parquet"), ~held_out, kind="lang")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
