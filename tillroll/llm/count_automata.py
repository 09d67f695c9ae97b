"""Weighted acyclic automata that map phrases to their counts.

An automaton is built from sorted phrases of one length. Its states are made from the last
word to the first, and states with the same ways on are kept once, so that phrases share
their ends as well as their beginnings. Weights lie on the last transitions.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm import words as W


@dataclass
class Counts:
    """Distinct phrases in order, as rows of places in a sorted list of words, and how often each occurs."""

    words: pa.Array
    rows: np.ndarray
    counts: np.ndarray

    def where(self, keep: np.ndarray) -> Counts:
        """Some of the phrases, with the words that they need."""
        used, rows = np.unique(self.rows[keep], return_inverse=True)
        return Counts(self.words.take(pa.array(used)), rows.reshape(-1, self.rows.shape[1]), self.counts[keep])


def count_rows(words: pa.Array, rows: np.ndarray, counts: np.ndarray | None = None) -> Counts:
    """Sorts phrases and adds up the counts (one each, if not given) of equal ones.

    words: distinct, in any order.
    """
    order = pc.sort_indices(words)
    place = np.empty(len(words), np.int64)
    place[order.to_numpy()] = np.arange(len(words))
    rows, base = place[rows], max(2, len(words))
    width = rows.shape[1]
    if base**width < 2**63:
        powers = base ** np.arange(width - 1, -1, -1, dtype=np.int64)
        keys = rows @ powers
        if counts is None:
            keys, sums = np.unique(keys, return_counts=True)
        else:
            keys, inverse = np.unique(keys, return_inverse=True)
            sums = _add_up(inverse, counts, len(keys))
        rows = keys[:, None] // powers % base
    else:
        rows, inverse = np.unique(rows, axis=0, return_inverse=True)
        sums = _add_up(inverse.reshape(-1), np.ones(len(inverse), np.int64) if counts is None else counts, len(rows))
    return Counts(words.take(order), rows, sums)


def _add_up(group: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(n, np.int64)
    np.add.at(out, group, counts)
    return out


@dataclass
class Automaton:
    """first: for each level and state, where its transitions begin; state 0 of level 0 is the start.

    labels: places in ``words``, rising in each state. targets: states of the next level, or weights on the last one.
    """

    words: pa.Array
    first: list[np.ndarray]
    labels: list[np.ndarray]
    targets: list[np.ndarray]

    def to_bytes(self) -> bytes:
        def short(values: np.ndarray) -> np.ndarray:
            return values.astype(np.min_scalar_type(int(values.max(initial=0))))

        data, offsets = W.text_bytes(self.words)
        return pickle.dumps((data.tobytes(), short(np.diff(offsets)), *([short(v) for v in part] for part in (self.first, self.labels, self.targets))), protocol=5)

    @staticmethod
    def from_bytes(data: bytes) -> Automaton:
        text, lengths, *parts = pickle.loads(data)
        ends = np.cumsum(lengths, dtype=np.int64)
        words = W.string_array(np.frombuffer(text, np.uint8), ends - lengths, ends)
        return Automaton(words, *([v.astype(np.int64) for v in part] for part in parts))

    def expand(self) -> Counts:
        """All phrases and their weights, in order."""
        rows, state = np.empty((1, 0), np.int64), np.zeros(1, np.int64)
        for first, labels, targets in zip(self.first, self.labels, self.targets, strict=True):
            n = first[state + 1] - first[state]
            ways = W.spans(first[state], n)
            rows = np.column_stack([np.repeat(rows, n, axis=0), labels[ways]])
            state = targets[ways]
        return Counts(self.words, rows, state)

    def look_up(self, phrases: list[pa.Array]) -> np.ndarray:
        """The weight of each phrase, 0 if it isn't there. phrases: the first words of all, then the second ones, and so on."""
        size, state, there = max(1, len(self.words)), np.zeros(len(phrases[0]), np.int64), np.ones(len(phrases[0]), bool)
        for column, first, labels, targets in zip(phrases, self.first, self.labels, self.targets, strict=True):
            word = pc.fill_null(pc.index_in(column.cast(pa.large_string()), self.words), -1).to_numpy(zero_copy_only=False)
            keys = np.repeat(np.arange(len(first) - 1), np.diff(first)) * size + labels
            want = state * size + word
            at = np.minimum(np.searchsorted(keys, want), len(keys) - 1)
            there &= (word >= 0) & (keys[at] == want) if len(keys) else False
            state = np.where(there, targets[at], 0) if len(keys) else state
        return np.where(there, state, 0)


def _share(first: np.ndarray, labels: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The states to keep, and for each state the kept one that has the same transitions."""
    n = np.diff(first)
    place = (np.arange(len(labels)) - np.repeat(first[:-1], n)).astype(np.uint64)
    mixed = W.mix(W.mix(labels.astype(np.uint64) + W.mix(targets.astype(np.uint64))) + place)
    marks = np.add.reduceat(mixed, first[:-1]) if len(n) else mixed
    _, kept, same = np.unique(marks, return_index=True, return_inverse=True)
    twin = kept[same]
    if (n[twin] == n).all():
        a, b = W.spans(first[:-1], n), W.spans(first[twin], n)
        if (labels[a] == labels[b]).all() and (targets[a] == targets[b]).all():
            return kept, same
    return np.arange(len(n)), np.arange(len(n))  # two different states have one mark


def build(counts: Counts) -> Automaton:
    """The automaton of sorted phrases."""
    rows, targets = counts.rows, counts.counts
    levels = []
    for level in range(rows.shape[1] - 1, -1, -1):
        new = np.ones(len(rows), bool)
        new[1:] = (rows[1:, :level] != rows[:-1, :level]).any(axis=1)
        first = np.append(np.flatnonzero(new), len(rows))
        if level == 0:
            levels.append((np.array([0, len(rows)]), rows[:, 0], targets))
            break
        kept, same = _share(first, rows[:, level], targets)
        n = np.diff(first)[kept]
        ways = W.spans(first[kept], n)
        levels.append((np.concatenate(([0], np.cumsum(n))), rows[ways, level], targets[ways]))
        rows, targets = rows[first[:-1]], same
    first, labels, targets = zip(*reversed(levels), strict=True)
    return Automaton(counts.words, list(first), list(labels), list(targets))


def union(parts: Iterable[Counts]) -> Counts:
    """All phrases of the parts, with their counts added up."""
    parts = list(parts)
    if len(parts) == 1:
        return parts[0]
    coded = pa.chunked_array([p.words for p in parts]).combine_chunks().dictionary_encode()
    number, before = coded.indices.to_numpy(), np.cumsum([0, *(len(p.words) for p in parts)])
    rows = np.concatenate([number[at : at + len(p.words)][p.rows] for at, p in zip(before[:-1], parts, strict=True)])
    return count_rows(coded.dictionary, rows, np.concatenate([p.counts for p in parts]))
