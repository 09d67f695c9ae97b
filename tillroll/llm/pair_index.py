"""Byte-pair encoding of many words at once through an index of pair positions.

A word's symbols lie in one flat array. An index maps every mergeable pair, by
its rank, to all positions where it occurs. Ranks are taken in ascending order
from a heap; each one is applied to all its positions in a few array operations,
and only the lists of the neighbouring pairs change. Words never touch each
other, so this gives every word exactly the merges it would get on its own.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass, field

import numpy as np


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


@dataclass
class MergeTable:
    """Vocabulary and ranked merges of a byte-level tokenizer file."""

    tokens: list[str]
    first: np.ndarray  # id of a byte's symbol inside a word
    last: np.ndarray  # id of a byte's symbol at a word's end
    pairs: np.ndarray  # rank -> (left id, right id, merged id)
    specials: dict[str, int]
    start_rank: np.ndarray = field(init=False)  # (left slot, right slot) of single bytes -> rank
    by_left: list = field(init=False)
    by_right: list = field(init=False)

    def __post_init__(self) -> None:
        size = len(self.tokens)
        ranks = np.arange(len(self.pairs), dtype=np.int32)
        self.by_left = _groups(self.pairs[:, 0], self.pairs[:, 1], ranks, size)
        self.by_right = _groups(self.pairs[:, 1], self.pairs[:, 0], ranks, size)
        slot = np.full(size, -1, dtype=np.int64)
        slot[self.last] = np.arange(256) + 256
        slot[self.first] = np.arange(256)
        self.start_rank = np.full((512, 512), -1, dtype=np.int32)
        left, right = slot[self.pairs[:, 0]], slot[self.pairs[:, 1]]
        both = (left >= 0) & (right >= 0)
        self.start_rank[left[both], right[both]] = ranks[both]
        self.slot = slot


def _groups(key: np.ndarray, other: np.ndarray, rank: np.ndarray, size: int) -> list:
    order = np.argsort(key, kind="stable")
    ends = np.searchsorted(key[order], np.arange(size + 1))
    return [(other[order[a:b]], rank[order[a:b]]) if b > a else None for a, b in zip(ends[:-1], ends[1:], strict=True)]


def load_merges(path: str) -> MergeTable:
    """Reads the vocabulary and merges of a byte-level BPE file in the tokenizers library's JSON format."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    vocab, suffix = dict(model["vocab"]), model.get("end_of_word_suffix") or ""
    specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
    names = {i: t for t, i in [*vocab.items(), *specials.items()]}
    tokens = [names.get(i, "") for i in range(max(names) + 1)]
    split = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in split], dtype=np.int32).reshape(-1, 3)
    letters = byte_alphabet()
    first = np.array([vocab[c] for c in letters], dtype=np.int32)
    last = np.array([vocab[c + suffix] for c in letters], dtype=np.int32)
    return MergeTable(tokens, first, last, pairs, specials)


def encode_words(table: MergeTable, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words, one after another, and each word's offsets in them.

    data: the words' UTF-8 bytes without gaps; offsets: where each word starts, and the end.
    An empty word has no ids.
    """
    n = len(data)
    if n == 0:
        return np.empty(0, np.int32), np.zeros(len(offsets), np.int64)
    lengths = np.diff(offsets)
    ends = offsets[1:][lengths > 0] - 1
    symbol = table.first[data]
    symbol[ends] = table.last[data[ends]]
    # One more slot at the end is everybody's missing neighbour.
    after = np.arange(1, n + 2, dtype=np.int32)
    before = np.arange(-1, n, dtype=np.int32)
    after[ends] = n
    before[offsets[:-1][lengths > 0]] = n
    symbol = np.append(symbol, np.int32(-1))

    waiting: dict[int, list[np.ndarray]] = {}
    heap: list[int] = []

    def enlist(rank: np.ndarray, position: np.ndarray) -> None:
        keep = rank >= 0
        rank, position = rank[keep], position[keep]
        if len(rank) == 0:
            return
        order = np.argsort(rank, kind="stable")
        rank, position = rank[order], position[order]
        cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
        starts = [0, *cuts.tolist(), len(rank)]
        for value, a, b in zip(rank[starts[:-1]].tolist(), starts[:-1], starts[1:], strict=True):
            if value in waiting:
                waiting[value].append(position[a:b])
            else:
                waiting[value] = [position[a:b]]
                heapq.heappush(heap, value)

    slots = table.slot[symbol[:n]]
    inside = np.flatnonzero(after[:n] != n).astype(np.int32)
    enlist(table.start_rank[slots[inside], slots[inside + 1]], inside)

    scratch = np.full(len(table.tokens) + 1, -1, dtype=np.int32)  # its last entry answers for symbol -1
    pairs = table.pairs.tolist()
    while heap:
        rank = heapq.heappop(heap)
        left, right, merged = pairs[rank]
        lists = waiting.pop(rank)
        at = lists[0] if len(lists) == 1 else np.concatenate(lists)
        at = at[(symbol[at] == left) & (symbol[after[at]] == right)]
        if len(at) == 0:
            continue
        if left == right:
            at = _leftmost(np.unique(at), after)
        gone = after[at]
        following = after[gone]
        symbol[at] = merged
        symbol[gone] = -1
        after[at] = following
        before[following] = at
        preceding = before[at]
        for table_side, neighbour, position in ((table.by_right, preceding, preceding), (table.by_left, following, at)):
            if (found := table_side[merged]) is not None:
                scratch[found[0]] = found[1]
                enlist(scratch[symbol[neighbour]], position)
                scratch[found[0]] = -1
    kept = symbol[:n] >= 0
    counts = np.concatenate(([0], np.cumsum(kept)))
    return symbol[:n][kept], counts[offsets]


def _leftmost(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping pairs in a run of one symbol, every second one from the left."""
    joined = np.concatenate(([False], after[at[:-1]] == at[1:]))
    index = np.arange(len(at))
    start = np.maximum.accumulate(np.where(joined, 0, index))
    return at[(index - start) % 2 == 0]
