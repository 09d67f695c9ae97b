"""Hashed-context bit predictors under online logistic mixing, for running text and for spelling.

Running text is coded word by word, and a word letter by letter if it is rare. Words and
letters are coded bit by bit along a prefix code. Each bit is predicted from the counts
of several hashed contexts: what came before it, and the plain counts of words. A gate
picks the weights that combine the predictions in the logistic domain, by how many of
the contexts are known. The weights learn online. What comes out is refined by a table
of what really happened at such predictions.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cached_property

import numpy as np

from tillroll.llm import words as W

ORDERS = (1, 2, 3, 4)  # letters of context
END = 32  # what ends a word; no word has it
REST = 0  # the number that all words without one of their own share
_STEPS = 33  # of the refining table
_BATCH = 2_000
_RATE = 0.2


def prefix_code(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A Huffman code of letters or words: nodes and bits of all of them one after another, and where each one's begin."""
    heap = [(float(n) + 1e-3, k, k) for k, n in enumerate(counts)]
    heapq.heapify(heap)
    parent: dict[int, tuple[int, int]] = {}
    node = len(counts)
    while len(heap) > 1:
        (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        parent[left], parent[right] = (node, 0), (node, 1)
        heapq.heappush(heap, (a + b, node, node))
        node += 1
    nodes, bits, starts = [], [], [0]
    for letter in range(len(counts)):
        path, at = [], letter
        while at in parent:
            path.append(parent[at])
            at = parent[at][0]
        nodes += [n for n, _ in reversed(path)]
        bits += [b for _, b in reversed(path)]
        starts.append(len(nodes))
    return np.array(nodes, np.uint64), np.array(bits, np.int8), np.array(starts)


class BitMixer:
    """Counts, weights and refinement of one model. The arrays are all that training gathers."""

    contexts: int
    slot_bits: int

    def __init__(self, code: tuple[np.ndarray, np.ndarray, np.ndarray], seen: np.ndarray | None = None) -> None:
        self.code = code
        self.gates = self.contexts + 1
        self.seen = np.zeros((self.contexts, 1 << self.slot_bits, 2), np.float32) if seen is None else seen
        self.weights = np.full((self.gates, self.contexts), 1.2 / self.contexts)
        self.refined = np.zeros((self.gates, _STEPS, 2))

    def _bits(self, symbols: np.ndarray, contexts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of every bit of every symbol, its symbol's index, its value and its slot for each context."""
        nodes, bits, starts = self.code
        lengths = np.diff(starts)[symbols]
        path = W.spans(starts[symbols], lengths)
        symbol = np.repeat(np.arange(len(symbols)), lengths)
        node = nodes[path] * np.uint64(0x9E3779B97F4A7C15)
        slots = np.empty((len(contexts), len(path)), np.int32)
        for order, context in enumerate(contexts):
            slots[order] = ((W.mix(context)[symbol] + node) * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(64 - self.slot_bits)
        return symbol, bits[path], slots

    def _count(self, bits: np.ndarray, slots: np.ndarray) -> None:
        for order, slot in enumerate(slots):
            self.seen[order] += np.bincount(slot * 2 + bits, minlength=2 << self.slot_bits).reshape(-1, 2)

    def _inputs(self, bits: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each context's prediction of bits that are in the counts, as if they weren't, and the gate."""
        inputs, gate = np.empty((len(slots), len(bits)), np.float32), np.zeros(len(bits), np.int8)
        mine = bits.astype(np.float32)
        for order, slot in enumerate(slots):
            pair = self.seen[order].reshape(-1)
            zeros, ones = np.maximum(pair.take(slot * 2) - (1 - mine), 0), np.maximum(pair.take(slot * 2 + 1) - mine, 0)
            inputs[order], known = _predict(zeros, ones)
            gate += known
        return inputs, gate.astype(np.int64)

    @cached_property
    def _predictions(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """What every slot of each context predicts, and if it is known; for scoring, when counts no longer change."""
        return [_predict(pairs[:, 0], pairs[:, 1]) for pairs in self.seen]

    def _mix(self, inputs: np.ndarray | list[np.ndarray], gate: np.ndarray) -> np.ndarray:
        weights = self.weights.astype(np.float32)
        return np.clip(sum(weights[:, order].take(gate) * x for order, x in enumerate(inputs)), -12, 12)

    def _learn(self, bits: np.ndarray, slots: np.ndarray) -> None:
        """Moves the weights along these bits, which are in the counts, and notes what happened at each prediction."""
        inputs, gate = self._inputs(bits, slots)
        mixed = self._mix(inputs, gate)
        error = bits - 1 / (1 + np.exp(-mixed))
        many = np.maximum(np.bincount(gate, minlength=self.gates), 100)
        for order in range(self.contexts):
            self.weights[:, order] += _RATE * np.bincount(gate, error * inputs[order], self.gates) / many
        step = gate * _STEPS + _step(mixed)
        self.refined += np.bincount(step * 2 + bits, minlength=self.gates * _STEPS * 2).reshape(self.refined.shape)

    def _score(self, bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
        """log10 of the probability of each bit."""
        prior = 1 / (1 + np.exp(-(np.arange(_STEPS) - _STEPS // 2) * 0.75))
        table = ((self.refined[..., 1] + 20 * prior) / (self.refined.sum(axis=-1) + 20)).astype(np.float32)
        inputs = [values.take(slot) for (values, _), slot in zip(self._predictions, slots, strict=True)]
        gate = sum(known.take(slot).view(np.int8) for (_, known), slot in zip(self._predictions, slots, strict=True)).astype(np.int64)
        mixed = self._mix(inputs, gate)
        one = (1 / (1 + np.exp(-mixed)) + table.reshape(-1).take(gate * _STEPS + _step(mixed))) / 2
        return np.log10(np.where(bits == 1, one, 1 - one))


class Spelling(BitMixer):
    """Words by their letters. The contexts are the letters before."""

    contexts, slot_bits = len(ORDERS), 18

    def _events(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of every bit of every word, its word, its value and its slot for each order."""
        n, ends = len(offsets) - 1, offsets[1:] + np.arange(1, len(offsets))
        letters = np.full(len(data) + n, END, dtype=np.uint8)
        word = np.repeat(np.arange(n), np.diff(offsets) + 1)
        letters[np.arange(len(data)) + np.repeat(np.arange(n), np.diff(offsets))] = data
        place = np.arange(len(letters)) - (ends - np.diff(offsets) - 1)[word]
        context, contexts, order = np.zeros(len(letters), np.uint64), [], 0
        for wanted in ORDERS:
            for order in range(order + 1, wanted + 1):
                before = np.where(place >= order, letters[np.maximum(np.arange(len(letters)) - order, 0)], 0)
                context = context * np.uint64(0x2545F4914F6CDD1D) + before.astype(np.uint64) + np.uint64(1)
            contexts.append(context)
        symbol, bits, slots = self._bits(letters, contexts)
        return word[symbol], bits, slots

    def count(self, data: np.ndarray, offsets: np.ndarray) -> None:
        """Adds each of these words once to the counts."""
        for part, at in _batches(data, offsets, 8_000):
            self._count(*self._events(part, at)[1:])

    def learn(self, data: np.ndarray, offsets: np.ndarray) -> None:
        """Learns how to mix from these words, which are in the counts."""
        for part, at in _batches(data, offsets, _BATCH):
            self._learn(*self._events(part, at)[1:])

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """log10 of the probability of each word's letters and end."""
        out = [np.empty(0)]
        for part, at in _batches(data, offsets, 5_000):
            word, bits, slots = self._events(part, at)
            out.append(np.bincount(word, self._score(bits, slots), len(at) - 1))
        return np.concatenate(out)


class RunningText(BitMixer):
    """Texts by their words, in order.

    The contexts are none, which gives the plain word counts; the kind of text that all
    words so far speak for; the word before; and the two words before.
    """

    contexts, slot_bits = 4, 19

    def _events(self, words: np.ndarray, before: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        last, pair = before[1].astype(np.uint64), before.astype(np.uint64)
        contexts = [np.zeros(len(words), np.uint64), kind.astype(np.uint64) + np.uint64(1), (last + np.uint64(1)) << np.uint64(8), (last + np.uint64(1)) << np.uint64(32) | (pair[0] + np.uint64(1)) << np.uint64(8)]
        return self._bits(words, contexts)

    def _parts(self, words: np.ndarray, first: np.ndarray, kind: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        before = np.stack([words_before(words, first, 2, len(self.code[2])), words_before(words, first, 1, len(self.code[2]))])
        for at in range(0, len(words), size):
            yield self._events(words[at : at + size], before[:, at : at + size], kind[at : at + size])

    def count(self, words: np.ndarray, first: np.ndarray, kind: np.ndarray) -> None:
        """Adds texts to the counts. words: the numbers of their words; first: where each text begins, and the end."""
        for _, bits, slots in self._parts(words, first, kind, 40_000):
            self._count(bits, slots)

    def learn(self, words: np.ndarray, first: np.ndarray, kind: np.ndarray) -> None:
        """Learns how to mix from these texts, which are in the counts."""
        for _, bits, slots in self._parts(words, first, kind, 4 * _BATCH):
            self._learn(bits, slots)

    def score(self, words: np.ndarray, first: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """log10 of the probability of each word after those before it."""
        out = [np.empty(0)]
        for word, bits, slots in self._parts(words, first, kind, 10_000):
            out.append(np.bincount(word, self._score(bits, slots), min(10_000, len(words) - sum(map(len, out)))))
        return np.concatenate(out)


def words_before(words: np.ndarray, first: np.ndarray, distance: int, start: int) -> np.ndarray:
    """The word so many places before each word of the same text, or ``start``."""
    out = np.full(len(words), start, dtype=words.dtype)
    out[distance:] = words[:-distance]
    for k in range(distance):
        out[np.minimum(first[:-1] + k, first[1:] - 1)[np.diff(first) > k]] = start
    return out


def _predict(zeros: np.ndarray, ones: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The prediction that these counts make in the logistic domain, and if they are enough to be known."""
    return np.log((ones + np.float32(0.3)) / (zeros + np.float32(0.3))), zeros + ones >= 3


def _step(mixed: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(mixed / 0.75).astype(np.int64) + _STEPS // 2, 0, _STEPS - 1)


def _batches(data: np.ndarray, offsets: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of at most ``size`` words; fewer if they are long."""
    at, last = 0, len(offsets) - 1
    while at < last:
        to = min(at + size, max(at + 1, int(np.searchsorted(offsets, offsets[at] + size * 16, side="right")) - 1))
        to = min(to, last)
        yield data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to
