"""Finds misspelled terms of a lexicon: Levenshtein automata intersected with the lexicon's trie.

The intersection is made deterministic once. After that, all words of a text column run
through its table side by side, one character at a time, and most of them drop out
after a few characters.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tillroll.llm import words as W

_QUOTE, _APOSTROPHE = 34, 39
_UNSPACED_LETTERS = 8  # how much of a text without spaces is looked at from each letter on


def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    lower, gaps = np.arange(0x110000, dtype=np.uint32), np.zeros(0x110000, dtype=bool)
    for c in range(0x20000):
        letter = chr(c)
        small = letter.lower()
        if len(small) == 1:
            lower[c] = ord(small)
        gaps[c] = not letter.isalnum() and unicodedata.category(letter)[0] != "M"
    gaps[0x80:0xC0] = True
    gaps[ord("@")] = False
    return lower, gaps


_LOWER, GAPS = _character_tables()


def fold(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case text as code points, and its offsets. Curly quotes and apostrophes become straight ones."""
    follows = (data & 0xC0) == 0x80
    codes = data.astype(np.uint32)
    lead = np.flatnonzero(data >= 0xC0)
    value = W.code_points(data, lead)
    curly = np.flatnonzero((value >= 0x2018) & (value <= 0x201F))
    # Between letters, a curly quote is an apostrophe.
    around = data[np.maximum(lead[curly] - 1, 0)], data[np.minimum(lead[curly] + 3, len(data) - 1)]
    inner = (value[curly] == 0x2019) & ~W.PLAIN_GAPS[around[0]] & ~W.PLAIN_GAPS[around[1]]
    value[curly] = np.where(inner, _APOSTROPHE, _QUOTE)
    codes[lead] = value
    places = np.concatenate(([0], np.cumsum(~follows)))
    return _LOWER[codes[~follows]], places[offsets]


def text_of(codes: np.ndarray) -> str:
    return codes.astype("<u4").tobytes().decode("utf-32-le", "replace")


def folded_words(codes: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, and each text's first word. In scripts without spaces a word may start at each letter."""
    starts, ends, first = W.find_words(codes, places, GAPS)
    unspaced = W.UNSPACED[codes] & ~GAPS[codes]
    dense = np.flatnonzero(unspaced)
    if len(dense) == 0:
        return starts, ends, first
    after = dense[dense + 1 < len(codes)] + 1
    every = np.union1d(np.union1d(starts, dense), after[~GAPS[codes[after]]])
    run = ends[np.searchsorted(ends, every, side="right")]
    stop = np.where(unspaced[every], every + _UNSPACED_LETTERS, np.append(dense, len(codes))[np.searchsorted(dense, every)])
    return every, np.minimum(run, stop), np.searchsorted(every, places)


@dataclass(frozen=True)
class Automaton:
    """A deterministic automaton over folded words. State 0 is dead, state 1 is the start."""

    kinds: np.ndarray  # character -> column of the table; the last one is for all further characters
    table: np.ndarray
    accepts: np.ndarray
    sure: int  # the state that accepts whatever follows, or -1


def build_automaton(terms: Iterable[str], stems: Iterable[str] = (), fuzzy_from: int = 5, stem_edits: bool = True) -> Automaton:
    """Accepts terms and every word that begins with a stem.

    Terms of ``fuzzy_from`` letters or more may have one edit, and so may such stems unless ``stem_edits`` is false.
    """
    children: list[dict[int, int]] = [{}, {}]  # node 0: root of what may have an edit; node 1: root of the rest
    final, open_end = set(), set()

    def add(term: str, root: int, ends: set[int]) -> None:
        node = root
        for c in map(ord, term):
            if c not in children[node]:
                children[node][c] = len(children)
                children.append({})
            node = children[node][c]
        ends.add(node)

    fuzzy = {0}
    for term in sorted(set(terms)):
        add(term, 0 if len(term) >= fuzzy_from else 1, final)
    for stem in sorted(set(stems)):
        add(stem, 0 if stem_edits and len(stem) >= fuzzy_from else 1, open_end)
    stack = [0]
    while stack:
        stack += (below := list(children[stack.pop()].values()))
        fuzzy.update(below)

    letters = sorted({c for node in children for c in node})
    kinds = np.zeros(max(letters, default=0) + 2, dtype=np.uint16)
    kinds[letters] = np.arange(1, len(letters) + 1)

    def close(items: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        items |= {(below, 1) for node, edits in items if edits == 0 and node in fuzzy for below in children[node].values()}
        return frozenset((n, e) for n, e in items if e == 0 or (n, 0) not in items)

    def step(state: frozenset, letter: int | None) -> frozenset:
        after = set()
        for node, edits in state:
            if letter in children[node]:
                after.add((children[node][letter], edits))
            if edits == 0 and node in fuzzy:
                after.add((node, 1))
                after.update((below, 1) for below in children[node].values())
        return close(after)

    everything = frozenset({(-1, 0)})
    start = close({(0, 0), (1, 0)})
    numbers, queue, rows = {frozenset(): 0, start: 1}, [start], [[0] * (len(letters) + 1)]
    for state in queue:
        row = []
        for letter in [None, *letters]:
            after = everything if state == everything else step(state, letter)
            if any(node in open_end for node, _ in after):
                after = everything
            if after not in numbers:
                numbers[after] = len(numbers)
                queue.append(after)
            row.append(numbers[after])
        rows.append(row)
    accepts = np.array([state == everything or any(node in final for node, _ in state) for state in numbers])
    return Automaton(kinds, np.array(rows, dtype=np.int32), accepts, numbers.get(everything, -1))


def accepted(automaton: Automaton, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The indexes of the words that the automaton accepts."""
    width = automaton.table.shape[1]
    flat, word = automaton.table.reshape(-1), np.arange(len(starts))
    at, to, state = starts, ends, np.ones(len(starts), dtype=np.int64)
    found = []
    while len(word):
        state = flat[state * width + automaton.kinds[np.minimum(codes[at], len(automaton.kinds) - 1)]].astype(np.int64)
        at = at + 1
        done = (at == to) | (state == automaton.sure)
        found.append(word[done & automaton.accepts[state]])
        go = ~done & (state != 0)
        word, at, to, state = word[go], at[go], to[go], state[go]
    return np.sort(np.concatenate(found)) if found else np.empty(0, np.int64)


def find_terms(automaton: Automaton, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Folded text, its offsets, and where accepted words start and end in it."""
    codes, places = fold(data, offsets)
    starts, ends, _ = folded_words(codes, places)
    hits = accepted(automaton, codes, starts, ends)
    return codes, places, starts[hits], ends[hits]
