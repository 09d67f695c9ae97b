"""Words, shingles and their hashes over whole Arrow text columns, as flat arrays.

A text column is treated as its UTF-8 bytes in one array with the offset at which
each text starts. A null counts as an empty text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import suppress
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True

LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[65:91] += 32

#: What parts plain words: ASCII characters that are neither letters nor digits.
PLAIN_GAPS = np.ones(256, dtype=bool)
PLAIN_GAPS[128:] = False
PLAIN_GAPS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_PLAIN = bytes(32 if PLAIN_GAPS[b] else int(LOWER_CASE[b]) for b in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Words in lower case without ASCII punctuation."""
    return text.translate(_PLAIN).split()


def slices(texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cuts a column into runs of rows of about ``size`` bytes, at least one row each; gives the first row's index too."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield at, texts.slice(at, to - at)
        at = to
    give_back()


def give_back() -> None:
    """Returns freed memory to the system, as workers stay and share their executor's limit with its JVM."""
    pa.default_memory_pool().release_unused()
    with suppress(OSError, AttributeError):  # only glibc has it
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset of each text, and the end."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if len(texts) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def string_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings at these places, which follow each other and are valid UTF-8."""
    lengths = ends - starts
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    values = data[spans(starts, lengths)]
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(values)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indexes of the runs that start here and have these lengths, one after another."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)


def find_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, and for each text the index of its first word, with the number of words last.

    gaps: for each byte value, if it separates words.
    """
    inside = ~gaps[data]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    behind = np.zeros(len(data), dtype=bool)
    behind[:-1] = inside[1:]
    behind[edges - 1] = False
    ends = np.flatnonzero(inside & ~behind) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _unspaced() -> np.ndarray:
    table = np.zeros(0x110000, dtype=bool)
    # Thai and Lao, Tibetan, Burmese, Khmer, kana, Chinese characters.
    for low, high in ((0xE00, 0xFFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF)):
        table[low : high + 1] = True
    return table


#: For each code point, if its script puts no spaces between words.
UNSPACED = _unspaced()


def code_points(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The characters of UTF-8 text whose first bytes, none of them ASCII, are at these places."""
    first = data[places].astype(np.uint32)
    second, third, fourth = (data[np.minimum(places + k, len(data) - 1)].astype(np.uint32) & 0x3F for k in (1, 2, 3))
    two, three = (first & 0x1F) << 6 | second, (first & 0x0F) << 12 | second << 6 | third
    four = (first & 0x07) << 18 | second << 12 | third << 6 | fourth
    return np.minimum(np.where(first < 0xE0, two, np.where(first < 0xF0, three, four)), 0x10FFFF)


def find_plain_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As find_words for plain words, but each character of a script without spaces is a word."""
    starts, ends, first = find_words(data, offsets, PLAIN_GAPS)
    lead = np.flatnonzero(data >= 0xE0)
    lead = lead[UNSPACED[code_points(data, lead)]]
    if len(lead) == 0:
        return starts, ends, first
    cuts = np.union1d(lead, np.minimum(lead + np.where(data[lead] < 0xF0, 3, 4), len(data)))
    starts = np.union1d(starts, cuts[cuts < len(data)][~PLAIN_GAPS[data[cuts[cuts < len(data)]]]])
    ends = np.union1d(ends, cuts[cuts > 0][~PLAIN_GAPS[data[cuts[cuts > 0] - 1]]])
    return starts, ends, np.searchsorted(starts, offsets)


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    ups, downs = (np.full(n, x, dtype=np.uint64) for x in (_BASE, pow(_BASE, -1, 1 << 64)))
    ups[0] = downs[0] = 1
    return np.cumprod(ups, dtype=np.uint64), np.cumprod(downs, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same in every task.

    Works through the text in pieces, so that memory stays bounded for long texts.
    """
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + _PIECE, side="right")))
        length = int(ends[to - 1] - low)
        ups, downs = _powers(1 << max(20, length.bit_length()))
        sums = np.zeros(length + 1, dtype=np.uint64)
        np.cumsum((data[low : low + length].astype(np.uint64) + np.uint64(1)) * ups[:length], out=sums[1:])
        a, b = starts[at:to] - low, ends[at:to] - low
        out[at:to] = (sums[b] - sums[a]) * downs[a]
        at = to
    return mix(out + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``size`` words within a text, and for each text the index of its first run.

    A text with fewer words has none.
    """
    counts = np.maximum(np.diff(first) - size + 1, 0)
    begin = spans(first[:-1], counts)
    total = np.zeros(len(begin), dtype=np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(_BASE) + words[begin + k])
    return total, np.concatenate(([0], np.cumsum(counts)))
