"""Statistics of whole texts that quality rules look at."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm import words as W

NAMES = [
    "n_words", "word_bytes", "line_words", "symbol_share", "mark_share", "exclamation_share", "digit_share",
    "upper_share", "beyond_ascii_share", "repeated_word_share", "repeated_shingle_share", "repeated_line_share",
]


def _table(letters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[[ord(c) for c in letters]] = True
    return table


_BYTES = {
    "symbol_share": _table("#*$%&|<>{}[]\\^~_=+@/"),
    "mark_share": _table(".,;:?'\"()-"),
    "exclamation_share": _table("!"),
    "digit_share": _table("0123456789"),
    "upper_share": _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    "beyond_ascii_share": np.arange(256) > 127,
}


def _repeats(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Of each text's hashes, the share that equal an earlier one of the text."""
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys = W.mix(hashes + doc.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    distinct = np.bincount(doc[np.unique(keys, return_index=True)[1]], minlength=len(first) - 1)
    counts = np.diff(first)
    return (counts - distinct) / np.maximum(counts, 1)


def measure(texts: pa.Array) -> np.ndarray:
    """A row of the statistics NAMES for each text; zeros for a null or empty one."""
    parts = [np.zeros((0, len(NAMES)))]
    for _, part in W.slices(texts, 1 << 19):
        data, offsets = W.text_bytes(part)
        starts, ends, first = W.find_words(data, offsets)
        hashes = W.word_hashes(data, starts, ends)
        n_words, size = np.diff(first), np.maximum(np.diff(offsets), 1)
        lines = W.find_words(data, offsets, np.arange(256) == 10)
        values = {"n_words": n_words, "line_words": n_words / np.maximum(np.diff(lines[2]), 1)}
        values["word_bytes"] = np.diff(np.concatenate(([0], np.cumsum(ends - starts)))[first]) / np.maximum(n_words, 1)
        for name, table in _BYTES.items():
            places = np.flatnonzero(table[data])
            values[name] = np.diff(np.searchsorted(places, offsets)) / size
        values["repeated_word_share"] = _repeats(hashes, first)
        values["repeated_shingle_share"] = _repeats(*W.shingle_hashes(hashes, first, 3))
        values["repeated_line_share"] = _repeats(W.word_hashes(data, *lines[:2]), lines[2])
        parts.append(np.stack([values[name] for name in NAMES], axis=1))
    return np.concatenate(parts)


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    """The statistics NAMES of each text, as an array in that order."""
    values = measure(texts)
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * len(NAMES), values.reshape(-1))
