"""Simple-8b word-aligned coding of token ids, in blocks that decode on their own.

A block codes up to BLOCK ids. Each 64-bit word has a 4-bit selector above 60 bits
of data, which hold 60, 30, 20, ... or 1 ids of equal width. An id of more than 60
bits takes an escape: selector 0, then the id as a word of its own. The last word of
a block may have unused places. Offsets of the blocks' first words let all blocks be
decoded side by side.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
#: Ids in a word, and bits of each, by selector. Selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def _bits(ids: np.ndarray) -> np.ndarray:
    """Bits that each number takes."""
    if not ids.size or ids.max() < 1 << 53:  # then the exponent of the floating-point number is exact
        exponent = (ids.astype(np.float64).view(np.int64) >> 52) - 1022
        return np.maximum(exponent, 0).astype(np.uint8)
    low, high = ids & np.uint64(0xFFFFFFFF), ids >> np.uint64(32)
    return np.where(high > 0, _bits(high) + np.uint8(32), _bits(low))


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The 64-bit words that code the ids, and the index of each block's first word."""
    ids = np.asarray(ids, dtype=np.uint64)
    blocks = -(-len(ids) // BLOCK)
    table = np.zeros((blocks, BLOCK + COUNTS.max()), dtype=np.uint64)
    grid = np.zeros(blocks * BLOCK, dtype=np.uint64)
    grid[: len(ids)] = ids
    table[:, :BLOCK] = grid.reshape(blocks, BLOCK)
    ends = np.full(blocks, BLOCK)
    if blocks:
        ends[-1] = len(ids) - (blocks - 1) * BLOCK

    # If a selector fits, so do all with fewer and wider places; their number tells the best one.
    widest, reach = _bits(table), 1
    fitting = np.zeros((blocks, BLOCK), dtype=np.uint8)
    for selector in range(len(COUNTS) - 1, 0, -1):
        if further := int(COUNTS[selector]) - reach:  # never more than reach, so the windows meet
            np.maximum(widest[:, :-further], widest[:, further:], out=widest[:, :-further])
            reach += further
        fitting += widest[:, :BLOCK] <= np.uint8(WIDTHS[selector])
    best = ((len(COUNTS) - fitting) % len(COUNTS)).astype(np.uint8).reshape(-1)

    # All blocks go on by one word at a time.
    block, place, picked, target = [], [], [], []
    open_blocks, at, used = np.arange(blocks), np.zeros(blocks, dtype=np.int64), np.zeros(blocks, dtype=np.int64)
    while len(open_blocks):
        selector = best.take(open_blocks * BLOCK + at)
        block.append(open_blocks)
        place.append(at)
        picked.append(selector)
        target.append(used[open_blocks])
        used[open_blocks] += 1 + (selector == 0)
        at = at + COUNTS.take(selector)
        more = at < ends[open_blocks]
        open_blocks, at = open_blocks[more], at[more]
    if not blocks:
        return np.empty(0, np.uint64), np.zeros(0, np.int64)
    block, place, picked, target = map(np.concatenate, (block, place, picked, target))
    starts = np.cumsum(used) - used
    flat, place, target = table.reshape(-1), place + block * table.shape[1], target + starts[block]
    out = np.zeros(int(used.sum()), dtype=np.uint64)
    for selector in np.flatnonzero(np.bincount(picked)):
        rows = np.flatnonzero(picked == selector)
        if selector == 0:
            out[target[rows] + 1] = flat[place[rows]]
            continue
        word = np.full(len(rows), int(selector) << 60, dtype=np.uint64)
        first = place[rows]
        for k in range(COUNTS[selector]):
            word |= flat.take(first + k) << np.uint64(k * WIDTHS[selector])
        out[target[rows]] = word
    return out, starts


def unpack(words: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """The n ids that were packed."""
    ends = np.append(starts[1:], len(words))
    out = np.empty((len(starts), BLOCK + COUNTS.max()), dtype=np.uint64)
    flat, width = out.reshape(-1), out.shape[1]
    block, at, place = np.arange(len(starts)), np.asarray(starts).copy(), np.zeros(len(starts), dtype=np.int64)
    while len(block):
        word = words[at]
        selectors = (word >> np.uint64(60)).astype(np.int64)
        for selector in np.flatnonzero(np.bincount(selectors)):
            rows = np.flatnonzero(selectors == selector)
            if selector == 0:
                flat[block[rows] * width + place[rows]] = words[at[rows] + 1]
                continue
            mask = np.uint64((1 << int(WIDTHS[selector])) - 1)
            first, data = block[rows] * width + place[rows], word[rows]
            for k in range(COUNTS[selector]):
                flat[first + k] = (data >> np.uint64(k * WIDTHS[selector])) & mask
        place = place + COUNTS[selectors]
        at = at + np.where(selectors == 0, 2, 1)
        more = at < ends[block]
        block, at, place = block[more], at[more], place[more]
    return out[:, :BLOCK].reshape(-1)[:n]
