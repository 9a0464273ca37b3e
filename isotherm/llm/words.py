"""Splitting whole Arrow text columns into words, with a 64-bit hash per word.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return; the hashes ignore the case of A-Z.  All functions work
on UTF-8 bytes with numpy, so a task handles many documents per call and never
loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLANKS = b" \t\n\v\f\r"
BLOCK_BYTES = 1 << 20

_STEP = 0x9E3779B97F4A7C15


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _letter_values() -> np.ndarray:
    folded = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint64)
    values = mix((folded + np.uint64(1)) * np.uint64(_STEP)) | np.uint64(1)
    values[np.frombuffer(BLANKS, np.uint8)] = 0
    return values


LETTER_VALUES = _letter_values()
IN_WORD = LETTER_VALUES != 0
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64, at least ``n`` of them."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return known


_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: first row, bytes, row offsets.

    A null text counts as empty.  A text longer than the limit is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + limit, "right")) - 1
        j = min(n, max(j, i + 1))
        yield i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and last byte of each word, and the index of each text's first word.

    The third array has one entry more than there are texts.
    """
    inside = IN_WORD[data]
    first, last = inside.copy(), inside.copy()
    if len(data):
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                values: np.ndarray = LETTER_VALUES) -> np.ndarray:
    """A 64-bit hash of each word's letters; ``values`` gives each byte's number."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    x = values[data]
    x *= powers(_BASE, len(data))[:len(data)]
    sums = np.cumsum(x, dtype=np.uint64)
    h = sums[ends] - sums[starts] + x[starts]
    h *= powers(_INVERSE, len(data))[starts]
    return mix(h)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within each text, and each text's first run.

    A text with some words but fewer than ``size`` has one run, all its words.
    """
    counts = np.diff(bounds)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    at = np.concatenate(([0], np.cumsum(runs)))
    text = np.repeat(np.arange(len(counts)), runs)
    begin = np.arange(at[-1]) - at[:-1][text] + bounds[:-1][text]
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    total = np.zeros(len(begin), np.uint64)
    short = counts[text] < size
    for k in range(size):
        word = padded[begin + k]
        if short.any():
            word = np.where(begin + k < bounds[1:][text], word, np.uint64(0))
        total = total * np.uint64(_BASE) + word
    return mix(total), at
