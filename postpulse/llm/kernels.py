"""NumPy helpers that work on the UTF-8 bytes of many texts at once, inside Spark tasks.

A word is a run of bytes other than space and the control characters 9 to 13.
Hashes are 64 bits wide and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U = np.uint64
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_random = np.random.Generator(np.random.PCG64(20))
CODE = _random.integers(1, 1 << 63, 256, dtype=U) * U(2) + U(1)  # a random odd number for each byte value
CODE[SPACE] = 0
_STEP = U(0x9E3779B97F4A7C15)
POWER = np.cumprod(np.full(1 << 16, U(0xD6E8FEB86659FD93)), dtype=U)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (SplitMix64 finaliser)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end and n + 1 offsets; a null counts as an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each, to bound working memory."""
    if not batch.num_rows:
        return
    _, bounds = text_bytes(batch.column(column))
    cuts = np.flatnonzero(np.diff(bounds[:-1] // size, prepend=-1))
    for start, end in zip(cuts, [*cuts[1:], batch.num_rows], strict=True):
        yield batch.slice(start, end - start)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start of each word, words before each text with a closing total); a word never crosses texts."""
    word = ~SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    edges = bounds[:-1][bounds[:-1] < len(data)]
    first[edges] = word[edges]
    starts = np.flatnonzero(first)
    return starts, np.searchsorted(starts, bounds)


def line_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, number of the text) of every line; lines end at line feeds, and an empty text has one."""
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.concatenate([bounds[:-1], breaks]), kind="stable")
    text = np.sort(np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(bounds, breaks - 1, side="right") - 1]), kind="stable")
    return starts, np.append(starts[1:], len(data)), text


def word_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each word's bytes; the white space behind a word adds nothing."""
    if not len(starts):
        return np.empty(0, U)
    at = np.arange(starts[0], len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    return mix(np.add.reduceat(CODE[data[starts[0]:]] * POWER[at & 0xFFFF], starts - starts[0]))


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` word hashes, in order; empty if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, U)
    total = np.zeros(n, U)
    for k in range(size):
        total = (total + words[k:k + n]) * _STEP
    return mix(total)


def shingle_sets(texts: pa.Array, size: int = 5) -> Iterator[np.ndarray]:
    """For each text its sorted distinct shingles of lower-cased words; a shorter text is one shingle."""
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    starts, per_text = word_spans(data, bounds)
    words = word_hashes(data, starts)
    shingles = shingle_hashes(words, size)
    for a, b in zip(per_text[:-1], per_text[1:], strict=True):
        if b - a >= size:
            yield np.unique(shingles[a:b - size + 1])
        elif b > a:
            yield shingle_hashes(words[a:b], int(b - a))
        else:
            yield np.empty(0, U)
