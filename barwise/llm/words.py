"""Words of many texts at once, as numpy arrays over the UTF-8 bytes.

A word is a run of "word bytes".  White space and ASCII punctuation never
occur inside a multi-byte UTF-8 character, so bytes can be classified alone.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Ship these functions with the tasks, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# White space is \x20 and \x09-\x0D; every other byte belongs to a word.
SPACED = np.ones(256, dtype=bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
# ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LATIN = np.array([b < 0x80 and chr(b).isalpha() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

SLICE_BYTES = 4 << 20
_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)
_TAIL = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


@dataclass
class Words:
    """Word ``i`` is ``data[start[i]:end[i]]``; text ``d`` holds the words
    ``first[d]`` to ``first[d + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds a few MB of text, or one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(size, dtype=np.int64) // SLICE_BYTES
        cuts = np.flatnonzero(np.diff(group)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(a, b - a)


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes belong to a letter A-Z or a-z or to U+00C0 to U+00FF, whose
    first byte is always C3."""
    high = data == 0xC3
    return LATIN[data] | high | np.append(False, high[:-1])[: len(data)]


def split_words(texts: pa.Array, word_bytes: np.ndarray | Callable = SPACED, lower: bool = False) -> Words:
    """Split every text into words; a null text has none.  ``word_bytes`` tells
    for each byte value, or for all bytes of the texts, which belong to words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, values = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]] if values else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = word_bytes(data) if callable(word_bytes) else word_bytes[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    starts[edge] = inside[1:-1][edge]
    ends[edge - 1] = inside[1:-1][edge - 1]
    start = np.flatnonzero(starts)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * _MULTIPLIERS[0]
    h ^= h >> np.uint64(27)
    h = h * _MULTIPLIERS[1]
    return h ^ (h >> np.uint64(31))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, read eight bytes at a time."""
    padded = np.concatenate([words.data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(words.data) + 1,), "<u8", padded, strides=(1,))
    at, left = words.start, words.end - words.start
    out = np.zeros(len(at), np.uint64)
    live = np.arange(len(at))
    while live.size:
        take = np.minimum(left, 8)
        out[live] = mix((out[live] ^ (eight[at] & _TAIL[take])) + take.astype(np.uint64))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return out


def hash_runs(hashes: np.ndarray, length: int, multiplier: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """Hash of every ``length`` consecutive words, by the first one's place."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, factor = np.zeros(n, np.uint64), np.uint64(multiplier | 1)
    for i in range(length):
        out = out * factor + hashes[i : i + n]
    return mix(out)


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start[i], start[i] + 1, ... (length[i] of them), for all i."""
    total = int(length.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(length) - length
    return np.arange(total) + np.repeat(start - before, length)


def covered(total: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of the places 0 to total lie in any interval [start, end)."""
    step = np.bincount(start, minlength=total + 1) - np.bincount(end, minlength=total + 1)
    return np.cumsum(step)[:total] > 0
