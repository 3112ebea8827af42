"""Words of a text: the runs between ASCII white space.

White space is space, tab, line feed, vertical tab, form feed and carriage
return; every other character, including non-breaking spaces, belongs to a word.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]"


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offsets at which each begins
    and the last one ends. NULL texts are empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_starts(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions at which a word begins in texts that follow each other."""
    visible = (raw != 0x20) & ((raw < 0x09) | (raw > 0x0D))
    starts = visible.copy()
    starts[1:] &= ~visible[:-1]
    heads = offsets[:-1][np.diff(offsets) > 0]
    starts[heads] = visible[heads]
    return np.flatnonzero(starts)


def word_count(text: Column) -> Column:
    """Number of words of a text column; 0 for NULL."""

    def count(texts: pa.Array) -> pa.Array:
        raw, offsets = text_bytes(texts)
        return pa.array(np.diff(np.searchsorted(word_starts(raw, offsets), offsets)), pa.int64())

    return F.arrow_udf(count, "long")(text)


#: Texts are hashed in parts of about so many bytes. Hashing takes some fifty times their size, in
#: each of the Python workers that an executor has.
HASHED_BYTES = 15 << 14
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MIX = np.uint64(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range; equal only for equal ones."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


@functools.lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    letters = mix(np.arange(1, 257, dtype=np.uint64))
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return letters, np.cumprod(up), np.cumprod(down)


def hash_words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word in texts that follow each other.
    The hash depends on the word's bytes alone, so a long text is hashed in parts."""
    parts, low = [], 0
    while low < len(raw) or not parts:
        high = min(low + HASHED_BYTES, len(raw))
        while high < len(raw):  # on to the next white space
            ahead = raw[high:high + 4096]
            spaces = np.flatnonzero((ahead == 0x20) | ((ahead >= 0x09) & (ahead <= 0x0D)))
            high += int(spaces[0]) if len(spaces) else len(ahead)
            if len(spaces):
                break
        inside = offsets[np.searchsorted(offsets, low, side="right"):np.searchsorted(offsets, high)]
        hashes, starts, ends = _hash_part(raw[low:high], np.concatenate([[low], inside, [high]]) - low)
        parts.append((hashes, starts + low, ends + low))
        low = max(high, low + 1)
    return tuple(np.concatenate(column) for column in zip(*parts, strict=True)) if len(parts) > 1 else parts[0]


def _hash_part(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = word_starts(raw, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, starts
    letters, up, down = _powers(1 << max(HASHED_BYTES, len(raw)).bit_length())
    visible = (raw != 0x20) & ((raw < 0x09) | (raw > 0x0D))
    # A word ends before white space or where the next text begins.
    last = np.append(visible[:-1] & ~visible[1:], visible[-1])
    tails = offsets[1:][np.diff(offsets) > 0] - 1
    last[tails] = visible[tails]
    ends = np.flatnonzero(last) + 1
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(letters[raw] * up[:len(raw)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), starts, ends


def text_slices(texts: pa.Array, most: int = HASHED_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``most`` bytes: the number of the first text,
    their bytes and offsets."""
    raw, offsets = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, side="right")) - 1)
        yield low, raw[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        low = high


def shingle_sets(texts: pa.Array, width: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``width`` words, A-Z in
    lower case. A text with fewer words has one for all of them, one without words none."""
    for _, raw, offsets in text_slices(texts):
        raw = np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)
        words, starts, _ = hash_words(raw, offsets)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs = runs * np.uint64(_BASE) + words[k:len(words) - width + 1 + k]
        runs = mix(runs)
        edges = np.searchsorted(starts, offsets).tolist()
        for low, high in itertools.pairwise(edges):
            if high - low >= width:
                yield np.unique(runs[low:high - width + 1])
            elif high > low:
                few = functools.reduce(lambda a, b: a * _BASE + b, words[low:high].tolist(), high - low)
                yield mix(np.array([few % (1 << 64)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
