"""Word shingles of whole batches of texts as numpy arrays.

Words are lower-case runs of ASCII letters, digits and any non-ASCII character;
a shingle is the 64-bit hash of consecutive words.  Texts are read straight
from Arrow's buffers, so nothing loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once, which bounds a task's memory; a longer text is a batch of its own.
BATCH_BYTES = 1_000_000

_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_POWERS = np.uint64(0x9E3779B97F4A7C15) ** np.arange(4096, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """(start, stop) row ranges of about ``BATCH_BYTES`` of text each."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > BATCH_BYTES:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts in order, and the number of words per text."""
    lower = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    _, offsets, data = lower.buffers()
    ends = np.frombuffer(offsets, np.int64)[lower.offset : lower.offset + len(lower) + 1]
    text = np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]] if len(lower) else np.zeros(0, np.uint8)
    ends = ends - ends[0] if len(ends) else np.zeros(1, np.int64)
    inside = _IN_WORD[text]
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    first = ends[:-1][ends[:-1] < len(text)]
    starts_here[first] = inside[first]
    starts = np.flatnonzero(starts_here)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    lengths = np.diff(np.append(starts, len(text)))
    place = np.arange(starts[0], len(text)) - np.repeat(starts, lengths)
    value = np.where(inside[starts[0] :], text[starts[0] :].astype(np.uint64) + np.uint64(1), np.uint64(0))
    hashed = np.add.reduceat(value * _POWERS[place & 4095], starts - starts[0])
    return mix(hashed), np.diff(np.searchsorted(starts, ends))


def shingle_hashes(texts: pa.Array, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of all texts in order, and their number per text.

    A text shorter than ``size`` words, an empty one included, has one shingle
    made of all it has, so that short copies still match.
    """
    words, counts = word_hashes(texts)
    # Each text is followed by size - 1 blanks, so that no shingle reaches into the next text.
    before = np.cumsum(counts) - counts
    padded = np.zeros(len(words) + (size - 1) * len(counts), np.uint64)
    text_of_word = np.repeat(np.arange(len(counts)), counts)
    padded[np.arange(len(words)) + (size - 1) * text_of_word] = words
    n = np.maximum(counts - size + 1, 1)
    total = int(n.sum())
    at = np.arange(total) - np.repeat(np.cumsum(n) - n, n) + np.repeat(before + (size - 1) * np.arange(len(counts)), n)
    padded = np.append(padded, np.uint64(0))
    found = np.zeros(total, np.uint64)
    for k in range(size):
        found = found * np.uint64(0xD1342543DE82EF95) + padded[np.minimum(at + k, len(padded) - 1)]
    return mix(found), n
