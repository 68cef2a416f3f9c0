"""Words, shingles and windows of many texts at once, as numpy arrays of hashes.

A batch of texts is one byte buffer. Word borders come from a byte-class table, and
the hash of any byte range from running sums of a polynomial, so no word ever
becomes a Python object and the cost per byte does not depend on the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

BLANKS = np.zeros(256, bool)
BLANKS[[32, 9, 10, 11, 12, 13]] = True

PUNCTUATION = np.ones(256, bool)
PUNCTUATION[128:] = False
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z")):
    PUNCTUATION[ord(_first) : ord(_last) + 1] = False

_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit depends on all of them."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the polynomial's base and of its inverse, modulo 2^64."""
    if not _powers or len(_powers["up"]) < n:
        size = 1 << max(10, int(n - 1).bit_length())
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.empty(size, np.uint64)
            table[0] = 1
            done = 1
            while done < size:
                table[done : 2 * done] = table[:done] * np.uint64(pow(base, done, 1 << 64))
                done *= 2
            _powers[name] = table
    return _powers["up"][:n], _powers["down"][:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each ``values[start:end]``; equal ranges hash alike wherever they lie."""
    up, down = powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cuts a string column into runs of whole texts of about ``limit`` bytes.

    Yields first row, end row, the bytes, and each text's byte offsets in them (one
    more than there are texts). A null is an empty text; a text longer than the limit
    is a run of its own."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words:
    """The words of a run of texts: byte range, hash and text number of each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray, fold_case: bool):
        inside = ~breaks[data]
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside
        after = before[1:].copy()
        after = np.append(after[1:], False)
        filled = offsets[:-1][offsets[1:] > offsets[:-1]]
        before[filled] = False
        after[filled[1:] - 1] = False
        self.starts = np.flatnonzero(inside & ~before[:-1])
        self.ends = np.flatnonzero(inside & ~after) + 1
        values = _BYTE_VALUES[_LOWER[data]] if fold_case else _BYTE_VALUES[data]
        self.hashes = range_hashes(values, self.starts, self.ends)
        #: Number of the first word of each text, and the count of all words at the end.
        self.firsts = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.firsts)
        self.texts = np.repeat(np.arange(len(self.counts)), self.counts)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``size`` words and their text numbers.

        A text with fewer words, but not none, has one shingle of all its words."""
        starts = np.arange(len(self.hashes))
        ends = np.minimum(starts + size, self.firsts[1:][self.texts])
        keep = (ends - starts == size) | (starts == self.firsts[:-1][self.texts])
        starts, ends = starts[keep], ends[keep]
        return range_hashes(self.hashes, starts, ends), self.texts[keep]


def folded_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words as runs of letters and digits, A to Z taken as a to z."""
    return Words(data, offsets, PUNCTUATION, True)


def exact_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words as runs of anything but blanks, unchanged."""
    return Words(data, offsets, BLANKS, False)
