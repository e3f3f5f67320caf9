"""Words and word shingles of whole Arrow string columns, in numpy.

A word is a run of characters other than the space and the control characters
tab to carriage return. All of these separators are single bytes in UTF-8, so
words are found on the raw bytes of an Arrow column without decoding a text.
Texts are handled in slices of bounded size, cut between texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer single text is a slice of its own.
SLICE_BYTES = 1 << 20

SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

_RANDOM = np.random.Generator(np.random.PCG64(20240229))
_BYTE_CODE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_WORD_BASE = 0xD1342543DE82EF95
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits; one-to-one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n-1, modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


@dataclass
class TextSlice:
    """Consecutive texts of a column: bytes, byte offsets, position of the first text."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of a slice: byte range, hash, and for each text its first word (and a last entry)."""

    start: np.ndarray
    end: np.ndarray
    code: np.ndarray
    first: np.ndarray
    _total: np.ndarray

    def range_code(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes in each range; equal bytes have equal hashes."""
        return mix((self._total[end] - self._total[start]) * _power(_BASE_INVERSE, len(self._total))[start])

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum of a value per word over each text."""
        return text_sums(values, self.first)


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``limit`` bytes; null counts as empty."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    done = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        if not len(chunk):
            continue
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
        i = 0
        while i < len(chunk):
            j = int(np.searchsorted(offsets, offsets[i] + limit, side="right")) - 1
            j = min(max(j, i + 1), len(chunk))
            yield TextSlice(done + i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            i = j
        done += len(chunk)


def text_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring ``bounds``."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def word_counts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Number of words of each text; 0 for null."""
    out = np.zeros(len(column), dtype=np.int64)
    for part in slices(column):
        inside = ~SEPARATOR[part.data]
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        cuts = part.offsets[:-1][part.offsets[:-1] < len(part.data)]
        begins[cuts] = inside[cuts]
        out[part.first : part.first + len(part)] = text_sums(begins, part.offsets)
    return out


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def words(part: TextSlice, fold_case: bool = False) -> Words:
    """Find and hash all words of a slice. Equal words have equal hashes."""
    data, n = part.data, len(part.data)
    inside = np.zeros(n + 1, dtype=bool)
    np.logical_not(SEPARATOR[data], out=inside[:n])
    begins = inside[:n].copy()
    begins[1:] &= ~inside[: n - 1]
    ends = inside[:n] & ~inside[1:]
    cuts = part.offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins[cuts] = inside[cuts]  # a text's end ends a word
    ends[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, dtype=np.uint64)
    if n:
        codes = _BYTE_CODE[lower_ascii(data) if fold_case else data]
        codes *= _power(_BASE, n)
        np.cumsum(codes, out=total[1:])
    found = Words(start, end, start, np.searchsorted(start, part.offsets), total)
    found.code = found.range_code(start, end)
    return found


def windows(code: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` neighbouring words; runs may cross texts."""
    n = len(code) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(_WORD_BASE) + code[i : i + n]
    return mix(out + np.uint64(size))


def shingle_sets(column: pa.Array | pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct word shingles as sorted hashes, A-Z lower-cased.

    A text of fewer words than ``size`` has its whole word sequence as its only
    shingle; a text without words has none.
    """
    for part in slices(column):
        found = words(part, fold_case=True)
        runs = windows(found.code, size)
        for a, b in zip(found.first[:-1].tolist(), found.first[1:].tolist(), strict=True):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            elif b > a:
                yield windows(found.code[a:b], b - a)
            else:
                yield np.zeros(0, dtype=np.uint64)
