"""Vectorised word work on batches of texts, for use inside Spark tasks.

Texts are UTF-8 bytes. A word is a longest run of bytes other than space, tab,
line feed, vertical tab, form feed and carriage return. Word hashes are 64 bits
wide and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}
MARKS = b".,;:!?\"'()[]{}<>|*#$%&-"
_MARK = np.isin(np.arange(256), list(MARKS))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_table(base: np.uint64, length: int) -> np.ndarray:
    table = _powers.get(int(base))
    if table is None or len(table) < length:
        size = max(length, CHUNK_BYTES + (CHUNK_BYTES >> 2))
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        table = np.cumprod(factors, dtype=np.uint64)
        if size <= 8 * CHUNK_BYTES:  # tables for a giant text are not kept
            _powers[int(base)] = table
    return table[:length]


def chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a string or binary column into lists of about CHUNK_BYTES, each with
    the row number of its first text. A NULL is an empty text."""
    texts, first, size = [], 0, 0
    for row, value in enumerate(column.cast(pa.binary()).to_pylist()):
        if texts and size + len(value or b"") > CHUNK_BYTES:
            yield first, texts
            texts, first, size = [], row, 0
        texts.append(value or b"")
        size += len(texts[-1]) + 1
    if texts:
        yield first, texts


class Runs:
    """Hashes of any runs of a sequence of byte or character codes."""

    def __init__(self, codes: np.ndarray):
        self._inverse = _power_table(_INVERSE, len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum((codes + np.uint64(1)) * _power_table(_BASE, len(codes)), out=self._sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Equal runs have equal hashes, wherever they begin."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])


class Words:
    """The words of a list of texts.

    data: all bytes, each text followed by a line feed; start and end: where
    each word lies in data; first: for text i, its words are first[i] up to
    first[i + 1].
    """

    def __init__(self, texts: list[bytes]):
        self.data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        self.offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        # Space, or the five codes from tab to carriage return; the data ends with one.
        blank = np.append(True, (self.data == 32) | (self.data - np.uint8(9) < 5))
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        self.first = np.searchsorted(self.start, self.offsets)

    def trim(self) -> None:
        """Leave out the marks at either end of each word, but one byte at least."""
        some = np.flatnonzero(_MARK[self.data[self.start]] | _MARK[self.data[self.end - 1]])
        start, end = self.start[some], self.end[some]
        for _ in range(3):
            start += _MARK[self.data[start]] & (start < end - 1)
            end -= _MARK[self.data[end - 1]] & (end - 1 > start)
        # The few words with longer rows of marks, one by one.
        for i in np.flatnonzero((_MARK[self.data[start]] | _MARK[self.data[end - 1]]) & (end - start > 1)):
            word = self.data[start[i]:end[i]].tobytes()
            start[i] += min(len(word) - len(word.lstrip(MARKS)), len(word) - 1)
            end[i] = start[i] + max(len(word.strip(MARKS)), 1)
        self.start[some], self.end[some] = start, end

    def bare(self) -> np.ndarray:
        """Whether each trimmed word is nothing but marks."""
        return _MARK[self.data[self.start]]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return Runs(self.data).hashes(self.start, self.end)


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of width consecutive values; one per starting value."""
    count = len(hashes) - width + 1
    if count <= 0:
        return hashes[:0]
    total = hashes[:count] * np.uint64(3)
    for k in range(1, width):
        total = total * np.uint64(0xD6E8FEB86659FD93) + hashes[k:k + count]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (a plain sort is far faster than np.unique)."""
    values = np.sort(values)
    return values if len(values) < 2 else values[np.append(True, values[1:] != values[:-1])]


def shingle_sets(texts: list[bytes], width: int = 5) -> list[np.ndarray]:
    """Each text's distinct word shingles as sorted 64-bit hashes, after
    lower-casing A-Z. Fewer words than width make one shingle; no words, none."""
    words = Words([t.lower() for t in texts])
    hashes = words.hashes()
    runs, first, out = windows(hashes, width), words.first, []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= width:
            out.append(distinct(runs[a:b - width + 1]))
        else:
            out.append(windows(hashes[a:b], b - a) if b > a else hashes[:0])
    return out
