"""Vectorised splitting of Arrow text columns into hashed words.

Words are maximal runs of bytes that are not separators.  Each word becomes a
64-bit hash (a random-table polynomial over its bytes, then mixed), so that
tasks can count, compare and look up words without making Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b"\x09\x0a\x0b\x0c\x0d\x20"
BLOCK_BYTES = 1 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = np.random.default_rng(11).integers(1, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """The words of a column in order: byte range, hash, and words per row."""
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    row_starts: np.ndarray

    def text(self, word: int) -> str:
        return self.data[self.starts[word]:self.ends[word]].tobytes().decode("utf-8", "replace")


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the row offsets; a null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _powers(count: int, base: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_TABLES: dict[int, np.ndarray] = {}


def _power_table(count: int, base: int) -> np.ndarray:
    if len(_TABLES.get(base, ())) < count:
        _TABLES[base] = _powers(max(count, BLOCK_BYTES + 1), base)
    return _TABLES[base][:count]


def split_words(column: pa.Array, separators: bytes = WHITE_SPACE, fold: bool = True) -> Words:
    """Split every row into words; ``fold`` lower-cases A-Z for the hashes.

    The bytes are handled in blocks that end at a separator, so temporary
    memory does not grow with the column or with one long text.
    """
    data, offsets = text_bytes(column)
    separates = np.zeros(256, bool)
    separates[list(separators)] = True
    values = _BYTE_VALUES[_FOLD] if fold else _BYTE_VALUES
    starts, ends, hashes = [], [], []
    at = 0
    while at < len(data):
        end = _block_end(data, at, separates)
        block = data[at:end]
        inside = ~separates[block]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        rows = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        first[rows] = inside[rows]
        rows = rows[rows > 0] - 1
        last[rows] = inside[rows]
        start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
        sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(values[block] * _power_table(len(block), _BASE), out=sums[1:])
        hashed = (sums[stop] - sums[start]) * _power_table(len(block) + 1, _BASE_INVERSE)[start]
        starts.append(start + at)
        ends.append(stop + at)
        hashes.append(mix(hashed))
        at = end
    joined = [np.concatenate(x) if x else np.zeros(0, kind)
              for x, kind in ((starts, np.int64), (ends, np.int64), (hashes, np.uint64))]
    return Words(data, *joined, np.searchsorted(joined[0], offsets))


def _block_end(data: np.ndarray, at: int, separates: np.ndarray) -> int:
    """End of the block from ``at``: behind a separator, or the end of the data."""
    size = BLOCK_BYTES
    while at + size < len(data):
        found = np.flatnonzero(separates[data[at:at + size]])
        if len(found):
            return at + int(found[-1]) + 1
        size *= 2
    return len(data)


def pieces(batches: Iterator[pa.RecordBatch], text: str = "text",
           most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Slice batches so that each holds about ``most_bytes`` of text, one row at least."""
    return slices(batches, lambda batch: pc.binary_length(batch.column(text)), most_bytes)


def slices(batches: Iterator[pa.RecordBatch], size: Callable[[pa.RecordBatch], pa.Array],
           most: int) -> Iterator[pa.RecordBatch]:
    """Slice batches so that the sizes of the rows of each add up to about ``most``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(size(batch), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(lengths, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts[:-1], cuts[1:]):
            yield batch.slice(low, high - low)
