"""Winnowed fingerprints of documents.

Every run of ``GRAM`` characters is hashed, and of each ``WINDOW`` neighbouring
hashes the smallest is kept (the rightmost, if several are equal) together with
its position.  Two texts that share a passage of ``GRAM + WINDOW - 1``
characters therefore share at least one kept hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from tripfold.llm.words import mix, pieces

GRAM = 16
WINDOW = 16
#: Grams handled at once.  A key holds a hash and, in its low bits, a position in the block.
BLOCK_GRAMS = 1 << 20
_POSITION = np.uint64(2 * BLOCK_GRAMS - 1)
_FACTOR = 0xD6E8FEB86659FD93


def _gram_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """Polynomial hashes of all runs of ``length`` codes (a power of two)."""
    hashes = mix(codes.astype(np.uint64) + np.uint64(1))
    size = 1
    while size < length:
        hashes = hashes[:-size] * np.uint64(pow(_FACTOR, size, 2**64)) + hashes[size:]
        size *= 2
    return hashes


def _winnow_block(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes and positions of one run of codes with at least one whole window."""
    grams = _gram_hashes(codes, GRAM)
    keys = (grams & ~_POSITION) | (_POSITION - np.arange(len(grams), dtype=np.uint64))
    size = 1
    while size < WINDOW:
        keys = np.minimum(keys[:-size], keys[size:])
        size *= 2
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return keys & ~_POSITION, (_POSITION - (keys & _POSITION)).astype(np.int64)


def winnow(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Kept hashes of ``text`` and their positions (in characters), in order.

    A text too short for a whole window keeps its smallest hash; one shorter
    than a gram is hashed whole; an empty text or a null keeps nothing.
    """
    codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    if len(codes) < GRAM:
        if not len(codes):
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        padded = np.append(codes, np.full(GRAM - len(codes), 2**32 - 1, np.uint32))
        return _gram_hashes(padded, GRAM) & ~_POSITION, np.zeros(1, np.int64)
    if len(codes) < GRAM + WINDOW - 1:
        grams = _gram_hashes(codes, GRAM) & ~_POSITION
        last = len(grams) - 1 - int(grams[::-1].argmin())
        return grams[last:last + 1], np.array([last])
    hashes, positions = [], []
    for start in range(0, len(codes) - GRAM - WINDOW + 2, BLOCK_GRAMS):
        kept, at = _winnow_block(codes[start:start + BLOCK_GRAMS + GRAM + WINDOW - 2])
        hashes.append(kept)
        positions.append(at + start)
    positions = np.concatenate(positions)
    new = np.append(True, positions[1:] != positions[:-1])
    return np.concatenate(hashes)[new], positions[new]


def digest(hashes: np.ndarray) -> str:
    """A short text that is equal for equal sequences of kept hashes."""
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).hexdigest()


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of kept hashes that two distinct-hash sets have in common (two empty sets: 1)."""
    if not len(one) and not len(other):
        return 1.0
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return shared / (len(one) + len(other) - shared)


def fingerprint_documents(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``hashes`` (array of long) and ``positions`` (array of long) to every row.

    These columns replace columns of the same names.
    """
    rest = [c for c in documents.columns if c not in ("hashes", "positions")]
    kind = StructType([documents.schema[c] for c in rest]).add("hashes", ArrayType(LongType())).add(
        "positions", ArrayType(LongType()))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            found = [winnow(x) for x in batch.column(text).to_pylist()]
            columns = [[x[i].view(np.int64) for x in found] for i in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(x, pa.list_(pa.int64())) for x in columns)], kind.names)

    return documents.select(*rest).mapInArrow(add, kind)


def compare_versions(documents: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprint ``text`` and tell how like it other text columns are.

    Every column of ``others`` (name: prefix) is replaced by
    ``<prefix>_fingerprint`` and ``near_<prefix>``, from 0 to 1; ``text`` is
    replaced by ``fingerprint``.  The remaining columns are kept.
    """
    rest = [c for c in documents.columns if c not in (text, *others)]
    kind = StructType([documents.schema[c] for c in rest] + [StructField("fingerprint", StringType())])
    for prefix in others.values():
        kind = kind.add(f"{prefix}_fingerprint", StringType()).add(f"near_{prefix}", DoubleType())
    arrow = to_arrow_schema(kind)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            own = [winnow(x)[0] for x in batch.column(text).to_pylist()]
            sets = [np.unique(x) for x in own]
            columns = [batch.column(c) for c in rest] + [pa.array(map(digest, own), pa.string())]
            for other in others:
                found = [winnow(x)[0] for x in batch.column(other).to_pylist()]
                columns += [pa.array(map(digest, found), pa.string()),
                            pa.array([likeness(a, np.unique(b)) for a, b in zip(sets, found)], pa.float64())]
            yield pa.RecordBatch.from_arrays([pc.cast(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return documents.mapInArrow(compare, kind)
