"""Packed training sequences of token ids.

Each task turns its documents into token ids and packs them best-fit-decreasing:
the longest piece goes first, into the open sequence with the least room that
still holds it, found with a tree over rooms.  Documents longer than a sequence
are split, so nothing is lost.  A task packs its input in stretches, which
bounds its memory, and no data moves between tasks.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tripfold.llm.words import pieces

RANK_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEQUENCE = 2048
#: Tokens that are packed together.
STRETCH = 1 << 21
SCHEMA = ("ids binary, segment_ends array<int>, positions binary, "
          "doc_ids array<bigint>, doc_offsets array<bigint>")


class RoomTree:
    """Open sequences by the room they have left; finds the tightest fit in logarithmic time."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, number: int, room: int) -> None:
        self.bins[room].append(number)
        self._count(room, 1)

    def _count(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += by
            node //= 2

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return a sequence with the smallest room of ``least`` or more, and its room."""
        node = least + self.leaves
        while not self.counts[node]:
            while node % 2:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._count(room, -1)
        return self.bins[room].pop(), room


def best_fit_decreasing(lengths: list[int], most: int) -> list[list[int]]:
    """Pack items of given lengths (1 to ``most``) into sequences; returns item numbers of each."""
    tree, packed = RoomTree(most), []
    for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        found = tree.take(lengths[item])
        if found is None:
            found = len(packed), most
            packed.append([])
        number, room = found
        packed[number].append(item)
        if room > lengths[item]:
            tree.add(number, room - lengths[item])
    return packed


def pack(documents: list[tuple[int, np.ndarray]], most: int = SEQUENCE) -> Iterator[dict]:
    """Packed sequences of ``(doc_id, ids)``; a document longer than ``most`` is split."""
    parts = [(doc, at, ids[at:at + most]) for doc, ids in documents for at in range(0, len(ids), most)]
    for items in best_fit_decreasing([len(x[2]) for x in parts], most):
        chosen = [parts[i] for i in items]
        sizes = [len(x[2]) for x in chosen]
        yield {"ids": np.concatenate([x[2] for x in chosen]).tobytes(),
               "segment_ends": np.cumsum(sizes).tolist(),
               "positions": np.concatenate([np.arange(n, dtype="<u2") for n in sizes]).tobytes(),
               "doc_ids": [x[0] for x in chosen], "doc_offsets": [x[1] for x in chosen]}


def load_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def pack_documents(documents: DataFrame, rank_path: str | None = None, sequence: int = SEQUENCE) -> DataFrame:
    """Pack the token ids of all texts into sequences of at most ``sequence`` ids.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Every document
    ends with the id behind the last rank (end of text), so a null or empty
    text is that id alone.  Each row is a sequence, a row of the id matrix:

    * ``ids``: little-endian unsigned 16-bit ids,
    * ``segment_ends``: cumulative lengths of its segments,
    * ``positions``: positions that restart at 0 with each segment, as ``ids``,
    * ``doc_ids``, ``doc_offsets``: the document of each segment and where in
      the document's ids the segment begins.
    """
    ranks = load_ranks(rank_path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    end = len(ranks)
    if end >= 2**16 or not 0 < sequence <= 2**16:
        raise ValueError("ids and positions must fit in 16 bits")

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        for batch in pieces(batches):
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                yield doc, np.array([*encoding.encode_ordinary(text or ""), end], "<u2")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, np.ndarray]] = []
        size = 0
        for document in tokenize(batches):
            held.append(document)
            size += len(document[1])
            if size >= STRETCH:
                yield from _batches(pack(held, sequence))
                held, size = [], 0
        yield from _batches(pack(held, sequence))

    return documents.select("doc_id", "text").mapInArrow(rows, SCHEMA)


_ARROW = pa.schema([("ids", pa.binary()), ("segment_ends", pa.list_(pa.int32())), ("positions", pa.binary()),
                    ("doc_ids", pa.list_(pa.int64())), ("doc_offsets", pa.list_(pa.int64()))])


def _batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    yield pa.RecordBatch.from_pylist(list(rows), schema=_ARROW)


def packing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table as packed sequences."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
