"""Byte-pair encoding of texts with a published vocabulary, and back.

A text is cut into words by the vocabulary's split pattern.  The bytes of a
word form a doubly linked list of symbols; a priority queue holds the merge
rank of every two neighbours, and the lowest rank, leftmost first, is merged
until none is left.  An entry whose symbols have changed since it was queued is
skipped, so a word of n bytes takes n log n steps, however long it is.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tripfold.llm.words import pieces, slices

VOCABULARY_FILE = "byte_bpe_50k.json"
#: How the vocabulary cuts a text into words that merges don't cross.
WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: A place that no word crosses, where a very long text may be cut.
BREAK = regex.compile(r"\S(?=\s)")
CHARS_AT_ONCE = 1 << 20
#: Ids that a Python worker remembers for words it has met; then it starts anew.
REMEMBERED_IDS = 2_000_000
#: Ids that are decoded before their texts are passed on.
IDS_AT_ONCE = 1 << 20


def byte_symbols() -> list[str]:
    """The visible character that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (chr(256 + i) for i in range(256))
    return [chr(b) if b in printable else next(others) for b in range(256)]


class BytePairModel:
    """Vocabulary, merge ranks and special tokens of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            tokenizer = json.load(file)
        vocabulary = tokenizer["model"]["vocab"]
        symbols = byte_symbols()
        byte_of = {symbol: byte for byte, symbol in enumerate(symbols)}
        self.name = path
        self.first_ids = [vocabulary[symbol] for symbol in symbols]
        self.merged: list[int] = []
        self.rank: dict[tuple[int, int], int] = {}
        for left, right in tokenizer["model"]["merges"]:
            self.rank[vocabulary[left], vocabulary[right]] = len(self.merged)
            self.merged.append(vocabulary[left + right])
        self.special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
        self.bytes_of = {number: bytes(map(byte_of.__getitem__, text)) for text, number in vocabulary.items()}
        self.bytes_of |= {number: text.encode() for text, number in self.special.items()}

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word: merge its bytes by rank."""
        symbols = [self.first_ids[byte] for byte in word.encode()]
        size, rank_of = len(symbols), self.rank.get
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = [(rank, at) for at, pair in enumerate(zip(symbols, symbols[1:]))
                 if (rank := rank_of(pair)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, left = heapq.heappop(queue)
            right = after[left]
            if right == size or rank_of((symbols[left], symbols[right])) != rank:
                continue
            symbols[left], symbols[right] = self.merged[rank], -1
            after[left] = right = after[right]
            if right < size:
                before[right] = left
                if (rank := rank_of((symbols[left], symbols[right]))) is not None:
                    heapq.heappush(queue, (rank, left))
            if (first := before[left]) >= 0 and (rank := rank_of((symbols[first], symbols[left]))) is not None:
                heapq.heappush(queue, (rank, first))
        return [symbol for symbol in symbols if symbol >= 0]

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ids stand for; ids outside the vocabulary stand for nothing."""
        return b"".join([self.bytes_of.get(number, b"") for number in ids]).decode("utf-8", "replace")


class EncodedWords(dict):
    """Numbers of the words met so far; their ids lie one after another in ``ids``."""

    def __init__(self, model: BytePairModel):
        super().__init__()
        self.model, self.ids, self.ends = model, array("i"), array("q", [0])

    def _number(self, word: str, ids: Iterable[int]) -> int:
        self[word] = number = len(self)
        self.ids.extend(ids)
        self.ends.append(len(self.ids))
        return number

    def __missing__(self, word: str) -> int:
        return self._number(word, self.model.encode_word(word))

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text."""
        parts = []
        for part in _around(text, self.model.special):
            if isinstance(part, int):
                parts.append(np.array([part], np.int32))
                continue
            for low, high in _stretches(part):
                words = WORD.findall(part, low, high)
                numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
                parts.append(self._ids_of(numbers))
        return np.concatenate(parts) if parts else np.zeros(0, np.int32)

    def _ids_of(self, numbers: np.ndarray) -> np.ndarray:
        ends = np.frombuffer(self.ends, np.int64)
        starts, sizes = ends[numbers], ends[numbers + 1] - ends[numbers]
        stops = np.cumsum(sizes)
        if not len(stops) or not stops[-1]:
            return np.zeros(0, np.int32)
        at = np.arange(stops[-1]) + np.repeat(starts - stops + sizes, sizes)
        return np.frombuffer(self.ids, np.int32)[at]


def _around(text: str, special: dict[str, int]) -> Iterator[str | int]:
    """The text between special tokens, and the ids of those tokens, in order."""
    if not any(token in text for token in special):
        yield text
        return
    token = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))))
    at = 0
    for found in token.finditer(text):
        yield text[at:found.start()]
        yield special[found.group()]
        at = found.end()
    yield text[at:]


def _stretches(text: str) -> Iterator[tuple[int, int]]:
    """Cut a text where no word is cut, about every ``CHARS_AT_ONCE`` characters."""
    at = 0
    while len(text) - at > CHARS_AT_ONCE and (found := BREAK.search(text, at + CHARS_AT_ONCE)):
        yield at, found.end()
        at = found.end()
    yield at, len(text)


_REMEMBERED: dict[str, EncodedWords] = {}


def _encoder(model: BytePairModel) -> EncodedWords:
    """This worker's word memory for ``model``, kept between batches and tasks."""
    known = _REMEMBERED.get(model.name)
    if known is None or len(known.ids) > REMEMBERED_IDS:
        known = _REMEMBERED[model.name] = EncodedWords(model)
    return known


def _model(path: str | None) -> BytePairModel:
    return BytePairModel(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def encode_texts(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add ``ids`` (array of int), the byte-pair ids of ``text``; an equal-named column is replaced.

    The string of a special token, found in a text, becomes that token.  Null
    and empty texts have no ids.  Every row is encoded by itself, so repeated
    rows stay and an empty table gives an empty one.  The vocabulary file is
    read once, where the job is planned.
    """
    model = _model(vocabulary_path)
    rest = [c for c in documents.columns if c != "ids"]
    kind = documents.select(*rest).schema.add("ids", ArrayType(IntegerType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            rows = []
            for text in batch.column("text"):
                rows.append(_encoder(model).encode(text.as_py() or ""))
            offsets = np.cumsum([0, *map(len, rows)])
            ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(rows), pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], kind.names)

    return documents.select(*rest).mapInArrow(encode, kind)


def decode_ids(encoded: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for; an equal-named column is replaced.

    Null and empty lists of ids give an empty text.
    """
    model = _model(vocabulary_path)
    rest = [c for c in encoded.columns if c != "decoded"]
    kind = encoded.select(*rest).schema.add("decoded", "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, lambda rows: pc.list_value_length(rows.column("ids")), IDS_AT_ONCE):
            texts = [model.decode(ids.values.to_numpy().tolist() if ids.is_valid else ())
                     for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], kind.names)

    return encoded.select(*rest).mapInArrow(decode, kind)


def byte_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text that they decode to."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    ids = F.col("ids")
    return decode_ids(encode_texts(documents).select("doc_id", "ids")).select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
