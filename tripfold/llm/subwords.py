"""SentencePiece encoding and decoding with vectorised Viterbi passes.

The vocabulary is a byte-pair model with byte fallback, read from a
SentencePiece file.  A text is cut at blanks; each distinct word of a batch is
encoded once.  Words of equal length advance together: hashes of all their
substrings probe the sorted piece keys, and at every position the piece that
may follow the best encoding of what precedes it is kept with a backpointer.

Two neighbouring pieces may stand together if byte-pair merging would not have
joined across their border first.  Exactly one piece per position passes this,
so the path equals the merge order of the reference implementation.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from tripfold.llm.words import Words, mix, pieces, split_words, text_bytes

MODEL_FILE = "piece_bpe_32k.model"
BLANK = 0x2581
LONGEST = 16
#: Substrings looked up at once.
PROBES = 1 << 20
#: Longer words are encoded in parts, each after some characters of the part before it.
LONG_WORD, PART, WARM_UP = 192, 128, 64
_FACTOR = 0xA24BAED4963EE407
_POWERS = np.array([pow(_FACTOR, i, 2**64) for i in range(LONGEST + 1)], np.uint64)
_NEVER = np.int64(2**62)
_FILTER_BITS = 20
#: Words that a Python worker remembers between batches; then it starts anew.
REMEMBERED_WORDS = 500_000
#: Bytes of text that are encoded, and ids that are decoded, together.
TEXT_AT_ONCE = 2 << 20
IDS_AT_ONCE = 1 << 20


def _values(codes: np.ndarray) -> np.ndarray:
    return mix(codes.astype(np.uint64) + np.uint64(1))


def _expand(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenated ranges ``first[i] ... first[i] + sizes[i] - 1``."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


class Remembered:
    """Ids of the words that a worker has encoded so far."""

    def __init__(self) -> None:
        self.number: dict[int, int] = {}
        self.ids, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def add(self, hashes: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> None:
        self.number.update(zip(hashes.tolist(), range(len(self.number), len(self.number) + len(hashes))))
        self.ends = np.append(self.ends, ends[1:] + len(self.ids))
        self.ids = np.append(self.ids, ids)


_REMEMBERED: dict[bytes, Remembered] = {}


class PieceModel:
    """Piece tables of a byte-pair vocabulary; small enough to ship with each task."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
                   for i in range(len(names))]
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.blank_runs = np.array([0] + [model.piece_to_id(chr(BLANK) * n) for n in range(1, LONGEST + 1)])
        texts = [b"" if s else n.replace(chr(BLANK), " ").encode() for n, s in zip(names, special)]
        for b, i in enumerate(self.byte_ids):
            texts[i] = bytes([b])
        self.bytes = np.frombuffer(b"".join(texts), np.uint8)
        self.byte_starts = np.cumsum([0] + [len(x) for x in texts])

        usable = [i for i, n in enumerate(names) if not special[i] and (n == chr(BLANK) or n.strip(chr(BLANK)))]
        if any(chr(BLANK) in names[i][1:] or len(names[i]) > LONGEST for i in usable):
            raise ValueError("pieces must hold a blank only at their start and at most 16 characters")
        size = len(names)
        self.sizes = np.ones(size, np.int64)
        self.ranks = np.full(size, -1, np.int64)
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        hashes = np.zeros(size, np.uint64)
        pairs = set()
        for i in usable:
            codes = np.array([32 if c == chr(BLANK) else ord(c) for c in names[i]])
            self.sizes[i] = len(codes)
            hashes[i] = (_values(codes) * _POWERS[:len(codes)]).sum()
            if len(codes) > 1:
                self.ranks[i] = -model.get_score(i)
                pairs.update(zip(codes[:-1].tolist(), codes[1:].tolist()))
        self.hashes = hashes
        self.joined = np.array(sorted(a << 32 | b for a, b in pairs), np.int64)
        self._index(np.array(usable))
        self._find_last_merges(usable, names)
        self.name = hashlib.sha256(self.bytes.tobytes() + self.ranks.tobytes()).digest()

    def _index(self, ids: np.ndarray) -> None:
        order = ids[np.argsort(self.hashes[ids])]
        self.keys, self.ids = self.hashes[order], order
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.keys >> np.uint64(64 - _FILTER_BITS)] = True

    def _find_last_merges(self, usable: list[int], names: list[str]) -> None:
        """The two parts each piece is made of; pieces that merging never makes are dropped."""
        made = np.ones(len(names), bool)
        by_size = np.array(usable)
        for size in range(2, LONGEST + 1):
            ids = by_size[self.sizes[by_size] == size]
            if not len(ids):
                continue
            codes = np.array([[32 if c == chr(BLANK) else ord(c) for c in names[i]] for i in ids])
            values = _values(codes)
            made[ids] = False
            for cut in range(1, size):
                a = self.find((values[:, :cut] * _POWERS[:cut]).sum(axis=1, dtype=np.uint64))
                b = self.find((values[:, cut:] * _POWERS[:size - cut]).sum(axis=1, dtype=np.uint64))
                fits = (a >= 0) & (b >= 0) & made[a] & made[b]
                fits[fits] = self.may_meet(a[fits], b[fits], self.ranks[ids[fits]])
                self.left[ids[fits]], self.right[ids[fits]] = a[fits], b[fits]
                made[ids[fits]] = True
        self._index(by_size[made[by_size]])

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids of substring hashes, -1 where there is no such piece."""
        found = np.full(hashes.shape, -1, np.int64)
        likely = np.flatnonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        probed = hashes.ravel()[likely]
        at = np.minimum(np.searchsorted(self.keys, probed), len(self.keys) - 1)
        found.ravel()[likely] = np.where(self.keys[at] == probed, self.ids[at], -1)
        return found

    def may_meet(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether merging leaves pieces ``a`` and ``b`` apart when they are neighbours.

        Undoes the merges next to the border from the latest on.  The pieces
        are apart unless two parts that met there would have merged before one
        of them was used up by a merge of its own; ``limit`` is that merge's
        rank.  Of equal merges the left one comes first.
        """
        fits = np.ones(len(a), bool)
        limit = np.full(len(a), _NEVER) if limit is None else limit.copy()
        open_ = np.arange(len(a))
        while len(open_):
            joined = self.find(self.hashes[a] + self.hashes[b] * _POWERS[np.minimum(self.sizes[a], LONGEST)])
            stopped = (joined >= 0) & (self.ranks[joined] < limit)
            fits[open_[stopped]] = False
            by_left = self.ranks[a] > self.ranks[b]
            more = ~stopped & (by_left | (self.ranks[b] >= 0))
            a, b, by_left, open_ = a[more], b[more], by_left[more], open_[more]
            limit = np.where(by_left, self.ranks[a], self.ranks[b] + 1)
            a, b = np.where(by_left, self.right[a], a), np.where(by_left, b, self.left[b])
        return fits

    def _ends(self, codes: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """The piece that ends at each position of rows of equal length.

        A character outside the vocabulary is marked -2.  Rows that go on from
        within a word start with ``LONGEST`` characters whose pieces,
        ``before``, are known.
        """
        rows, length = codes.shape
        sums = np.zeros((rows, length + 1), np.uint64)
        powers = np.cumprod(np.append(np.uint64(1), np.full(length - 1, _FACTOR, np.uint64)))
        np.cumsum(_values(codes) * powers, axis=1, out=sums[:, 1:])
        inverse = np.uint64(pow(_FACTOR, -1, 2**64))
        inverses = np.cumprod(np.append(np.uint64(1), np.full(length - 1, inverse, np.uint64)))
        last, known = np.full((rows, length + 1), -2, np.int64), 0
        if before is not None:
            known = LONGEST
            last[:, 1:known + 1] = before
        for end in range(known + 1, length + 1):
            starts = np.arange(max(end - LONGEST, 0), end)
            found = self.find((sums[:, end, None] - sums[:, starts]) * inverses[starts])
            found[:, -1] = np.where(found[:, -1] < 0, -2, found[:, -1])
            row, which = np.nonzero(found != -1)
            piece, start = found[row, which], starts[which]
            previous = last[row, start]
            check = np.flatnonzero((start > 0) & (piece >= 0) & (previous >= 0))
            fits = np.ones(len(row), bool)
            fits[check] = self.may_meet(previous[check], piece[check])
            last[row[fits], end] = piece[fits]
        return last

    def _lengths(self, ends: np.ndarray) -> np.ndarray:
        return np.where(ends < 0, 1, self.sizes[ends])

    def _advance(self, codes: np.ndarray) -> np.ndarray:
        """Encode rows of equal length: the piece at each first character, else -1."""
        rows, length = codes.shape
        last = self._ends(codes)
        back = np.arange(length + 1) - self._lengths(last)
        out = np.full((rows, length), -1, np.int64)
        at, row = np.full(rows, length), np.arange(rows)
        while len(row):
            start = back[row, at]
            out[row, start] = last[row, at]
            row, at = row[start > 0], start[start > 0]
        return out

    def _advance_long(self, codes: np.ndarray, first: np.ndarray, lengths: np.ndarray, marks: np.ndarray) -> None:
        """Write the pieces of long words into ``marks``, as :meth:`_advance` does for short ones.

        A piece depends only on the ``LONGEST`` pieces before it.  So the parts
        of a word advance side by side, each from ``WARM_UP`` characters
        earlier.  Where a part has not come to the pieces of the part before it
        by then, it is encoded again from those; equal parts, as in a long run
        of one character, only once.
        """
        parts = -(-(lengths - WARM_UP) // PART)
        part = _expand(np.zeros(len(parts), np.int64), parts)
        begin, stop = np.repeat(first, parts) + part * PART, np.repeat(first + lengths, parts)
        ends, again = np.full(len(codes), -2, np.int64), {}
        step = PROBES // (PART + WARM_UP)
        for i in range(0, len(begin), step):
            reach = begin[i:i + step, None] + np.arange(PART + WARM_UP)
            found = self._ends(codes[np.minimum(reach, len(codes) - 1)])[:, 1:]
            for low, high, inner, own in zip(begin[i:i + step].tolist(), stop[i:i + step].tolist(),
                                             part[i:i + step].tolist(), found):
                if inner:
                    low += WARM_UP
                    before = ends[low - LONGEST:low]
                    if np.array_equal(before, own[WARM_UP - LONGEST:WARM_UP]):
                        own = own[WARM_UP:]
                    else:
                        text = codes[low - LONGEST:min(low + PART, high)]
                        key = text.tobytes() + before.tobytes()
                        if key not in again:
                            again[key] = self._ends(text[None], before)[0, LONGEST + 1:]
                        own = again[key]
                ends[low:min(low + len(own), high)] = own[:high - low]
        for low, length in zip(first.tolist(), lengths.tolist()):
            own = ends[low:low + length]
            back = (np.arange(1, length + 1) - self._lengths(own)).tolist()
            at, last = length, []
            while at:
                last.append(at - 1)
                at = back[at - 1]
            last = np.array(last)
            marks[low + last + 1 - self._lengths(own[last])] = own[last]

    def encode_words(self, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words (code points, each from its ``starts``) and the offsets of each word's ids."""
        breaks = np.ones(len(codes), bool)
        if len(codes) > 1:
            pairs = codes[:-1].astype(np.int64) << 32 | codes[1:]
            at = np.minimum(np.searchsorted(self.joined, pairs), len(self.joined) - 1)
            breaks[1:] = self.joined[at] != pairs
        breaks[starts] = True
        first = np.flatnonzero(breaks)
        lengths = np.diff(np.append(first, len(codes)))
        marks = np.full(len(codes), -1, np.int64)
        long = lengths > LONG_WORD
        if long.any():
            self._advance_long(codes, first[long], lengths[long], marks)
        for length in np.unique(lengths[~long]):
            own = first[lengths == length]
            step = max(PROBES // (int(length) * LONGEST), 1)
            for i in range(0, len(own), step):
                at = own[i:i + step, None] + np.arange(length)
                marks[at] = self._advance(codes[at])
        at = np.flatnonzero(marks != -1)
        ids, counts = marks[at], np.ones(len(at), np.int64)
        unknown = np.flatnonzero(ids == -2)
        spelled = [chr(c).encode("utf-8", "replace") for c in codes[at[unknown]]]
        counts[unknown] = [len(x) for x in spelled]
        ids = np.repeat(ids, counts)
        ids[ids == -2] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        return ids, np.append(0, np.cumsum(counts))[np.searchsorted(at, np.append(starts, len(codes)))]

    def _encode_new(self, words: Words, where: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chosen words, each with one blank before it."""
        sizes = words.ends[where] - words.starts[where] + 1
        spelled = np.full(sizes.sum(), 32, np.uint8)
        body = np.ones(len(spelled), bool)
        body[np.cumsum(sizes) - sizes] = False
        spelled[body] = words.data[_expand(words.starts[where], sizes - 1)]
        codes = np.frombuffer(spelled.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        return self.encode_words(codes, np.flatnonzero(codes == 32))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows and the offsets of each row's ids."""
        words = split_words(column, b" ", fold=False)
        _, offsets = text_bytes(column)
        distinct, where, of = np.unique(words.hashes, return_index=True, return_inverse=True)
        known = _REMEMBERED.get(self.name)
        if known is None or len(known.number) > REMEMBERED_WORDS:
            known = _REMEMBERED[self.name] = Remembered()
        new = np.array([h not in known.number for h in distinct.tolist()], bool)
        known.add(distinct[new], *self._encode_new(words, where[new]))
        ids, ends = known.ids, known.ends
        of = np.array([known.number[h] for h in distinct.tolist()], np.int64)[of]

        # The blanks before each word and at the end of each row; a row starts with one more.
        rows = np.repeat(np.arange(len(column)), np.diff(words.row_starts))
        starts = np.insert(words.starts, words.row_starts[1:], offsets[1:])
        stops = np.insert(words.ends, words.row_starts[1:], offsets[1:])
        rows = np.insert(rows, words.row_starts[1:], np.arange(len(column)))
        of = np.insert(of, words.row_starts[1:], -1)
        first = np.append(True, rows[1:] != rows[:-1])[:len(rows)]
        blanks = starts - np.where(first, offsets[rows], np.append(0, stops[:-1])[:len(stops)]) + first
        blanks[first & (np.diff(offsets)[rows] == 0)] = 0
        is_word = of >= 0
        begin = np.where(is_word, ends[of], 0)
        alone = is_word & (ids[np.minimum(begin, len(ids) - 1)] == self.blank_runs[1]) if len(ids) else is_word
        run = blanks - (is_word & ~alone)
        begin = begin + alone
        own = np.where(is_word, ends[of + 1] - begin, 0)
        whole, part = run // LONGEST, run % LONGEST
        lead = whole + (part > 0)
        total = lead + own
        out = np.empty(total.sum(), np.int32)
        at = np.cumsum(total) - total
        out[_expand(at, whole)] = self.blank_runs[LONGEST]
        out[(at + whole)[part > 0]] = self.blank_runs[part[part > 0]]
        out[_expand(at + lead, own)] = ids[_expand(begin, own)]
        return out, np.append(0, np.cumsum(total))[np.append(0, words.row_starts[1:] + np.arange(1, len(column) + 1))]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Texts of rows of ids."""
        sizes = np.diff(self.byte_starts)[ids]
        data = self.bytes[_expand(self.byte_starts[ids], sizes)].tobytes()
        ends = np.append(0, np.cumsum(sizes))[offsets].tolist()
        return [data[a + 1:b].decode("utf-8", "replace") for a, b in zip(ends[:-1], ends[1:])]


def _model_path(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_texts(documents: DataFrame, model_path: str | None = None, exact: str | None = None) -> DataFrame:
    """Add ``ids`` (array of int), the SentencePiece ids of ``text``; an equal-named column is replaced.

    The model file is read once, where the job is planned.  Null and empty
    texts have no ids.  The blank symbol of the vocabulary, found in a text, is
    spelled in bytes, so that every text can be decoded to itself.  ``exact``
    names a column to add that tells whether decoding the ids gives the text;
    it is found in the same pass.
    """
    model = PieceModel(_model_path(model_path))
    rest = [c for c in documents.columns if c not in ("ids", exact)]
    kind = documents.select(*rest).schema.add("ids", ArrayType(IntegerType()))
    if exact:
        kind = kind.add(exact, "boolean")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most_bytes=TEXT_AT_ONCE):
            ids, offsets = model.encode(batch.column("text"))
            columns = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))]
            if exact:
                decoded = pa.array(model.decode(ids, offsets), pa.string())
                columns.append(pc.equal(decoded, pc.fill_null(batch.column("text"), "")))
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], kind.names)

    return documents.select(*rest).mapInArrow(encode, kind)


def decode_ids(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for; an equal-named column is replaced."""
    model = PieceModel(_model_path(model_path))
    rest = [c for c in encoded.columns if c != "decoded"]
    kind = encoded.select(*rest).schema.add("decoded", "string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("ids").fill_null([])
            offsets, ids = column.offsets.to_numpy(), column.values.to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(offsets // IDS_AT_ONCE)) + 1).tolist(), len(batch)]
            texts = []
            for low, high in zip(cuts[:-1], cuts[1:]):
                part = offsets[low:high + 1]
                texts += model.decode(ids[part[0]:part[-1]], part - part[0])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], kind.names)

    return encoded.select(*rest).mapInArrow(decode, kind)


def subwords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of every document, and whether they decode to its exact text."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(documents, exact="exact").select("doc_id", "ids", F.size("ids").alias("n_ids"), "exact")
