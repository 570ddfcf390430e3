"""Near-duplicate groups of documents by HyperMinHash signatures.

A document is the set of its distinct five-word shingles (lower-cased A-Z).
Two documents are linked when their sets have a Jaccard similarity of 0.75 or
more, and a group is everything reachable over links.

1. Each text becomes a signature of registers: the smallest shingle hash per
   bucket, kept as its count of leading zeros and a few mantissa bits.
2. Documents with equal sets collapse to their smallest id.
3. Bands of registers key buckets.  Each member is first paired with the
   smallest member of its bucket only, so a large group costs one pair per
   member, and pairs are confirmed on the full sets.
4. Buckets that still hold several components are searched for further pairs:
   finer signatures of their members estimate similarity, and pairs that may
   be similar enough are confirmed too.

Nothing is capped: large buckets are searched in blocks by several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.llm.components import connected_components
from tripfold.llm.words import mix, pieces, split_words
from tripfold.operators.lookups import bounded_broadcast
from tripfold.session import new_run_dir

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS = 48
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
MANTISSA_BITS = 10
#: Unequal minima that share a register: half the mean width of a mantissa cell.
COLLISIONS = 1 / (8 * np.log(2)) / 2**MANTISSA_BITS
#: Registers of the finer signatures that estimate similarity.  Estimates stray by
#: up to 0.014 (one standard deviation) around a true 0.75, less for short texts.
FINE_REGISTERS = 1024
LEAST_ESTIMATE = 0.7
#: Members of a bucket compared by one task; larger buckets are split in blocks.
BLOCK_MEMBERS = 1024
#: Bytes of text handled at once.
TEXT_AT_ONCE = 2 << 20
#: Ids sent to every task to pick texts by; beyond that, texts meet them in a shuffle.
MOST_SENT_IDS = 1_000_000

#: Bound of the batches in which Spark hands rows to Python; its own bound of 10,000 rows can mean
#: a hundred megabytes of text, held several times outside the heap.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

NOTHING = np.uint16(2**16 - 1)
_EMPTY = np.uint64(2**64 - 1)
_WORD_FACTORS = np.random.default_rng(3).integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BORROWED = np.random.default_rng(5).integers(0, REGISTERS, (4096, REGISTERS))


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of every row.

    A text of one to four words has its whole sequence as the only shingle; a
    text without words, or a null, has none.
    """
    words = split_words(column)
    hashes, rows = words.hashes, words.row_starts
    full = np.zeros(max(len(hashes) - SHINGLE_WORDS + 1, 0), np.uint64)
    for i, factor in enumerate(_WORD_FACTORS):
        full += hashes[i:i + len(full)] * factor
    full = mix(full)
    sets = []
    for low, high in zip(rows[:-1].tolist(), rows[1:].tolist()):
        if high - low >= SHINGLE_WORDS:
            part = np.sort(full[low:high - SHINGLE_WORDS + 1])
            sets.append(part[np.append(True, part[1:] != part[:-1])])
        elif high > low:
            short = np.array([high - low], np.uint64)
            for word, factor in zip(range(low, high), _WORD_FACTORS):
                short = mix(short + hashes[word:word + 1] * factor)
            sets.append(short)
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def registers(sets: list[np.ndarray], count: int = REGISTERS) -> np.ndarray:
    """One row of compressed minima per set; buckets that no shingle fell into hold ``NOTHING``."""
    return _compressed(_minima(sets, count))


def banded_registers(sets: list[np.ndarray]) -> np.ndarray:
    """Registers in which buckets without a shingle borrow from others.

    The order of borrowing is the same for all sets, so bands of small sets
    match as often as those of large ones.
    """
    minima = _minima(sets, REGISTERS)
    found = minima.copy()
    for borrowed in _BORROWED:
        rows = np.flatnonzero((found == _EMPTY).any(axis=1) & (minima != _EMPTY).any(axis=1))
        if not len(rows):
            break
        found[rows] = np.where(found[rows] == _EMPTY, minima[rows][:, borrowed], found[rows])
    return _compressed(found)


def _minima(sets: list[np.ndarray], count: int) -> np.ndarray:
    sizes = [len(x) for x in sets]
    values = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    minima = np.full(len(sets) * count, _EMPTY)
    slots = np.repeat(np.arange(len(sets)) * count, sizes) + (values % np.uint64(count)).astype(np.int64)
    np.minimum.at(minima, slots, mix(values + np.uint64(1)))
    return minima.reshape(len(sets), count)


def _compressed(minima: np.ndarray) -> np.ndarray:
    """Leading zeros and mantissa bits of every minimum in 16 bits."""
    fraction, exponent = np.frexp(np.maximum(minima, np.uint64(1)).astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 62).astype(np.uint16)
    cells = np.minimum((fraction - 0.5) * 2 ** (MANTISSA_BITS + 1), 2**MANTISSA_BITS - 1).astype(np.uint16)
    return np.where(minima == _EMPTY, NOTHING, (zeros << np.uint16(MANTISSA_BITS)) | cells)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard estimates of one signature against rows of others, less chance matches."""
    filled = one != NOTHING
    equal = (others[:, filled] == one[filled]).sum(axis=1)
    either = filled.sum() + (others[:, ~filled] != NOTHING).sum(axis=1)
    return (equal / np.maximum(either, 1) - COLLISIONS) / (1 - COLLISIONS)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, most_bytes=TEXT_AT_ONCE):
        sets = shingle_sets(batch.column("text"))
        signs = banded_registers(sets)
        keys = [np.array([x.sum(), mix(x ^ np.uint64(7)).sum()], np.uint64).tobytes() if len(x) else None
                for x in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(x) for x in sets], pa.int64()), pa.array(keys, pa.binary()),
             pa.array([x.tobytes() for x in signs], pa.binary())],
            ["doc_id", "n_shingles", "set_key", "registers"])


def _sign_finely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, most_bytes=1 << 20):
        sets = shingle_sets(batch.column("text"))
        signs = np.hstack([registers(sets, FINE_REGISTERS), banded_registers(sets)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([x.tobytes() for x in signs], pa.binary())], ["doc_id", "registers"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text_a", TEXT_AT_ONCE):
        linked = []
        for a, b in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
            shared = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(shared > 0 and 100 * shared >= SIMILAR_PERCENT * (len(a) + len(b) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def confirmed_links(pairs: DataFrame, documents: DataFrame, folder: str) -> DataFrame:
    """The pairs ``(a, b)`` of document ids whose full shingle sets are similar.

    Pairs and links are stored below ``folder``.  If few documents are in pairs,
    the texts of the others are left behind before texts move.
    """
    spark = pairs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    paired = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = documents.select("doc_id", "text").join(bounded_broadcast(paired, MOST_SENT_IDS), "doc_id", "left_semi")
    (pairs.join(texts.withColumnsRenamed({"doc_id": "a", "text": "text_a"}), "a")
     .join(texts.withColumnsRenamed({"doc_id": "b", "text": "text_b"}), "b")
     .select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long").write.parquet(f"{folder}/links"))
    return spark.read.parquet(f"{folder}/links")


def _bands(signed: DataFrame, *columns: str) -> DataFrame:
    """One row per document and band, with the band's number and key."""
    width = 2 * BAND_REGISTERS
    keys = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                       lambda i: F.xxhash64(i, F.col("registers").substr(i * width + 1, F.lit(width))))
    return signed.select(*columns, F.posexplode(keys).alias("nth", "band"))


def _pairs_within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likely similar pairs of different components; rows come sorted by ``block``."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
        blocks = table.column("block").to_numpy()
        last = int(np.searchsorted(blocks, blocks[-1])) if len(blocks) else 0
        yield from _compare(table.slice(0, last), blocks[:last])
        held = table.slice(last)
    if held is not None:
        yield from _compare(held, held.column("block").to_numpy())


def _held_registers(column: pa.Array) -> np.ndarray:
    """The registers in an Arrow column, one row each, without a copy."""
    width = FINE_REGISTERS + REGISTERS
    _, offsets, data = column.buffers()
    first = np.frombuffer(offsets, np.int32)[column.offset]
    return np.frombuffer(data, np.uint16, len(column) * width, first).reshape(-1, width)


def _compare(table: pa.Table, blocks: np.ndarray) -> Iterator[pa.RecordBatch]:
    if not table.num_rows:
        return
    ids, components = table.column("doc_id").to_numpy(), table.column("component").to_numpy()
    signs = _held_registers(table.column("registers").chunk(0))
    signs, bands = signs[:, :FINE_REGISTERS], signs[:, FINE_REGISTERS:].reshape(-1, BANDS, BAND_REGISTERS)
    numbers, parts = table.column("nth").to_numpy(), table.column("part").to_numpy()
    within = parts == table.column("other").to_numpy()
    left, right = [], []
    cuts = np.flatnonzero(np.diff(blocks, prepend=blocks[0] - 1, append=blocks[-1] + 1))
    for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        own, own_ids, own_signs, own_parts = (x[low:high] for x in (components, ids, signs, parts))
        names, counts = np.unique(own, return_counts=True)
        largest = names[counts.argmax()]
        for i in np.flatnonzero(own != largest):
            rest = np.flatnonzero((own != own[i]) & ((own == largest) | (own_ids > own_ids[i])))
            if not within[low]:
                rest = rest[own_parts[rest] != own_parts[i]]
            near = rest[estimated_similarity(own_signs[i], own_signs[rest]) >= LEAST_ESTIMATE]
            shared = (bands[low + near] == bands[low + i]).all(axis=2)
            near = near[shared.argmax(axis=1) == numbers[low]]  # only in the first band that both share
            left.append(np.full(len(near), own_ids[i]))
            right.append(own_ids[near])
    if left:
        a, b = np.concatenate(left), np.concatenate(right)
        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])


def _star_pairs(signed: DataFrame) -> DataFrame:
    bands = _bands(signed, "doc_id")
    centres = bands.groupBy("band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("other")).where("b < other")
    return (bands.join(centres, "band").where("doc_id > b")
            .select(F.col("doc_id").alias("a"), "b").distinct())


def split_members(mixed: DataFrame) -> DataFrame:
    """Deal the members of each bucket to blocks so that unlinked members meet in one.

    ``mixed`` holds ``doc_id``, ``component``, ``nth`` and ``band``.  Members of
    a large bucket get parts of about ``BLOCK_MEMBERS``, and every two parts
    that have to be compared share a block.  Those of the bucket's largest
    component are linked already, so their parts meet only the parts of others:
    a million copies beside a few other texts are sent once, not a thousand times.
    """
    largest = F.max(F.struct("count", "component"))
    sizes = (mixed.groupBy("band", "component").count().groupBy("band")
             .agg(largest.alias("largest"), F.sum("count").alias("members"))
             .select("band", F.col("largest.component").alias("main"), (F.col("members") > BLOCK_MEMBERS).alias("split"),
                     F.ceil(F.col("largest.count") / BLOCK_MEMBERS).alias("main_parts"),
                     F.ceil((F.col("members") - F.col("largest.count")) / BLOCK_MEMBERS).alias("parts")))
    is_main, code = F.col("component") == F.col("main"), F.xxhash64("doc_id")
    part = F.when(~F.col("split"), 0).when(is_main, F.col("parts") + F.pmod(code, "main_parts")).otherwise(F.pmod(code, "parts"))
    last = F.when(~F.col("split"), 0).when(is_main, F.col("parts") - 1).otherwise(F.col("parts") + F.col("main_parts") - 1)
    block = F.xxhash64("nth", "band", F.least("part", "other"), F.greatest("part", "other"))
    return (mixed.join(sizes, "band")
            .select("doc_id", "component", "nth", "band", part.cast("long").alias("part"),
                    F.explode(F.sequence(F.lit(0).cast("long"), last.cast("long"))).alias("other"))
            .withColumn("block", block).drop("band"))


def _remaining_pairs(signed: DataFrame, components: DataFrame, documents: DataFrame, folder: str) -> DataFrame:
    """Likely pairs between components that still share a bucket."""
    known = (signed.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = (_bands(known, "component").groupBy("band")
             .agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band"))
    _bands(known, "doc_id", "component").join(mixed, "band").write.parquet(f"{folder}/mixed")
    split_members(signed.sparkSession.read.parquet(f"{folder}/mixed")).write.parquet(f"{folder}/members")
    members = signed.sparkSession.read.parquet(f"{folder}/members")
    searched = bounded_broadcast(members.select("doc_id").distinct(), MOST_SENT_IDS)
    signatures = documents.join(searched, "doc_id", "left_semi").mapInArrow(_sign_finely, "doc_id long, registers binary")
    return (members.join(signatures, "doc_id")
            .repartition("block").sortWithinPartitions("block")
            .mapInArrow(_pairs_within, "a long, b long").distinct())


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound the batches of jobs that run inside by bytes; the session's own setting returns after them."""
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, str(2 * TEXT_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Group near-duplicate documents: one row per row of ``documents``.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_shingles`` (size of the shingle set), ``component_id``
    (smallest document id reachable over links, itself included) and ``kept``
    (true for that smallest document).  Null or wordless texts have no
    shingles and form groups of their own.  Rows that repeat a document id
    with the same text get equal results; a row without an id is linked with
    nothing.  An empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    documents = documents.select("doc_id", "text")
    with small_batches(spark):
        documents.mapInArrow(_sign, "doc_id long, n_shingles long, set_key binary, registers binary") \
            .write.parquet(f"{folder}/signatures")
        signatures = spark.read.parquet(f"{folder}/signatures")
        signatures.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
            F.min_by("registers", "doc_id").alias("registers"), F.min("doc_id").alias("doc_id")
        ).write.parquet(f"{folder}/distinct")
        distinct = spark.read.parquet(f"{folder}/distinct")

        links = confirmed_links(_star_pairs(distinct), documents, f"{folder}/first")
        components = connected_components(links)
        more = confirmed_links(_remaining_pairs(distinct, components, documents, folder), documents, f"{folder}/more")
        if not more.isEmpty():
            components = connected_components(links.union(more))

    smallest = (distinct.select("set_key", F.col("doc_id").alias("node")).join(components, "node", "left")
                .select("set_key", F.coalesce("component", "node").alias("component_id")))
    return (signatures.select("doc_id", "n_shingles", "set_key").join(smallest, "set_key", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id",
                    F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
