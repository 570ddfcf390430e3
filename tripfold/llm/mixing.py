"""Interleaving sources so that every prefix of the mix holds their target shares.

Rows of a source form blocks, and each slot of the mix takes one block.  In the
ideal mix all sources flow at once, in proportion to their weights, and when one
is used up the others share its part.  A block may be placed from the slot in
which its part of that flow begins (its release time) until the one in which it
ends (its deadline); each slot goes to the released block with the earliest
deadline.  No source then strays a whole block from its share at any time, from
the first slot to the last.

The slots are planned once for all blocks, and rows look up theirs.  Blocks grow
with the table, so that the plan never has more than about ``MOST_BLOCKS``.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Sum of all sources' shares.
TOTAL = 1 << 31
#: Rows of a block, unless the table has more than ``MOST_BLOCKS`` such blocks.
BLOCK_ROWS = 16
#: Bound of the plan, which takes 24 bytes a block; each source may add one more.
MOST_BLOCKS = 1_000_000
#: Blocks of a source whose slots are looked up together.
CHUNK = 4096
#: Sources with a weight of their own; the rest are mixed as one more source.
MOST_SOURCES = 4096
#: Rows of a source that one window orders, on average.
BUCKET_ROWS = 100_000
LEAST_BUCKETS = 64
REST = "rest"


def whole_shares(weights: list[float]) -> list[int]:
    """Share of every weight: one at least, adding up to ``TOTAL``."""
    shares = [max(1, round(w / sum(weights) * TOTAL)) for w in weights]
    shares[shares.index(max(shares))] += TOTAL - sum(shares)
    return shares


def ideal_times(shares: list[int], blocks: list[int]) -> list[tuple[np.ndarray, np.ndarray]]:
    """When the ideal mix has passed 0, 1, 2, ... blocks of each source: slots, rounded down and up."""
    size, share = np.array(blocks, np.int64), np.array(shares, np.int64)
    ends = np.array(sorted(range(len(blocks)), key=lambda i: Fraction(blocks[i], shares[i])), np.int64)
    # After the first k sources have ended: blocks that they held, and shares of the others.
    ended = np.concatenate([[0], np.cumsum(size[ends])])
    flowing = share.sum() - np.concatenate([[0], np.cumsum(share[ends])])
    times = []
    for own, count in zip(shares, blocks):
        passed = np.arange(count + 1)
        phase = np.searchsorted(size[ends] * own // share[ends], passed)
        flow = passed * flowing[phase]
        times.append((ended[phase] + flow // own, ended[phase] - -flow // own))
    return times


def schedule(blocks: Mapping[str, int], weights: Mapping[str, float]) -> dict[str, np.ndarray]:
    """Slot, release time and deadline of every block of each source, in three rows."""
    names = sorted(source for source, count in blocks.items() if count > 0)
    if not names:
        return {}
    sizes = [blocks[source] for source in names]
    times = ideal_times(whole_shares([weights[source] for source in names]), sizes)
    release, deadline = [down.tolist() for down, _ in times], [up.tolist() for _, up in times]
    slots: list[list[int]] = [[] for _ in names]
    waiting = [(0, i) for i in range(len(names))]
    ready: list[tuple[int, int]] = []
    for slot in range(sum(sizes)):
        while waiting and waiting[0][0] <= slot:
            i = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (deadline[i][len(slots[i]) + 1], i))
        i = heapq.heappop(ready)[1]
        slots[i].append(slot)
        if len(slots[i]) < sizes[i]:
            heapq.heappush(waiting, (release[i][len(slots[i])], i))
    return {source: np.array([own, down[:-1], up[1:]]) for source, own, (down, up) in zip(names, slots, times)}


def _plan(planned: dict[str, np.ndarray]) -> pa.Table:
    """One row for each chunk of a source's blocks."""
    rows = [(source, low // CHUNK, *times[:, low:low + CHUNK]) for source, times in planned.items()
            for low in range(0, times.shape[1], CHUNK)]
    kinds = [pa.string(), pa.int64(), *[pa.list_(pa.int64())] * 3]
    return pa.table([pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)],
                    ["group", "chunk", "slots", "releases", "deadlines"])


def mix_sources(documents: DataFrame, weights: Mapping[str, float], rest_weight: float = 1.0,
                seed: int = 0) -> DataFrame:
    """Give every row its place in the mix.

    ``weights`` maps values of ``source`` to positive weights (at most
    ``MOST_SOURCES``); rows of all other sources, nulls included, are mixed as
    one source with ``rest_weight``.  Needs ``doc_id`` and ``source``.  Rows of
    a source are shuffled by a hash of ``doc_id``.

    Adds ``mix_block`` (number of the row's block in its source),
    ``mix_release``, ``mix_deadline`` and ``mix_slot`` (in slots) and
    ``mix_position``, by which the mix is to be read; columns of these names
    are replaced.  An empty table stays empty.
    """
    if len(weights) > MOST_SOURCES or min([rest_weight, *weights.values()]) <= 0:
        raise ValueError(f"weights must be positive and at most {MOST_SOURCES}")
    spark = documents.sparkSession
    added = ["mix_block", "mix_release", "mix_deadline", "mix_slot", "mix_position"]
    named = F.concat(F.lit("="), "source")
    group = F.when(F.col("source").isin(list(weights)), named).otherwise(REST) if weights else F.lit(REST)
    totals = {r[0]: r[1] for r in documents.groupBy(group.alias("group")).count().collect()}
    block_rows = max(BLOCK_ROWS, -(-sum(totals.values()) // MOST_BLOCKS))
    buckets = max(LEAST_BUCKETS, -(-max(totals.values(), default=0) // BUCKET_ROWS))
    order = F.xxhash64("doc_id", F.lit(seed))
    # The caller's columns stay together in one, where no name can clash.
    rows = documents.select(F.struct(*[c for c in documents.columns if c not in added]).alias("kept"), "doc_id",
                            group.alias("group"), F.pmod(order, F.lit(buckets)).alias("bucket"), order.alias("order"))

    before = Window.partitionBy("group").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (rows.groupBy("group", "bucket").count()
             .select("group", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("group", "bucket").orderBy("order", "doc_id")
    placed = (rows.withColumn("row", F.row_number().over(within) - 1).join(sizes, ["group", "bucket"])
              .withColumn("row", F.col("row") + F.col("before"))
              .withColumn("mix_block", F.floor(F.col("row") / block_rows)))

    named_weights = {f"={s}": w for s, w in weights.items()} | {REST: rest_weight}
    planned = schedule({s: -(-n // block_rows) for s, n in totals.items()}, named_weights)
    at = (F.col("mix_block") % CHUNK).cast("int")
    return (placed.withColumn("chunk", F.floor(F.col("mix_block") / CHUNK))
            .join(F.broadcast(spark.createDataFrame(_plan(planned))), ["group", "chunk"])
            .withColumns({"mix_release": F.get("releases", at), "mix_deadline": F.get("deadlines", at),
                          "mix_slot": F.get("slots", at)})
            .withColumn("mix_position", F.col("mix_slot") * block_rows + F.col("row") % block_rows)
            .select("kept.*", *added))


def tempered_weights(documents: DataFrame, power: float = 0.5) -> tuple[dict[str, float], float]:
    """Weights of the largest sources, and of all others together: row counts to ``power``.

    A power below 1 lifts small sources above their share of the rows.
    """
    counts = documents.where("source is not null").groupBy("source").count()
    largest = counts.orderBy(F.desc("count"), "source").limit(MOST_SOURCES).collect()
    rest = documents.count() - sum(r["count"] for r in largest)
    return {r["source"]: r["count"]**power for r in largest}, max(rest, 1)**power


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mix that lifts small sources."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source")
    return mix_sources(documents, *tempered_weights(documents))
