"""Size-checked lookups and the joins that use them.

A lookup is broadcast only after its row count has been checked against a
bound; beyond the bound the plain join is left to the planner (sort-merge at
scale), so a lookup that grows unexpectedly degrades to a shuffle instead of
exhausting executor memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every executor.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``.

    The check runs a ``limit(max_rows + 1).count()``, which stops reading as
    soon as the bound is exceeded.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_broadcast_all(frames: dict[str, DataFrame],
                         max_rows: int = MAX_BROADCAST_ROWS) -> dict[str, DataFrame]:
    """:func:`bounded_broadcast` for several lookups with one Spark job: the
    capped row counts of all of them are computed in a single union."""
    names = list(frames)
    counts = None
    for name in names:
        c = frames[name].limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")) \
            .select(F.lit(name).alias("name"), "n")
        counts = c if counts is None else counts.unionByName(c)
    sizes = {r["name"]: r["n"] for r in counts.collect()}
    return {n: (F.broadcast(df) if sizes[n] <= max_rows else df) for n, df in frames.items()}


def map_status(df: DataFrame, status_codes: DataFrame, feed: str, status_col: str,
               out_col: str = "canonical_status", checked: bool = False) -> DataFrame:
    """Translate raw status codes with that feed's rows of the status lookup.

    Exact, case-sensitive match; an unknown code gives NULL.  A (feed, raw
    status) pair listed twice duplicates the row, which a key check reports.
    """
    codes = (status_codes.where(F.col("feed") == F.lit(feed))
             .select(F.col("raw_status").alias("_raw_status"),
                     F.col("canonical_status").alias(out_col)))
    if not checked:
        codes = bounded_broadcast(codes)
    joined = df.join(codes, df[status_col] == codes["_raw_status"], "left")
    return joined.drop("_raw_status")


def dedup_cross_feed(unioned: DataFrame, airlines: DataFrame, key: str = "pnr",
                     carrier_col: str = "carrier", feed_col: str = "source_feed",
                     checked: bool = False) -> DataFrame:
    """Per-row cross-feed dedup by the carrier's home feed.

    A row survives when its key occurs once, or its carrier has no home feed
    (unknown carrier or NULL feed), or it sits in its carrier's home feed.
    This is a predicate, not a pick-one: both copies can survive, or both can
    vanish.  One shuffle on the key; after latest-state collapse each key has
    at most one row per feed, so the window partitions stay tiny.
    """
    home = airlines.select(F.col("airline_code").alias("_home_code"),
                           F.col("feed").alias("_home_feed"))
    if not checked:
        home = bounded_broadcast(home)
    joined = unioned.join(home, unioned[carrier_col] == home["_home_code"], "left")
    counted = joined.withColumn("_copies", F.count(F.lit(1)).over(Window.partitionBy(key)))
    keep = ((F.col("_copies") == 1) | F.col("_home_feed").isNull()
            | (F.col(feed_col) == F.col("_home_feed")))
    return counted.where(keep).drop("_home_code", "_home_feed", "_copies")


def dedup_feed_pair(first: DataFrame, second: DataFrame, airlines: DataFrame,
                    key: str = "pnr", carrier_col: str = "carrier",
                    feed_col: str = "source_feed", checked: bool = False) -> DataFrame:
    """:func:`dedup_cross_feed` for two feeds given separately; returns the
    surviving rows of both, appended.

    Each feed is read once.  Its few rows of a key (one, or more where a status
    code is mapped twice) are held in an array, and the arrays of both feeds
    meet in one join.  The latest-state aggregation has already partitioned
    each feed by the key, so nothing is shuffled again.  The rows of both feeds
    must have the same columns; a NULL key meets nothing.
    """
    home = airlines.select(F.col("airline_code").alias("_home_code"),
                           F.col("feed").alias("_home_feed"))
    if not checked:
        home = bounded_broadcast(home)

    def per_key(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(key).agg(F.collect_list(F.struct(*rows.columns)).alias(name))

    def copies(name: str) -> Column:
        return F.coalesce(F.col(name), F.array())

    both = per_key(first, "_first").join(per_key(second, "_second"), key, "full")
    rows = (both.select(F.concat(copies("_first"), copies("_second")).alias("_rows"))
            .select(F.size("_rows").alias("_copies"), F.inline("_rows")))
    joined = rows.join(home, rows[carrier_col] == home["_home_code"], "left")
    keep = ((F.col("_copies") == 1) | F.col("_home_feed").isNull()
            | (F.col(feed_col) == F.col("_home_feed")))
    return joined.where(keep).select(*first.columns)
