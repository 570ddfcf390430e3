"""Latest state per key of an append-only event log.

One ``groupBy`` with ``max(struct(ordering..., payload...))`` and ``min(ts)``.
Both aggregates combine partially before the shuffle, so a key replayed
millions of times (a stuck upstream poller) is reduced inside each input
partition and never lands whole on one task.  Ties on the ordering columns
fall through to the payload columns, so the winner is the same under any
partitioning or row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINNER = "_winner"


def latest_state(events: DataFrame, key: str, order_by: Sequence[str],
                 payload: Sequence[str] | None = None,
                 first_seen: tuple[str, str] | None = None) -> DataFrame:
    """Keep the whole newest event per ``key``.

    ``order_by`` lists the columns that decide "newest", most significant
    first, all compared descending with NULLs losing.  ``payload`` lists the
    columns to keep (default: every column but the key); they also break the
    remaining ties.  ``first_seen=(ts_col, out_col)`` adds the earliest
    ``ts_col`` of the key over all its events.  NULLs in the winner are kept,
    never back-filled from older events.
    """
    if payload is None:
        payload = [c for c in events.columns if c != key]
    fields = list(dict.fromkeys([*order_by, *payload]))
    aggs = [F.max(F.struct(*[F.col(c) for c in fields])).alias(WINNER)]
    if first_seen is not None:
        ts_col, out_col = first_seen
        aggs.append(F.min(ts_col).alias(out_col))
    out = events.groupBy(key).agg(*aggs)
    cols = [F.col(key)] + [F.col(f"{WINNER}.{c}").alias(c) for c in payload]
    if first_seen is not None:
        cols.append(F.col(first_seen[1]))
    return out.select(*cols)


def merge_latest(current: DataFrame, increment: DataFrame, key: str,
                 order_by: Sequence[str], payload: Sequence[str],
                 first_seen: tuple[str, str]) -> DataFrame:
    """Combine stored latest-state rows with the latest-state rows of a new
    batch.  Because "newest" is a maximum and "first seen" a minimum, merging
    per-batch results gives exactly the latest state over all events."""
    ts_col, out_col = first_seen
    both = current.select(key, *payload, F.col(out_col).alias("_first")).unionByName(
        increment.select(key, *payload, F.col(out_col).alias("_first")))
    merged = latest_state(both, key, order_by, payload, first_seen=("_first", out_col))
    return merged
