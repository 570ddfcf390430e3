"""Ingestion bookkeeping: watermarks, new-record counts and freshness.

The marks and run logs are small per source, but the record tables behind
them grow; every job aggregates the records first and joins the small side
after a size check.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.operators.lookups import bounded_broadcast

SUCCEEDED = "SUCCEEDED"
TOTAL = "TOTAL"


def select_since_watermark(records: DataFrame, marks: DataFrame, ts_col: str = "received_at",
                           source_col: str = "source") -> DataFrame:
    """Records newer than their source's stored high-water mark.

    A record is selected when its source has no mark row, a NULL mark, or a
    time strictly after the mark.  Returns the selected records with the old
    mark in ``_mark``.
    """
    m = bounded_broadcast(marks.select(F.col("source").alias("_mark_source"),
                                       F.col("high_water_mark").alias("_mark")))
    joined = records.join(m, records[source_col] == m["_mark_source"], "left").drop("_mark_source")
    return joined.where(F.col("_mark").isNull() | (F.col(ts_col) > F.col("_mark")))


def watermark_summary(records: DataFrame, marks: DataFrame, ts_col: str = "received_at",
                      source_col: str = "source") -> DataFrame:
    """Per source present in ``records``: how many are selected and the next
    mark (newest selected time, else the old mark)."""
    m = bounded_broadcast(marks.select(F.col("source").alias("_mark_source"),
                                       F.col("high_water_mark").alias("_mark")))
    joined = records.join(m, records[source_col] == m["_mark_source"], "left")
    selected = F.col("_mark").isNull() | (F.col(ts_col) > F.col("_mark"))
    return (joined.groupBy(F.col(source_col).alias("source"))
            .agg(F.count_if(selected).alias("selected_records"),
                 F.max(F.when(selected, F.col(ts_col))).alias("_newest"),
                 F.max("_mark").alias("_old_mark"))
            .select("source", "selected_records",
                    F.coalesce("_newest", "_old_mark").alias("next_mark")))


def advance_marks(lines: DataFrame, marks: DataFrame) -> DataFrame:
    """The mark of every source after a build over all landed ``lines``.

    Beside the newest delivery time, a mark keeps ``built_lines``, the number of
    lines that builds have covered; a mark without it stands for the lines
    delivered up to its time.  ``waiting_lines`` are those that the build adds,
    late deliveries included.  Sources without lines keep their mark.
    """
    if "built_lines" not in marks.columns:
        marks = marks.withColumn("built_lines", F.lit(None).cast("long"))
    known = marks.select("source", F.col("high_water_mark").alias("_mark"), F.col("built_lines").alias("_built"))
    covered = F.coalesce(F.col("received_at") <= F.col("_mark"), F.lit(False))
    landed = (lines.join(bounded_broadcast(known), "source", "left").groupBy("source")
              .agg(F.greatest(F.max("received_at"), F.max("_mark")).alias("high_water_mark"),
                   F.count("*").alias("built_lines"),
                   (F.count("*") - F.coalesce(F.max("_built"), F.count_if(covered))).alias("waiting_lines")))
    silent = known.join(landed, "source", "left_anti").select(
        "source", F.col("_mark").alias("high_water_mark"), F.coalesce("_built", F.lit(0)).alias("built_lines"),
        F.lit(0).cast("long").alias("waiting_lines"))
    return landed.unionByName(silent)


def new_records_summary(runs: DataFrame) -> DataFrame:
    """New records per source from succeeded runs, plus a ``TOTAL`` row; the
    rebuild runs (``run_build`` on every row) exactly when the total is
    above 0.

    The per-source rows are folded into one small array (one entry per
    source, independent of data volume) to attach the total.
    """
    per_source = runs.groupBy("source").agg(
        F.coalesce(F.sum(F.when(F.col("status") == F.lit(SUCCEEDED), F.col("new_records"))),
                   F.lit(0)).cast("bigint").alias("new_records"))
    folded = per_source.agg(
        F.collect_list(F.struct("source", "new_records")).alias("_rows"),
        F.coalesce(F.sum("new_records"), F.lit(0)).cast("bigint").alias("_total"))
    with_total = folded.select(
        F.concat("_rows", F.array(F.struct(F.lit(TOTAL).alias("source"),
                                           F.col("_total").alias("new_records")))).alias("_rows"),
        (F.col("_total") > 0).alias("run_build"))
    return with_total.select(F.inline("_rows"), "run_build")


def check_freshness(runs: DataFrame, expected_sources: DataFrame, as_of: dt.datetime | str,
                    window_hours: int = 24) -> DataFrame:
    """Per expected source: successful runs finished in ``(as_of - window,
    as_of]``, the last success at or before ``as_of`` and a ``stale`` flag
    (no success in the window, including sources that never ran)."""
    end = F.lit(str(as_of)).cast("timestamp")
    start = end - F.expr(f"INTERVAL {int(window_hours)} HOURS")
    ok = runs.where((F.col("status") == F.lit(SUCCEEDED)) & (F.col("finished_at") <= end))
    per_source = ok.groupBy(F.col("source").alias("_src")).agg(
        F.count_if(F.col("finished_at") > start).alias("_n"),
        F.max("finished_at").alias("_last"))
    expected = expected_sources.select("source").distinct()
    joined = expected.join(per_source, expected["source"] == per_source["_src"], "left")
    successes = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    return joined.select("source", successes.alias("successes"),
                         F.col("_last").alias("last_success"),
                         (successes == 0).alias("stale"))
