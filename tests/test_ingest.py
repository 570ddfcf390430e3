"""Watermarks, new-record summaries and freshness on made-up run logs."""

from __future__ import annotations

import datetime as dt

from tripfold.plans import ingest
from tripfold.sources.schemas import FEED_LINES, INGEST_MARKS, INGEST_RUNS

UTC = dt.timezone.utc


def ts(day, hour=0):
    return dt.datetime(2026, 5, day, hour, tzinfo=UTC)


def test_watermark_selection_and_next_mark(spark):
    lines = spark.createDataFrame([
        (1, "a", "f", ts(1), "x"), (2, "a", "f", ts(2), "x"), (3, "a", "f", ts(3), "x"),
        (4, "b", "f", ts(1), "x"), (5, "c", "f", ts(9), "x"), (6, "d", "f", ts(4), "x"),
    ], FEED_LINES)
    marks = spark.createDataFrame([
        ("a", ts(2), ts(2)),      # only strictly later records are new
        ("b", ts(5), ts(5)),      # nothing new: the old mark stays
        ("c", None, None),        # NULL mark: everything is new
    ], INGEST_MARKS)              # "d" has no mark row: everything is new
    got = {r.source: (r.selected_records, r.next_mark) for r in
           ingest.watermark_summary(lines, marks).collect()}
    naive = {k: (n, m.astimezone(UTC).replace(tzinfo=None) if m.tzinfo else m)
             for k, (n, m) in got.items()}
    assert naive == {"a": (1, dt.datetime(2026, 5, 3)), "b": (0, dt.datetime(2026, 5, 5)),
                     "c": (1, dt.datetime(2026, 5, 9)), "d": (1, dt.datetime(2026, 5, 4))}
    assert sorted(r.line_id for r in ingest.select_since_watermark(lines, marks).collect()) == [
        3, 5, 6]


def test_new_records_summary_and_skip_decision(spark):
    runs = spark.createDataFrame([
        (1, "a", ts(1), ts(1, 1), "SUCCEEDED", 5, ts(1)),
        (2, "a", ts(2), ts(2, 1), "FAILED", None, None),
        (3, "b", ts(2), None, "RUNNING", None, None),
    ], INGEST_RUNS)
    got = {r.source: (r.new_records, r.run_build) for r in
           ingest.new_records_summary(runs).collect()}
    assert got == {"a": (5, True), "b": (0, True), "TOTAL": (5, True)}
    idle = runs.where("status <> 'SUCCEEDED'")
    got = {r.source: (r.new_records, r.run_build) for r in
           ingest.new_records_summary(idle).collect()}
    assert got == {"a": (0, False), "b": (0, False), "TOTAL": (0, False)}


def test_freshness_window_edges(spark):
    as_of = "2026-05-10T00:00:00Z"
    runs = spark.createDataFrame([
        (1, "a", ts(9), ts(10, 0), "SUCCEEDED", 1, ts(9)),   # exactly at as_of: inside
        (2, "b", ts(8), ts(9, 0), "SUCCEEDED", 1, ts(8)),    # exactly 24 h before: outside
        (3, "c", ts(9), ts(9, 12), "FAILED", None, None),
        (4, "d", ts(11), ts(11, 1), "SUCCEEDED", 1, ts(11)),  # after as_of: ignored
    ], INGEST_RUNS)
    marks = spark.createDataFrame([(s, None, None) for s in "abcde"], INGEST_MARKS)
    got = {r.source: (r.successes, r.stale) for r in
           ingest.check_freshness(runs, marks, as_of).collect()}
    assert got == {"a": (1, False), "b": (0, True), "c": (0, True), "d": (0, True),
                   "e": (0, True)}
