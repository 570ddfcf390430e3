"""The scheduled run over delivered raw lines."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests import fixtures as fx
from tripfold.plans import bookings as bk
from tripfold.plans import nightly
from tripfold.plans.ingest import advance_marks
from tripfold.plans.nightly import nightly_build
from tripfold.sources.marts import read_mart
from tripfold.sources.schemas import FEED_LINES, INGEST_MARKS


def _delivered_lines(spark):
    """The golden case as delivered lines: JSON objects for the booking feeds
    and one headered CSV file for payments (made up for the test)."""
    gds, lcc, payments, lookups = fx.frames(spark)
    received = dt.datetime(2026, 5, 3, tzinfo=dt.timezone.utc)
    rows = []
    line_id = 0
    for source, df in (("gds_bookings", gds), ("lcc_bookings", lcc)):
        for r in df.select(F.to_json(F.struct(*df.columns)).alias("j")).collect():
            line_id += 1
            rows.append((line_id, source, f"{source}/2026-05-03/batch-1.ndjson", received, r.j))
    header = "status,payment_id,booking_ref,amount,currency,event_ts_utc,method"
    csv_file = "payments/2026-05-03/batch-1.csv"
    line_id += 1
    rows.append((line_id, "payments", csv_file, received, header))
    for p in payments.collect():
        line_id += 1
        rows.append((line_id, "payments", csv_file, received,
                     f"{p.status},{p.payment_id},{p.booking_ref},{p.amount},{p.currency},"
                     f"{p.event_ts_utc},{p.method}"))
    return spark.createDataFrame(rows, FEED_LINES), gds, lcc, lookups


def test_nightly_run_builds_publishes_and_then_skips(spark):
    lines, gds, lcc, lookups = _delivered_lines(spark)
    run = tempfile.mkdtemp(prefix="tripfold-nightly-")
    landing, warehouse = os.path.join(run, "landing"), os.path.join(run, "warehouse")
    lines.repartition(3).write.parquet(landing)
    first = nightly_build(spark, landing, lookups, warehouse)
    assert (first.new_lines, first.built, first.published, first.failed_checks) == (
        lines.count(), True, True, [])
    expected = sorted(tuple(r) for r in bk.BookingBuild(gds, lcc, lookups).fact.collect())
    published = read_mart(spark, warehouse, "net_bookings_fact")
    assert sorted(tuple(r) for r in published.collect()) == expected
    orphans = read_mart(spark, warehouse, "orphaned_payments")
    assert [r.payment_id for r in orphans.collect()] == ["pay11"]
    second = nightly_build(spark, landing, lookups, warehouse)
    assert (second.new_lines, second.built) == (0, False)


def test_lines_of_a_failed_build_are_built_by_the_next_run(spark, monkeypatch):
    lines, _, _, lookups = _delivered_lines(spark)
    run = tempfile.mkdtemp(prefix="tripfold-nightly-")
    landing, warehouse = os.path.join(run, "landing"), os.path.join(run, "warehouse")
    lines.write.parquet(landing)

    def failing(*args, **kwargs):
        raise RuntimeError("build stopped")

    with monkeypatch.context() as patched:
        patched.setattr(nightly, "build_marts_from", failing)
        with pytest.raises(RuntimeError):
            nightly_build(spark, landing, lookups, warehouse)
    retried = nightly_build(spark, landing, lookups, warehouse)
    assert (retried.new_lines, retried.built, retried.published) == (0, True, True)
    assert read_mart(spark, warehouse, "net_bookings_fact").count()


def test_marks_cover_what_was_delivered_and_late_lines_wait(spark):
    """Deliveries made up for the test: one source has a mark, one has none, one is silent."""
    def day(n: int) -> dt.datetime:
        return dt.datetime(2026, 5, n)

    marks = spark.createDataFrame([("lcc", day(2), day(2)), ("silent", day(1), day(1))], INGEST_MARKS)
    rows = [(1, "lcc", "a", day(1), "x"), (2, "lcc", "a", day(2), "x"), (3, "lcc", "b", day(3), "x"), (4, "gds", "c", day(1), "x")]
    lines = spark.createDataFrame(rows, FEED_LINES)
    advanced = advance_marks(lines, marks)
    assert sorted(map(tuple, advanced.collect())) == [
        ("gds", day(1), 1, 1), ("lcc", day(3), 3, 1), ("silent", day(1), 0, 0)]
    late = lines.union(spark.createDataFrame([(5, "lcc", "d", day(1), "x")], FEED_LINES))
    assert {r.source: r.waiting_lines for r in advance_marks(late, advanced).collect()} == {
        "gds": 0, "lcc": 1, "silent": 0}
