"""Streaming jobs over landing folders: equal to batch, resumable, exactly once."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests import fixtures as fx
from tripfold.functions import utc_hour_start
from tripfold.plans import bookings as bk
from tripfold.plans import payments as pay
from tripfold.sources.schemas import FEED_LINES, LCC_BOOKINGS
from tripfold.sources.tables import read_table
from tripfold.streaming import jobs as st


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _land(df, folder, files=3):
    df.repartition(files, F.xxhash64(*df.columns)).write.mode("append").parquet(folder)


def test_lcc_state_stream_equals_batch_and_ignores_older_late_events(spark):
    _, lcc, _, lookups = fx.frames(spark)
    run = tempfile.mkdtemp(prefix="tripfold-stream-")
    landing, root = os.path.join(run, "landing"), os.path.join(run, "state")
    _land(lcc, landing)
    st.stream_lcc_state(spark, landing, root)
    batch = bk.BookingBuild(fx.frames(spark)[0], lcc, lookups).lcc_latest
    assert _rows(st.current_lcc_bookings(spark, root, lookups.status_codes)) == _rows(batch)
    # An older event arriving late does not change the state.
    late = spark.createDataFrame(
        [fx.lcc("L1", 1777000000, "CANCELLED", "N6", 2, "400", "AED", "DXB-KHI", 1781123400)],
        LCC_BOOKINGS)
    _land(late, landing, files=1)
    st.stream_lcc_state(spark, landing, root)
    state = {r.pnr: r for r in st.current_lcc_bookings(spark, root, lookups.status_codes).collect()}
    assert state["L1"].canonical_status == "CONFIRMED"
    assert state["L1"].booking_made_at.timestamp() == 1777000000
    # A rerun with nothing new adds no batch.
    batches = len(os.listdir(os.path.join(root, "lcc", "changelog")))
    st.stream_lcc_state(spark, landing, root)
    assert len(os.listdir(os.path.join(root, "lcc", "changelog"))) == batches


def test_booking_streams_keep_no_bookings_in_memory(spark):
    gds, lcc, _, lookups = fx.frames(spark)
    run = tempfile.mkdtemp(prefix="tripfold-stream-")
    for name, rows, consume in (("gds", gds, st.stream_gds_state), ("lcc", lcc, st.stream_lcc_state)):
        _land(rows, os.path.join(run, "landing", name))
        consume(spark, os.path.join(run, "landing", name), run, files_per_batch=1)
        assert not os.path.exists(os.path.join(run, "_checkpoints", name, "state"))
    build = bk.BookingBuild(gds, lcc, lookups)
    assert _rows(st.current_lcc_bookings(spark, run, lookups.status_codes)) == _rows(build.lcc_latest)
    assert st.current_unified_bookings(spark, run, lookups).count() == build.unified.count()


def test_payment_rollup_stream_counts_replays(spark):
    _, _, payments, _ = fx.frames(spark)
    replayed = payments.unionByName(payments.where(F.col("payment_id") == "pay01"))
    run = tempfile.mkdtemp(prefix="tripfold-stream-")
    _land(replayed, os.path.join(run, "landing"))
    st.stream_payment_rollup(spark, os.path.join(run, "landing"), os.path.join(run, "state"))
    got = _rows(st.current_payment_rollup(spark, os.path.join(run, "state")))
    assert got == _rows(pay.payment_rollup(replayed))


def test_fact_and_orphan_streams_equal_batch(spark):
    gds, lcc, payments, lookups = fx.frames(spark)
    run = tempfile.mkdtemp(prefix="tripfold-stream-")
    g, lc, p = (os.path.join(run, n) for n in ("gds", "lcc", "payments"))
    _land(gds, g)
    _land(lcc, lc)
    _land(payments, p)
    store = st.stream_net_bookings_fact(spark, g, lc, os.path.join(run, "fact"), lookups,
                                        files_per_batch=2)
    build = bk.BookingBuild(gds, lcc, lookups)
    assert _rows(store.fact()) == _rows(build.fact)
    root = os.path.join(run, "orphans")
    st.stream_payments_to_store(spark, p, root)
    # Before any booking has arrived every payment is flagged ...
    assert st.current_orphan_payments(spark, root, lookups).count() == payments.count()
    st.stream_gds_state(spark, g, root)
    st.stream_lcc_state(spark, lc, root)
    # ... and the flags are withdrawn as the bookings arrive.
    orphans = st.current_orphan_payments(spark, root, lookups)
    assert [r.payment_id for r in orphans.collect()] == ["pay11"]


def test_line_ingest_lands_each_line_once_across_reruns(spark, data_root):
    lines = read_table(spark, os.path.join(data_root, "sf0.001"), "feed_lines")
    run = tempfile.mkdtemp(prefix="tripfold-ingest-")
    landing, bronze = os.path.join(run, "landing"), os.path.join(run, "bronze")
    checkpoint = os.path.join(run, "checkpoint")
    early = lines.where(F.col("received_at") < F.lit("2026-09-01").cast("timestamp"))
    late = lines.where(F.col("received_at") >= F.lit("2026-09-01").cast("timestamp"))
    _land(early, landing)
    first = st.ingest_lines(spark, landing, bronze, checkpoint, files_per_batch=1)
    assert first == early.count()
    assert st.ingest_lines(spark, landing, bronze, checkpoint) == 0
    _land(late, landing, files=2)
    assert st.ingest_lines(spark, landing, bronze, checkpoint) == late.count()
    landed = st.read_bronze_lines(spark, bronze)
    assert _rows(landed.drop("created_date")) == _rows(lines.select(*FEED_LINES.fieldNames()))
    hours = tempfile.mkdtemp(prefix="tripfold-hours-")
    st.stream_new_records_by_hour(spark, landing, hours)
    want = lines.groupBy("source", utc_hour_start("received_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("lines"))
    assert _rows(st.current_records_by_hour(spark, hours)) == _rows(want)
