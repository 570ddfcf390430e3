"""The hand-worked golden case: fact, reconciliation, orphans and checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tests import fixtures as fx
from tripfold.plans import bookings as bk
from tripfold.plans import payments as pay
from tripfold.plans import quality as q


@pytest.fixture(scope="module")
def golden(spark):
    gds, lcc, payments, lookups = fx.frames(spark)
    build = bk.BookingBuild(gds, lcc, lookups)
    recon = pay.reconcile_payments(build.priced, pay.payment_rollup(payments), lookups.fx_rates)
    return build, payments, lookups, recon


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_fact(golden):
    build = golden[0]
    assert _rows(build.fact, *bk.FACT_COLUMNS) == [
        ("J8", dt.date(2026, 6, 11), 1, 1, D("15000")),
        ("M9", dt.date(2026, 6, 11), 1, 1, D("22875")),
        ("N6", dt.date(2026, 6, 11), 2, 3, D("30700")),
        ("Q3", dt.date(2026, 6, 10), 2, 3, D("81465")),
        ("V7", dt.date(2026, 6, 15), 1, 1, D("33000")),
    ]
    totals = bk.headline_totals(build.fact).collect()[0]
    assert (totals.total_bookings, totals.total_pax, totals.total_revenue_pkr) == (
        7, 9, D("183040"))


def test_dedup_and_statuses(golden):
    build = golden[0]
    assert build.unioned.count() == 10
    assert build.unified.count() == 9
    counts = dict(_rows(build.unified.groupBy("canonical_status").count(),
                        "canonical_status", "count"))
    assert counts == {"CONFIRMED": 7, "CANCELLED": 1, "PENDING": 1}


def test_reconciliation(golden):
    recon = golden[3]
    assert _rows(recon, "booking_ref", "source_feed", "currency_was_defaulted", "fare_amount_pkr",
                 "net_settled_pkr", "difference_pkr", "has_any_captured") == [
        ("D1", "gds_bookings", False, D("33000"), D("33000"), D("0"), True),
        ("G1", "gds_bookings", False, D("45000"), D("90000"), D("45000"), True),
        ("G2", "gds_bookings", False, D("36465"), D("36465"), D("0"), True),
        ("L1", "lcc_bookings", False, D("30500"), D("22875"), D("-7625"), True),
        ("L2", "lcc_bookings", True, D("15000"), D("15000"), D("0"), True),
        ("L3", "lcc_bookings", False, D("22875"), D("0"), D("-22875"), False),
        ("L4", "lcc_bookings", True, D("200"), D("15300"), D("15100"), True),
    ]
    assert dict(_rows(pay.classify_variances(recon), "cause", "rows")) == {
        "double_capture": 1, "defaulted_currency": 1, "other": 1}


def test_orphans(golden):
    build, payments = golden[0], golden[1]
    orphans = pay.orphan_payments(pay.stage_payments(payments), build.unified)
    assert [r.payment_id for r in orphans.collect()] == ["pay11"]


def test_checks(golden):
    build, payments, lookups, recon = golden
    results = {r.check_name: (r.violations, r.outcome) for r in
               q.run_quality_checks(q.quality_checks(build, payments, lookups, recon)).collect()}
    assert results.pop("check_currency_defaulted") == (2, "warn")
    assert results.pop("check_settlement_tolerance") == (2, "warn")
    assert all(v == (0, "pass") for v in results.values()), results
    warned = _rows(pay.check_settlement_tolerance(recon), "booking_ref")
    assert warned == [("G1",), ("L1",)]
    defaulted = _rows(q.check_currency_defaulted(build.priced), "pnr")
    assert defaulted == [("L2",), ("L4",)]


def test_independent_of_session_time_zone(spark, golden):
    expected = _rows(golden[0].fact, *bk.FACT_COLUMNS)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            gds, lcc, _, lookups = fx.frames(spark)
            assert _rows(bk.BookingBuild(gds, lcc, lookups).fact, *bk.FACT_COLUMNS) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_independent_of_partitioning_and_row_order(spark, golden):
    expected = _rows(golden[0].fact, *bk.FACT_COLUMNS)
    gds, lcc, _, lookups = fx.frames(spark)
    shuffled = bk.BookingBuild(gds.repartition(5).orderBy("status"),
                               lcc.repartition(3).orderBy("state"), lookups)
    assert _rows(shuffled.fact, *bk.FACT_COLUMNS) == expected


def test_replayed_events_change_nothing(spark, golden):
    expected = _rows(golden[0].fact, *bk.FACT_COLUMNS)
    gds, lcc, _, lookups = fx.frames(spark)
    replayed = bk.BookingBuild(gds.unionByName(gds), lcc.unionByName(lcc).unionByName(lcc),
                               lookups)
    assert _rows(replayed.fact, *bk.FACT_COLUMNS) == expected
