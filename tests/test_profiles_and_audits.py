"""Profiles and audits against rows worked out by hand.

The golden case is extended by made-up events with NULLs, unmapped statuses and
values that lie exactly on a boundary.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tests import fixtures as fx
from tripfold.plans import bookings as bk
from tripfold.plans import payments as pay
from tripfold.plans import profiles
from tripfold.plans.quality import check_fx_calendar_gaps

GDS_ROWS = fx.GDS_ROWS + [
    # Both itinerary shapes; the event comes ten hours after the departure at 15:00 UTC.
    fx.gds("G5", "2026-05-03 01:00:00", "ZZ", "Q3", None, fx.fare(None, None, None),
           flat=("PK9", "KHI", "ISB", "2026-05-02T20:00:00"), segments=[fx.seg(1, "PK9", "KHI", "ISB", "2026-05-02T20:00:00")]),
    fx.gds("G6", None, "HK", "Q3", 1, fx.fare("1", "0", "PKR"), segments=[]),
    # The event and the departure fall on the same second.
    fx.gds("G7", "2026-05-02T15:00:00Z", "HK", "Q3", 1, fx.fare("1", "0", "PKR"), flat=("PK9", "KHI", "ISB", "2026-05-02T20:00:00")),
]
LCC_ROWS = fx.LCC_ROWS + [
    # The greatest departure that still counts as seconds.
    fx.lcc("L9", 1777620000, "ON_HOLD", "N6", 1, None, None, "KHI", 100_000_000_000),
    fx.lcc("G1", 1777620000, "ON_HOLD", None, 1, None, "PKR", "KHI-ISB", 1781118000, flight="PK100"),
]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def may(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 5, day, hour, minute)


@pytest.fixture(scope="module")
def build(spark):
    gds, lcc, _, lookups = fx.frames(spark, gds_rows=GDS_ROWS, lcc_rows=LCC_ROWS)
    return bk.BookingBuild(gds, lcc, lookups)


def test_feed_profiles(build):
    assert rows(profiles.profile_gds_feed(build.gds_raw)) == [(10, 8, 7, 3, 1, may(1, 9), may(3, 1))]
    assert rows(profiles.profile_lcc_feed(build.lcc_raw)) == [(8, 7, 3, 1, may(1, 5), may(2, 12, 5))]


def test_payment_profile_counts_repeated_ids_and_missing_references(spark):
    again = fx.pay("pay08", None, "100", "AED", "REFUNDED", ts="2026-05-03 11:00:00")
    payments = fx.frames(spark, payment_rows=[*fx.PAYMENT_ROWS, again])[2]
    assert rows(profiles.profile_payments(payments)) == [
        ("CAPTURED", 9, 8, 9, D("161729.00"), may(3, 10), may(3, 10)),
        ("FAILED", 1, 1, 1, D("130.00"), may(3, 10), may(3, 10)),
        ("REFUNDED", 3, 2, 2, D("22200.00"), may(3, 10), may(3, 11))]


def test_copies_in_both_feeds_agree_only_where_both_have_a_value(build):
    assert rows(profiles.cross_feed_overlap(build.unioned)) == [
        ("D1", "CONFIRMED", "CONFIRMED", True, False, True), ("G1", "CONFIRMED", None, False, True, False)]


def test_repairs_and_unmapped_statuses(build):
    assert rows(profiles.lcc_repair_audit(build.lcc_latest_wide)) == [("CONFIRMED", 5, 1, 2), (None, 2, 0, 1)]
    assert rows(profiles.unmapped_status_report(build.gds_latest_wide, build.lcc_latest_wide)) == [
        ("gds_bookings", "ZZ", 1), ("lcc_bookings", "ON_HOLD", 2)]


def test_only_states_after_the_departure_are_late(build):
    late = profiles.late_state_changes(build.priced)
    assert rows(late) == [("G5", "gds_bookings", None, dt.date(2026, 5, 2), may(3, 1))]


def test_calendar_gaps_lie_inside_a_currencys_own_range(spark):
    rates = spark.createDataFrame(
        [(may(day).date(), currency, D(1)) for day, currency in ((1, "USD"), (4, "USD"), (2, "AED"), (3, "AED"), (9, "GBP"))],
        "rate_date date, currency string, pkr_per_unit decimal(18,6)")
    assert rows(check_fx_calendar_gaps(rates)) == [("USD", may(2).date()), ("USD", may(3).date())]


def test_cash_is_converted_at_the_date_of_each_payment(spark):
    gds, lcc, payments, lookups = fx.frames(spark, payment_rows=[
        fx.pay("c1", "G2", "130", "USD", "CAPTURED", "2026-05-02T10:00:00Z"),
        fx.pay("c2", "L1", "400", "AED", "CAPTURED", "2026-05-01T23:59:59Z"),
        fx.pay("c3", "L1", "100", "AED", "REFUNDED", "2026-05-02T00:00:00Z"),
        fx.pay("c4", "G1", "45000", "PKR", "CAPTURED", "2026-05-03T00:00:00Z"),
        fx.pay("c5", "D1", "33000", "PKR", "FAILED", "2026-05-02T10:00:00Z")])
    priced = bk.BookingBuild(gds, lcc, lookups).priced
    recon = pay.reconcile_payments(priced, pay.payment_rollup(payments), lookups.fx_rates)
    cash = {r.booking_ref: (r.cash_settled_pkr, r.cash_difference_pkr) for r in
            pay.cash_reconciliation(recon, pay.stage_payments(payments), lookups.fx_rates).collect()}
    assert cash == {"G2": (36530, 65), "L1": (22850, -7650), "G1": (None, None), "D1": (0, -33000),
                    "L2": (0, -15000), "L3": (0, -22875), "L4": (0, -200)}
    assert rows(pay.confirmed_not_captured(recon)) == [
        ("D1", "gds_bookings", D(33000)), ("L2", "lcc_bookings", D(15000)), ("L3", "lcc_bookings", D(22875)),
        ("L4", "lcc_bookings", D(200))]
