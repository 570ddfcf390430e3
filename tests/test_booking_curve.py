"""Booking curves against builds as of each midnight, and forecasts against what came true.

All hand-written rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.fixtures import fare, frames, gds, lcc
from tripfold.plans import jobs
from tripfold.plans.bookings import BookingBuild
from tripfold.plans.curves import booking_curve, booking_versions, forecast_net_bookings
from tripfold.plans.history import build_as_of

FLIGHT = ("PK100", "KHI", "ISB", "2026-06-10T12:00:00")
LATER = ("PK100", "KHI", "ISB", "2026-06-12T12:00:00")
FARE = fare("100", "0", "PKR")


def build(spark, gds_rows, lcc_rows=()):
    gds_raw, lcc_raw, _, lookups = frames(spark, gds_rows=gds_rows, lcc_rows=list(lcc_rows))
    return BookingBuild(gds_raw, lcc_raw, lookups)


def counts(curve):
    return {(r.departure_date_local.day, r.days_before): r.net_confirmed_bookings for r in curve.collect()}


def test_cancelled_and_moved_bookings_leave_the_curve(spark):
    rows = [gds("A", "2026-05-01T10:00:00Z", "HK", "Q3", 1, FARE, flat=FLIGHT),
            gds("A", "2026-06-05T10:00:00Z", "XX", "Q3", 1, FARE, flat=FLIGHT),
            gds("B", "2026-06-03T00:00:00Z", "HK", "Q3", 1, FARE, flat=FLIGHT),
            gds("B", "2026-06-08T10:00:00Z", "HK", "Q3", 1, FARE, flat=LATER),
            gds("C", None, "HK", "Q3", 1, FARE, flat=FLIGHT)]
    # B was made at midnight seven days ahead, so it is not yet known there.
    expected = {(10, 90): 1, (10, 60): 1, (10, 30): 2, (10, 14): 2, (10, 7): 2, (10, 3): 2, (10, 1): 1, (10, 0): 1,
                (12, 3): 1, (12, 1): 1, (12, 0): 1}
    assert counts(booking_curve(booking_versions(build(spark, rows + rows)))) == expected


def test_references_without_a_value_keep_one_version_at_a_time(spark):
    departs = 1781080000
    rows = [lcc(None, 1777615200 + day * 86400, "CONFIRMED", "N6", 1, "9", "AED", "KHI-ISB", departs) for day in range(3)]
    assert set(counts(booking_curve(booking_versions(build(spark, [], rows)))).values()) == {1}


def test_curve_equals_builds_over_the_events_known_at_each_midnight(spark, data_root):
    columns = ["airline_code", "departure_date_local", "days_before", "net_confirmed_bookings", "net_pax",
               "net_revenue_pkr"]
    for tables, midnight in (("odd", "2026-08-01"), ("sf0.001", "2026-06-15")):
        whole = jobs.booking_build(spark, f"{data_root}/{tables}")
        at = F.lit(midnight).cast("date")
        curve = booking_curve(booking_versions(whole), range(0, 120, 7))
        own = curve.where(F.date_sub("departure_date_local", F.col("days_before").cast("int")) == at)
        known = build_as_of(whole, f"{midnight}T00:00:00Z").fact.withColumn(
            "days_before", F.date_diff("departure_date_local", at).cast("bigint"))
        expected = known.where(F.col("days_before").isin(list(range(0, 120, 7))))
        found = {tuple(r) for r in own.select(columns).collect()}
        assert found and found == {tuple(r) for r in expected.select(columns).collect()}


def test_forecast_adds_what_earlier_departures_gained(spark):
    """Each earlier departure has one booking made long before and one made the day before."""
    rows = []
    for day in range(1, 11):
        flight = ("PK100", "KHI", "ISB", f"2026-06-{day:02}T12:00:00")
        eve = dt.date(2026, 6, day) - dt.timedelta(2)
        rows += [gds(f"E{day}", "2026-04-01T10:00:00Z", "HK", "Q3", 1, FARE, flat=flight),
                 gds(f"L{day}", f"{eve}T10:00:00Z", "HK", "Q3", 1, FARE, flat=flight)]
    rows.append(gds("N", "2026-06-01T10:00:00Z", "HK", "Q3", 1, FARE, flat=("PK1", "KHI", "ISB", "2026-06-13T12:00:00")))
    known = build(spark, rows)
    forecast = forecast_net_bookings(known.fact, booking_versions(known), "2026-06-11", "2026-06-13", learned_days=10)
    assert [tuple(r)[1:] for r in forecast.orderBy("departure_date_local").collect()] == [
        (dt.date(2026, 6, 11), 0, 0.0), (dt.date(2026, 6, 12), 0, 0.0), (dt.date(2026, 6, 13), 1, 2.0)]


def test_forecast_is_closer_than_bookings_on_hand(spark, data_root):
    forecast = jobs.forecast_net_bookings(spark, f"{data_root}/sf0.01")
    actual = jobs.net_bookings_fact(spark, f"{data_root}/sf0.01")
    true = F.coalesce("net_confirmed_bookings", F.lit(0))
    total, expected, missed, missed_on_hand, least = (
        forecast.join(actual, ["airline_code", "departure_date_local"], "left")
        .agg(F.sum(true), F.sum("forecast_bookings"), F.sum(F.abs(true - F.col("forecast_bookings"))),
             F.sum(F.abs(true - F.col("bookings_on_hand"))), F.min("forecast_bookings")).first())
    assert least >= 0 and abs(expected - total) < 0.1 * total and missed < missed_on_hand
