"""Hand-worked cases for status history, restated facts, demand, refunds and rates.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tripfold.plans.demand import look_to_book, timezone_gap_causes
from tripfold.plans.history import fact_restatement, status_steps
from tripfold.plans.payments import refunds_owed, restate_defaulted_currencies
from tripfold.plans.rates import check_fx_rate_positive, corrected_rates

DAY, NEXT_DAY = dt.date(2026, 5, 1), dt.date(2026, 5, 2)


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 5, 1, hour)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_equal_neighbours_are_one_step_and_unmapped_is_a_state(spark):
    events = spark.createDataFrame(
        [("A", at(1), "HK", "CONFIRMED"), ("A", at(2), "TK", "CONFIRMED"), ("A", at(2), "TK", "CONFIRMED"),
         ("A", at(3), "??", None), ("A", at(4), "!!", None), ("A", at(9), "XX", "CANCELLED"),
         ("B", None, "??", None), ("B", at(5), "HK", "CONFIRMED")],
        "pnr string, at timestamp, raw_status string, canonical_status string")
    departures = spark.createDataFrame([("A", at(8)), ("B", None)], "pnr string, departure timestamp")
    assert rows(status_steps(events, departures, "gds_bookings")) == sorted([
        ("A", "gds_bookings", 1, "CONFIRMED", at(1), False),
        ("A", "gds_bookings", 2, None, at(3), False),
        ("A", "gds_bookings", 3, "CANCELLED", at(9), True),
        ("B", "gds_bookings", 1, None, None, None),
        ("B", "gds_bookings", 2, "CONFIRMED", at(5), None)], key=repr)


def test_restated_slices_cover_missing_sides_and_null_airlines(spark):
    schema = ("airline_code string, departure_date_local date, net_confirmed_bookings bigint, "
              "net_pax bigint, net_revenue_pkr decimal(38,8)")
    reported = spark.createDataFrame([("PK", DAY, 2, 3, Decimal(10)), (None, DAY, 1, None, None),
                                      ("EK", DAY, 1, 1, Decimal(5))], schema)
    current = spark.createDataFrame([("PK", DAY, 2, 3, Decimal(10)), (None, DAY, 1, 4, None),
                                     ("PK", NEXT_DAY, 9, 9, Decimal(9))], schema)
    assert rows(fact_restatement(reported, current, "2026-05-02")) == sorted([
        (None, DAY, 1, 1, None, 4, None, None),
        ("EK", DAY, 1, 0, 1, None, Decimal("5.00000000"), None)], key=repr)


def test_newest_usable_update_settles_a_repeated_rate(spark):
    rates = spark.createDataFrame([(DAY, "USD", Decimal(280)), (DAY, "USD", Decimal(281)),
                                   (DAY, "AED", Decimal(76)), (DAY, "GBP", Decimal(350))],
                                  "rate_date date, currency string, pkr_per_unit decimal(18,6)")
    updates = spark.createDataFrame(
        [(DAY, "USD", Decimal(282), at(1)), (DAY, "USD", Decimal(283), at(2)), (DAY, "USD", Decimal(0), at(3)),
         (DAY, "AED", Decimal(-76), at(1)), (NEXT_DAY, "SAR", Decimal(74), at(1))],
        "rate_date date, currency string, pkr_per_unit decimal(18,6), received_at timestamp")
    once = corrected_rates(rates, updates)
    want = [("AED", 76, DAY), ("GBP", 350, DAY), ("SAR", 74, NEXT_DAY), ("USD", 283, DAY)]
    assert sorted((r.currency, int(r.pkr_per_unit), r.rate_date) for r in once.collect()) == want
    assert rows(corrected_rates(once, updates)) == rows(once)
    bad = check_fx_rate_positive({"rates": rates, "updates": updates})
    assert sorted((r.table_name, r.currency) for r in bad.collect()) == [("updates", "AED"), ("updates", "USD")]


def test_refunds_owed_keep_currencies_apart_and_need_every_copy_cancelled(spark):
    unified = spark.createDataFrame([("A", "CANCELLED"), ("B", "CANCELLED"), ("B", None), ("C", "CANCELLED")],
                                    "pnr string, canonical_status string")
    payments = spark.createDataFrame(
        [("1", "A", Decimal(100), "PKR", "CAPTURED"), ("1", "A", Decimal(100), "PKR", "CAPTURED"),
         ("2", "A", Decimal(30), "PKR", "REFUNDED"), ("3", "A", Decimal(70), "AED", "REFUNDED"),
         ("4", "B", Decimal(50), "PKR", "CAPTURED"), ("5", "C", Decimal(50), None, "CAPTURED"),
         ("6", "C", None, None, "REFUNDED"), (None, "D", Decimal(1), "PKR", "CAPTURED")],
        "payment_id string, booking_ref string, amount decimal(18,2), currency string, status string")
    assert rows(refunds_owed(payments, unified)) == [
        ("A", "PKR", Decimal("100.00"), Decimal("30.00"), Decimal("70.00")),
        ("C", None, Decimal("50.00"), Decimal("0.00"), Decimal("50.00"))]


def test_defaulted_fares_take_the_one_currency_that_was_paid(spark):
    priced = spark.createDataFrame(
        [(ref, "PK", Decimal(100), "CONFIRMED", True, at(1), Decimal(1), Decimal(100)) for ref in "ABC"],
        "pnr string, carrier string, fare_amount decimal(19,2), canonical_status string, "
        "currency_was_defaulted boolean, booking_made_at timestamp, pkr_per_unit decimal(18,6), "
        "fare_amount_pkr decimal(38,8)")
    payments = spark.createDataFrame(
        [("A", Decimal(100), "AED", "CAPTURED"), ("A", Decimal(100), None, "CAPTURED"),
         ("A", Decimal(99), "USD", "CAPTURED"), ("B", Decimal(100), "AED", "CAPTURED"),
         ("B", Decimal(100), "USD", "CAPTURED"), ("C", Decimal(100), "AED", "FAILED")],
        "booking_ref string, amount decimal(18,2), currency string, status string")
    rates = spark.createDataFrame([(DAY, "AED", Decimal(76))],
                                  "rate_date date, currency string, pkr_per_unit decimal(18,6)")
    got = restate_defaulted_currencies(priced, payments, rates).collect()
    assert sorted((r.pnr, r.paid_currency, r.restated_fare_pkr) for r in got) == [
        ("A", "AED", Decimal(7600)), ("B", None, None), ("C", None, None)]


def test_searches_meet_bookings_and_gaps_are_explained(spark):
    searches = spark.createDataFrame(
        [(1, 7, "KHI", DAY), (1, 7, "KHI", DAY), (2, None, "KHI", DAY), (3, 7, None, DAY), (4, 8, "khi", DAY),
         (5, 8, "LON", DAY)],
        "search_id bigint, visitor_id bigint, origin string, departure_date date")
    unified = spark.createDataFrame(
        [("KHI", "gds_bookings", at(1), "CONFIRMED"), (None, "gds_bookings", at(1), "CONFIRMED"),
         ("SKZ", "gds_bookings", at(1), "CANCELLED")],
        "origin string, source_feed string, departure timestamp, canonical_status string").selectExpr(
        "*", "CAST(departure AS timestamp_ntz) AS departure_local_raw",
        "CAST(NULL AS timestamp) AS departure_utc_normalized")
    airports = spark.createDataFrame([("KHI", "Asia/Karachi"), ("SKZ", None)], "iata_code string, timezone string")
    codes = spark.createDataFrame([("KHI",), ("SKZ",), ("LON",)], "location_code string")
    assert rows(look_to_book(searches, unified, airports)) == sorted([
        ("KHI", DAY, 2, 1, 1, 0.5), (None, DAY, 1, 1, 1, 1.0), ("khi", DAY, 1, 1, 0, 0.0),
        ("LON", DAY, 1, 1, 0, 0.0)], key=repr)
    assert rows(timezone_gap_causes(unified, searches, airports, codes)) == sorted([
        (None, "bad_text", 1, 1), ("khi", "bad_text", 0, 1), ("LON", "lookup_missing", 0, 1),
        ("SKZ", "zone_missing", 1, 0)], key=repr)
