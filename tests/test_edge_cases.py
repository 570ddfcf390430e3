"""Edge cases of the booking and payment rules, each on a few made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from tests import fixtures as fx
from tripfold.functions import first_segment, leg_count, normalize_epoch, parse_instant, split_route
from tripfold.operators.checks import check_composite_unique
from tripfold.operators.enrich import money_at_rate
from tripfold.plans import bookings as bk
from tripfold.plans import payments as pay
from tripfold.plans import quality as q
from tripfold.sources.schemas import GDS_BOOKINGS


def _build(spark, **kw):
    gds, lcc, payments, lookups = fx.frames(spark, **kw)
    return bk.BookingBuild(gds, lcc, lookups), payments, lookups


def test_tie_on_event_time_has_one_winner_under_any_partitioning(spark):
    rows = [fx.gds("T1", "2026-05-01T10:00:00Z", "HK", "Q3", 1, fx.fare("100", "1", "PKR")),
            fx.gds("T1", "2026-05-01T10:00:00Z", "XX", "Q3", 1, fx.fare("100", "1", "PKR")),
            fx.gds("T1", "2026-05-01T10:00:00Z", "HK", "Q3", 2, fx.fare("900", "1", "PKR"))]
    gds = spark.createDataFrame(rows, GDS_BOOKINGS)
    winners = set()
    for parts in (1, 2, 3):
        w = bk.gds_winners(bk.stage_gds_bookings(gds.repartition(parts))).collect()[0]
        winners.add((w.status, w.fare_base, w.pax_count))
    # The greatest raw status wins the tie, then the greatest fare.
    assert winners == {("XX", D("100"), 1)}


def test_money_keeps_eight_decimals(spark):
    df = spark.range(1).select(money_at_rate(F.lit(D("1.01")), F.lit(D("1.234567"))).alias("v"))
    assert df.collect()[0].v == D("1.24691267")


def test_itinerary_fields(spark):
    rows = [
        # first leg has no origin: the next leg's origin is used
        fx.gds("SG1", "2026-05-01T10:00:00Z", "HK", "Q3", 1, fx.fare("1", "1", "PKR"), segments=[
            fx.seg(1, "AB1", None, "DXB", "2026-06-01T10:00:00"),
            fx.seg(2, "AB2", "DXB", "LHR", "2026-06-02T10:00:00")]),
        # flat values and two segments: flat values win, two legs counted
        fx.gds("SG2", "2026-05-01T10:00:00Z", "HK", "Q3", 1, fx.fare("1", "1", "PKR"),
               flat=("FL1", "KHI", "ISB", "2026-06-03T10:00:00"), segments=[
                   fx.seg(1, "AB1", "LHE", "DXB", "2026-06-01T10:00:00"),
                   fx.seg(2, "AB2", "DXB", "LHR", "2026-06-02T10:00:00")]),
        fx.gds("SG3", "2026-05-01T10:00:00Z", "HK", "Q3", 1, fx.fare("1", "1", "PKR"), segments=[]),
        fx.gds("SG4", "2026-05-01T10:00:00Z", "HK", "Q3", 1, fx.fare("1", "1", "PKR")),
    ]
    staged = {r.pnr: r for r in bk.stage_gds_bookings(
        spark.createDataFrame(rows, GDS_BOOKINGS)).collect()}
    assert staged["SG1"].origin == "DXB" and staged["SG1"].flight_no == "AB1"
    assert staged["SG1"].leg_count == 2
    assert (staged["SG2"].flight_no, staged["SG2"].origin, staged["SG2"].leg_count) == ("FL1", "KHI", 2)
    assert staged["SG2"].departure_local_raw == dt.datetime(2026, 6, 3, 10, 0)
    assert staged["SG3"].leg_count == 1 and staged["SG4"].leg_count == 1


def test_column_helpers(spark):
    df = spark.createDataFrame(
        [(100000000000, "KHI"), (100000000001, "KHI-DXB-LHR"), (5, "khi-dxb")],
        "raw long, route string")
    out = df.select(normalize_epoch("raw").alias("e"), split_route("route", 1).alias("o"),
                    split_route("route", 2).alias("d")).collect()
    assert [(r.e, r.o, r.d) for r in out] == [
        (100000000000, "KHI", ""), (100000000, "KHI", "DXB"), (5, "khi", "dxb")]
    seg = spark.createDataFrame([([(3, "c"), (1, None), (2, "b"), (2, "a")],)],
                                "s array<struct<seq:bigint,origin:string>>")
    r = seg.select(first_segment("s", "origin").alias("f"), leg_count("s").alias("n")).collect()[0]
    assert (r.f, r.n) == ("a", 4)


def test_event_time_without_offset_is_utc_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Karachi")
        df = spark.createDataFrame([("2026-05-01 10:00:00",), ("2026-05-01T10:00:00Z",),
                                    ("2026-05-01T15:00:00+05:00",)], "s string")
        secs = {r.t for r in df.select(F.unix_seconds(parse_instant("s")).alias("t")).collect()}
        assert secs == {1777629600}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_same_reference_unknown_carrier_keeps_both_copies(spark):
    gds = [fx.gds("UK1", "2026-05-01T10:00:00Z", "HK", "X9", 1, fx.fare("100", "0", "PKR"),
                  flat=("X1", "KHI", "ISB", "2026-06-10T10:00:00"))]
    lcc = [fx.lcc("UK1", 1777629600, "CONFIRMED", "X9", 1, "100", "PKR", "KHI-ISB", 1781100000)]
    build, _, lookups = _build(spark, gds_rows=gds, lcc_rows=lcc, payment_rows=[])
    assert build.unified.count() == 2
    assert [r.pnr for r in q.check_no_cross_feed_duplicates(build.unified).collect()] == ["UK1"]
    assert q.check_fact_airline_exists(build.fact, lookups.airlines).count() >= 1


def test_both_copies_in_the_wrong_feed_vanish_and_payments_become_orphans(spark):
    gds = [fx.gds("WF1", "2026-05-01T10:00:00Z", "HK", "N6", 1, fx.fare("100", "0", "PKR"),
                  flat=("X1", "KHI", "ISB", "2026-06-10T10:00:00"))]
    lcc = [fx.lcc("WF1", 1777629600, "CONFIRMED", "Q3", 1, "100", "PKR", "KHI-ISB", 1781100000)]
    payments = [fx.pay("p1", "WF1", "100", "PKR", "CAPTURED")]
    build, raw_pay, _ = _build(spark, gds_rows=gds, lcc_rows=lcc, payment_rows=payments)
    assert build.unified.count() == 0
    orphans = pay.orphan_payments(pay.stage_payments(raw_pay), build.unified)
    assert [r.payment_id for r in orphans.collect()] == ["p1"]


def test_payments_without_booking_equal_the_orphans(spark):
    lcc = [fx.lcc("K1", 1777629600, "CONFIRMED", "Q3", 1, "100", "PKR", "KHI-ISB", 1781100000)]
    payments = [fx.pay(f"p{i}", ref, "100", "PKR", "CAPTURED") for i, ref in enumerate(["K1", None, "K2", "K2", "k1", None, ""])]
    build, raw, _ = _build(spark, gds_rows=[], lcc_rows=lcc, payment_rows=payments + payments[2:3])
    staged, unknown = pay.stage_payments(raw), pay.unknown_references(raw, build.unified)
    assert sorted(r.booking_ref for r in unknown.collect()) == ["", "K2", "k1"]
    got, want = pay.payments_without_booking(staged, unknown), pay.orphan_payments(staged, build.unified)
    assert got.columns == want.columns and got.count() == 7
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_feeds_of_a_reference_are_counted_after_one_shuffle(spark):
    rows = spark.createDataFrame([("A", "gds"), ("A", "lcc"), ("B", "gds"), ("B", "gds")], "pnr string, source_feed string")
    found = q.check_no_cross_feed_duplicates(rows)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [tuple(r) for r in found.collect()] == [("A", 2)]


def test_gds_carrier_only_in_lcc_feed_is_kept(spark):
    lcc = [fx.lcc("K1", 1777629600, "CONFIRMED", "Q3", 1, "100", "PKR", "KHI-ISB", 1781100000)]
    build, _, _ = _build(spark, gds_rows=[], lcc_rows=lcc, payment_rows=[])
    assert build.unified.count() == 1


def test_unmapped_latest_status_leaves_the_fact(spark):
    gds = [fx.gds("M1", "2026-05-01T10:00:00Z", "HK", "Q3", 1, fx.fare("100", "0", "PKR"),
                  flat=("X1", "KHI", "ISB", "2026-06-10T10:00:00")),
           fx.gds("M1", "2026-05-02T10:00:00Z", "hk", "Q3", 1, fx.fare("100", "0", "PKR"),
                  flat=("X1", "KHI", "ISB", "2026-06-10T10:00:00"))]
    build, _, _ = _build(spark, gds_rows=gds, lcc_rows=[], payment_rows=[])
    assert build.fact.count() == 0
    assert build.unified.collect()[0].canonical_status is None


def test_missing_rate_counts_without_revenue(spark):
    gds = [fx.gds("R1", "2026-05-01T10:00:00Z", "HK", "Q3", 1, fx.fare("100", "0", "GBP"),
                  flat=("X1", "KHI", "ISB", "2026-06-10T10:00:00")),
           fx.gds("R2", "2026-05-01T10:00:00Z", "HK", "Q3", 1, fx.fare("100", None, "PKR"),
                  flat=("X1", "KHI", "ISB", "2026-06-10T10:00:00"))]
    build, raw_pay, lookups = _build(spark, gds_rows=gds, lcc_rows=[], payment_rows=[])
    fact = build.fact.collect()[0]
    assert (fact.net_confirmed_bookings, fact.net_revenue_pkr) == (2, None)
    priced = {r.pnr: r for r in build.priced.collect()}
    assert priced["R1"].fx_rate_missing and priced["R1"].fare_amount_pkr is None
    # A NULL tax nulls the fare but a rate was found.
    assert priced["R2"].fare_amount is None and not priced["R2"].fx_rate_missing
    assert [r.pnr for r in q.check_fx_complete(build.priced).collect()] == ["R1"]
    recon = pay.reconcile_payments(build.priced, pay.payment_rollup(raw_pay), lookups.fx_rates)
    assert recon.count() == 0
    assert q.check_fact_not_null(build.fact).count() == 1


def test_duplicate_rate_key_doubles_the_booking_and_is_reported(spark):
    rates = fx.FX_ROWS + [(dt.date(2026, 5, 1), "PKR", D("1.000000"))]
    gds = [fx.GDS_ROWS[0]]
    build, _, lookups = _build(spark, gds_rows=gds, lcc_rows=[], payment_rows=[], fx_rows=rates)
    assert build.fact.collect()[0].net_confirmed_bookings == 2
    assert check_composite_unique(lookups.fx_rates, ["currency", "rate_date"]).count() == 1


def test_unknown_lcc_origin_gives_null_date(spark):
    lcc = [fx.lcc("N1", 1777629600, "CONFIRMED", "N6", 1, "100", "PKR", "ZZZ-ISB", 1781100000)]
    build, _, _ = _build(spark, gds_rows=[], lcc_rows=lcc, payment_rows=[])
    row = build.fact.collect()[0]
    assert row.departure_date_local is None
    assert q.check_fact_not_null(build.fact).count() == 1
    assert q.check_timezone_coverage(build.priced).count() == 1


def test_settlement_tolerance_boundary(spark):
    lcc = [fx.lcc("B1", 1777629600, "CONFIRMED", "N6", 1, "100.00", "PKR", "KHI-ISB", 1781100000),
           fx.lcc("B2", 1777629600, "CONFIRMED", "N6", 1, "100.00", "PKR", "KHI-ISB", 1781100000)]
    payments = [fx.pay("p1", "B1", "101.00", "PKR", "CAPTURED"),
                fx.pay("p2", "B2", "101.01", "PKR", "CAPTURED")]
    build, raw_pay, lookups = _build(spark, gds_rows=[], lcc_rows=lcc, payment_rows=payments)
    recon = pay.reconcile_payments(build.priced, pay.payment_rollup(raw_pay), lookups.fx_rates)
    assert [r.booking_ref for r in pay.check_settlement_tolerance(recon).collect()] == ["B2"]


def test_settles_at_the_greatest_payment_currency(spark):
    lcc = [fx.lcc("C1", 1777629600, "CONFIRMED", "N6", 1, "100", "AED", "KHI-ISB", 1781100000)]
    payments = [fx.pay("p1", "C1", "100", "AED", "CAPTURED"),
                fx.pay("p2", "C1", "100", "USD", "FAILED")]
    build, raw_pay, lookups = _build(spark, gds_rows=[], lcc_rows=lcc, payment_rows=payments)
    recon = pay.reconcile_payments(build.priced, pay.payment_rollup(raw_pay), lookups.fx_rates)
    assert recon.collect()[0].net_settled_pkr == D("28050")  # 100 x USD 280.5
    mixed = pay.check_mixed_payment_currencies(raw_pay).collect()
    assert [(r.booking_ref, r.currencies, r.chosen_currency) for r in mixed] == [("C1", 2, "USD")]


def test_leak_checks_fire_on_a_fact_built_without_the_status_filter(spark):
    build, _, _ = _build(spark)
    unfiltered = (build.priced.groupBy(F.col("carrier").alias("airline_code"),
                                       "departure_date_local")
                  .agg(F.count(F.lit(1)).alias("net_confirmed_bookings")))
    assert q.check_no_cancelled_leak(build.priced, unfiltered).count() == 1
    assert q.check_no_pending_leak(build.priced, unfiltered).count() == 1
    assert q.check_no_cancelled_leak(build.priced, build.fact).count() == 0


def test_staging_checks_fire_on_dirty_lookups(spark):
    airlines = fx.AIRLINE_ROWS + [("Q3", "Duplicate", "gds_bookings"), (None, "No code", None)]
    build, raw_pay, lookups = _build(spark, airline_rows=airlines)
    dup = q.check_lookup_codes_unique(lookups.airports, lookups.airlines).collect()
    assert [(r.table_name, r.code, r.n_rows) for r in dup] == [("airlines", "Q3", 2)]
    nulls = {(r.table_name, r.column_name): r.null_rows for r in q.check_staging_not_null(
        raw_pay, build.gds_raw, build.lcc_raw, lookups.airports, lookups.airlines).collect()}
    assert len(nulls) == 6 and nulls[("airlines", "airline_code")] == 1
