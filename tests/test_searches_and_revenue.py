"""Search, revenue and payment-matching jobs against plain Python, on made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tripfold.operators.asof import asof_join
from tripfold.plans import jobs, searches, searches_sql
from tripfold.plans.payments import find_double_captures, match_orphaned_payments, one_error_apart
from tripfold.plans.revenue import find_unusual_fares
from tripfold.sources.schemas import PAYMENTS, SEARCH_LOGS
from tripfold.sources.tables import read_table

START = dt.datetime(2026, 5, 1)


def minutes(n: float) -> dt.datetime:
    return START + dt.timedelta(minutes=n)


def search(number: int, minute: float, visitor, route=("KHI", "DXB"), offers=3):
    return (number, minutes(minute).isoformat() + "Z", visitor, *route, dt.date(2026, 6, 1), 1, offers)


def test_a_pause_of_exactly_thirty_minutes_ends_a_session(spark):
    rows = [search(1, 0, 7), search(2, 29.99, 7, offers=0), search(2, 29.99, 7, offers=0), search(3, 59.99, 7),
            search(4, 70, 7, (None, "DXB")), search(5, 70, None)]
    # Visitor 8 never pauses, over two midnights.
    rows += [search(100 + i, 20 * i, 8, ("KHI", f"A{i % 3}")) for i in range(150)]
    found = {(r.visitor_id, r.session_start): tuple(r)[2:] for r in searches.search_sessions(
        spark.createDataFrame(rows, SEARCH_LOGS)).collect()}
    assert found == {(7, minutes(0)): (minutes(29.99), 2, 1, 1), (7, minutes(59.99)): (minutes(70), 2, 2, 0),
                     (8, minutes(0)): (minutes(20 * 149), 150, 3, 0)}


def test_asof_join_finds_the_newest_earlier_value_across_stretches(spark):
    draw = random.Random(3)
    left = [(i, draw.choice(["a", "a", "b", None]), minutes(draw.randint(0, 9000)) if i % 9 else None) for i in range(200)]
    right = [(draw.choice(["a", "b", "c", None]), (minutes(draw.randint(0, 9000)), i)) for i in range(60)]
    found = asof_join(spark.createDataFrame(left, "id int, key string, at timestamp"),
                      spark.createDataFrame(right, "key string, hit struct<at: timestamp, id: int>"), ["key"], "at", "hit")
    expected = {i: max((hit for other, hit in right if key is not None and other == key and at and hit[0] <= at), default=None)
                for i, key, at in left}
    assert {r.id: r.hit and tuple(r.hit) for r in found.collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_active_visitors_of_two_batches_equal_one_pass(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    logs = read_table(spark, path, "search_logs")
    early = F.coalesce(F.col("searched_at_utc") < "2026-12-01", F.lit(True))
    store = tempfile.mkdtemp(prefix="tripfold-visitors-")
    assert searches.active_visitors(spark, f"{store}/none").count() == 0
    for batch, rows in (("early", logs.where(early)), ("late", logs.where(~early)), ("late", logs.where(~early)),
                        ("again", logs.where(~early))):
        searches.record_visitors(rows, store, batch)
    assert_same(searches.active_visitors(spark, store), duck(path), searches_sql.ACTIVE_VISITORS_SQL)


def one_error(a: str, b: str) -> bool:
    """Whether one replaced, left out, added or swapped character turns ``a`` into ``b``."""
    if len(a) == len(b):
        differing = [i for i in range(len(a)) if a[i] != b[i]]
        return len(differing) == 1 or (len(differing) == 2 and differing[1] == differing[0] + 1
                                       and a[differing[0]] == b[differing[1]] and a[differing[1]] == b[differing[0]])
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_references_one_typing_error_apart_equal_brute_force(spark):
    draw = random.Random(4)
    texts = [sorted({"".join(draw.choices("aB ", k=draw.randint(0, 5))) for _ in range(120)}) for _ in range(2)]
    wrong, right = (spark.createDataFrame([(t,) for t in side], f"{name} string") for side, name in zip(texts, ("wrong", "right")))
    assert sorted(map(tuple, one_error_apart(wrong, right).collect())) == sorted(
        (a, b) for a in texts[0] for b in texts[1] if one_error(a, b))


def test_orphaned_payments_list_every_near_booking_once(spark):
    paid = spark.createDataFrame([("P1", "ABXD12", Decimal(10), "PKR"), ("P1", "ABXD12", Decimal(10), "PKR"),
                                  ("P2", None, Decimal(10), "PKR"), ("P3", "ZZZZ", Decimal(10), "PKR")],
                                 "payment_id string, booking_ref string, amount decimal(18,2), currency string")
    bookings = spark.createDataFrame([("ABCD12", Decimal(10), "AED"), ("ABCD12", Decimal(10), "PKR"), ("AXBD12", None, None),
                                      ("ABCD13", Decimal(10), "PKR")],
                                     "pnr string, fare_amount decimal(19,2), fare_currency string")
    assert sorted(map(tuple, match_orphaned_payments(paid, bookings).collect())) == [
        ("P1", "ABXD12", "ABCD12", True), ("P1", "ABXD12", "AXBD12", False)]


def test_a_capture_repeats_one_up_to_a_day_older(spark):
    def paid(name: str, minute: int, ref="R1", amount=5, status="CAPTURED"):
        return (name, ref, minutes(minute).isoformat(), Decimal(amount), "PKR", "card", status)

    rows = [paid("A", 10), paid("A", 10), paid("B", 1450), paid("C", 1450), paid("D", 2891), paid("E", 20, amount=6),
            paid("F", 30, status="REFUNDED"), paid("G", 10, None), paid("H", 11, None)]
    found = find_double_captures(spark.createDataFrame(rows, PAYMENTS)).collect()
    assert sorted((r.payment_id, r.previous_payment_id, r.seconds_after) for r in found) == [("B", "A", 86400), ("C", "B", 0)]


def test_unusual_fares_are_measured_against_the_thirty_dates_before(spark):
    draw = random.Random(6)
    rows = []
    for i in range(600):
        fare = draw.choice([90, 100, 110, 120] * 10 + [5000, 3])
        rows.append((f"B{i}", "f", "PK", draw.choice(["KHI", "LHE", None]), "DXB", False, "CONFIRMED" if i % 7 else "CANCELLED",
                     Decimal(fare), i % 4, START + dt.timedelta(days=draw.randint(0, 70))))
    priced = spark.createDataFrame(rows, "pnr string, source_feed string, carrier string, origin string, destination string, "
                                   "currency_was_defaulted boolean, canonical_status string, fare_amount_pkr decimal(38,8), "
                                   "pax_count bigint, booking_made_at timestamp")
    fares = defaultdict(list)
    for r in rows:
        if r[6] == "CONFIRMED" and r[3] and r[8]:
            fares[r[3]].append((r[9], float(r[7]) / r[8], r[0]))
    expected = {}
    for group in fares.values():
        for at, fare, name in group:
            earlier = sorted(f for other, f, _ in group if at - dt.timedelta(days=30) <= other < at)
            middles = {earlier[(len(earlier) - 1) // 2], earlier[len(earlier) // 2]} if earlier else set()
            if any(fare < usual / 10 or fare > usual * 10 for usual in middles):
                expected[name] = (middles, len(earlier))
    found = find_unusual_fares(priced).collect()
    assert found and {r.pnr for r in found} == set(expected)
    for r in found:
        middles, n = expected[r.pnr]
        assert r.usual_fare_per_pax in middles and r.compared_bookings == n


def test_published_relations_answer_sql(spark, data_root):
    path = os.path.join(data_root, "odd")
    counts = {r.relation: r.row_count for r in jobs.publish_sql_relations(spark, path).collect()}
    assert len(counts) == 13
    for name, job in (("stg_payments", jobs.stage_payments), ("int_gds_bookings_latest", jobs.gds_bookings_latest),
                      ("int_bookings_unioned", jobs.unified_bookings), ("int_bookings_fx_converted", jobs.priced_bookings),
                      ("int_payments_orphaned", jobs.orphaned_payments)):
        assert counts[name] == job(spark, path).count()
    confirmed = spark.sql("SELECT count_if(canonical_status = 'CONFIRMED') FROM int_bookings_local_departure").first()[0]
    assert confirmed == jobs.unified_bookings(spark, path).where("canonical_status = 'CONFIRMED'").count()
