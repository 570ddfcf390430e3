"""Randomised comparisons with plain-Python versions of the same rules."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests import fixtures as fx
from tripfold.functions import first_segment, leg_count
from tripfold.operators.latest import latest_state
from tripfold.operators.lookups import dedup_cross_feed, dedup_feed_pair
from tripfold.plans import bookings as bk


def _random_segment_arrays():
    rng = random.Random(7)
    arrays = []
    for _ in range(600):
        n = rng.choice([0, 1, 2, 3, 5, 12])
        arr = [(rng.choice([None, 1, 2, 3, 4]), rng.choice([None, "KHI", "DXB", "LHR", "ISB"]))
               for _ in range(n)]
        arrays.append(rng.choice([None, arr]) if n == 0 else arr)
    return arrays


def _python_first(arr):
    if not arr:
        return None
    cands = [(seq, v) for seq, v in arr if seq is not None and v is not None]
    return min(cands)[1] if cands else None


def test_first_segment_and_leg_count_against_python(spark):
    arrays = _random_segment_arrays()
    df = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)],
                               "i int, s array<struct<seq:bigint,origin:string>>")
    got = {r.i: (r.f, r.n) for r in df.select(
        "i", first_segment("s", "origin").alias("f"), leg_count("s").alias("n")).collect()}
    for i, arr in enumerate(arrays):
        assert got[i] == (_python_first(arr), max(len(arr or []), 1)), arr


def test_latest_state_matches_python(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(3000):
        rows.append((f"K{rng.randrange(300)}", rng.choice([None, *range(20)]),
                     rng.choice([None, "A", "B", "C"]), rng.choice([None, *range(5)])))
    df = spark.createDataFrame(rows, "k string, ts int, status string, v int")
    got = {r.k: (r.ts, r.status, r.v, r.first) for r in latest_state(
        df, "k", ["ts", "status"], ["ts", "status", "v"], first_seen=("ts", "first")).collect()}

    def order(r):
        # descending with NULLs losing, field by field
        return tuple((x is not None, x if x is not None else 0) for x in r[1:])

    want = {}
    for r in rows:
        best = want.get(r[0])
        if best is None or order(r) > order(best):
            want[r[0]] = r
    firsts = {}
    for r in rows:
        if r[1] is not None:
            firsts[r[0]] = min(firsts.get(r[0], r[1]), r[1])
    assert got == {k: (w[1], w[2], w[3], firsts.get(k)) for k, w in want.items()}


def test_pair_dedup_equals_the_union_rule(spark):
    gds, lcc, _, lookups = fx.frames(spark)
    extra_gds = [fx.gds("UK1", "2026-05-01T10:00:00Z", "HK", "X9", 1, fx.fare("1", "0", "PKR")),
                 fx.gds("WF1", "2026-05-01T10:00:00Z", "HK", "N6", 1, fx.fare("1", "0", "PKR"))]
    extra_lcc = [fx.lcc("UK1", 1777629600, "CONFIRMED", "X9", 1, "1", "PKR", "KHI-ISB", 1),
                 fx.lcc("WF1", 1777629600, "CONFIRMED", "Q3", 1, "1", "PKR", "KHI-ISB", 1)]
    gds, lcc, _, lookups = fx.frames(spark, gds_rows=fx.GDS_ROWS + extra_gds,
                                     lcc_rows=fx.LCC_ROWS + extra_lcc)
    build = bk.BookingBuild(gds, lcc, lookups)
    g, lc = bk.conform_feeds(build.gds_latest, build.lcc_latest)
    pair = dedup_feed_pair(g, lc, lookups.airlines)
    single = dedup_cross_feed(g.unionByName(lc), lookups.airlines)
    key = F.concat_ws("|", "pnr", "source_feed")
    assert sorted(r[0] for r in pair.select(key).collect()) == sorted(
        r[0] for r in single.select(key).collect())


def test_hot_reference_with_a_third_of_all_events(spark):
    # One made-up reference replayed by a stuck poller holds a third of the rows.
    rng = random.Random(3)
    rows = [("HOT", 1000 + rng.randrange(50), rng.choice(["A", "B"]), rng.randrange(3))
            for _ in range(4000)]
    rows += [(f"K{i % 900}", rng.randrange(2000), rng.choice(["A", "B"]), rng.randrange(3))
             for i in range(8000)]
    df = spark.createDataFrame(rows, "k string, ts int, status string, v int").repartition(16)
    got = {r.k: (r.ts, r.status, r.v) for r in
           latest_state(df, "k", ["ts", "status"], ["ts", "status", "v"]).collect()}
    want = {}
    for r in rows:
        if r[0] not in want or r[1:] > want[r[0]]:
            want[r[0]] = r[1:]
    assert got == want


def test_text_instants_match_python(spark):
    import datetime as dt

    from tripfold.functions import parse_instant

    rng = random.Random(5)
    rows, want = [], []
    for i in range(400):
        base = dt.datetime(2026, 1, 1) + dt.timedelta(seconds=rng.randrange(400 * 86400))
        style = rng.choice(["Z", "none-T", "none-space", "offset"])
        if style == "Z":
            text, offset = base.strftime("%Y-%m-%dT%H:%M:%SZ"), 0
        elif style == "none-T":
            text, offset = base.strftime("%Y-%m-%dT%H:%M:%S"), 0
        elif style == "none-space":
            text, offset = base.strftime("%Y-%m-%d %H:%M:%S"), 0
        else:
            minutes = rng.choice([-480, -210, 0, 180, 300, 330, 345])
            sign = "+" if minutes >= 0 else "-"
            text = base.strftime("%Y-%m-%dT%H:%M:%S") + f"{sign}{abs(minutes) // 60:02d}:{abs(minutes) % 60:02d}"
            offset = minutes
        rows.append((i, text))
        utc = base.replace(tzinfo=dt.timezone.utc) - dt.timedelta(minutes=offset)
        want.append(int(utc.timestamp()))
    df = spark.createDataFrame(rows, "i int, s string")
    got = {r.i: r.t for r in df.select("i", F.unix_seconds(parse_instant("s")).alias("t")).collect()}
    assert [got[i] for i in range(len(rows))] == want


def test_local_wall_clocks_across_daylight_saving_match_zoneinfo(spark):
    import datetime as dt
    from zoneinfo import ZoneInfo

    from tripfold.functions import local_wall_clock_to_instant, to_local_time

    zones = ["Europe/London", "Asia/Karachi", "Asia/Dubai", "America/New_York"]
    # Instants every 37 minutes around both 2026 transitions in London and New York.
    starts = [dt.datetime(2026, 3, 7, tzinfo=dt.timezone.utc),
              dt.datetime(2026, 10, 24, tzinfo=dt.timezone.utc)]
    rows = []
    for start in starts:
        for k in range(0, 9 * 24 * 60, 37):
            rows.append((int((start + dt.timedelta(minutes=k)).timestamp()), zones[k % 4]))
    df = spark.createDataFrame(rows, "epoch long, zone string")
    out = df.select("epoch", "zone",
                    to_local_time(F.timestamp_seconds("epoch"), "zone").alias("local")).collect()
    for r in out:
        expect = dt.datetime.fromtimestamp(r.epoch, ZoneInfo(r.zone)).replace(tzinfo=None)
        assert r.local == expect, (r.epoch, r.zone)
    # Reading the wall clock back in its zone gives the instant again.
    back = df.select("epoch", F.unix_seconds(local_wall_clock_to_instant(
        to_local_time(F.timestamp_seconds("epoch"), "zone"), "zone")).alias("again"))
    mismatched = [r for r in back.collect() if r.again != r.epoch]
    # Only wall clocks repeated by a backward shift may read back one hour apart.
    assert all(abs(r.again - r.epoch) == 3600 for r in mismatched)
