"""Approximate queries against their exact answers on the shared tables."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripfold.functions import epoch_to_instant, parse_instant, utc_date
from tripfold.plans import jobs
from tripfold.sources.tables import read_table

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_bookings_within_five_percent(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    g = read_table(spark, path, "gds_bookings").select(
        "carrier", utc_date(parse_instant("record_created_utc")).alias("day"),
        F.col("pnr").alias("ref"))
    lc = read_table(spark, path, "lcc_bookings").select(
        F.col("airline_code").alias("carrier"), utc_date(epoch_to_instant("created_ts")).alias("day"),
        F.col("booking_reference").alias("ref"))
    exact = {(r.carrier, r.day): r.n for r in g.unionByName(lc).groupBy("carrier", "day")
             .agg(F.count_distinct("ref").alias("n")).collect()}
    approx = {(r.carrier, r.day): r.distinct_bookings for r in
              jobs.approx_distinct_bookings_by_airline_day(spark, path).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n, (key, approx[key], n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fare_quantiles_within_one_percent_of_rank(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    priced = jobs.priced_bookings(spark, path)
    fares = defaultdict(list)
    for r in priced.where((F.col("canonical_status") == "CONFIRMED")
                          & F.col("fare_amount_pkr").isNotNull()).select(
            "carrier", F.col("fare_amount_pkr").cast("double").alias("f")).collect():
        fares[r.carrier].append(r.f)
    got = {r.carrier: (r.p50_fare_pkr, r.p95_fare_pkr) for r in
           jobs.approx_fare_quantiles_by_airline(spark, path).collect()}
    assert set(got) == set(fares)
    for carrier, values in fares.items():
        values.sort()
        n = len(values)
        for q, v in zip((0.5, 0.95), got[carrier]):
            target = math.ceil(q * n)
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            # some rank held by the returned value lies within 1% of n of the target
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (carrier, q, v)
