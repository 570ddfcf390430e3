"""File scans, marts and bronze storage round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tripfold.sources import bronze
from tripfold.sources.files import publish_view, scan_csv, scan_ndjson
from tripfold.sources.schemas import GDS_BOOKINGS, LCC_BOOKINGS, PAYMENTS


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tripfold-io-")


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_columns_are_matched_by_header_name(spark, scratch):
    # Two files with the same rows and different column orders (made-up values).
    a = os.path.join(scratch, "a")
    b = os.path.join(scratch, "b")
    os.makedirs(a)
    os.makedirs(b)
    _write(os.path.join(a, "p.csv"),
           "payment_id,booking_ref,event_ts_utc,amount,currency,method,status\n"
           'PY1,R1,2026-05-01T10:00:00Z,10.50,PKR,"bank, transfer",CAPTURED\n')
    _write(os.path.join(b, "p.csv"),
           "status,method,currency,amount,event_ts_utc,booking_ref,payment_id\n"
           'CAPTURED,"bank, transfer",PKR,10.50,2026-05-01T10:00:00Z,R1,PY1\n')
    ra = scan_csv(spark, a, PAYMENTS).collect()
    rb = scan_csv(spark, b, PAYMENTS).collect()
    assert ra == rb
    assert ra[0].method == "bank, transfer" and ra[0].amount == D("10.50")
    typed = scan_csv(spark, a, infer=True).schema
    assert typed["amount"].dataType.typeName() in ("double", "decimal")


def test_ndjson_absent_keys_are_null_and_malformed_lines_fail(spark, scratch):
    good = _write(os.path.join(scratch, "good.ndjson"),
                  '{"booking_reference":"AB1","created_ts":1,"state":"CONFIRMED"}\n'
                  '{"booking_reference":"AB2","currency":"AED","promo_code":"X"}\n')
    rows = scan_ndjson(spark, good, LCC_BOOKINGS).collect()
    assert [(r.booking_reference, r.currency, r.created_ts) for r in rows] == [
        ("AB1", None, 1), ("AB2", "AED", None)]
    inferred = scan_ndjson(spark, good)
    assert sorted(inferred.columns) == ["booking_reference", "created_ts", "currency",
                                        "promo_code", "state"]
    bad = _write(os.path.join(scratch, "bad.ndjson"), '{"pnr":"AB1"}\n{"pnr":"AB2", \n')
    with pytest.raises(Exception):
        scan_ndjson(spark, bad, GDS_BOOKINGS).collect()


def test_views_resolve(spark):
    publish_view(spark.createDataFrame([("Q3", 1)], "airline_code string, n long"), "tripfold_test_view")
    assert spark.sql("SELECT n FROM tripfold_test_view").collect()[0].n == 1


def test_bronze_files_follow_the_dates_not_the_tasks(spark, scratch):
    events = spark.range(0, 4000, 1, 40).select((1780272000 + F.col("id") % 5 * 86400).alias("created_ts"))
    bronze.land_bronze(events, scratch, "lcc_bookings", F.timestamp_seconds("created_ts"))
    files = [name for _, _, names in os.walk(scratch) for name in names if name.endswith(".parquet")]
    assert len(files) == 5


def test_bronze_appends_and_range_scan_reads_only_its_partitions(spark, scratch):
    rows = [("R1", 1780272000, "CONFIRMED"),   # 2026-06-01
            ("R2", 1782863999, "CONFIRMED"),   # 2026-06-30 23:59:59
            ("R3", 1782864000, "CANCELLED"),   # 2026-07-01
            ("R3", 1782864000, "CANCELLED")]
    df = spark.createDataFrame(rows, "booking_reference string, created_ts long, state string")
    root = os.path.join(scratch, "bronze")
    bronze.land_bronze(df, root, "lcc_bookings", F.timestamp_seconds("created_ts"))
    bronze.land_bronze(df.limit(1), root, "lcc_bookings", F.timestamp_seconds("created_ts"))
    folders = sorted(os.listdir(os.path.join(root, "lcc_bookings")))
    assert [f for f in folders if f.startswith("created_date=")] == [
        "created_date=2026-06-01", "created_date=2026-06-30", "created_date=2026-07-01"]
    june = bronze.scan_bronze(spark, root, "lcc_bookings", "2026-06-01", "2026-06-30")
    got = sorted((r.booking_reference, r.created_date) for r in june.collect())
    assert got == [("R1", dt.date(2026, 6, 1)), ("R1", dt.date(2026, 6, 1)),
                   ("R2", dt.date(2026, 6, 30))]
    plan = june._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "created_date" in plan


def test_files_of_one_folder_may_order_their_columns_differently(spark, tmp_path):
    """Payment rows made up for the test."""
    (tmp_path / "one.csv").write_text("id,currency,method\n1,PKR,card\n2,AED,\"cash, partly\"\n")
    (tmp_path / "two.csv").write_text("method,id\ncard,3\n")
    schema = "id int, currency string, method string"
    rows = scan_csv(spark, str(tmp_path), spark.createDataFrame([], schema).schema)
    assert sorted(map(tuple, rows.collect())) == [
        (1, "PKR", "card"), (2, "AED", "cash, partly"), (3, None, "card")]
