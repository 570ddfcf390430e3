"""The quality gate: clean runs publish, failing runs leave the published marts."""

from __future__ import annotations

import tempfile

import pytest

from tests import fixtures as fx
from tripfold.plans.jobs import build_marts_from
from tripfold.plans.quality import QualityGateError
from tripfold.sources.marts import read_mart, write_marts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_run_publishes_and_failing_run_keeps_the_published_marts(spark):
    warehouse = tempfile.mkdtemp(prefix="tripfold-publish-")
    gds, lcc, payments, lookups = fx.frames(spark)
    first = build_marts_from(spark, gds, lcc, payments, lookups, warehouse=warehouse)
    assert {r.outcome for r in first["checks"].collect()} == {"pass"}
    published = read_mart(spark, warehouse, "net_bookings_fact")
    assert _rows(published) == _rows(first["net_bookings_fact"])
    before = _rows(published)

    # A booking of a carrier missing from the airlines lookup fails an error check.
    extra = [fx.gds("NEW1", "2026-05-01T10:00:00Z", "HK", "ZZ", 1, fx.fare("1000", "0", "PKR"),
                    flat=("ZZ1", "KHI", "ISB", "2026-06-20T10:00:00"))]
    gds2, _, _, _ = fx.frames(spark, gds_rows=fx.GDS_ROWS + extra)
    second = build_marts_from(spark, gds2, lcc, payments, lookups, warehouse=warehouse)
    failed = {r.check_name for r in second["checks"].collect() if r.outcome == "error"}
    assert failed == {"check_fact_airline_exists"}
    assert "ZZ" in {r.airline_code for r in second["net_bookings_fact"].collect()}
    again = read_mart(spark, warehouse, "net_bookings_fact")
    assert _rows(again) == before

    with pytest.raises(QualityGateError):
        build_marts_from(spark, gds2, lcc, payments, lookups, warehouse=warehouse, strict=True)


def test_marts_switch_together_and_survive_a_write_that_fails(spark):
    warehouse = tempfile.mkdtemp(prefix="tripfold-publish-")
    with pytest.raises(LookupError):
        read_mart(spark, warehouse, "fares")
    old = spark.range(3).withColumnRenamed("id", "fare")
    write_marts(spark, warehouse, {"fares": old, "routes": old, "dates": old})
    failing = spark.range(20).selectExpr("IF(id = 19, raise_error('stopped'), id) AS fare")
    with pytest.raises(Exception, match="stopped"):
        write_marts(spark, warehouse, {"fares": old.limit(1), "routes": failing})
    assert {name: read_mart(spark, warehouse, name).count() for name in ("fares", "routes", "dates")} == {
        "fares": 3, "routes": 3, "dates": 3}
    # New rows may come from the mart that they replace.
    write_marts(spark, warehouse, {"fares": read_mart(spark, warehouse, "fares").union(old), "routes": old.limit(0)})
    assert {name: read_mart(spark, warehouse, name).count() for name in ("fares", "routes", "dates")} == {
        "fares": 6, "routes": 0, "dates": 3}
