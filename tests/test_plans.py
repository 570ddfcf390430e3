"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import os

import pytest

from tripfold.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", [
    "priced_bookings", "net_bookings_fact", "payment_reconciliation", "orphaned_payments",
    "run_quality_checks", "cross_feed_overlap", "parse_payment_csv_lines",
    "detect_schema_drift", "payment_date_fx_reconciliation"])
def test_no_python_evaluation_and_no_single_partition_window(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        # Only already-reduced global aggregates may meet in one partition.
        if "Exchange SinglePartition" in line:
            assert "partial_" in lines[i + 1], "\n".join(lines[i:i + 3])
    assert "windowspecdefinition(specifiedwindowframe" not in plan


def test_gds_staging_is_one_pass_without_shuffle(spark, folder):
    plan = _plan(jobs.stage_gds_bookings(spark, folder))
    assert "Exchange" not in plan and "Generate" not in plan


def test_latest_state_combines_before_the_shuffle(spark, folder):
    plan = jobs.gds_bookings_latest(spark, folder)._jdf.queryExecution().executedPlan()
    text = plan.toString()
    assert "partial_max" in text and "partial_min" in text


def test_pricing_reads_each_feed_once(spark, folder):
    plan = _plan(jobs.priced_bookings(spark, folder))
    assert plan.count("gds_bookings.parquet") == plan.count("lcc_bookings.parquet") == 1


def test_scans_read_only_needed_columns(spark, folder):
    plan = _plan(jobs.profile_lcc_feed(spark, folder))
    read = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "route" not in read and "flight" not in read and "amount" not in read


def test_only_size_checked_lookups_are_broadcast(spark, folder):
    # With automatic broadcasting off, only the explicit, size-checked lookup
    # broadcasts remain; bookings and payments always meet in shuffle joins.
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.priced_bookings(spark, folder))
        assert plan.count("BroadcastExchange") >= 4
        recon = _plan(jobs.payment_reconciliation(spark, folder))
        assert "SortMergeJoin" in recon or "ShuffledHashJoin" in recon
        orphans = _plan(jobs.orphaned_payments(spark, folder))
        assert "SortMergeJoin" in orphans or "ShuffledHashJoin" in orphans
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_sorted_bookings_are_not_sorted_again_for_the_dedup(spark, folder):
    """One sort before and one after each feed's shuffle serve the latest state, the dedup and the join of the feeds."""
    unified = jobs.unified_bookings(spark, folder)
    unified.collect()
    plan = _plan(unified).split("== Initial Plan ==")[0]
    assert "ObjectHashAggregate" not in plan
    assert plan.count("Sort [") == 4
