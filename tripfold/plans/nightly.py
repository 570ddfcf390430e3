"""The scheduled run: land new deliveries, skip when nothing arrived, else
rebuild staging to marts over all landed history, check and publish.

Landing is the exactly-once line stream (:func:`tripfold.streaming.jobs.ingest_lines`);
the rebuild reads every landed line, because the latest state of a booking
needs its whole history.  The marks of the sources say which lines earlier runs
have built, and advance only after a build has ended.  Malformed lines are set
aside in a quarantine table, and ``stop_on_malformed`` runs stop there.  Marts
are published only when no error-severity check fails; a ``strict`` run then
fails as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripfold.plans.ingest import advance_marks
from tripfold.plans.jobs import ALL_MARTS, build_marts_from
from tripfold.plans.quality import QualityGateError, failed_error_checks
from tripfold.sources import feed_lines
from tripfold.sources.marts import current_folder, read_mart, write_marts
from tripfold.sources.schemas import INGEST_MARKS
from tripfold.sources.tables import Lookups
from tripfold.streaming.jobs import ingest_lines, read_bronze_lines

MARKS = "ingest_marks"


@dataclass
class NightlyResult:
    new_lines: int
    built: bool
    published: bool
    failed_checks: list[str]
    marts: dict[str, DataFrame]


def nightly_build(spark: SparkSession, landing: str, lookups: Lookups, warehouse: str,
                  strict: bool = True, stop_on_malformed: bool = False,
                  marks: DataFrame | None = None) -> NightlyResult:
    """One scheduled run over the delivery folder ``landing``.

    ``marks`` are those of the sources when the warehouse is new; later runs use
    the marks that the warehouse keeps.  A run builds when lines wait beyond the
    marks, so lines whose build failed are built by the next run, new deliveries
    or not; the first run of a warehouse always builds.
    """
    bronze = f"{warehouse}/bronze"
    new_lines = ingest_lines(spark, landing, bronze, f"{warehouse}/_checkpoints/ingest")
    lines = read_bronze_lines(spark, bronze)
    first = current_folder(spark, warehouse, MARKS) is None
    if not first:
        marks = read_mart(spark, warehouse, MARKS)
    elif marks is None:
        marks = spark.createDataFrame([], INGEST_MARKS)
    advanced = advance_marks(lines, marks).collect()  # one small row per source
    if not first and not any(mark.waiting_lines for mark in advanced):
        return NightlyResult(new_lines, False, False, [], {})
    write_marts(spark, warehouse, {"quarantine": feed_lines.quarantine_malformed_lines(lines)})
    if stop_on_malformed and read_mart(spark, warehouse, "quarantine").limit(1).count():
        raise QualityGateError("malformed lines were quarantined")
    gds = feed_lines.parse_gds_feed_lines(lines).drop("line_id")
    lcc = feed_lines.parse_lcc_feed_lines(lines).drop("line_id")
    payments = feed_lines.payment_csv_rows(lines).drop("line_id")
    marts = build_marts_from(spark, gds, lcc, payments, lookups, ALL_MARTS,
                             warehouse=warehouse, strict=strict)
    failed = failed_error_checks(marts["checks"])
    write_marts(spark, warehouse, {MARKS: spark.createDataFrame(
        advanced, "source string, high_water_mark timestamp, built_lines long, waiting_lines long").drop("waiting_lines")})
    return NightlyResult(new_lines, True, not failed, failed, marts)
