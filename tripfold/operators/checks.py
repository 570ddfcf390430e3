"""Data checks: each returns the violating rows; an empty result passes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR = "error"
WARN = "warn"


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL (an empty string is not NULL)."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str, count_col: str = "n_rows") -> DataFrame:
    """Non-NULL values of ``col`` held by more than one row, with their count."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def check_composite_unique(df: DataFrame, cols: Sequence[str],
                           count_col: str = "num_rows") -> DataFrame:
    """Combinations of ``cols`` held by more than one row; NULLs form a group."""
    return (df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL ``col`` equals no ``parent.field``."""
    keys = parent.select(F.col(field).alias("_parent_key"))
    present = child.where(F.col(col).isNotNull())
    return present.join(keys, present[col] == keys["_parent_key"], "left_anti")


@dataclass(frozen=True)
class Check:
    """A named check with a severity and how to count its violations.

    ``count_col`` names a column whose sum is the violation count (for checks
    that report one row per tested column); by default each row counts once.
    """

    name: str
    severity: str
    violations: DataFrame
    count_col: str | None = None


def summarize_checks(checks: Sequence[Check]) -> DataFrame:
    """One row per check: name, severity, violation count and outcome.

    All counts are one union of global aggregates, so they run as a single
    Spark job and identical sub-plans (the priced bookings behind most
    checks) share their shuffles.
    """
    parts = []
    for chk in checks:
        if chk.count_col:
            n = F.coalesce(F.sum(F.col(chk.count_col)), F.lit(0)).cast("bigint")
        else:
            n = F.count(F.lit(1)).cast("bigint")
        parts.append(chk.violations.agg(n.alias("violations"))
                     .select(F.lit(chk.name).alias("check_name"),
                             F.lit(chk.severity).alias("severity"),
                             F.col("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    outcome = F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return out.withColumn("outcome", outcome)
