"""Exchange rates: reporting unusable ones and taking in late corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RATE_COLUMNS = ["rate_date", "currency", "pkr_per_unit"]
RATE_KEY = ["currency", "rate_date"]


def check_fx_rate_positive(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows of the named rate tables whose rate is zero or negative."""
    bad = None
    for name, rates in tables.items():
        rows = (rates.where(F.col("pkr_per_unit") <= 0)
                .select(F.lit(name).alias("table_name"), *RATE_COLUMNS))
        bad = rows if bad is None else bad.unionByName(rows)
    return bad


def corrected_rates(rates: DataFrame, updates: DataFrame) -> DataFrame:
    """``rates`` with every key that has a usable update replaced by its newest one.

    Updates of zero or below are ignored.  Of several updates of one (currency,
    date), the one received last counts, then the greater rate.  Keys without
    an update keep all their rows.
    """
    newest = (updates.where(F.col("pkr_per_unit") > 0)
              .groupBy(*RATE_KEY)
              .agg(F.max(F.struct("received_at", "pkr_per_unit"))["pkr_per_unit"].alias("pkr_per_unit"))
              .select(*RATE_COLUMNS))
    return rates.join(newest, RATE_KEY, "left_anti").select(*RATE_COLUMNS).unionByName(newest)
