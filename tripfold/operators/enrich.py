"""Enrichment joins: local departure date and currency conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.functions import to_local_time, utc_date
from tripfold.operators.lookups import bounded_broadcast
from tripfold.sources.schemas import GDS_FEED


def local_departure_date(bookings: DataFrame, airports: DataFrame,
                         checked: bool = False) -> DataFrame:
    """Add ``origin_timezone`` and ``departure_date_local``.

    GDS departures are already local wall clocks, so their date is taken as
    is.  LCC departures are instants, read in the origin airport's zone with
    daylight saving; an unknown origin or a NULL zone gives a NULL date.
    """
    zones = airports.select(F.col("iata_code").alias("_iata"),
                            F.col("timezone").alias("origin_timezone"))
    if not checked:
        zones = bounded_broadcast(zones)
    joined = bookings.join(zones, bookings["origin"] == zones["_iata"], "left").drop("_iata")
    local_date = (F.when(F.col("source_feed") == F.lit(GDS_FEED),
                         F.to_date(F.col("departure_local_raw")))
                  .otherwise(F.to_date(to_local_time("departure_utc_normalized",
                                                     "origin_timezone"))))
    return joined.withColumn("departure_date_local", local_date)


def money_at_rate(amount, rate):
    """Exact product of a ``decimal(19,2)`` amount and a ``decimal(18,6)``
    rate, typed ``decimal(38,8)``: wide enough that Spark keeps all eight
    decimals.  NULL propagates."""
    return (amount.cast("decimal(19,2)") * rate.cast("decimal(18,6)")).cast("decimal(38,8)")


def money_difference(a, b):
    """``a - b`` of two PKR amounts, exact, typed ``decimal(38,8)``."""
    return (a.cast("decimal(37,8)") - b.cast("decimal(37,8)")).cast("decimal(38,8)")


def convert_currency(df: DataFrame, rates: DataFrame, amount: str, currency: str,
                     at: str, rate_col: str = "pkr_per_unit",
                     out_col: str = "fare_amount_pkr",
                     missing_col: str | None = "fx_rate_missing",
                     checked: bool = False) -> DataFrame:
    """Convert ``amount`` to PKR at the rate for ``currency`` on the exact UTC
    date of ``at``.  No rate: the row stays with NULL rate and amount and the
    missing flag set.  Rates are never carried forward; a duplicated rate key
    yields one row per rate."""
    r = rates.select(F.col("currency").alias("_fx_currency"),
                     F.col("rate_date").alias("_fx_date"),
                     F.col("pkr_per_unit").alias(rate_col))
    if not checked:
        r = bounded_broadcast(r)
    keyed = df.withColumn("_at_date", utc_date(at))
    joined = keyed.join(r, (keyed[currency] == r["_fx_currency"])
                        & (keyed["_at_date"] == r["_fx_date"]), "left")
    out = joined.withColumn(out_col, money_at_rate(F.col(amount), F.col(rate_col)))
    if missing_col:
        out = out.withColumn(missing_col, F.col(rate_col).isNull())
    return out.drop("_fx_currency", "_fx_date", "_at_date")
