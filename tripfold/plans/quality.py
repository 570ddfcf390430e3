"""Data-quality checks of the build and the gate that publishes the marts.

Every check returns its violating rows; :func:`run_quality_checks` counts
them in one Spark job.  Error-severity violations block publication;
warnings are reported only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.functions import utc_date
from tripfold.operators.checks import (
    ERROR,
    WARN,
    Check,
    check_composite_unique,
    check_relationship,
    check_unique,
    summarize_checks,
)
from tripfold.plans.bookings import CONFIRMED, FACT_COLUMNS
from tripfold.plans.payments import check_settlement_tolerance


def check_staging_not_null(payments: DataFrame, gds: DataFrame, lcc: DataFrame,
                           airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """NULL counts of the staged identifiers, always one row per checked column."""
    targets = [
        ("payments", "payment_id", payments),
        ("payments", "booking_ref", payments),
        ("gds_bookings", "pnr", gds),
        ("lcc_bookings", "booking_reference", lcc),
        ("airports", "iata_code", airports),
        ("airlines", "airline_code", airlines),
    ]
    by_table: dict[str, list[str]] = {}
    frames: dict[str, DataFrame] = {}
    for table, column, df in targets:
        by_table.setdefault(table, []).append(column)
        frames[table] = df
    parts = []
    for table, columns in by_table.items():
        counts = frames[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(c).cast("bigint").alias("null_rows")) for c in columns])).alias("r"))
        parts.append(stacked.select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_payment_id_unique(payments: DataFrame) -> DataFrame:
    """Non-NULL payment ids carried by more than one row, replays included."""
    return check_unique(payments, "payment_id", "n_rows")


def check_lookup_codes_unique(airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Repeated airport or airline codes in the lookups."""
    a = check_unique(airports, "iata_code").select(
        F.lit("airports").alias("table_name"), F.col("iata_code").alias("code"), "n_rows")
    b = check_unique(airlines, "airline_code").select(
        F.lit("airlines").alias("table_name"), F.col("airline_code").alias("code"), "n_rows")
    return a.unionByName(b)


def check_fact_grain_unique(fact: DataFrame) -> DataFrame:
    """Repeated (airline, local date) pairs of the fact; NULLs form a group."""
    return check_composite_unique(fact, ["airline_code", "departure_date_local"])


def check_fx_key_unique(fx_rates: DataFrame) -> DataFrame:
    """Repeated (currency, rate date) keys: each would multiply bookings."""
    return check_composite_unique(fx_rates, ["currency", "rate_date"])


def check_status_code_key_unique(status_codes: DataFrame) -> DataFrame:
    """Repeated (feed, raw status) keys: each would duplicate bookings."""
    return check_composite_unique(status_codes, ["feed", "raw_status"])


def check_fact_not_null(fact: DataFrame) -> DataFrame:
    """Fact rows with a NULL in any column."""
    any_null = None
    for c in FACT_COLUMNS:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else any_null | cond
    return fact.where(any_null).select(*FACT_COLUMNS)


def check_fact_airline_exists(fact: DataFrame, airlines: DataFrame) -> DataFrame:
    """Fact rows whose airline code is absent from the airlines lookup."""
    return check_relationship(fact, "airline_code", airlines, "airline_code").select(*FACT_COLUMNS)


def check_status_leak(priced: DataFrame, fact: DataFrame, status: str) -> DataFrame:
    """Independent recount of confirmed bookings in every slice that holds a
    booking of ``status``; reports fact rows whose count differs.  Counts
    only.  Equality joins, so NULL slice keys never match."""
    slices = (priced.where(F.col("canonical_status") == F.lit(status))
              .select(F.col("carrier").alias("_s_airline"),
                      F.col("departure_date_local").alias("_s_date")).distinct())
    recount = (priced.where(F.col("canonical_status") == F.lit(CONFIRMED))
               .groupBy(F.col("carrier").alias("_r_airline"),
                        F.col("departure_date_local").alias("_r_date"))
               .agg(F.count(F.lit(1)).alias("_expected")))
    in_slice = fact.join(slices, (fact["airline_code"] == slices["_s_airline"])
                         & (fact["departure_date_local"] == slices["_s_date"]), "left_semi")
    compared = in_slice.join(recount, (in_slice["airline_code"] == recount["_r_airline"])
                             & (in_slice["departure_date_local"] == recount["_r_date"]), "left")
    expected = F.coalesce(F.col("_expected"), F.lit(0)).cast("bigint")
    return (compared.withColumn("expected_net_confirmed_bookings", expected)
            .where(F.col("net_confirmed_bookings") != F.col("expected_net_confirmed_bookings"))
            .select("airline_code", "departure_date_local", "net_confirmed_bookings",
                    "expected_net_confirmed_bookings"))


def check_no_cancelled_leak(priced: DataFrame, fact: DataFrame) -> DataFrame:
    return check_status_leak(priced, fact, "CANCELLED")


def check_no_pending_leak(priced: DataFrame, fact: DataFrame) -> DataFrame:
    return check_status_leak(priced, fact, "PENDING")


def check_no_cross_feed_duplicates(unified: DataFrame) -> DataFrame:
    """References still present in more than one feed after dedup.

    Once the few rows of a reference are together, its feeds are counted without
    another shuffle.
    """
    return (unified.select("pnr", "source_feed").repartition("pnr").groupBy("pnr").agg(F.count_distinct("source_feed").alias("feed_count"))
            .where(F.col("feed_count") > 1))


def check_fx_complete(priced: DataFrame) -> DataFrame:
    """Confirmed bookings with no rate for their currency on the booking date."""
    return (priced.where((F.col("canonical_status") == F.lit(CONFIRMED))
                         & F.col("fx_rate_missing"))
            .select("pnr", "source_feed", "fare_currency",
                    utc_date("booking_made_at").alias("booking_date")))


def check_currency_defaulted(priced: DataFrame) -> DataFrame:
    """Warn: confirmed bookings whose missing currency was defaulted."""
    return (priced.where((F.col("canonical_status") == F.lit(CONFIRMED))
                         & F.col("currency_was_defaulted"))
            .select("pnr", "carrier", "fare_amount", "fare_amount_pkr"))


def check_timezone_coverage(priced: DataFrame) -> DataFrame:
    """Bookings whose origin has no known time zone."""
    return (priced.where(F.col("origin_timezone").isNull())
            .select("pnr", "source_feed", "origin", "canonical_status"))


def check_fx_calendar_gaps(fx_rates: DataFrame) -> DataFrame:
    """Days inside each currency's first-to-last rate range with no rate.

    The calendar is generated per currency from its own range (bounded by
    the number of days, not by data volume) and anti-joined to the rates.
    """
    spans = fx_rates.groupBy("currency").agg(F.min("rate_date").alias("_lo"),
                                             F.max("rate_date").alias("_hi"))
    days = spans.select("currency", F.explode(F.sequence("_lo", "_hi")).alias("missing_date"))
    have = fx_rates.select(F.col("currency").alias("_c"), F.col("rate_date").alias("_d"))
    return days.join(have, (days["currency"] == have["_c"])
                     & (days["missing_date"] == have["_d"]), "left_anti")


def quality_checks(build, payments_raw: DataFrame, lookups, recon: DataFrame,
                   tolerance=1) -> list[Check]:
    """The build's checks with their severities."""
    fact = build.fact
    priced = build.priced
    return [
        Check("check_staging_not_null", ERROR,
              check_staging_not_null(payments_raw, build.gds_raw, build.lcc_raw,
                                     lookups.airports, lookups.airlines)
              .where(F.col("null_rows") > 0)),
        Check("check_payment_id_unique", ERROR, check_payment_id_unique(payments_raw)),
        Check("check_lookup_codes_unique", ERROR,
              check_lookup_codes_unique(lookups.airports, lookups.airlines)),
        Check("check_fact_grain_unique", ERROR, check_fact_grain_unique(fact)),
        Check("check_fact_not_null", ERROR, check_fact_not_null(fact)),
        Check("check_fact_airline_exists", ERROR,
              check_fact_airline_exists(fact, lookups.airlines)),
        Check("check_no_cancelled_leak", ERROR, check_no_cancelled_leak(priced, fact)),
        Check("check_no_pending_leak", ERROR, check_no_pending_leak(priced, fact)),
        Check("check_no_cross_feed_duplicates", ERROR,
              check_no_cross_feed_duplicates(build.unified)),
        Check("check_fx_complete", ERROR, check_fx_complete(priced)),
        Check("check_currency_defaulted", WARN, check_currency_defaulted(priced)),
    ] + ([] if recon is None else [
        Check("check_settlement_tolerance", WARN, check_settlement_tolerance(recon, tolerance)),
    ])


def run_quality_checks(checks: list[Check]) -> DataFrame:
    """One pass / warn / error line per check."""
    return summarize_checks(checks)


class QualityGateError(RuntimeError):
    """Raised when an error-severity check has violations."""


def failed_error_checks(results: DataFrame) -> list[str]:
    """Names of error-severity checks with violations (collects one small row
    per check, never data)."""
    rows = results.where((F.col("severity") == F.lit(ERROR)) & (F.col("violations") > 0)) \
        .select("check_name").collect()
    return sorted(r["check_name"] for r in rows)
