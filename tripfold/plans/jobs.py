"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

The folder holds one Parquet file per raw table (``gds_bookings.parquet``,
``lcc_bookings.parquet``, ``payments.parquet``, ``feed_lines.parquet``, the
run log, the marks and the four lookups).  Jobs that write (marts, bronze,
quarantine) put their output under :func:`tripfold.session.storage_root`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tripfold.operators.checks import ERROR
from tripfold.plans import bookings as bk
from tripfold.plans import curves, demand, history, ingest, payments, profiles, quality, rates, relations, revenue, searches
from tripfold.session import apply_correctness_settings, new_run_dir, storage_root
from tripfold.sources import bronze, feed_lines
from tripfold.sources.files import materialize
from tripfold.sources.marts import publish_marts
from tripfold.sources.schemas import LCC_BOOKINGS, LCC_FEED
from tripfold.sources.tables import load_feeds, load_lookups, read_table, scan_raw_files

FRESHNESS_AS_OF = "2027-01-28T00:00:00Z"
RESTATEMENT_CUTOFF = "2026-10-01T00:00:00Z"
FORECAST_DATES = ("2026-10-01", "2026-11-30")
BRONZE_RANGE = ("2026-06-01", "2026-06-30")


def booking_build(spark: SparkSession, data_dir: str) -> bk.BookingBuild:
    apply_correctness_settings(spark)
    feeds = load_feeds(spark, data_dir)
    return bk.BookingBuild(feeds.gds, feeds.lcc, feeds.lookups)


# ---- staging and latest state -------------------------------------------------

def stage_gds_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.stage_gds_bookings(read_table(spark, data_dir, "gds_bookings"))


def stage_lcc_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.stage_lcc_bookings(read_table(spark, data_dir, "lcc_bookings"))


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.stage_payments(read_table(spark, data_dir, "payments"))


def gds_bookings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return booking_build(spark, data_dir).gds_latest


def lcc_bookings_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return booking_build(spark, data_dir).lcc_latest


def unified_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return booking_build(spark, data_dir).unified


def priced_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return booking_build(spark, data_dir).priced


def net_bookings_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact as a lazy DataFrame (no write, no gate)."""
    return booking_build(spark, data_dir).fact


def stage_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.stage_fx_rates(read_table(spark, data_dir, "fx_rates"))


def stage_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.stage_airports(read_table(spark, data_dir, "airports"))


def stage_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.stage_airlines(read_table(spark, data_dir, "airlines"))


def stage_status_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.stage_status_codes(read_table(spark, data_dir, "status_codes"))


def confirmed_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Priced bookings whose latest status is confirmed (the fact's input)."""
    return bk.filter_net_confirmed(booking_build(spark, data_dir).priced)


def unioned_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds' latest rows in the shared shape, before cross-feed dedup."""
    return booking_build(spark, data_dir).unioned


def ordered_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact ordered by airline, then date, NULLs last."""
    return bk.order_fact(booking_build(spark, data_dir).fact)


def headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.headline_totals(booking_build(spark, data_dir).fact)


# ---- payments -------------------------------------------------------------------

def _recon(spark: SparkSession, data_dir: str, build: bk.BookingBuild | None = None):
    build = build or booking_build(spark, data_dir)
    raw = read_table(spark, data_dir, "payments")
    rollup = payments.payment_rollup(raw)
    recon = payments.reconcile_payments(build.priced, rollup, build.refs.fx_rates, checked=True)
    return build, raw, recon


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payment_rollup(read_table(spark, data_dir, "payments"))


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recon(spark, data_dir)[2]


def orphaned_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    build = booking_build(spark, data_dir)
    staged = payments.stage_payments(read_table(spark, data_dir, "payments"))
    return payments.orphan_payments(staged, build.unified)


def payment_date_fx_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    build, raw, recon = _recon(spark, data_dir)
    return payments.cash_reconciliation(recon, payments.stage_payments(raw),
                                        build.refs.fx_rates, checked=True)


def classify_variances(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.classify_variances(_recon(spark, data_dir)[2])


def confirmed_not_captured(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.confirmed_not_captured(_recon(spark, data_dir)[2])


def check_settlement_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.check_settlement_tolerance(_recon(spark, data_dir)[2])


def check_mixed_payment_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.check_mixed_payment_currencies(read_table(spark, data_dir, "payments"))


def refunds_owed(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.refunds_owed(read_table(spark, data_dir, "payments"),
                                 booking_build(spark, data_dir).unified)


def restate_defaulted_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    build = booking_build(spark, data_dir)
    return payments.restate_defaulted_currencies(
        build.priced, read_table(spark, data_dir, "payments"), build.refs.fx_rates, checked=True)


def find_double_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    apply_correctness_settings(spark)
    return payments.find_double_captures(read_table(spark, data_dir, "payments"))


# ---- marts with a quality gate --------------------------------------------------

class _BuildView:
    """The stages the checks read, backed by materialized tables."""

    def __init__(self, build: bk.BookingBuild, priced: DataFrame, fact: DataFrame):
        self.gds_raw, self.lcc_raw = build.gds_raw, build.lcc_raw
        self.priced, self.fact = priced, fact
        # Every unified row appears in the priced rows (pricing only
        # multiplies rows on a duplicated rate), so per-reference checks can
        # read the materialized priced bookings.
        self.unified = priced


ALL_MARTS = ("net_bookings_fact", "payment_reconciliation", "orphaned_payments")


def build_marts(spark: SparkSession, data_dir: str, marts: tuple[str, ...] = ALL_MARTS,
                warehouse: str | None = None, strict: bool = False) -> dict[str, DataFrame]:
    """:func:`build_marts_from` over the raw tables of ``data_dir``."""
    feeds = load_feeds(spark, data_dir)
    return build_marts_from(spark, feeds.gds, feeds.lcc, feeds.payments, feeds.lookups,
                            marts, warehouse, strict)


def build_marts_from(spark: SparkSession, gds_raw: DataFrame, lcc_raw: DataFrame,
                     raw_payments: DataFrame, lookups, marts: tuple[str, ...] = ALL_MARTS,
                     warehouse: str | None = None, strict: bool = False
                     ) -> dict[str, DataFrame]:
    """Build the requested marts behind the error-severity quality gate.

    The priced bookings are written once and read back, so the fact, the
    reconciliation, the orphans and every check share one computation of the
    latest-state aggregations.  The error checks run as one job over the
    materialized tables.  Each mart is written to the run's folder; if no error
    check fails, readers of the warehouse are switched to all of them at once
    (:func:`tripfold.sources.marts.read_mart`).  When a check fails, earlier
    published marts stay as they were (``strict`` then raises).  Returns the
    run's marts and the check outcomes under ``"checks"``.
    """
    apply_correctness_settings(spark)
    root = warehouse or storage_root(spark)
    run_dir = new_run_dir(spark, "runs")
    build = bk.BookingBuild(gds_raw, lcc_raw, lookups)
    priced = materialize(spark, build.priced, f"{run_dir}/priced_bookings")
    # The fact is small; stored once, every check and the mart read it back.
    fact = materialize(spark, bk.net_bookings_by_airline_date(priced), f"{run_dir}/fact")
    view = _BuildView(build, priced, fact)
    error_checks = [c for c in quality.quality_checks(view, raw_payments, build.lookups, None)
                    if c.severity == ERROR]
    results = quality.run_quality_checks(error_checks).cache()
    failed = quality.failed_error_checks(results)
    lazy = {
        "net_bookings_fact": lambda: fact,
        "payment_reconciliation": lambda: payments.reconcile_payments(
            priced, payments.payment_rollup(raw_payments), build.refs.fx_rates, checked=True),
        "orphaned_payments": lambda: payments.payments_without_booking(
            payments.stage_payments(raw_payments),
            materialize(spark, payments.unknown_references(raw_payments, priced), f"{run_dir}/unknown_references")),
    }
    out: dict[str, DataFrame] = {"checks": results}
    for name in marts:
        out[name] = materialize(spark, lazy[name](), f"{run_dir}/marts/{name}")
    # The orphaned payments report faults in the data, so they are published either way.
    publish_marts(spark, root, {name: f"{run_dir}/marts/{name}" for name in marts
                                if not failed or name == "orphaned_payments"})
    if failed and strict:
        raise quality.QualityGateError(f"error-severity checks failed: {', '.join(failed)}")
    return out


def build_net_bookings_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship build: the fact from the raw feeds, checked and published
    behind the error-severity gate."""
    return build_marts(spark, data_dir, ("net_bookings_fact",))["net_bookings_fact"]


def build_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_marts(spark, data_dir, ("payment_reconciliation",))["payment_reconciliation"]


def build_orphaned_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_marts(spark, data_dir, ("orphaned_payments",))["orphaned_payments"]


def build_marts_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build every mart from raw JSON and CSV files; returns the reconciliation.

    The build and its checks read the payments many times, so their files are
    parsed once and the typed rows are stored.  The booking feeds are read only
    twice, once for a single column, which costs less than a stored copy.
    """
    raw = scan_raw_files(spark, folder)
    paid = materialize(spark, raw.payments, f"{new_run_dir(spark, 'typed_files')}/payments")
    return build_marts_from(spark, raw.gds, raw.lcc, paid, raw.lookups)["payment_reconciliation"]


def apply_late_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the rates with their late corrections, set unusable updates aside,
    and rebuild the fact with the stored rates."""
    feeds = load_feeds(spark, data_dir)
    updates = read_table(spark, data_dir, "fx_rate_updates")
    folder = new_run_dir(spark, "fx_rates")
    materialize(spark, rates.check_fx_rate_positive({"fx_rate_updates": updates}), f"{folder}/rejected")
    stored = materialize(spark, rates.corrected_rates(feeds.lookups.fx_rates, updates), f"{folder}/rates")
    return build_marts_from(spark, feeds.gds, feeds.lcc, feeds.payments,
                            replace(feeds.lookups, fx_rates=stored),
                            ("net_bookings_fact",))["net_bookings_fact"]


# ---- checks ---------------------------------------------------------------------

def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check of the build with its severity, count and outcome.

    The priced bookings and the fact are written once to a run folder and
    every check reads those copies, so nothing is aggregated once per check.
    """
    build = booking_build(spark, data_dir)
    raw = read_table(spark, data_dir, "payments")
    run_dir = new_run_dir(spark, "checks")
    priced = materialize(spark, build.priced, f"{run_dir}/priced_bookings")
    fact = materialize(spark, bk.net_bookings_by_airline_date(priced), f"{run_dir}/fact")
    view = _BuildView(build, priced, fact)
    recon = payments.reconcile_payments(priced, payments.payment_rollup(raw),
                                        build.refs.fx_rates, checked=True)
    return quality.run_quality_checks(quality.quality_checks(view, raw, build.lookups, recon))


def check_staging_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = load_lookups(spark, data_dir)
    return quality.check_staging_not_null(
        read_table(spark, data_dir, "payments"), read_table(spark, data_dir, "gds_bookings"),
        read_table(spark, data_dir, "lcc_bookings"), lk.airports, lk.airlines)


def check_payment_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_payment_id_unique(read_table(spark, data_dir, "payments"))


def check_lookup_codes_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    lk = load_lookups(spark, data_dir)
    return quality.check_lookup_codes_unique(lk.airports, lk.airlines)


def check_fact_grain_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_fact_grain_unique(booking_build(spark, data_dir).fact)


def check_fx_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_fx_key_unique(read_table(spark, data_dir, "fx_rates"))


def check_status_code_key_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_status_code_key_unique(read_table(spark, data_dir, "status_codes"))


def check_fact_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_fact_not_null(booking_build(spark, data_dir).fact)


def check_fact_airline_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    build = booking_build(spark, data_dir)
    return quality.check_fact_airline_exists(build.fact, build.lookups.airlines)


def check_no_cancelled_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    build = booking_build(spark, data_dir)
    return quality.check_no_cancelled_leak(build.priced, build.fact)


def check_no_pending_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    build = booking_build(spark, data_dir)
    return quality.check_no_pending_leak(build.priced, build.fact)


def check_no_cross_feed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_no_cross_feed_duplicates(booking_build(spark, data_dir).unified)


def check_fx_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_fx_complete(booking_build(spark, data_dir).priced)


def check_currency_defaulted(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_currency_defaulted(booking_build(spark, data_dir).priced)


def check_timezone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_timezone_coverage(booking_build(spark, data_dir).priced)


def check_fx_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_fx_calendar_gaps(read_table(spark, data_dir, "fx_rates"))


def check_fx_rate_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.check_fx_rate_positive(
        {name: read_table(spark, data_dir, name) for name in ("fx_rates", "fx_rate_updates")})


# ---- profiles and audits ----------------------------------------------------------

def profile_gds_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_gds_feed(read_table(spark, data_dir, "gds_bookings"))


def profile_lcc_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_lcc_feed(read_table(spark, data_dir, "lcc_bookings"))


def profile_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.profile_payments(read_table(spark, data_dir, "payments"))


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.status_breakdown(booking_build(spark, data_dir).unified)


def cross_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.cross_feed_overlap(booking_build(spark, data_dir).unioned)


def lcc_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.lcc_repair_audit(booking_build(spark, data_dir).lcc_latest_wide)


def unmapped_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    build = booking_build(spark, data_dir)
    return profiles.unmapped_status_report(build.gds_latest_wide, build.lcc_latest_wide)


def late_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.late_state_changes(booking_build(spark, data_dir).priced)


def approx_distinct_bookings_by_airline_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_distinct_bookings_by_airline_day(
        read_table(spark, data_dir, "gds_bookings"), read_table(spark, data_dir, "lcc_bookings"))


def approx_fare_quantiles_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.approx_fare_quantiles_by_airline(booking_build(spark, data_dir).priced)


def booking_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.booking_status_history(booking_build(spark, data_dir))


def fact_restatement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What events since the cutoff changed in the fact of dates before it."""
    build = booking_build(spark, data_dir)
    reported = history.build_as_of(build, RESTATEMENT_CUTOFF)
    return history.fact_restatement(reported.fact, build.fact, RESTATEMENT_CUTOFF[:10])


def booking_curve_by_departure_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.booking_curve(curves.booking_versions(booking_build(spark, data_dir)))


def forecast_net_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final bookings expected on the forecast dates, from events before them."""
    known = history.build_as_of(booking_build(spark, data_dir), f"{FORECAST_DATES[0]}T00:00:00Z")
    return curves.forecast_net_bookings(known.fact, curves.booking_versions(known), *FORECAST_DATES)


def look_to_book_by_origin_date(spark: SparkSession, data_dir: str) -> DataFrame:
    build = booking_build(spark, data_dir)
    return demand.look_to_book(read_table(spark, data_dir, "search_logs"), build.unified,
                               build.refs.airports, checked=True)


def timezone_gap_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    build = booking_build(spark, data_dir)
    return demand.timezone_gap_causes(
        build.unified, read_table(spark, data_dir, "search_logs"), build.lookups.airports,
        read_table(spark, data_dir, "location_codes"))


def revenue_by_airline_route_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by_airline_route_month(booking_build(spark, data_dir).priced)


def find_unusual_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.find_unusual_fares(booking_build(spark, data_dir).priced)


def publish_sql_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open the staging and intermediate relations to SQL; returns their row counts."""
    tables = relations.sql_relations(booking_build(spark, data_dir), read_table(spark, data_dir, "payments"),
                                     new_run_dir(spark, "relations"))
    return relations.publish_relations(spark, tables)


def search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches.search_sessions(read_table(spark, data_dir, "search_logs"))


def attribute_bookings_to_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    build = booking_build(spark, data_dir)
    return searches.attribute_bookings_to_searches(
        build.unified, read_table(spark, data_dir, "search_logs"), build.refs.airports, checked=True)


# ---- raw lines, bronze and ingestion bookkeeping -----------------------------------

def parse_gds_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_lines.parse_gds_feed_lines(read_table(spark, data_dir, "feed_lines"))


def parse_lcc_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_lines.parse_lcc_feed_lines(read_table(spark, data_dir, "feed_lines"))


def parse_payment_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_lines.parse_payment_csv_lines(read_table(spark, data_dir, "feed_lines"))


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines, also written beside the bronze data."""
    bad = feed_lines.quarantine_malformed_lines(read_table(spark, data_dir, "feed_lines"))
    path = f"{new_run_dir(spark, 'bronze')}/_quarantine"
    return materialize(spark, bad, path)


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_lines.detect_schema_drift(read_table(spark, data_dir, "feed_lines"))


def land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every LCC event to a fresh bronze folder and read it back."""
    root = new_run_dir(spark, "bronze")
    lcc = read_table(spark, data_dir, "lcc_bookings")
    bronze.land_bronze(lcc, root, LCC_FEED, bk.epoch_to_instant("created_ts"))
    return spark.read.schema(_bronze_schema()).parquet(f"{root}/{LCC_FEED}")


def _bronze_schema():
    from pyspark.sql import types as T
    return T.StructType([*LCC_BOOKINGS.fields, T.StructField(bronze.PARTITION_COLUMN, T.DateType())])


def scan_bronze_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the LCC events, then read back only June 2026's partitions."""
    root = new_run_dir(spark, "bronze")
    lcc = read_table(spark, data_dir, "lcc_bookings")
    bronze.land_bronze(lcc, root, LCC_FEED, bk.epoch_to_instant("created_ts"))
    return bronze.scan_bronze(spark, root, LCC_FEED, *BRONZE_RANGE, schema=LCC_BOOKINGS)


def select_since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.watermark_summary(read_table(spark, data_dir, "feed_lines"),
                                    read_table(spark, data_dir, "ingest_marks"))


def new_records_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.new_records_summary(read_table(spark, data_dir, "ingest_runs"))


def check_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.check_freshness(read_table(spark, data_dir, "ingest_runs"),
                                  read_table(spark, data_dir, "ingest_marks"), FRESHNESS_AS_OF)
