"""Profiles, breakdowns and audits of the feeds and the build.

All are single aggregations (partial before the shuffle) or reuse the
booking build's stages; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.functions import (
    MILLISECOND_EPOCH_THRESHOLD,
    epoch_to_instant,
    local_wall_clock_to_instant,
    parse_instant,
    utc_date,
)
from tripfold.operators.profile import profile_feed
from tripfold.plans.bookings import CONFIRMED
from tripfold.sources.schemas import GDS_FEED, LCC_FEED


def profile_gds_feed(raw: DataFrame) -> DataFrame:
    """Volumes, distinct bookings, itinerary shapes and time range of the GDS feed."""
    flat = (F.col("flight_no").isNotNull() | F.col("origin").isNotNull()
            | F.col("destination").isNotNull() | F.col("departure_local").isNotNull())
    segmented = F.coalesce(F.size("segments") > 0, F.lit(False))
    return profile_feed(raw, "pnr", {
        "flat_events": flat,
        "segmented_events": segmented,
        "both_shapes": flat & segmented,
    }, parse_instant("record_created_utc"))


def profile_lcc_feed(raw: DataFrame,
                     threshold: int = MILLISECOND_EPOCH_THRESHOLD) -> DataFrame:
    """Volumes, distinct bookings, missing currencies, millisecond departures
    and time range of the LCC feed."""
    return profile_feed(raw, "booking_reference", {
        "missing_currency": F.col("currency").isNull(),
        "millisecond_departures": F.col("departure_utc") > F.lit(threshold),
    }, epoch_to_instant("created_ts"))


def profile_payments(raw: DataFrame) -> DataFrame:
    """Events, distinct references and ids, amounts and time range per status."""
    ts = parse_instant("event_ts_utc")
    return raw.groupBy("status").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("booking_ref").alias("booking_refs"),
        F.count_distinct("payment_id").alias("payment_ids"),
        F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
        F.min(ts).alias("first_event_at"),
        F.max(ts).alias("last_event_at"),
    )


def status_breakdown(unified: DataFrame) -> DataFrame:
    """Deduplicated bookings per latest canonical status (NULL = unmapped)."""
    return unified.groupBy("canonical_status").agg(F.count(F.lit(1)).alias("bookings"))


def cross_feed_overlap(unioned: DataFrame) -> DataFrame:
    """References present in both feeds before dedup, and whether the copies
    agree on carrier, flight and fare (a NULL on either side disagrees).

    One aggregation per reference instead of a self-join: each feed's copy
    is picked out with a conditional ``max`` of a struct.
    """
    fields = F.struct("canonical_status", "carrier", "flight_no", "fare_amount", "fare_currency")
    per_ref = unioned.groupBy("pnr").agg(
        F.max(F.when(F.col("source_feed") == F.lit(GDS_FEED), fields)).alias("g"),
        F.max(F.when(F.col("source_feed") == F.lit(LCC_FEED), fields)).alias("l"),
    ).where(F.col("g").isNotNull() & F.col("l").isNotNull())

    def same(*names: str):
        cond = None
        for n in names:
            c = F.col(f"g.{n}") == F.col(f"l.{n}")
            cond = c if cond is None else cond & c
        return F.coalesce(cond, F.lit(False))

    return per_ref.select(
        "pnr",
        F.col("g.canonical_status").alias("gds_status"),
        F.col("l.canonical_status").alias("lcc_status"),
        same("carrier").alias("same_carrier"),
        same("flight_no").alias("same_flight"),
        same("fare_amount", "fare_currency").alias("same_fare"),
    )


def lcc_repair_audit(lcc_latest_wide: DataFrame,
                     threshold: int = MILLISECOND_EPOCH_THRESHOLD) -> DataFrame:
    """LCC current rows changed by each repair, per canonical status."""
    return lcc_latest_wide.groupBy("canonical_status").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("departure_utc_raw") > F.lit(threshold)).alias("millisecond_departures"),
        F.count_if(F.col("currency_was_defaulted")).alias("defaulted_currencies"),
    )


def unmapped_status_report(gds_latest_wide: DataFrame, lcc_latest_wide: DataFrame) -> DataFrame:
    """Raw statuses of current bookings that the status lookup does not map."""
    g = gds_latest_wide.select("source_feed", F.col("status").alias("raw_status"),
                               "canonical_status")
    lc = lcc_latest_wide.select("source_feed", F.col("state").alias("raw_status"),
                                "canonical_status")
    return (g.unionByName(lc).where(F.col("canonical_status").isNull())
            .groupBy("source_feed", "raw_status").agg(F.count(F.lit(1)).alias("bookings")))


def late_state_changes(priced: DataFrame) -> DataFrame:
    """Bookings whose latest state arrived after their departure instant."""
    departure = F.when(F.col("source_feed") == F.lit(GDS_FEED),
                       local_wall_clock_to_instant("departure_local_raw", "origin_timezone")
                       ).otherwise(F.col("departure_utc_normalized"))
    return (priced.where(F.col("latest_event_at") > departure)
            .select("pnr", "source_feed", "canonical_status", "departure_date_local",
                    "latest_event_at"))


def approx_distinct_bookings_by_airline_day(gds_raw: DataFrame, lcc_raw: DataFrame,
                                            lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct references per carrier and UTC event day over both
    raw feeds.

    A DataSketches HLL sketch per group (``hll_sketch_agg``): small groups
    are kept as exact hash lists, large ones as 2^``lg_config_k`` registers
    (relative standard error about 1.04 / sqrt(2^lg_config_k), 0.8% at 14).
    Sketches merge before the shuffle, so each task sends one small sketch
    per group however many events it read.
    """
    g = gds_raw.select(F.col("carrier"),
                       utc_date(parse_instant("record_created_utc")).alias("day"),
                       F.col("pnr").alias("ref"))
    lc = lcc_raw.select(F.col("airline_code").alias("carrier"),
                        utc_date(epoch_to_instant("created_ts")).alias("day"),
                        F.col("booking_reference").alias("ref"))
    sketches = (g.unionByName(lc).groupBy("carrier", "day")
                .agg(F.hll_sketch_agg("ref", lg_config_k).alias("_sketch")))
    return sketches.select("carrier", "day",
                           F.hll_sketch_estimate("_sketch").alias("distinct_bookings"))


def approx_fare_quantiles_by_airline(priced: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of confirmed PKR fares per
    carrier; rank error at most ``1/accuracy`` of the group size."""
    fares = priced.where((F.col("canonical_status") == F.lit(CONFIRMED))
                         & F.col("fare_amount_pkr").isNotNull())
    q = F.percentile_approx(F.col("fare_amount_pkr").cast("double"),
                            [0.5, 0.95], accuracy)
    return (fares.groupBy("carrier").agg(q.alias("_q"))
            .select("carrier", F.col("_q")[0].alias("p50_fare_pkr"),
                    F.col("_q")[1].alias("p95_fare_pkr")))
