"""How bookings and the reported fact changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripfold.functions import epoch_to_instant, local_wall_clock_to_instant, parse_instant
from tripfold.operators.lookups import map_status
from tripfold.plans.bookings import BookingBuild
from tripfold.sources.schemas import GDS_FEED, LCC_FEED


def status_steps(events: DataFrame, departures: DataFrame, feed: str) -> DataFrame:
    """One row per change of canonical status of each booking of one feed.

    ``events`` has ``pnr``, ``at``, ``raw_status`` and ``canonical_status``;
    ``departures`` one ``departure`` instant per ``pnr``.  Repeated events are
    merged before they are sorted, so a booking replayed many times stays small.
    """
    in_order = Window.partitionBy("pnr").orderBy("at", "raw_status", "canonical_status")
    status = F.col("canonical_status")
    changes = (events.distinct()
               .withColumn("_first", F.row_number().over(in_order) == 1)
               .withColumn("_before", F.lag(status).over(in_order))
               .where(F.col("_first") | ~status.eqNullSafe(F.col("_before")))
               .withColumn("step", F.row_number().over(in_order).cast("bigint")))
    return changes.join(departures, "pnr", "left").select(
        "pnr", F.lit(feed).alias("source_feed"), "step", "canonical_status",
        F.col("at").alias("changed_at"), (F.col("at") > F.col("departure")).alias("after_departure"))


def booking_status_history(build: BookingBuild) -> DataFrame:
    """Canonical states of each booking in time order, per feed, and whether
    each began after the departure that the booking's newest event names."""
    codes = build.refs.status_codes
    gds = map_status(build.gds_staged, codes, GDS_FEED, "status", checked=True).select(
        "pnr", F.col("record_created_utc").alias("at"), F.col("status").alias("raw_status"),
        "canonical_status")
    lcc = map_status(build.lcc_staged, codes, LCC_FEED, "state", checked=True).select(
        F.col("booking_reference").alias("pnr"), F.col("created_ts").alias("at"),
        F.col("state").alias("raw_status"), "canonical_status")
    zones = build.refs.airports.withColumnRenamed("iata_code", "origin")
    # A status mapped twice repeats the booking's newest row, so departures are made unique.
    gds_departures = (build.gds_latest.join(zones, "origin", "left")
                      .select("pnr", local_wall_clock_to_instant("departure_local_raw", "timezone")
                              .alias("departure")).dropDuplicates(["pnr"]))
    lcc_departures = (build.lcc_latest
                      .select("pnr", F.col("departure_utc_normalized").alias("departure"))
                      .dropDuplicates(["pnr"]))
    return status_steps(gds, gds_departures, GDS_FEED).unionByName(
        status_steps(lcc, lcc_departures, LCC_FEED))


def build_as_of(build: BookingBuild, cutoff: str) -> BookingBuild:
    """The same build over the events created before ``cutoff`` or without a time."""
    def known(at):
        return at.isNull() | (at < F.lit(cutoff).cast("timestamp"))

    return BookingBuild(build.gds_raw.where(known(parse_instant("record_created_utc"))),
                        build.lcc_raw.where(known(epoch_to_instant("created_ts"))),
                        build.lookups, build.default_currency)


def fact_restatement(reported: DataFrame, current: DataFrame, before: str) -> DataFrame:
    """Slices of the fact that departed before the date ``before`` and differ
    between two builds.  A slice that one build lacks has 0 bookings and NULL
    passengers and revenue there; a NULL airline is a value like any other."""
    measures = {"bookings": "net_confirmed_bookings", "pax": "net_pax", "revenue_pkr": "net_revenue_pkr"}
    both = (reported.withColumn("_build", F.lit("reported"))
            .unionByName(current.withColumn("_build", F.lit("current")))
            .where(F.col("departure_date_local") < F.lit(before).cast("date")))
    slices = both.groupBy("airline_code", "departure_date_local").agg(*[
        F.max(F.when(F.col("_build") == side, F.col(column))).alias(f"{side}_{name}")
        for name, column in measures.items() for side in ("reported", "current")])
    slices = slices.fillna(0, ["reported_bookings", "current_bookings"])
    same = [F.col(f"reported_{name}").eqNullSafe(F.col(f"current_{name}")) for name in measures]
    return slices.where(~(same[0] & same[1] & same[2]))
