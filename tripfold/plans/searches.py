"""Flight searches: sessions per visitor, the search behind a booking, active visitors.

One visitor, a scraper, may make a large part of all searches and never pause.
No step brings the whole history of a visitor to one task row by row: searches
are first reduced within each hour or day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripfold.functions import parse_instant, utc_date
from tripfold.operators.asof import asof_join
from tripfold.operators.enrich import local_departure_date
from tripfold.sources.files import read_stored

ACTIVE_DAYS = 30


def search_sessions(searches: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per session: searches of a visitor with less than ``pause_minutes`` between them.

    The searches of each hour are grouped into parts of sessions, and parts that
    follow each other without a pause are then put together.  Searches without a
    visitor or time belong to no session; redelivered rows count once.
    """
    def paused(seconds_before) -> F.Column:
        return F.unix_micros("at") - seconds_before >= pause_minutes * 60_000_000

    known = searches.select(
        "visitor_id", parse_instant("searched_at_utc").alias("at"), "search_id",
        F.struct("origin", "destination").alias("route"), (F.col("offers") == 0).alias("empty"),
    ).where("visitor_id IS NOT NULL AND at IS NOT NULL").withColumn("hour", F.floor(F.unix_seconds("at") / 3600))
    in_hour = Window.partitionBy("visitor_id", "hour").orderBy("at", "search_id")
    before = F.lag("at").over(in_hour)
    parts = (known
             .withColumns({"starts": paused(F.unix_micros(before)),
                           "again": before.eqNullSafe(F.col("at")) & F.lag("search_id").over(in_hour).eqNullSafe(F.col("search_id"))})
             .withColumn("part", F.count_if("starts").over(in_hour))
             .groupBy("visitor_id", "hour", "part")
             .agg(F.min("at").alias("at"), F.max("at").alias("until"), F.count_if(~F.col("again")).alias("searches"),
                  F.count_if(~F.col("again") & F.col("empty")).alias("empty"), F.collect_set("route").alias("routes")))
    by_time = Window.partitionBy("visitor_id").orderBy("at")
    begins = F.coalesce(paused(F.unix_micros(F.lag("until").over(by_time))), F.lit(True))
    session = (parts.withColumn("begins", begins)
               .withColumn("session_start", F.max(F.when(F.col("begins"), F.col("at"))).over(by_time)))

    # Each part's figures stay with the first of its routes, so that they count once.
    def once(name: str) -> F.Column:
        return F.sum(F.when(F.col("place") == 0, F.col(name)).otherwise(0)).alias(name)

    key = ["visitor_id", "session_start"]
    per_route = (session.select(*key, "until", "searches", "empty", F.posexplode("routes").alias("place", "route"))
                 .groupBy(*key, "route").agg(F.max("until").alias("until"), once("searches"), once("empty")))
    return per_route.groupBy(*key).agg(
        F.max("until").alias("session_end"), F.sum("searches").alias("searches"),
        F.count("*").alias("routes"), F.sum("empty").alias("searches_without_offers"))


def attribute_bookings_to_searches(unified: DataFrame, searches: DataFrame, airports: DataFrame,
                                   checked: bool = False) -> DataFrame:
    """Each booking with the last search for its trip at or before the time it was made.

    A trip is origin, destination and local departure date.  Bookings without a
    match stay, with NULLs.
    """
    trip = ["origin", "destination", "departure_date"]
    bookings = local_departure_date(unified, airports, checked=checked).select(
        "pnr", "source_feed", "canonical_status", "booking_made_at", "origin", "destination",
        F.col("departure_date_local").alias("departure_date"))
    looked = searches.select(*trip, F.struct(parse_instant("searched_at_utc").alias("searched_at"), "search_id",
                                             "visitor_id").alias("search"))
    return asof_join(bookings, looked, trip, "booking_made_at", "search").select(
        "pnr", "source_feed", "canonical_status", "booking_made_at", "search.search_id", "search.searched_at",
        "search.visitor_id")


def record_visitors(searches: DataFrame, folder: str, batch: str) -> None:
    """Store which visitors were active on which UTC date, as one batch of searches shows it.

    A batch that is stored again replaces itself.
    """
    (searches.where("visitor_id IS NOT NULL")
     .select(utc_date(parse_instant("searched_at_utc")).alias("day"), "visitor_id").where("day IS NOT NULL")
     .distinct().write.mode("overwrite").parquet(f"{folder}/batch={batch}"))


def active_visitors(spark: SparkSession, folder: str, days: int = ACTIVE_DAYS) -> DataFrame:
    """Distinct visitors per date, and over the ``days`` dates up to it, from the stored batches.

    A visitor counts from an active date until the next one, or until ``days``
    dates have passed.  So each active date adds one visitor and later takes one
    away, and the numbers are running sums over the calendar; no date is compared
    with the dates before it.  Dates without a known visitor have no row.
    """
    stored = read_stored(spark, folder, "day date, visitor_id bigint")
    following = F.lead("day").over(Window.partitionBy("visitor_id").orderBy("day"))
    changes = (stored.distinct()
               .withColumn("leaves", F.least(F.date_add("day", days), following))
               .select(F.inline(F.array(
                   F.struct("day", F.lit(1).alias("visitors"), F.lit(1).alias("change")),
                   F.struct(F.col("leaves").alias("day"), F.lit(0).alias("visitors"), F.lit(-1).alias("change"))))))
    # One row per date is left, so the running sum may take one task.
    per_day = changes.groupBy("day").agg(F.sum("visitors").alias("visitors"), F.sum("change").alias("change"))
    return (per_day.withColumn(f"visitors_{days}_days", F.sum("change").over(Window.orderBy("day")))
            .where("visitors > 0").drop("change"))
