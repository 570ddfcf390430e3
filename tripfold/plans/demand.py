"""Flight searches beside bookings: demand that sells, and origins without a time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.operators.enrich import local_departure_date
from tripfold.operators.lookups import bounded_broadcast
from tripfold.plans.bookings import filter_net_confirmed


def look_to_book(searches: DataFrame, unified: DataFrame, airports: DataFrame,
                 checked: bool = False) -> DataFrame:
    """Searches, visitors and confirmed bookings per origin and local departure date.

    Both sides are counted first and then appended and summed, so NULL origins
    and dates meet like other values and no raw rows are joined.
    """
    key = ["origin", "departure_date"]
    looked = searches.groupBy(*key).agg(F.count_distinct("search_id").alias("searches"),
                                        F.count_distinct("visitor_id").alias("visitors"))
    confirmed = local_departure_date(filter_net_confirmed(unified), airports, checked=checked)
    booked = (confirmed.groupBy("origin", F.col("departure_date_local").alias("departure_date"))
              .agg(F.count(F.lit(1)).alias("confirmed_bookings")))
    counts = ["searches", "visitors", "confirmed_bookings"]
    return (looked.unionByName(booked, allowMissingColumns=True).groupBy(*key)
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
            .withColumn("bookings_per_search",
                        F.when(F.col("searches") > 0,
                               F.col("confirmed_bookings").cast("double") / F.col("searches"))))


def timezone_gap_causes(unified: DataFrame, searches: DataFrame, airports: DataFrame,
                        location_codes: DataFrame) -> DataFrame:
    """Origins of bookings and searches without a known time zone, and why.

    ``zone_missing``: the airport lookup has the code but no zone;
    ``lookup_missing``: a valid code that the airport lookup lacks;
    ``bad_text``: anything else, NULL and empty text included.
    """
    booked = unified.groupBy("origin").agg(F.count(F.lit(1)).alias("bookings"))
    looked = searches.groupBy("origin").agg(F.count_distinct("search_id").alias("searches"))
    origins = (booked.unionByName(looked, allowMissingColumns=True).groupBy("origin")
               .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("bookings", "searches")]))
    zones = bounded_broadcast(airports.groupBy(F.col("iata_code").alias("origin"))
                              .agg(F.max("timezone").alias("_zone"), F.lit(True).alias("_airport")))
    codes = bounded_broadcast(location_codes.select(F.col("location_code").alias("origin"),
                                                    F.lit(True).alias("_valid")).distinct())
    cause = (F.when(F.col("_airport"), "zone_missing").when(F.col("_valid"), "lookup_missing")
             .otherwise("bad_text"))
    return (origins.join(zones, "origin", "left").where(F.col("_zone").isNull())
            .join(codes, "origin", "left")
            .select("origin", cause.alias("cause"), "bookings", "searches"))
