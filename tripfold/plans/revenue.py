"""Reports on confirmed revenue: totals by airline, route and month, and unusual fares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.functions import utc_date
from tripfold.plans.bookings import filter_net_confirmed

ROUTE = ["origin", "destination"]
#: Columns that each level of the report is grouped by.
LEVELS = {
    "total": [],
    "airline": ["airline_code"],
    "month": ["month"],
    "airline_month": ["airline_code", "month"],
    "airline_route": ["airline_code", *ROUTE],
    "airline_route_month": ["airline_code", *ROUTE, "month"],
}
#: Up to so many fares a sketch is exact; beyond, ranks are off by about 0.2 %.
SKETCH_SIZE = 1024


def revenue_by_airline_route_month(priced: DataFrame) -> DataFrame:
    """Net bookings, passengers and PKR revenue at every level of :data:`LEVELS`.

    ``level`` tells a subtotal from a group whose own value is NULL.  Bookings
    are summed to the finest level first, so only those sums are repeated per
    level.
    """
    columns = LEVELS["airline_route_month"]
    finest = (filter_net_confirmed(priced)
              .groupBy(F.col("carrier").alias("airline_code"), *ROUTE,
                       F.trunc("departure_date_local", "month").alias("month"))
              .agg(F.count("*").alias("bookings"), F.sum("pax_count").alias("pax"),
                   F.sum("fare_amount_pkr").alias("revenue")))
    # grouping_id() has a bit for each column that a row isn't grouped by.
    level = F.create_map(*[F.lit(x) for name, kept in LEVELS.items() for x in (
        sum(1 << i for i, column in enumerate(reversed(columns)) if column not in kept), name)])
    return (finest.groupingSets([[F.col(c) for c in kept] for kept in LEVELS.values()], *columns)
            .agg(F.grouping_id().cast("int").alias("id"),
                 F.coalesce(F.sum("bookings"), F.lit(0)).alias("net_confirmed_bookings"),
                 F.sum("pax").cast("bigint").alias("net_pax"),
                 F.sum("revenue").cast("decimal(38,8)").alias("net_revenue_pkr"))
            .select(level[F.col("id")].alias("level"), *columns, "net_confirmed_bookings", "net_pax", "net_revenue_pkr"))


def find_unusual_fares(priced: DataFrame, days: int = 30, factor: float = 10) -> DataFrame:
    """Confirmed bookings whose fare per passenger is ``factor`` times above or below the usual one.

    The usual fare is the median on the same route over the ``days`` UTC dates
    before the booking's own.  Each route and date is reduced to one quantile
    sketch; the sketches of the dates before are merged, so no fare is read more
    than once for the medians.
    """
    fares = (filter_net_confirmed(priced)
             .where("fare_amount_pkr IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL AND pax_count > 0")
             .withColumns({"fare_per_pax": F.col("fare_amount_pkr").cast("double") / F.col("pax_count"),
                           "booked_on": utc_date("booking_made_at")}))
    daily = fares.groupBy(*ROUTE, "booked_on").agg(
        F.kll_sketch_agg_double("fare_per_pax", SKETCH_SIZE).alias("sketch"), F.count("*").alias("n"))
    later = F.explode(F.sequence(F.date_add("booked_on", 1), F.date_add("booked_on", days)))
    usual = (daily.where("booked_on IS NOT NULL").select(*ROUTE, later.alias("booked_on"), "sketch", "n")
             .groupBy(*ROUTE, "booked_on")
             .agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"), F.sum("n").alias("compared_bookings"))
             .withColumn("usual_fare_per_pax", F.kll_sketch_get_quantile_double("sketch", F.lit(0.5))))
    far = ((F.col("fare_per_pax") < F.col("usual_fare_per_pax") / factor)
           | (F.col("fare_per_pax") > F.col("usual_fare_per_pax") * factor))
    return fares.join(usual, [*ROUTE, "booked_on"]).where(far).select(
        "pnr", "source_feed", "carrier", *ROUTE, "currency_was_defaulted", "fare_per_pax", "usual_fare_per_pax",
        "compared_bookings")
