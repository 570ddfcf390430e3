"""How departures fill: bookings on hand some days before, and what they lead to."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripfold.functions import utc_date
from tripfold.operators.lookups import dedup_feed_pair
from tripfold.plans.bookings import (
    BookingBuild,
    conform_feeds,
    gds_latest_from_winners,
    gds_winners,
    lcc_latest_from_winners,
    lcc_winners,
    net_bookings_by_airline_date,
    price_bookings,
)
from tripfold.sources.schemas import GDS_FEED, LCC_FEED

DAYS_BEFORE = (90, 60, 30, 14, 7, 3, 1, 0)


def _by_first_midnight(reference: str, at: str) -> Column:
    """A booking reference with the first midnight (UTC) that an event lies before."""
    return F.struct(F.col(reference).alias("reference"), F.date_add(utc_date(at), 1).alias("since"))


def booking_versions(build: BookingBuild) -> DataFrame:
    """Priced bookings as they were known at every midnight.

    ``pnr`` is a struct: the ``reference`` and the midnights ``since`` (null:
    always) to before ``until`` (null: up to now) at which this version was the
    newest.  Only the newest event of each day can be seen at a midnight, so a
    booking has at most one version per day, however often it was replayed.
    """
    daily = {
        GDS_FEED: gds_winners(build.gds_staged.withColumn("pnr", _by_first_midnight("pnr", "record_created_utc"))),
        LCC_FEED: lcc_winners(build.lcc_staged.withColumn(
            "booking_reference", _by_first_midnight("booking_reference", "created_ts"))),
    }
    keys = {GDS_FEED: "pnr", LCC_FEED: "booking_reference"}
    # References without a value meet nothing in the other feed.
    known = [rows.select(f"{keys[feed]}.*", F.when(F.isnull(f"{keys[feed]}.reference"), feed).alias("alone"),
                         F.struct(*[c for c in rows.columns if c != keys[feed]]).alias(feed))
             for feed, rows in daily.items()]
    changed = (known[0].unionByName(known[1], allowMissingColumns=True).groupBy("reference", "alone", "since")
               .agg(*[F.max(feed).alias(feed) for feed in daily]))
    in_order = Window.partitionBy("reference", "alone").orderBy(F.asc_nulls_first("since"))
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    version = F.struct("reference", "alone", "since", F.lead("since").over(in_order).alias("until"))
    versions = changed.select(version.alias("version"), *[x for feed in daily for x in (
        F.last(feed, ignorenulls=True).over(so_far).alias(feed),
        F.min(f"{feed}.booking_made_at").over(so_far).alias(f"{feed}_made_at"))])

    def newest(feed: str) -> DataFrame:
        return versions.where(F.col(feed).isNotNull()).select(
            F.col("version").alias(keys[feed]), f"{feed}.*", f"{feed}_made_at").withColumn(
            "booking_made_at", F.col(f"{feed}_made_at"))

    codes = build.refs.status_codes
    feeds = conform_feeds(gds_latest_from_winners(newest(GDS_FEED), codes, checked=True),
                          lcc_latest_from_winners(newest(LCC_FEED), codes, build.default_currency, checked=True))
    unified = dedup_feed_pair(*feeds, build.refs.airlines, checked=True)
    return price_bookings(unified, build.refs.airports, build.refs.fx_rates, checked=True)


def booking_curve(versions: DataFrame, days_before: Sequence[int] = DAYS_BEFORE) -> DataFrame:
    """The net-bookings fact as it was known ``days_before`` each departure date.

    ``versions`` comes from :func:`booking_versions`.  A version counts at the
    midnights at which it was the newest, so cancelled and moved bookings leave
    the curve when the change became known.  Slices without confirmed bookings
    have no row; departures without a date are left out.
    """
    def was_newest(days: Column) -> Column:
        midnight = F.date_sub("departure_date_local", days.cast("int"))
        since, until = F.col("pnr.since"), F.col("pnr.until")
        return (since.isNull() | (midnight >= since)) & (until.isNull() | (midnight < until))

    days = F.filter(F.array(*[F.lit(n).cast("bigint") for n in days_before]), was_newest)
    seen = versions.where("departure_date_local IS NOT NULL").withColumn("days_before", F.explode(days))
    return net_bookings_by_airline_date(seen, "days_before")


def forecast_net_bookings(fact: DataFrame, versions: DataFrame, first: str, last: str,
                          learned_days: int = 90) -> DataFrame:
    """Final net bookings expected per airline for the departure dates ``first`` to ``last``.

    ``fact`` and ``versions`` hold what was known at midnight of ``first``.  A
    forecast is the bookings on hand plus what the airline's departures of the
    ``learned_days`` dates before ``first`` gained or lost, on average, from as
    many days before departure on.  Dates without bookings count as zero; an
    airline without earlier departures keeps what is on hand.
    """
    first_date, last_date = (F.lit(day).cast("date") for day in (first, last))
    fact = fact.where("airline_code IS NOT NULL")
    learned = (F.col("departure_date_local") < first_date) & (
        F.col("departure_date_local") >= F.date_sub(first_date, learned_days))
    ended = fact.where(learned).groupBy("airline_code").agg(F.sum("net_confirmed_bookings").alias("ended_at"))
    horizon = range((date.fromisoformat(last) - date.fromisoformat(first)).days + 1)
    stood = (booking_curve(versions.where(learned), horizon).groupBy("airline_code", "days_before")
             .agg(F.sum("net_confirmed_bookings").alias("stood_at")))
    dates = fact.select("airline_code").distinct().withColumn(
        "departure_date_local", F.explode(F.sequence(first_date, last_date)))
    on_hand = F.coalesce("net_confirmed_bookings", F.lit(0))
    gained = (F.coalesce("ended_at", F.lit(0)) - F.coalesce("stood_at", F.lit(0))) / learned_days
    return (dates.withColumn("days_before", F.date_diff("departure_date_local", first_date).cast("bigint"))
            .join(fact, ["airline_code", "departure_date_local"], "left")
            .join(ended, "airline_code", "left").join(stood, ["airline_code", "days_before"], "left")
            .select("airline_code", "departure_date_local", on_hand.alias("bookings_on_hand"),
                    F.greatest(on_hand + gained, F.lit(0.0)).alias("forecast_bookings")))
