"""Booking pipeline: raw feeds to the net-bookings fact.

    gds events -> stage -> latest per pnr -> status --+
                                                       +-> union -> cross-feed dedup
    lcc events -> stage -> latest per ref -> status --+        -> local date -> FX -> fact

Shuffles: one partial+final aggregation per feed (latest state), one window
on ``pnr`` for the dedup, one small aggregation for the fact.  Lookups are
broadcast after a size check.  Status is never filtered before the latest
state is known: filtering earlier would revive cancelled bookings.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripfold.functions import (
    epoch_to_instant,
    default_with_flag,
    first_segment,
    leg_count,
    normalize_epoch,
    parse_instant,
    split_route,
)
from tripfold.operators.enrich import convert_currency, local_departure_date
from tripfold.operators.latest import latest_state
from tripfold.operators.lookups import bounded_broadcast_all, dedup_feed_pair, map_status
from tripfold.session import apply_correctness_settings
from tripfold.sources.schemas import GDS_FEED, LCC_FEED
from tripfold.sources.tables import Lookups

DEFAULT_CURRENCY = "PKR"
CONFIRMED = "CONFIRMED"
CANCELLED = "CANCELLED"

GDS_STAGED_COLUMNS = [
    "pnr", "record_created_utc", "status", "carrier", "pax_count", "fare_base",
    "fare_tax", "fare_currency", "channel", "flight_no", "origin", "destination",
    "departure_local_raw", "leg_count",
]
# Order that decides the newest GDS event; remaining columns break ties.
GDS_ORDER = ["record_created_utc", "status", "fare_base"]

LCC_STAGED_COLUMNS = [
    "booking_reference", "created_ts", "state", "airline_code", "flight", "src",
    "route", "departure_utc_raw", "passengers", "amount", "currency",
]
LCC_ORDER = ["created_ts", "state", "amount"]

GDS_LATEST_COLUMNS = [
    "pnr", "booking_made_at", "latest_event_at", "canonical_status", "carrier",
    "pax_count", "fare_base", "fare_tax", "fare_currency", "flight_no", "origin",
    "destination", "departure_local_raw", "leg_count", "source_feed",
]
LCC_LATEST_COLUMNS = [
    "pnr", "booking_made_at", "latest_event_at", "canonical_status", "carrier",
    "pax_count", "fare_amount", "fare_currency", "currency_was_defaulted", "flight",
    "origin", "destination", "departure_utc_normalized", "source_feed",
]
UNIFIED_COLUMNS = [
    "pnr", "booking_made_at", "latest_event_at", "canonical_status", "carrier",
    "pax_count", "fare_amount", "fare_currency", "currency_was_defaulted", "flight_no",
    "origin", "destination", "departure_local_raw", "departure_utc_normalized",
    "leg_count", "source_feed",
]
PRICED_COLUMNS = UNIFIED_COLUMNS + [
    "origin_timezone", "departure_date_local", "pkr_per_unit", "fare_amount_pkr",
    "fx_rate_missing",
]
FACT_COLUMNS = [
    "airline_code", "departure_date_local", "net_confirmed_bookings", "net_pax",
    "net_revenue_pkr",
]
FACT_SCHEMA = ("airline_code string, departure_date_local date, net_confirmed_bookings bigint, "
               "net_pax bigint, net_revenue_pkr decimal(38,8)")


def stage_gds_bookings(raw: DataFrame) -> DataFrame:
    """Type GDS events and unify flat and segmented itineraries; one row per event.

    Each itinerary field is the flat value when present, else the value of
    the lowest-``seq`` segment that has it.  Array functions only: no explode,
    no shuffle.
    """
    def itinerary(field: str):
        return F.coalesce(F.col(field), first_segment("segments", field))

    return raw.select(
        F.col("pnr"),
        parse_instant("record_created_utc").alias("record_created_utc"),
        F.col("status"),
        F.col("carrier"),
        F.col("pax_count").cast("bigint").alias("pax_count"),
        F.col("fare.base").alias("fare_base"),
        F.col("fare.tax").alias("fare_tax"),
        F.col("fare.currency").alias("fare_currency"),
        F.col("channel"),
        itinerary("flight_no").alias("flight_no"),
        itinerary("origin").alias("origin"),
        itinerary("destination").alias("destination"),
        itinerary("departure_local").cast("timestamp_ntz").alias("departure_local_raw"),
        leg_count("segments").alias("leg_count"),
    )


def stage_lcc_bookings(raw: DataFrame) -> DataFrame:
    """Type LCC events: creation epoch to an instant, departure kept raw."""
    return raw.select(
        F.col("booking_reference"),
        epoch_to_instant("created_ts").alias("created_ts"),
        F.col("state"),
        F.col("airline_code"),
        F.col("flight"),
        F.col("src"),
        F.col("route"),
        F.col("departure_utc").alias("departure_utc_raw"),
        F.col("passengers"),
        F.col("amount"),
        F.col("currency"),
    )


def gds_winners(staged: DataFrame) -> DataFrame:
    """Newest staged GDS event per pnr plus its first-seen instant."""
    payload = [c for c in GDS_STAGED_COLUMNS if c != "pnr"]
    return latest_state(staged, "pnr", GDS_ORDER, payload,
                        first_seen=("record_created_utc", "booking_made_at"))


def lcc_winners(staged: DataFrame) -> DataFrame:
    """Newest staged LCC event per reference plus its first-seen instant."""
    payload = [c for c in LCC_STAGED_COLUMNS if c != "booking_reference"]
    return latest_state(staged, "booking_reference", LCC_ORDER, payload,
                        first_seen=("created_ts", "booking_made_at"))


def gds_latest_from_winners(winners: DataFrame, status_codes: DataFrame,
                            keep_raw: bool = False, checked: bool = False) -> DataFrame:
    """Conform GDS winners: canonical status, first/last event times, feed tag."""
    mapped = map_status(winners, status_codes, GDS_FEED, "status", checked=checked)
    out = (mapped.withColumn("latest_event_at", F.col("record_created_utc"))
           .withColumn("source_feed", F.lit(GDS_FEED)))
    extra = ["status"] if keep_raw else []
    return out.select(*GDS_LATEST_COLUMNS, *extra)


def lcc_latest_from_winners(winners: DataFrame, status_codes: DataFrame,
                            default_currency: str = DEFAULT_CURRENCY,
                            keep_raw: bool = False, checked: bool = False) -> DataFrame:
    """Conform LCC winners and apply the two repairs: millisecond departures
    and a missing currency defaulted (with a flag)."""
    mapped = map_status(winners, status_codes, LCC_FEED, "state", checked=checked)
    currency, defaulted = default_with_flag("currency", default_currency)
    out = mapped.select(
        F.col("booking_reference").alias("pnr"),
        F.col("booking_made_at"),
        F.col("created_ts").alias("latest_event_at"),
        F.col("canonical_status"),
        F.col("airline_code").alias("carrier"),
        F.col("passengers").alias("pax_count"),
        F.col("amount").alias("fare_amount"),
        currency.alias("fare_currency"),
        defaulted.alias("currency_was_defaulted"),
        F.col("flight"),
        split_route("route", 1).alias("origin"),
        split_route("route", 2).alias("destination"),
        epoch_to_instant(normalize_epoch("departure_utc_raw")).alias("departure_utc_normalized"),
        F.lit(LCC_FEED).alias("source_feed"),
        F.col("state"),
        F.col("departure_utc_raw"),
    )
    extra = ["state", "departure_utc_raw"] if keep_raw else []
    return out.select(*LCC_LATEST_COLUMNS, *extra)


def union_feeds(gds_latest: DataFrame, lcc_latest: DataFrame) -> DataFrame:
    """Conform both feeds' latest rows to the 16-column shape and append them."""
    gds, lcc = conform_feeds(gds_latest, lcc_latest)
    return gds.unionByName(lcc)


def conform_feeds(gds_latest: DataFrame, lcc_latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both feeds' latest rows in the shared 16-column shape, kept apart."""
    gds = gds_latest.select(
        "pnr", "booking_made_at", "latest_event_at", "canonical_status", "carrier",
        "pax_count",
        (F.col("fare_base") + F.col("fare_tax")).cast("decimal(19,2)").alias("fare_amount"),
        "fare_currency",
        F.lit(False).alias("currency_was_defaulted"),
        "flight_no", "origin", "destination", "departure_local_raw",
        F.lit(None).cast("timestamp").alias("departure_utc_normalized"),
        "leg_count", "source_feed",
    )
    lcc = lcc_latest.select(
        "pnr", "booking_made_at", "latest_event_at", "canonical_status", "carrier",
        "pax_count",
        F.col("fare_amount").cast("decimal(19,2)").alias("fare_amount"),
        "fare_currency", "currency_was_defaulted",
        F.col("flight").alias("flight_no"),
        "origin", "destination",
        F.lit(None).cast("timestamp_ntz").alias("departure_local_raw"),
        "departure_utc_normalized",
        F.lit(1).cast("bigint").alias("leg_count"),
        "source_feed",
    )
    return gds, lcc


def price_bookings(unified: DataFrame, airports: DataFrame, fx_rates: DataFrame,
                   checked: bool = False) -> DataFrame:
    """Local departure date and booking-date PKR fare for unified bookings."""
    local = local_departure_date(unified, airports, checked=checked)
    priced = convert_currency(local, fx_rates, amount="fare_amount",
                              currency="fare_currency", at="booking_made_at",
                              checked=checked)
    return priced.select(*PRICED_COLUMNS)


def stage_fx_rates(raw: DataFrame) -> DataFrame:
    """Typed daily rates: ``rate_date`` date, ``pkr_per_unit`` decimal(18,6)."""
    return raw.select(F.col("rate_date").cast("date").alias("rate_date"), "currency",
                      F.col("pkr_per_unit").cast("decimal(18,6)").alias("pkr_per_unit"))


def stage_airports(raw: DataFrame) -> DataFrame:
    """Airport code, name, city, country and IANA time zone."""
    return raw.select("iata_code", "airport_name", "city", "country_code", "timezone")


def stage_airlines(raw: DataFrame) -> DataFrame:
    """Airline code, name and home feed."""
    return raw.select("airline_code", "airline_name", "feed")


def stage_status_codes(raw: DataFrame) -> DataFrame:
    """Feed, raw status, canonical status and notes."""
    return raw.select("feed", "raw_status", "canonical_status", "notes")


def filter_net_confirmed(priced: DataFrame) -> DataFrame:
    """Bookings whose latest canonical status is exactly ``CONFIRMED``."""
    return priced.where(F.col("canonical_status") == F.lit(CONFIRMED))


def net_bookings_by_airline_date(priced: DataFrame, *also_by: str) -> DataFrame:
    """Net confirmed bookings, passengers and PKR revenue per carrier and local
    departure date, and per column in ``also_by``.  Only the latest status
    counts; unpriced bookings count but add no revenue; an all-NULL group sums
    to NULL."""
    confirmed = filter_net_confirmed(priced)
    return (confirmed.groupBy(F.col("carrier").alias("airline_code"),
                              F.col("departure_date_local"), *also_by)
            .agg(F.count(F.lit(1)).alias("net_confirmed_bookings"),
                 F.sum("pax_count").cast("bigint").alias("net_pax"),
                 F.sum("fare_amount_pkr").cast("decimal(38,8)").alias("net_revenue_pkr")))


def order_fact(fact: DataFrame) -> DataFrame:
    """Order by airline, then date, NULLs last (for display and reports)."""
    return fact.orderBy(F.asc_nulls_last("airline_code"),
                        F.asc_nulls_last("departure_date_local"))


def headline_totals(fact: DataFrame) -> DataFrame:
    """Grand totals of the fact; exact, never rounded."""
    return fact.agg(
        F.sum("net_confirmed_bookings").cast("bigint").alias("total_bookings"),
        F.sum("net_pax").cast("bigint").alias("total_pax"),
        F.sum("net_revenue_pkr").cast("decimal(38,8)").alias("total_revenue_pkr"),
    )


def checked_lookups(lookups: Lookups) -> Lookups:
    """Project each lookup to the columns the joins need and broadcast it
    after its size check.  Done once per build, not once per join."""
    return Lookups(**bounded_broadcast_all({
        "airlines": lookups.airlines.select("airline_code", "airline_name", "feed"),
        "airports": lookups.airports.select("iata_code", "timezone"),
        "status_codes": lookups.status_codes.select("feed", "raw_status", "canonical_status"),
        "fx_rates": lookups.fx_rates.select("rate_date", "currency", "pkr_per_unit"),
    }))


@dataclass
class BookingBuild:
    """Lazily composed stages of the booking pipeline over one set of inputs.

    Each property is a DataFrame; nothing runs until an action.  Callers that
    run several actions over ``priced`` should persist or checkpoint it.
    """

    gds_raw: DataFrame
    lcc_raw: DataFrame
    lookups: Lookups
    default_currency: str = DEFAULT_CURRENCY

    def __post_init__(self):
        apply_correctness_settings(self.gds_raw.sparkSession)

    @cached_property
    def refs(self) -> Lookups:
        return checked_lookups(self.lookups)

    @cached_property
    def gds_staged(self) -> DataFrame:
        return stage_gds_bookings(self.gds_raw)

    @cached_property
    def lcc_staged(self) -> DataFrame:
        return stage_lcc_bookings(self.lcc_raw)

    @cached_property
    def gds_latest_wide(self) -> DataFrame:
        return gds_latest_from_winners(gds_winners(self.gds_staged), self.refs.status_codes,
                                       keep_raw=True, checked=True)

    @cached_property
    def lcc_latest_wide(self) -> DataFrame:
        return lcc_latest_from_winners(lcc_winners(self.lcc_staged), self.refs.status_codes,
                                       self.default_currency, keep_raw=True, checked=True)

    @cached_property
    def gds_latest(self) -> DataFrame:
        return self.gds_latest_wide.select(*GDS_LATEST_COLUMNS)

    @cached_property
    def lcc_latest(self) -> DataFrame:
        return self.lcc_latest_wide.select(*LCC_LATEST_COLUMNS)

    @cached_property
    def unioned(self) -> DataFrame:
        return union_feeds(self.gds_latest, self.lcc_latest)

    @cached_property
    def unified(self) -> DataFrame:
        gds, lcc = conform_feeds(self.gds_latest, self.lcc_latest)
        return dedup_feed_pair(gds, lcc, self.refs.airlines, checked=True).select(
            *UNIFIED_COLUMNS)

    @cached_property
    def priced(self) -> DataFrame:
        return price_bookings(self.unified, self.refs.airports, self.refs.fx_rates, checked=True)

    @cached_property
    def fact(self) -> DataFrame:
        return net_bookings_by_airline_date(self.priced)
