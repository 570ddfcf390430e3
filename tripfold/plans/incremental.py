"""Marts kept current from new booking events only.

A store keeps three kinds of rows, each batch in a folder of its own:

* the newest event of every booking that the batch names, per feed.  "Newest" is
  a maximum and "first seen" a minimum, so the batches combine to the state
  after all events, whatever their order;
* the dates at which those bookings stood after the batch: where they depart and
  when they were made.

A batch recomputes a mart for the dates at which one of its bookings stands or
ever stood, and replaces only the partitions of those dates.  Nothing else is
rewritten.  Everything a batch writes replaces itself when the batch is applied
again, so a run that stopped anywhere is mended by repeating it.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripfold.functions import utc_date
from tripfold.operators.latest import latest_state, merge_latest
from tripfold.operators.lookups import dedup_feed_pair
from tripfold.plans import bookings as bk
from tripfold.session import apply_correctness_settings, storage_root
from tripfold.sources.files import read_stored
from tripfold.sources.marts import current_folder, read_mart, read_partitions, replace_partitions, write_marts
from tripfold.sources.schemas import GDS_BOOKINGS, LCC_BOOKINGS
from tripfold.sources.tables import Lookups

CURRENT_COLUMNS = [
    "pnr", "source_feed", "booking_made_at", "latest_event_at", "canonical_status",
    "carrier", "pax_count", "fare_amount", "fare_currency",
]
STANDING = "pnr string, departure_date_local date, booked_on date"

#: Per feed: key, columns that decide "newest", and all other columns of a staged event.
FEEDS = {
    "gds": ("pnr", bk.GDS_ORDER, [c for c in bk.GDS_STAGED_COLUMNS if c != "pnr"]),
    "lcc": ("booking_reference", bk.LCC_ORDER, [c for c in bk.LCC_STAGED_COLUMNS if c != "booking_reference"]),
}


def newest_events(gds_events: DataFrame, lcc_events: DataFrame) -> dict[str, DataFrame]:
    """Newest staged event and first-seen time per booking and feed."""
    return {"gds": bk.gds_winners(bk.stage_gds_bookings(gds_events)),
            "lcc": bk.lcc_winners(bk.stage_lcc_bookings(lcc_events))}


def _no_events(spark: SparkSession) -> dict[str, DataFrame]:
    return newest_events(spark.createDataFrame([], GDS_BOOKINGS), spark.createDataFrame([], LCC_BOOKINGS))


class BookingStore:
    """Bookings of all batches under ``root``, readable for any set of references."""

    def __init__(self, spark: SparkSession, root: str, lookups: Lookups):
        self.spark = apply_correctness_settings(spark)
        storage_root(spark)  # names a checkpoint folder in local sessions
        self.root = root.rstrip("/")
        self.lookups = lookups

    @cached_property
    def refs(self) -> Lookups:
        return bk.checked_lookups(self.lookups)

    def add(self, gds_events: DataFrame, lcc_events: DataFrame, batch: str) -> DataFrame:
        """Store a batch of raw events; returns the distinct references that it names."""
        changed = []
        for feed, rows in newest_events(gds_events, lcc_events).items():
            folder = f"{self.root}/{feed}/batch={batch}"
            rows.write.mode("overwrite").parquet(folder)
            changed.append(self.spark.read.schema(rows.schema).parquet(folder).select(F.col(FEEDS[feed][0]).alias("pnr")))
        changed = changed[0].union(changed[1]).distinct()
        (self.bookings(changed).select("pnr", "departure_date_local", utc_date("booking_made_at").alias("booked_on"))
         .write.mode("overwrite").parquet(f"{self.root}/standing/batch={batch}"))
        return changed

    def standing(self) -> DataFrame:
        """Dates at which each booking stands or once stood."""
        return read_stored(self.spark, f"{self.root}/standing", STANDING)

    def bookings(self, references: DataFrame) -> DataFrame:
        """Current priced bookings of the ``references`` (distinct, in ``pnr``)."""
        refs, newest = self.refs, {}
        for feed, nothing in _no_events(self.spark).items():
            key, order, payload = FEEDS[feed]
            stored = read_stored(self.spark, f"{self.root}/{feed}", nothing.schema)
            wanted = stored.join(references, stored[key].eqNullSafe(references["pnr"]), "left_semi")
            newest[feed] = latest_state(wanted, key, order, payload, ("booking_made_at", "booking_made_at"))
        pair = bk.conform_feeds(bk.gds_latest_from_winners(newest["gds"], refs.status_codes, checked=True),
                                bk.lcc_latest_from_winners(newest["lcc"], refs.status_codes, checked=True))
        unified = dedup_feed_pair(*pair, refs.airlines, checked=True)
        return bk.price_bookings(unified, refs.airports, refs.fx_rates, checked=True)

    def bookings_standing_at(self, dates: DataFrame) -> DataFrame:
        """Current priced bookings whose date, the only column of ``dates``, is one of them."""
        there = standing_at(self.standing(), dates).select("pnr").distinct()
        return standing_at(self.bookings(there).withColumn("booked_on", utc_date("booking_made_at")), dates)


def standing_at(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Rows with one of the values in ``places``, a table of one column; NULL is a value like any other."""
    (column,) = places.columns
    wanted = places.select(F.col(column).alias("_place"))
    return rows.join(wanted, rows[column].eqNullSafe(wanted["_place"]), "left_semi")


class FactStore:
    """The net-bookings fact under ``root``, one partition per departure date.

    A batch also brings in exchange rates that were added or corrected since the
    last one: the dates of all bookings made on a day with another rate are
    recomputed.  The other lookups must stay as they are.
    """

    def __init__(self, spark: SparkSession, root: str, lookups: Lookups):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = BookingStore(spark, root, lookups)

    def apply(self, gds_events: DataFrame, lcc_events: DataFrame, batch: str | None = None) -> None:
        """Bring the fact up to date with a batch of raw events."""
        changed = self.store.add(gds_events, lcc_events, batch or uuid.uuid4().hex)
        standing = self.store.standing()
        moved = standing_at(standing, changed)
        rates = bk.stage_fx_rates(self.store.lookups.fx_rates)
        known = current_folder(self.spark, self.root, "rates")
        if known is not None:
            # Rates that only the new or only the stored table holds, or one of them more often.
            both = rates.withColumn("n", F.lit(1)).union(self.spark.read.parquet(known).withColumn("n", F.lit(-1)))
            days = both.groupBy(*rates.columns).agg(F.sum("n").alias("n")).where("n != 0")
            moved = moved.union(standing_at(standing, days.select(F.col("rate_date").alias("booked_on")).distinct()))
        dates = moved.select("departure_date_local").distinct().checkpoint()
        replace_partitions(bk.net_bookings_by_airline_date(self.store.bookings_standing_at(dates)),
                           dates, f"{self.root}/fact")
        write_marts(self.spark, self.root, {"rates": rates})

    def fact(self) -> DataFrame:
        """The stored fact."""
        return read_partitions(self.spark, f"{self.root}/fact", bk.FACT_SCHEMA)


def merge_into_current(spark: SparkSession, root: str, gds_events: DataFrame, lcc_events: DataFrame) -> None:
    """Merge a batch of raw events into the stored table of each feed's newest events.

    Both tables are written anew and switched together, so readers see the state
    before the batch or after it.  Applying a batch again changes nothing.
    """
    merged = {}
    for feed, new in newest_events(gds_events, lcc_events).items():
        key, order, payload = FEEDS[feed]
        known = current_folder(spark, root, feed)
        old = new.limit(0) if known is None else spark.read.schema(new.schema).parquet(known)
        merged[feed] = merge_latest(old, new, key, order, payload, (order[0], "booking_made_at"))
    write_marts(spark, root, merged)


def current_bookings(spark: SparkSession, root: str, status_codes: DataFrame) -> DataFrame:
    """Bookings of both feeds as :func:`merge_into_current` stored them, before the cross-feed dedup."""
    gds, lcc = bk.conform_feeds(bk.gds_latest_from_winners(read_mart(spark, root, "gds"), status_codes),
                                bk.lcc_latest_from_winners(read_mart(spark, root, "lcc"), status_codes))
    return gds.unionByName(lcc).select(*CURRENT_COLUMNS)
