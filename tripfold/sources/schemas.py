"""Declared schemas of the raw feeds, the delivered-line log and the lookups.

Reading with a declared schema avoids an inference pass over the data, keeps
``segments`` resolvable in a batch that only holds flat records, and is what
file streams require.
"""

from __future__ import annotations

from pyspark.sql import types as T

FARE = T.StructType([
    T.StructField("base", T.DecimalType(18, 2)),
    T.StructField("tax", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
])

SEGMENT = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("flight_no", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("departure_local", T.StringType()),
])

GDS_BOOKINGS = T.StructType([
    T.StructField("pnr", T.StringType()),
    T.StructField("record_created_utc", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("carrier", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("pax_count", T.LongType()),
    T.StructField("fare", FARE),
    T.StructField("flight_no", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("departure_local", T.StringType()),
    T.StructField("segments", T.ArrayType(SEGMENT)),
])

LCC_BOOKINGS = T.StructType([
    T.StructField("booking_reference", T.StringType()),
    T.StructField("created_ts", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("airline_code", T.StringType()),
    T.StructField("flight", T.StringType()),
    T.StructField("src", T.StringType()),
    T.StructField("route", T.StringType()),
    T.StructField("departure_utc", T.LongType()),
    T.StructField("passengers", T.LongType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
])

PAYMENTS = T.StructType([
    T.StructField("payment_id", T.StringType()),
    T.StructField("booking_ref", T.StringType()),
    T.StructField("event_ts_utc", T.StringType()),
    T.StructField("amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("status", T.StringType()),
])

FEED_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("batch_file", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

INGEST_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
    T.StructField("new_records", T.LongType()),
    T.StructField("high_water_mark", T.TimestampType()),
])

INGEST_MARKS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("high_water_mark", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

AIRLINES = T.StructType([
    T.StructField("airline_code", T.StringType()),
    T.StructField("airline_name", T.StringType()),
    T.StructField("feed", T.StringType()),
])

AIRPORTS = T.StructType([
    T.StructField("iata_code", T.StringType()),
    T.StructField("airport_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("timezone", T.StringType()),
])

STATUS_CODES = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("raw_status", T.StringType()),
    T.StructField("canonical_status", T.StringType()),
    T.StructField("notes", T.StringType()),
])

FX_RATES = T.StructType([
    T.StructField("rate_date", T.DateType()),
    T.StructField("currency", T.StringType()),
    T.StructField("pkr_per_unit", T.DecimalType(18, 6)),
])

FX_RATE_UPDATES = T.StructType([*FX_RATES.fields, T.StructField("received_at", T.TimestampType())])

SEARCH_LOGS = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("searched_at_utc", T.StringType()),
    T.StructField("visitor_id", T.LongType()),
    T.StructField("origin", T.StringType()),
    T.StructField("destination", T.StringType()),
    T.StructField("departure_date", T.DateType()),
    T.StructField("passengers", T.LongType()),
    T.StructField("offers", T.LongType()),
])

LOCATION_CODES = T.StructType([
    T.StructField("location_code", T.StringType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("kind", T.StringType()),
])

# Feed names as they appear in source tags, lookups and bronze folders.
GDS_FEED = "gds_bookings"
LCC_FEED = "lcc_bookings"
PAYMENTS_FEED = "payments"

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "gds_bookings": GDS_BOOKINGS,
    "lcc_bookings": LCC_BOOKINGS,
    "payments": PAYMENTS,
    "feed_lines": FEED_LINES,
    "ingest_runs": INGEST_RUNS,
    "ingest_marks": INGEST_MARKS,
    "airlines": AIRLINES,
    "airports": AIRPORTS,
    "status_codes": STATUS_CODES,
    "fx_rates": FX_RATES,
    "fx_rate_updates": FX_RATE_UPDATES,
    "search_logs": SEARCH_LOGS,
    "location_codes": LOCATION_CODES,
}
