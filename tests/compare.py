"""Comparing a Spark result with DuckDB's result of reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLES = ["gds_bookings", "lcc_bookings", "payments", "feed_lines", "ingest_runs",
          "ingest_marks", "airlines", "airports", "status_codes", "fx_rates",
          "fx_rate_updates", "search_logs", "location_codes"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in TABLES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        return ("num", f"{v:.6g}" if not math.isnan(v) else "nan")
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()) if v != 0 else "0")
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("struct", tuple((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return ("struct", tuple((k, _norm(x)) for k, x in v.asDict().items()))
    return ("val", v)


def normalized_rows(rows) -> list:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=repr)


def _spark_rows(df):
    """Rows with instants as UTC: Spark returns ``timestamp`` values as naive
    wall clocks of the session time zone."""
    from zoneinfo import ZoneInfo

    from pyspark.sql.types import TimestampType

    zone = ZoneInfo(df.sparkSession.conf.get("spark.sql.session.timeZone"))
    instant_cols = [i for i, f in enumerate(df.schema.fields)
                    if isinstance(f.dataType, TimestampType)]
    out = []
    for row in df.collect():
        values = list(row)
        for i in instant_cols:
            if values[i] is not None:
                values[i] = values[i].replace(tzinfo=zone)
        out.append(values)
    return out


def assert_same(spark_df, con, sql: str):
    """Same columns in the same order and the same multiset of rows."""
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    got = normalized_rows(_spark_rows(spark_df))
    want = normalized_rows(duck_rows)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}")
