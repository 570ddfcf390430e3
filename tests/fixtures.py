"""Hand-built inputs for the golden case and the edge cases.

All rows are made up for the tests.  Dates are in 2026; money is derived from
exact decimals so that Spark and hand arithmetic agree.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal as D

from pyarrow import parquet
from pyspark.sql import SparkSession

from tripfold.sources.schemas import (
    AIRLINES,
    AIRPORTS,
    FX_RATES,
    GDS_BOOKINGS,
    LCC_BOOKINGS,
    PAYMENTS,
    STATUS_CODES,
)
from tripfold.sources.tables import Lookups


def _lookup(name: str) -> list[tuple]:
    """Rows of a small lookup table of the test data."""
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
    return [tuple(row.values()) for row in parquet.read_table(path).to_pylist()]


AIRLINE_ROWS = _lookup("airlines")
STATUS_ROWS = _lookup("status_codes")

AIRPORT_ROWS = [
    ("KHI", "Airport K", "Karachi", "PK", "Asia/Karachi"),
    ("LHE", "Airport L", "Lahore", "PK", "Asia/Karachi"),
    ("ISB", "Airport I", "Islamabad", "PK", "Asia/Karachi"),
    ("DXB", "Airport D", "Dubai", "AE", "Asia/Dubai"),
    ("SHJ", "Airport S", "Sharjah", "AE", "Asia/Dubai"),
    ("LHR", "Airport H", "London", "GB", "Europe/London"),
]

FX_ROWS = [
    (dt.date(2026, 5, 1), "USD", D("280.500000")),
    (dt.date(2026, 5, 1), "AED", D("76.250000")),
    (dt.date(2026, 5, 1), "PKR", D("1.000000")),
    (dt.date(2026, 5, 2), "USD", D("281.000000")),
    (dt.date(2026, 5, 2), "AED", D("76.500000")),
    (dt.date(2026, 5, 2), "PKR", D("1.000000")),
]


def fare(base, tax, currency):
    return (None if base is None else D(base), None if tax is None else D(tax), currency)


def seg(seq, flight, origin, destination, departure):
    return (seq, flight, origin, destination, departure)


def gds(pnr, created, status, carrier, pax, fare_, flat=None, segments=None, channel="web"):
    flight_no, origin, destination, departure = flat or (None, None, None, None)
    return (pnr, created, status, carrier, channel, pax, fare_, flight_no, origin, destination,
            departure, segments)


SEGMENTS_G2 = [seg(2, "PK201", "DXB", "LHR", "2026-06-11T03:00:00"),
               seg(1, "PK200", "LHE", "DXB", "2026-06-10T21:00:00")]

GDS_ROWS = [
    gds("G1", "2026-05-01T10:00:00Z", "HK", "Q3", 2, fare("40000", "5000", "PKR"),
        flat=("PK100", "KHI", "ISB", "2026-06-10T23:30:00")),
    gds("G2", "2026-05-01T23:30:00Z", "HK", "Q3", 1, fare("100", "20", "USD"),
        segments=SEGMENTS_G2),
    gds("G2", "2026-05-02T08:00:00Z", "TK", "Q3", 1, fare("110", "20", "USD"),
        segments=SEGMENTS_G2),
    gds("G3", "2026-05-01T09:00:00Z", "HK", "Z5", 1, fare("20000", "2000", "PKR"),
        flat=("ED300", "KHI", "LHE", "2026-06-12T08:00:00")),
    gds("G3", "2026-05-02T09:00:00Z", "XX", "Z5", 1, fare("20000", "2000", "PKR"),
        flat=("ED300", "KHI", "LHE", "2026-06-12T08:00:00")),
    gds("G4", "2026-05-01T11:00:00Z", "HL", "Q3", 3, fare("60000", "6000", "PKR"),
        flat=("PK400", "ISB", "KHI", "2026-06-10T12:00:00")),
    gds("D1", "2026-05-02T12:00:00Z", "HK", "V7", 1, fare("30000", "3000", "PKR"),
        flat=("PA500", "KHI", "ISB", "2026-06-15T10:00:00")),
]


def lcc(ref, created, state, airline, pax, amount, currency, route, departure, flight="X1"):
    return (ref, created, state, airline, flight, "app", route, departure, pax,
            None if amount is None else D(amount), currency)


LCC_ROWS = [
    lcc("D1", 1777723500, "CONFIRMED", "V7", 1, "33000", "PKR", "KHI-ISB", 1781499600),
    lcc("L1", 1777615200, "CONFIRMED", "N6", 2, "400", "AED", "DXB-KHI", 1781123400),
    lcc("L2", 1777705200, "CONFIRMED", "J8", 1, "15000", None, "KHI-LHE", 1781118000000),
    lcc("L3", 1777611600, "PENDING", "M9", 1, "300", "AED", "LHR-SHJ", 1781134200),
    lcc("L3", 1777698000, "CONFIRMED", "M9", 1, "300", "AED", "LHR-SHJ", 1781134200),
    lcc("L4", 1777712400, "CONFIRMED", "N6", 1, "200", None, "DXB-ISB", 1781172000),
]


def pay(pid, ref, amount, currency, status, ts="2026-05-03T10:00:00Z", method="card"):
    return (pid, ref, ts, D(amount), currency, method, status)


PAYMENT_ROWS = [
    pay("pay01", "G1", "45000", "PKR", "CAPTURED"),
    pay("pay02", "G1", "45000", "PKR", "CAPTURED"),
    pay("pay03", "G2", "130", "USD", "FAILED"),
    pay("pay04", "G2", "130", "USD", "CAPTURED"),
    pay("pay05", "G3", "22000", "PKR", "CAPTURED"),
    pay("pay06", "G3", "22000", "PKR", "REFUNDED"),
    pay("pay07", "L1", "400", "AED", "CAPTURED"),
    pay("pay08", "L1", "100", "AED", "REFUNDED"),
    pay("pay09", "L2", "15000", "PKR", "CAPTURED"),
    pay("pay10", "L4", "200", "AED", "CAPTURED"),
    pay("pay11", "ZZ", "999", "PKR", "CAPTURED"),
    pay("pay12", "D1", "33000", "PKR", "CAPTURED"),
]


def frames(spark: SparkSession, gds_rows=None, lcc_rows=None, payment_rows=None,
           airline_rows=None, airport_rows=None, status_rows=None, fx_rows=None):
    """(gds, lcc, payments, lookups) DataFrames; defaults are the golden case."""
    def df(rows, schema):
        return spark.createDataFrame(rows, schema)

    lookups = Lookups(
        airlines=df(AIRLINE_ROWS if airline_rows is None else airline_rows, AIRLINES),
        airports=df(AIRPORT_ROWS if airport_rows is None else airport_rows, AIRPORTS),
        status_codes=df(STATUS_ROWS if status_rows is None else status_rows, STATUS_CODES),
        fx_rates=df(FX_ROWS if fx_rows is None else fx_rows, FX_RATES),
    )
    return (df(GDS_ROWS if gds_rows is None else gds_rows, GDS_BOOKINGS),
            df(LCC_ROWS if lcc_rows is None else lcc_rows, LCC_BOOKINGS),
            df(PAYMENT_ROWS if payment_rows is None else payment_rows, PAYMENTS),
            lookups)
