"""Alerts for payments without a confirmed booking, over made-up events that arrive in any order."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tests import fixtures as fx
from tripfold.sources.schemas import GDS_BOOKINGS, LCC_BOOKINGS, PAYMENTS
from tripfold.streaming.alerts import stream_unconfirmed_payments, unconfirmed_payment_alerts


def test_alerts_open_when_due_and_are_withdrawn_by_late_deliveries(spark):
    run = tempfile.mkdtemp(prefix="tripfold-alerts-")
    folders = {name: os.path.join(run, name) for name in ("payments", "gds", "lcc")}
    codes = fx.frames(spark)[3].status_codes

    def deliver(name: str, rows: list, schema) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folders[name])

    def alerts(**options) -> list[str]:
        return sorted(r.payment_id for r in unconfirmed_payment_alerts(spark, run, **options).collect())

    def read() -> None:
        stream_unconfirmed_payments(spark, folders["payments"], folders["gds"], folders["lcc"], run, codes)

    def event(ref: str, at: str, status: str):
        return fx.gds(ref, at, status, "Q3", 1, fx.fare("1", "0", "PKR"))

    deliver("payments", [fx.pay("early", "A", "5", "PKR", "CAPTURED", "2026-05-01T10:00:00Z"),
                         fx.pay("early", "A", "5", "PKR", "CAPTURED", "2026-05-01T10:00:00Z"),
                         fx.pay("unknown", None, "5", "PKR", "CAPTURED", "2026-05-01T11:00:00Z"),
                         fx.pay("failed", "A", "5", "PKR", "FAILED", "2026-05-01T11:00:00Z"),
                         fx.pay("later", "B", "5", "PKR", "CAPTURED", "2026-05-02T10:30:00Z")], PAYMENTS)
    deliver("gds", [event("C", "2026-05-01T09:00:00Z", "HK"), event("A", "2026-05-01T09:00:00Z", "XX")], GDS_BOOKINGS)
    deliver("lcc", [fx.lcc("A", 1777716001, "CONFIRMED", "N6", 1, "5", "PKR", "KHI-LHE", 1781118000)], LCC_BOOKINGS)
    read()
    # Event time has come to 2026-05-02T10:30:00; A was confirmed one second after its payment was due.
    assert alerts() == ["early"]
    assert alerts(as_of=F.lit("2030-01-01").cast("timestamp")) == ["early", "later", "unknown"]
    deliver("gds", [event("A", "2026-05-02T10:00:00Z", "HK"), event("C", "2026-05-04T00:00:00Z", "HK")], GDS_BOOKINGS)
    read()
    assert alerts() == ["later", "unknown"]
