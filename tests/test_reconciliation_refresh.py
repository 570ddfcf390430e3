"""The refreshed payment reconciliation equals a full one, whatever the batches."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests import fixtures as fx
from tripfold.plans import bookings as bk
from tripfold.plans.payments import payment_rollup, reconcile_payments
from tripfold.plans.reconciliation import ReconciliationStore
from tripfold.sources.schemas import LCC_BOOKINGS, PAYMENTS


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _full(gds, lcc, payments, lookups):
    return _rows(reconcile_payments(bk.BookingBuild(gds, lcc, lookups).priced, payment_rollup(payments),
                                    lookups.fx_rates))


def _store(spark, lookups):
    return ReconciliationStore(spark, tempfile.mkdtemp(prefix="tripfold-reconciliation-"), lookups)


def test_batches_in_any_order_equal_a_full_reconciliation(spark):
    gds, lcc, payments, lookups = fx.frames(spark)
    store = _store(spark, lookups)

    def part(rows, n):
        return rows.where(F.crc32(F.to_json(F.struct("*"))) % 3 == n)

    for n in (2, 0, 1):
        store.apply(part(gds, n), part(lcc, n), part(payments, n), part(lookups.fx_rates, n), f"part {n}")
    assert _rows(store.mart()) == _full(gds, lcc, payments, lookups)


def test_new_payment_cancellation_and_late_rate_change_only_their_rows(spark):
    gds, lcc, payments, lookups = fx.frames(spark)
    usd = F.col("currency") == "USD"
    store = _store(spark, lookups)
    store.apply(gds, lcc, payments, lookups.fx_rates.where(~usd), "history")
    assert "G2" not in {r.booking_ref for r in store.mart().collect()}

    cancelled = spark.createDataFrame(
        [fx.lcc("L1", 1778000000, "CANCELLED", "N6", 2, "400", "AED", "DXB-KHI", 1781123400)], LCC_BOOKINGS)
    paid = spark.createDataFrame([fx.pay("pay20", "G1", "5000", "PKR", "REFUNDED")], PAYMENTS)
    store.apply(gds.limit(0), cancelled, paid, lookups.fx_rates.where(usd), "increment")
    after = {r.booking_ref: r for r in store.mart().collect()}
    assert after["G1"].net_settled_pkr == 85000
    assert after["G2"].fare_amount_pkr == 36465
    assert "L1" not in after
    assert _rows(store.mart()) == _full(gds, lcc.union(cancelled), payments.union(paid), lookups)


@pytest.mark.parametrize("step", (1, 3, 5))
def test_batch_stopped_after_a_write_is_complete_after_a_retry(spark, monkeypatch, step):
    gds, lcc, payments, lookups = fx.frames(spark)
    late = F.col("booking_ref") == "G1"
    store = _store(spark, lookups)
    store.apply(gds, lcc.limit(0), payments.where(~late), lookups.fx_rates, "history")
    batch = (gds.limit(0), lcc, payments.where(late), lookups.fx_rates.limit(0), "increment")
    writes = []
    original = DataFrameWriter.parquet

    def stopping(self, *args, **kwargs):
        if len(writes) == step:
            raise RuntimeError("stopped")
        writes.append(args)
        return original(self, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(DataFrameWriter, "parquet", stopping)
        with pytest.raises(RuntimeError):
            store.apply(*batch)
    restarted = ReconciliationStore(spark, store.root, lookups)
    restarted.apply(*batch)
    restarted.apply(*batch)
    assert _rows(restarted.mart()) == _full(gds, lcc, payments, lookups)
