"""Incremental state and fact maintenance equal a full rebuild."""

from __future__ import annotations

import glob
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests import fixtures as fx
from tripfold.plans import bookings as bk
from tripfold.plans.incremental import FactStore, current_bookings, merge_into_current
from tripfold.sources.schemas import GDS_BOOKINGS, LCC_BOOKINGS


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _store(spark, lookups):
    return FactStore(spark, tempfile.mkdtemp(prefix="tripfold-store-"), lookups)


def test_batches_in_any_split_equal_a_full_build(spark):
    gds, lcc, _, lookups = fx.frames(spark)
    full = bk.BookingBuild(gds, lcc, lookups)
    store = _store(spark, lookups)
    for part in range(3):
        batch = (gds.where(F.crc32("pnr") % 3 == part),
                 lcc.where(F.crc32(F.concat("booking_reference", F.col("created_ts").cast("string"))) % 3 == part))
        store.apply(*batch)
        merge_into_current(spark, f"{store.root}/current", *batch)
    assert _rows(store.fact()) == _rows(full.fact)
    merged = current_bookings(spark, f"{store.root}/current", lookups.status_codes)
    assert _rows(merged) == _rows(full.unioned.select(*merged.columns))


def test_changes_replace_the_files_of_their_dates_only(spark):
    """A booking is cancelled, one moves to another date, and one is the last of its date."""
    gds, lcc, _, lookups = fx.frames(spark)
    store = _store(spark, lookups)
    assert store.fact().count() == 0
    store.apply(gds, lcc, "first")

    def files() -> dict[str, set[str]]:
        found: dict[str, set[str]] = {}
        for path in glob.glob(f"{store.root}/fact/departure_date_local=*/*.parquet"):
            found.setdefault(path.split("=")[1][:10], set()).add(path)
        return found

    before = files()
    late_lcc = spark.createDataFrame([
        fx.lcc("L1", 1778000000, "CANCELLED", "N6", 2, "400", "AED", "DXB-KHI", 1781123400),
        fx.lcc("L2", 1778000000, "CONFIRMED", "J8", 1, "15000", None, "KHI-LHE", 1781118000000 + 5 * 86_400_000),
    ], LCC_BOOKINGS)
    late_gds = spark.createDataFrame([
        fx.gds("D1", "2026-05-09T12:00:00Z", "XX", "V7", 1, fx.fare("30000", "3000", "PKR"),
               flat=("PA500", "KHI", "ISB", "2026-06-15T10:00:00"))], GDS_BOOKINGS)
    for _ in range(2):
        store.apply(late_gds, late_lcc, "second")
    assert _rows(store.fact()) == _rows(bk.BookingBuild(gds.union(late_gds), lcc.union(late_lcc), lookups).fact)
    after = files()
    assert {date for date in after if after[date] != before.get(date)} == {"2026-06-11", "2026-06-15", "2026-06-16"}
    assert "2026-06-15" not in {str(r.departure_date_local) for r in store.fact().collect()}


@pytest.mark.parametrize("step", range(5))
def test_batch_stopped_after_any_write_is_complete_after_a_retry(spark, monkeypatch, step):
    gds, lcc, _, lookups = fx.frames(spark)
    store = _store(spark, lookups)
    moved = F.col("pnr") == "G2"
    store.apply(gds.where(~moved | (F.col("status") == "HK")), lcc, "first")
    batch = (gds.where(moved & (F.col("status") != "HK")), lcc.limit(0), "second")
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
    restarted = FactStore(spark, store.root, lookups)
    restarted.apply(*batch)
    assert _rows(restarted.fact()) == _rows(bk.BookingBuild(gds, lcc, lookups).fact)


def test_rate_arriving_between_batches_corrects_earlier_slices(spark):
    gds, lcc, _, lookups = fx.frames(spark)
    without = replace(lookups, fx_rates=lookups.fx_rates.where("currency != 'AED'"))
    store = _store(spark, without)
    store.apply(gds, lcc.where("booking_reference != 'L1'"))
    later = FactStore(spark, store.root, lookups)
    later.apply(gds.limit(0), lcc.where("booking_reference = 'L1'"))
    assert _rows(later.fact()) == _rows(bk.BookingBuild(gds, lcc, lookups).fact)
