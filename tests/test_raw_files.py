"""Marts built from raw JSON and CSV files equal those built from tables."""

from __future__ import annotations

import csv
import glob
import json
import os

from tests import fixtures as fx
from tripfold.plans import jobs
from tripfold.plans.bookings import BookingBuild
from tripfold.plans.payments import payment_rollup, reconcile_payments
from tripfold.session import storage_root
from tripfold.sources.files import scan_csv
from tripfold.sources.schemas import PAYMENTS


def _write_csv(path, columns, rows):
    """Quotes every value but None, so that NULL and empty text differ."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, quoting=csv.QUOTE_NOTNULL, lineterminator="\n")
        writer.writerow(columns)
        writer.writerows([[None if r[c] is None else str(r[c]) for c in columns] for r in rows])


def _without_nulls(value):
    if isinstance(value, dict):
        return {k: _without_nulls(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_without_nulls(v) for v in value]
    return value


def test_csv_text_survives(spark, tmp_path):
    """Values made up for the test: each could be changed by a careless reader."""
    texts = ["", None, " padded ", 'say "hi"', "a,b", "two\nlines", "cr\rlf\r\n", "Zürich 東京 🛫", "\\", "null", '"']
    rows = [dict(zip(PAYMENTS.fieldNames(), (f"p{i}", t, None, "1.10", "PKR", t, ""))) for i, t in enumerate(texts)]
    names = PAYMENTS.fieldNames()
    _write_csv(str(tmp_path / "payments" / "a.csv"), names, rows[::2] + rows[:1])
    _write_csv(str(tmp_path / "payments" / "b.csv"), names[::-1], rows[1::2])
    got = scan_csv(spark, str(tmp_path / "payments"), PAYMENTS, multi_line=True).collect()
    assert len(got) == len(rows) + 1
    assert {r.payment_id: (r.booking_ref, r.method, r.event_ts_utc, r.status) for r in got} == {
        f"p{i}": (t, t, None, "") for i, t in enumerate(texts)}


def test_marts_from_files_equal_marts_from_tables(spark, tmp_path):
    gds, lcc, payments, lookups = fx.frames(spark)
    for name, rows in (("gds_bookings", gds), ("lcc_bookings", lcc)):
        (tmp_path / name).mkdir()
        lines = [json.dumps(_without_nulls(r.asDict(recursive=True)), default=float) for r in rows.collect()]
        (tmp_path / name / "events.json").write_text("\n".join(lines), encoding="utf-8")
    tables = {"payments": payments, "airlines": lookups.airlines, "airports": lookups.airports,
              "status_codes": lookups.status_codes, "fx_rates": lookups.fx_rates}
    for name, table in tables.items():
        _write_csv(str(tmp_path / name / "part.csv"), table.columns[::-1], [r.asDict() for r in table.collect()])
    want = reconcile_payments(BookingBuild(gds, lcc, lookups).priced, payment_rollup(payments), lookups.fx_rates)
    stored = f"{storage_root(spark)}/typed_files/*/*"
    before = set(glob.glob(stored))
    got = jobs.build_marts_from_files(spark, str(tmp_path))
    assert [os.path.basename(p) for p in set(glob.glob(stored)) - before] == ["payments"]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
