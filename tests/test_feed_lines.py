"""Raw-line parsing, quarantine and drift against a plain-Python reading of
the same lines."""

from __future__ import annotations

import csv
import io
import json
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tripfold.sources import feed_lines as fl
from tripfold.sources.schemas import FEED_LINES, GDS_BOOKINGS, LCC_BOOKINGS
from tripfold.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]

def _lines(data_root, folder):
    return pq.read_table(os.path.join(data_root, folder, "feed_lines.parquet")).to_pylist()


def _json_object(text):
    try:
        value = json.loads(text)
    except (ValueError, TypeError):
        return None
    return value if isinstance(value, dict) else None


def _csv_fields(text):
    return next(csv.reader(io.StringIO(text)), [""])


def _payment_files(lines):
    files = defaultdict(list)
    for r in lines:
        if r["source"] == "payments":
            files[r["batch_file"]].append(r)
    return {k: sorted(v, key=lambda r: r["line_id"]) for k, v in files.items()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_matches_python(spark, data_root, folder):
    lines = _lines(data_root, folder)
    want = set()
    for r in lines:
        if r["source"] in ("gds_bookings", "lcc_bookings") and _json_object(r["line"]) is None:
            want.add((r["line_id"], "invalid_json"))
    for rows in _payment_files(lines).values():
        width = len(_csv_fields(rows[0]["line"]))
        for r in rows[1:]:
            if len(_csv_fields(r["line"])) != width:
                want.add((r["line_id"], "field_count"))
    got = fl.quarantine_malformed_lines(read_table(spark, os.path.join(data_root, folder),
                                                   "feed_lines"))
    assert {(r.line_id, r.reason) for r in got.collect()} == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_lines_parse_like_python(spark, data_root, folder):
    lines = _lines(data_root, folder)
    table = read_table(spark, os.path.join(data_root, folder), "feed_lines")
    for source, parse, key in (("gds_bookings", fl.parse_gds_feed_lines, "pnr"),
                               ("lcc_bookings", fl.parse_lcc_feed_lines, "booking_reference")):
        want = {}
        for r in lines:
            obj = _json_object(r["line"]) if r["source"] == source else None
            if obj is not None:
                want[r["line_id"]] = obj
        got = {r.line_id: r for r in parse(table).collect()}
        assert set(got) == set(want)
        for line_id, obj in want.items():
            row = got[line_id]
            assert row[key] == obj.get(key)
            if source == "gds_bookings":
                pax = obj.get("pax_count")
                if isinstance(pax, str) and pax.isdigit():
                    pax = int(pax)
                if isinstance(pax, int):
                    assert row.pax_count == pax
                if isinstance(obj.get("segments"), list):
                    assert len(row.segments) == len(obj["segments"])
            else:
                assert row.created_ts == obj.get("created_ts")
                assert row.currency == obj.get("currency")


@pytest.mark.parametrize("folder", FOLDERS)
def test_payment_csv_maps_columns_by_header(spark, data_root, folder):
    lines = _lines(data_root, folder)
    want = {}
    for rows in _payment_files(lines).values():
        header = [h.strip() for h in _csv_fields(rows[0]["line"])]
        for r in rows[1:]:
            fields = _csv_fields(r["line"])
            if len(fields) == len(header):
                want[r["line_id"]] = dict(zip(header, fields))
    table = read_table(spark, os.path.join(data_root, folder), "feed_lines")
    got = {r.line_id: r for r in fl.parse_payment_csv_lines(table).collect()}
    assert set(got) == set(want)
    for line_id, rec in want.items():
        row = got[line_id]
        assert (row.payment_id, row.booking_ref, row.currency, row.method,
                row.payment_status) == (rec.get("payment_id"), rec.get("booking_ref"),
                                        rec.get("currency"), rec.get("method"), rec.get("status"))


def _kind(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float)):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, dict):
        return "object"
    return "array"


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_drift_matches_python(spark, data_root, folder):
    declared_all = {"gds_bookings": fl._declared_fields(GDS_BOOKINGS),
                    "lcc_bookings": fl._declared_fields(LCC_BOOKINGS)}
    want = Counter()
    for r in _lines(data_root, folder):
        declared = declared_all.get(r["source"])
        obj = _json_object(r["line"]) if declared else None
        if obj is None:
            continue
        present = dict(obj)
        for name, value in obj.items():
            if isinstance(value, dict):
                present.update({f"{name}.{k}": v for k, v in value.items()})
        for name in set(present) - set(declared):
            want[(r["source"], name, "added")] += 1
        for name in set(declared) - set(present):
            want[(r["source"], name, "missing")] += 1
        for name, kind in declared.items():
            actual = _kind(present.get(name))
            if name in present and actual is not None and actual != kind:
                want[(r["source"], name, "retyped")] += 1
    got = fl.detect_schema_drift(read_table(spark, os.path.join(data_root, folder), "feed_lines"))
    assert {(r.source, r.field, r.change): r.lines for r in got.collect()} == dict(want)


def test_only_one_complete_object_counts_as_json(spark):
    """Lines made up for the test: joined, trailing and truncated objects."""
    lines = ['{"a": 1}', ' {"a": [1, {"b": "}{"}]} ', "{}", '{"a": 1}{"a": 2}', '{"a": 1} trailing', '{"a": 1}]',
             '{"a": 1', '{"a": 1},{"a": 2}', '{"a": 1},0]', '{"a": 1},0,0]', '{"a": 1}],[0]', "[1]", "", None]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "n int, line string")
    assert [r.n for r in rows.where(fl.is_json_object("line")).orderBy("n").collect()] == [0, 1, 2]


def test_long_quoted_line_is_set_aside_and_the_run_goes_on(spark):
    """Payment lines made up for the test: one of 20,000 quoted fields, one with quotes and commas inside."""
    name = "payments/2026-05-03/batch-1.csv"
    texts = ["payment_id,method,currency", ",".join(['"a, b"'] * 20_000), '"PAY-1","cash, ""partly""",', "PAY-2,,PKR"]
    lines = spark.createDataFrame([(i, "payments", name, None, text) for i, text in enumerate(texts)],
                                  FEED_LINES)
    assert [r.line_id for r in fl.quarantine_malformed_lines(lines).collect()] == [1]
    rows = fl.parse_payment_csv_lines(lines).orderBy("line_id").collect()
    assert [(r.payment_id, r.method, r.currency) for r in rows] == [("PAY-1", 'cash, "partly"', ""), ("PAY-2", "", "PKR")]
