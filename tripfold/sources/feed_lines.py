"""Raw delivered lines: parsing, quarantine and schema-drift detection.

``feed_lines`` holds one row per delivered line: JSON objects for the two
booking feeds, CSV rows (headered per file, column order varying) for
payments.  Parsing applies the declared feed schemas with no inference; lines
that cannot be read under their source's format are set aside instead of
silently becoming NULL rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripfold.functions import parse_instant
from tripfold.sources.schemas import (
    GDS_BOOKINGS,
    GDS_FEED,
    LCC_BOOKINGS,
    LCC_FEED,
    PAYMENTS,
    PAYMENTS_FEED,
)


def _as_wire(dtype: T.DataType) -> T.DataType:
    """The schema used to read a field off the wire: every leaf as text, so a
    number sent as text (or text sent as a number) is still read and then
    cast to the declared type."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _as_wire(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_as_wire(dtype.elementType))
    return T.StringType()


def is_json_object(line: Column | str) -> Column:
    """True for a line holding one complete JSON object and nothing else.

    Reading stops at the end of the first object, so the line is also read as
    the first of two and of three array elements: whatever stands behind the
    object, a closing bracket included, breaks or shortens one of the arrays.
    """
    c = F.col(line) if isinstance(line, str) else line

    def length(rest: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), c, F.lit(rest)))

    return F.json_object_keys(c).isNotNull() & F.coalesce(
        (length(",0]") == 2) & (length(",0,0]") == 3), F.lit(False))


def parse_json_lines(lines: DataFrame, source: str, schema: T.StructType) -> DataFrame:
    """Typed rows for the well-formed JSON lines of ``source``.

    Absent keys are NULL, keys outside the schema are ignored, and a value of
    an unexpected kind that cannot be cast becomes NULL rather than failing
    the run.  ``line_id`` identifies the source line.
    """
    wire = _as_wire(schema)
    ok = lines.where((F.col("source") == F.lit(source)) & is_json_object("line"))
    parsed = ok.select("line_id", F.from_json("line", wire).alias("_r"))
    return parsed.select("line_id", *[
        F.col(f"_r.{f.name}").try_cast(f.dataType).alias(f.name) for f in schema.fields])


def parse_gds_feed_lines(lines: DataFrame) -> DataFrame:
    """GDS events from raw lines, with the declared GDS feed schema."""
    return parse_json_lines(lines, GDS_FEED, GDS_BOOKINGS)


def parse_lcc_feed_lines(lines: DataFrame) -> DataFrame:
    """LCC events from raw lines, with the declared LCC feed schema."""
    return parse_json_lines(lines, LCC_FEED, LCC_BOOKINGS)


def _csv_fields(line: Column) -> Column:
    """Fields of one CSV line; surrounding quotes removed, doubled quotes undone.

    Split at the quotes, every other part lies outside them.  The commas there
    become line breaks, which a line can't hold otherwise, and separate the
    fields.  This takes one pass, however many fields are quoted.
    """
    parts = F.transform(F.split(line, '"', -1), lambda part, i: F.when(
        i % 2 == 0, F.translate(part, ",", "\n")).otherwise(part))

    def unquoted(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
        return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.transform(F.split(F.array_join(parts, '"'), "\n", -1), unquoted)


def payment_csv_lines(lines: DataFrame) -> DataFrame:
    """Payment lines with their file's header fields and their own fields.

    The header of a file is its lowest ``line_id``; finding it is one
    aggregation per file (``min_by``) and the join back is on ``batch_file``.
    Returns ``line_id, batch_file, is_header, header, fields`` plus the input
    columns.
    """
    pay = lines.where(F.col("source") == F.lit(PAYMENTS_FEED))
    headers = (pay.groupBy("batch_file")
               .agg(F.min_by("line", "line_id").alias("_header_line"),
                    F.min("line_id").alias("_header_id")))
    joined = pay.join(headers, "batch_file")
    return joined.select(
        "line_id", "source", "batch_file", "received_at", "line",
        (F.col("line_id") == F.col("_header_id")).alias("is_header"),
        F.transform(_csv_fields(F.col("_header_line")), lambda h: F.trim(h)).alias("header"),
        _csv_fields(F.col("line")).alias("fields"),
    )


def payment_csv_rows(lines: DataFrame) -> DataFrame:
    """Payment rows from raw CSV lines in the gateway's own shape (the
    ``payments`` columns, ``amount`` as decimal), plus ``line_id``.

    Values are taken by header name, so files with reordered columns give
    the same rows.  Rows whose field count differs from their header's are
    left out (they are quarantined).
    """
    csv = payment_csv_lines(lines)
    good = csv.where(~F.col("is_header") & (F.size("fields") == F.size("header")))

    def field(name: str) -> Column:
        pos = F.array_position(F.col("header"), F.lit(name))
        return F.when(pos > 0, F.element_at(F.col("fields"), F.greatest(pos, F.lit(1)).cast("int")))

    cols = [field(f.name).alias(f.name) if f.name != "amount"
            else field(f.name).try_cast(f.dataType).alias(f.name) for f in PAYMENTS.fields]
    return good.select("line_id", *cols)


def parse_payment_csv_lines(lines: DataFrame) -> DataFrame:
    """Staged payment rows from raw CSV lines, columns mapped by header name:
    event time as an instant (no offset means UTC), status as payment status."""
    rows = payment_csv_rows(lines)
    return rows.select(
        "line_id", "payment_id", "booking_ref",
        parse_instant("event_ts_utc", strict=False).alias("event_at_utc"),
        "amount", "currency", "method",
        F.col("status").alias("payment_status"),
    )


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that cannot be read under their source's format.

    Booking lines that are not one complete JSON object get
    ``invalid_json``; payment rows whose field count differs from their
    file's header get ``field_count``.  Headers, lines with extra or absent
    keys and values of an unexpected kind are not malformed.
    """
    cols = ["line_id", "source", "batch_file", "received_at", "line"]
    bad_json = (lines.where(F.col("source").isin(GDS_FEED, LCC_FEED) & ~is_json_object("line"))
                .select(*cols, F.lit("invalid_json").alias("reason")))
    csv = payment_csv_lines(lines)
    bad_csv = (csv.where(~F.col("is_header") & (F.size("fields") != F.size("header")))
               .select(*cols, F.lit("field_count").alias("reason")))
    return bad_json.unionByName(bad_csv)


def _json_kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StructType):
        return "object"
    if isinstance(dtype, T.ArrayType):
        return "array"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, (T.StringType,)):
        return "string"
    return "number"


def _declared_fields(schema: T.StructType) -> dict[str, str]:
    """Declared top-level keys plus ``fare``-style nested keys (``fare.base``)
    with the JSON kind each should carry."""
    out: dict[str, str] = {}
    for f in schema.fields:
        out[f.name] = _json_kind(f.dataType)
        if isinstance(f.dataType, T.StructType):
            for sub in f.dataType.fields:
                out[f"{f.name}.{sub.name}"] = _json_kind(sub.dataType)
    return out


def _prefixer(prefix: str):
    return lambda k: F.concat(F.lit(prefix), k)


def _variant_kind(value: Column) -> Column:
    """JSON kind of a variant value; NULL for an absent key or a JSON null."""
    k = F.schema_of_variant(value)
    return (F.when(k.isNull() | (k == F.lit("VOID")), F.lit(None).cast("string"))
            .when(k.startswith("OBJECT"), F.lit("object"))
            .when(k.startswith("ARRAY"), F.lit("array"))
            .when(k == F.lit("STRING"), F.lit("string"))
            .when(k == F.lit("BOOLEAN"), F.lit("boolean"))
            .otherwise(F.lit("number")))


def _schema_changes(schema: T.StructType) -> Column:
    """Array of (field, change) by which one JSON line departs from ``schema``;
    reads the line and its parsed form ``_parsed``."""
    declared = _declared_fields(schema)
    names = F.array(*[F.lit(name) for name in declared])
    nested = [F.transform(F.coalesce(F.json_object_keys(F.get_json_object("line", f"$.{f.name}")),
                                     F.array().cast("array<string>")),
                          _prefixer(f.name + "."))
              for f in schema.fields if isinstance(f.dataType, T.StructType)]
    present = F.array_distinct(F.concat(F.json_object_keys("line"), *nested))
    retyped = F.array_compact(F.array(*[
        F.when(_variant_kind(F.try_variant_get("_parsed", f"$.{name}", "variant")) != kind, F.lit(name))
        for name, kind in declared.items()]))

    def changes(fields: Column, change: str) -> Column:
        return F.transform(fields, lambda f: F.struct(f.alias("field"), F.lit(change).alias("change")))

    return F.concat(changes(F.array_except(present, names), "added"),
                    changes(F.array_except(names, present), "missing"),
                    changes(retyped, "retyped"))


def detect_schema_drift(lines: DataFrame, schemas: dict[str, T.StructType] | None = None) -> DataFrame:
    """Fields added, missing or retyped in well-formed JSON lines against the
    declared feed schemas, with the number of lines showing each change.

    Keys come from ``json_object_keys`` (top level and inside declared
    objects); value kinds from the variant type of each declared key.  JSON
    null counts as present with no type conflict.  The declared schema is
    never changed.  All lines are read in one scan.
    """
    schemas = schemas or {GDS_FEED: GDS_BOOKINGS, LCC_FEED: LCC_BOOKINGS}
    found = F.coalesce(*[F.when(F.col("source") == F.lit(source), _schema_changes(schema))
                         for source, schema in schemas.items()])
    return (lines.where(F.col("source").isin(*schemas) & is_json_object("line"))
            .select("source", "line", F.try_parse_json("line").alias("_parsed"))
            .select("source", F.inline(found))
            .groupBy("source", "field", "change").agg(F.count(F.lit(1)).alias("lines")))
