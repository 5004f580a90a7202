"""JSON column functions: payload unwrapping, typed field access, epochs, encoding.

Payloads are parsed once into Spark's ``VARIANT`` type with ``try_parse_json``
(malformed text gives NULL instead of failing the task) and fields are read with
``try_variant_get``, so every step stays a JVM expression inside whole-stage
code generation; no payload is decoded in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys under which a feed object may carry its record list, in the order tried.
ENVELOPE_KEYS = ("results", "data", "items", "records")

#: Largest magnitude of an epoch in milliseconds that converts to a timestamp.
MAX_EPOCH_MS = 9223372036854


def _path(field: str) -> str:
    return f"$['{field}']"


def field(v: Column, name: str, type_name: str = "variant") -> Column:
    """Field ``name`` of variant object ``v`` cast to ``type_name``; NULL when
    absent or not castable (text holding a number casts to that number). A name may
    hold any character."""
    if "'" in name or "\\" in name:
        value = F.try_variant_get(v, "$", "map<string,variant>").getItem(name)
        return F.try_variant_get(value, "$", type_name)
    return F.try_variant_get(v, _path(name), type_name)


#: Variant type names of JSON numbers, besides decimals.
_NUMBERS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def is_number(v: Column) -> Column:
    """Whether a variant is a JSON number; NULL when it is absent."""
    kind = F.schema_of_variant(v)
    return kind.isin(*_NUMBERS) | kind.startswith("DECIMAL")


def payload_records(body: Column, keys: Sequence[str] = ENVELOPE_KEYS) -> Column:
    """The records of a JSON payload as ``array<variant>``.

    A top-level list gives its elements. An object gives the list under the
    first of ``keys`` whose value is a list (which may be empty), else the
    object itself when it has at least one key. Anything else (scalars, JSON
    null, malformed text) gives NULL.
    """
    v = F.try_parse_json(body)
    as_list = F.try_variant_get(v, "$", "array<variant>")
    as_object = F.try_variant_get(v, "$", "map<string,variant>")
    chosen = F.coalesce(*[F.try_variant_get(v, _path(k), "array<variant>") for k in keys]) if keys else F.lit(None)
    itself = F.when(F.size(as_object) > 0, F.array(v))
    return F.when(as_list.isNotNull(), as_list).when(as_object.isNotNull(), F.coalesce(chosen, itself))


def payload_raw_records(body: Column, keys: Sequence[str] = ENVELOPE_KEYS) -> Column:
    """The records of a payload as their original JSON text (``array<string>``),
    aligned with :func:`payload_records`; key order is as sent."""
    v = F.try_parse_json(body)
    as_list = F.try_variant_get(v, "$", "array<variant>")
    as_object = F.try_variant_get(v, "$", "map<string,variant>")
    branches = [
        F.when(F.try_variant_get(v, _path(k), "array<variant>").isNotNull(),
               F.from_json(F.get_json_object(body, _path(k)), "array<string>"))
        for k in keys
    ]
    chosen = F.coalesce(*branches) if branches else F.lit(None)
    itself = F.when(F.size(as_object) > 0, F.array(body))
    return (F.when(as_list.isNotNull(), F.from_json(body, "array<string>"))
            .when(as_object.isNotNull(), F.coalesce(chosen, itself)))


def unwrap(df: DataFrame, body_col: str = "body", keep: Sequence[str] = ("response_id",),
           keys: Sequence[str] = ENVELOPE_KEYS, with_raw: bool = False) -> DataFrame:
    """One row per record of each payload: ``keep`` columns, ``pos`` (0-based),
    ``rec`` (variant) and ``status`` 'ok'; a payload giving no record yields one
    row with NULL ``pos`` and ``rec`` and status 'error'."""
    recs = payload_records(F.col(body_col), keys)
    cols = [F.col(c) for c in keep] + [F.when(F.size(recs) > 0, recs).alias("__recs")]
    if with_raw:
        raw = payload_raw_records(F.col(body_col), keys)
        cols.append(F.when(F.size(recs) > 0, raw).alias("__raw"))
    exploded = df.select(*cols).select(
        *[F.col(c) for c in keep], *([F.col("__raw")] if with_raw else []),
        F.posexplode_outer("__recs").alias("pos", "rec"))
    out = [F.col(c) for c in keep] + [
        F.col("pos").cast("int").alias("pos"),
        F.col("rec"),
        F.when(F.col("pos").isNull(), F.lit("error")).otherwise(F.lit("ok")).alias("status"),
    ]
    if with_raw:
        out.append(F.get(F.col("__raw"), F.col("pos")).alias("raw"))
    return exploded.select(*out)


def json_unwrap_records(df: DataFrame, body_col: str = "body",
                        keep: Sequence[str] = ("response_id",)) -> DataFrame:
    """Payloads to records as JSON text: (keep..., pos, record, status)."""
    return unwrap(df, body_col, keep).select(
        *keep, "pos", F.to_json(F.col("rec")).alias("record"), "status")


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC to a timestamp; NULL beyond
    +/-9223372036854 ms, so no value overflows."""
    return F.when(ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def epoch_field(v: Column, name: str) -> Column:
    """Epoch-millisecond field of a variant record: an integer, or text holding one.
    Anything else, booleans included, gives NULL."""
    text = F.trim(field(v, name, "string"))
    return epoch_ms_to_timestamp(F.when(text.rlike(r"^[+-]?\d+$"), text.try_cast("bigint")))


def raw_field(v: Column, name: str) -> Column:
    """The JSON text of a field; NULL when absent, ``null`` for a JSON null."""
    return F.to_json(field(v, name))


#: Largest magnitude of an epoch in seconds that converts to a timestamp.
MAX_EPOCH_S = 9223372036854


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    """Fractional epoch seconds (decimal) to a timestamp, rounded half up to the
    nearest microsecond; NULL beyond +/-9223372036854 s, so no value overflows."""
    exact = seconds.try_cast("decimal(38,9)")
    micros = F.round(exact * F.lit(1000000), 0).try_cast("bigint")
    return F.when(exact.between(-MAX_EPOCH_S, MAX_EPOCH_S), F.timestamp_micros(micros))


def to_json_message(*cols: str) -> Column:
    """A UTF-8 JSON object of ``cols`` that writes NULL fields as ``null``."""
    return F.encode(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}), "UTF-8")


def utf8_text(value: Column) -> Column:
    """Message bytes as text; invalid UTF-8 sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))
