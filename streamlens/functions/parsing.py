"""Strict parsers for dirty record payloads.

Readings and JSON fields are validated by type, not coerced: a reading is valid only as an
optional sign and ASCII digits that fit 64 bits, and a JSON field is a string or an integer
only when the payload says so (``"12"`` is not the integer 12).  JSON is parsed once into a
``VARIANT`` so that each field's JSON type can be tested with ``schema_of_variant``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional ASCII white space, an optional sign, ASCII digits, optional ASCII white space.
STRICT_INTEGER = r"\A[\t\n\x{0B}\f\r ]*([+-]?[0-9]+)[\t\n\x{0B}\f\r ]*\z"

# Largest |epoch milliseconds| whose microseconds still fit a 64-bit timestamp.
MAX_EPOCH_MILLIS = 9_223_372_036_854_775


def strict_long(text: Column) -> Column:
    """The integer written in ``text``, or null when it is not a strict 64-bit integer."""
    digits = F.regexp_extract(text, STRICT_INTEGER, 1)
    return F.when(text.rlike(STRICT_INTEGER), digits.try_cast("long"))


def parse_json(text: Column) -> Column:
    """``VARIANT`` of the JSON text, or null when it is not valid JSON."""
    return F.try_parse_json(text)


def json_field(doc: Column, name: str) -> Column:
    """The field ``name`` of a JSON object as a variant; SQL null when absent."""
    return F.try_variant_get(doc, _path(name), "variant")


def json_type(field: Column) -> Column:
    """JSON type of a variant: BIGINT, STRING, VOID (JSON null), DOUBLE, DECIMAL(p,s), OBJECT..., or null if absent."""
    return F.schema_of_variant(field)


def json_string(doc: Column, name: str) -> Column:
    """The field as a string when it is a JSON string, else null."""
    f = json_field(doc, name)
    return F.when(json_type(f) == "STRING", F.try_variant_get(f, "$", "string"))


def json_integer(doc: Column, name: str) -> Column:
    """The field as a long when it is a JSON integer that fits 64 bits, else null."""
    f = json_field(doc, name)
    return F.when(json_type(f) == "BIGINT", F.try_variant_get(f, "$", "long"))


def millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp, null when outside the timestamp range."""
    return F.when(F.abs(ms) <= F.lit(MAX_EPOCH_MILLIS), F.timestamp_millis(ms))


def _path(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"
