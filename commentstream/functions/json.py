"""Column functions for raw comment messages.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from commentstream.schema import RAW_COMMENT_SCHEMA

JSON_WHITESPACE = " \t\n\r"

# Spark's JSON reader is lenient by default; these options make it reject
# single-quoted names and NaN/Infinity, which strict JSON does not allow.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               "allowUnquotedControlChars": "false", "mode": "PERMISSIVE"}

CHECK_FIELD = "__text_hash"

# Epoch seconds that map to years 1 to 9999, the range a timestamp holds.
MIN_EPOCH_SECONDS = -62135596800
MAX_EPOCH_SECONDS = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(payload: Column | str) -> Column:
    """Binary payload as text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(payload).cast("string"))


def parse_json_object(text: Column | str, schema: T.StructType) -> Column:
    """The text parsed as the first element of a JSON array of ``schema``
    structs, followed by an element that holds a hash of the text. Text after
    the first object either fails the parse, adds elements, or closes the
    array before that hash, which ``json_object_parsed`` notices. Text fields
    keep any JSON value as text."""
    fields = [*schema.fields, T.StructField(CHECK_FIELD, T.StringType())]
    return F.from_json(with_check(text), T.ArrayType(T.StructType(fields)), STRICT_JSON)


def _text_hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def with_check(text: Column | str) -> Column:
    """A JSON array of the text and an object with its hash."""
    text = _col(text)
    return F.concat(F.lit("["), text, F.lit(f',{{"{CHECK_FIELD}":"'), _text_hash(text), F.lit('"}]'))


def json_object_parsed(text: Column | str, parsed: Column) -> Column:
    """True when ``text`` is valid UTF-8 framed by braces (white space
    allowed around them) and ``parsed`` (from ``parse_json_object``) holds
    exactly one object. Never null."""
    text = _col(text)
    trimmed = F.btrim(text, F.lit(JSON_WHITESPACE))
    return F.coalesce(
        F.is_valid_utf8(text)
        & trimmed.startswith("{")
        & trimmed.endswith("}")
        & (F.size(parsed) == 2)
        & (F.try_element_at(parsed, F.lit(2))[CHECK_FIELD] == _text_hash(text))
        & json_object(parsed).isNotNull(),
        F.lit(False))


def json_object(parsed: Column) -> Column:
    """The parsed object of ``parse_json_object`` (null, never an error, when
    the text held no object)."""
    return F.try_element_at(parsed, F.lit(1))


def is_json_object(payload: Column | str) -> Column:
    """True when a binary or text payload is valid UTF-8 holding one JSON object.

    White space around the object is allowed; ``{}`` counts. Null, empty text,
    ``null``, arrays, scalars, truncated text, trailing text and invalid UTF-8
    give false (never null).
    """
    text = _col(payload).cast("string")
    return json_object_parsed(text, parse_json_object(text, T.StructType([])))


def parse_raw_comment(text: Column | str, fields=None) -> Column:
    """Comment fields (all, or the named ones) as text, parsed as in
    ``parse_json_object``: strings decoded, other JSON values as their
    compact JSON text, missing fields and JSON null as null."""
    schema = RAW_COMMENT_SCHEMA
    if fields is not None:
        schema = T.StructType([f for f in RAW_COMMENT_SCHEMA.fields if f.name in set(fields)])
    return parse_json_object(text, schema)


def strict_int(text: Column | str, type_name: str = "int") -> Column:
    """An optional minus sign and ASCII digits only, within the type's range;
    anything else (decimals, spaces, words, overflow) gives null."""
    text = _col(text)
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(type_name))


def epoch_seconds_ts(text: Column | str) -> Column:
    """Timestamp from whole epoch seconds written as digits; otherwise null."""
    seconds = strict_int(text, "bigint")
    in_range = seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS)
    return F.when(in_range, F.timestamp_seconds(seconds))
