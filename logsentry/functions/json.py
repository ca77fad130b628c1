"""Typed access to JSON payloads through Spark's VARIANT type.

Payloads are stored as JSON text.  Each stage parses a payload once with ``try_parse_json``
and then reads paths from the variant.  Python-style type tests matter here: a status of
``"401"`` counts but ``1.5`` does not, a message may be an object, and so on, so every
getter checks the JSON kind with ``schema_of_variant`` before converting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGRAL_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# The characters Python's str.strip() removes: ASCII controls 9-13 and 28-31, space, NEL, NBSP,
# and the Unicode space separators, line and paragraph separators.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
              "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def parse(text: Column) -> Column:
    """JSON text to VARIANT; NULL for invalid JSON."""
    return F.try_parse_json(text)


def at(v: Column, path: str) -> Column:
    """The variant at a JSON path, NULL when missing or when a step is not an object."""
    return F.try_variant_get(v, path, "variant")


def kind(x: Column) -> Column:
    """JSON kind of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, VOID, OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(x)


def is_object(x: Column) -> Column:
    return F.try_variant_get(x, "$", "struct<>").isNotNull()


def as_string(x: Column) -> Column:
    """The text of a JSON string value; NULL for every other kind."""
    return F.when(kind(x) == "STRING", F.try_variant_get(x, "$", "string"))


def strip(s: Column) -> Column:
    """Remove leading and trailing Unicode white space (like Python's str.strip)."""
    return F.btrim(s, F.lit(WHITESPACE))


def nonblank_string(x: Column) -> Column:
    """The stripped text of a JSON string that is not blank, else NULL."""
    s = strip(as_string(x))
    return F.when(s != "", s)


def nonempty_string(x: Column) -> Column:
    """The text of a JSON string that is not empty (no stripping), else NULL."""
    s = as_string(x)
    return F.when(s != "", s)


def as_int(x: Column) -> Column:
    """A usable integer: JSON integer, boolean as 1/0, or an all-digit string."""
    k = kind(x)
    s = F.try_variant_get(x, "$", "string")
    return (
        F.when(k.isin(*INTEGRAL_KINDS), F.try_variant_get(x, "$", "bigint"))
        .when(k == "BOOLEAN", F.try_variant_get(x, "$", "boolean").cast("bigint"))
        .when((k == "STRING") & s.rlike("^[0-9]+$"), s.try_cast("bigint"))
    )


def as_json_int(x: Column) -> Column:
    """A JSON integer (no strings, no booleans), else NULL."""
    return F.when(kind(x).isin(*INTEGRAL_KINDS), F.try_variant_get(x, "$", "bigint"))


def as_bool(x: Column) -> Column:
    """A JSON boolean, else NULL."""
    return F.when(kind(x) == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))


def truthy_text(x: Column) -> Column:
    """Text of a truthy scalar (non-empty string or non-zero integer), else NULL."""
    k = kind(x)
    s = F.try_variant_get(x, "$", "string")
    return F.when((k == "STRING") & (s != ""), s).when(k.isin(*INTEGRAL_KINDS) & (s != "0"), s)


def first(*cols: Column) -> Column:
    return F.coalesce(*cols)


def json_text_is_object(text: Column) -> Column:
    """True when the text parses as JSON and is an object (starts with '{')."""
    return parse(text).isNotNull() & F.ltrim(text).startswith("{")


def add_object_field(obj_text: Column, key: str, value_json: Column) -> Column:
    """Append ``"key": value`` to the JSON object text, keeping its existing key order."""
    body = F.regexp_replace(obj_text, r"\}\s*$", "")
    sep = F.when(F.regexp_replace(body, r"\s", "").endswith("{"), F.lit("")).otherwise(F.lit(","))
    return F.concat(body, sep, F.lit(f'"{key}":'), value_json, F.lit("}"))


def quote(s: Column) -> Column:
    """A string as a JSON string literal (non-ASCII kept)."""
    return F.regexp_extract(F.to_json(F.array(s)), r"(?s)^\[(.*)\]$", 1)
