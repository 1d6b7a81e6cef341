"""Checks on raw JSON documents and the paths they were landed under."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Strict standard JSON: no single quotes, no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# collector/dt=X/hh=Y/posicao_Z.json with no '/' inside X, Y or Z.
CATALOG_PATTERN = r"^([^/]+)/dt=([^/]*)/hh=([^/]*)/posicao_[^/]*\.json$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_wrapped(payload: Column | str, value_type: DataType | str) -> Column:
    """Parse a document as the field ``v`` of a wrapper object.

    Wrapping makes the parser reject text after the first value (unless that
    text closes the wrapper, which ``single_value`` rules out) and lets a
    non-object root become a NULL ``v`` instead of a row of NULLs. Wrong-typed
    nested values become NULL one by one.
    """
    if not isinstance(value_type, str):
        value_type = value_type.simpleString()
    wrapped = F.concat(F.lit('{"v":'), _c(payload), F.lit("}"))
    return F.from_json(wrapped, f"struct<v:{value_type}>", STRICT_JSON).getField("v")


# A key of the feed whose value must be text (p and ta may also be numbers), before a value of another type.
_MISTYPED = r'"(?:(hr|c|lt0|lt1)"(?=\s*:\s*[^"\sn])|(p|ta)"(?=\s*:\s*[tf\[{]))'


def without_mistyped_texts(payload: Column | str) -> Column:
    """The document with text fields of the wrong type hidden, so that they read as missing.

    The JSON parser would turn ``true``, numbers, objects and arrays into
    text. Their keys get another name. Quotes within a text are escaped, so
    only keys can match.
    """
    return F.regexp_replace(_c(payload), _MISTYPED, '"_$1$2"')


def single_value(payload: Column | str) -> Column:
    """True when the text holds exactly one JSON value and nothing after it.

    The array wrapper only closes early on ``]`` and the object wrapper of
    ``parse_wrapped`` only on ``}``; text accepted by both holds one value.
    """
    p = _c(payload)
    in_array = F.from_json(F.concat(F.lit("["), p, F.lit("]")), "array<string>", STRICT_JSON)
    in_object = F.from_json(F.concat(F.lit('{"v":'), p, F.lit("}")), "struct<v:string>", STRICT_JSON)
    # A parse failure gives a struct of NULLs, so the value itself is tested; a
    # JSON null also fails here, which callers treat as "not an object" anyway.
    return F.coalesce((F.size(in_array) == 1) & in_object.getField("v").isNotNull(), F.lit(False))


def has_object_root(payload: Column | str) -> Column:
    """True when the first non-blank character opens an object."""
    return _c(payload).rlike(r"^\s*\{")


def is_blank(payload: Column | str) -> Column:
    return _c(payload).rlike(r"^\s*$")


def is_null_literal(payload: Column | str) -> Column:
    return F.lower(F.regexp_replace(_c(payload), r"^\s+|\s+$", "")) == "null"


def closes_once(payload: Column | str) -> Column:
    """Guard for ``parse_wrapped``: the text is one value inside an array wrapper."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), _c(payload), F.lit("]"))) == 1,
                      F.lit(False))


def partition_value(path: Column | str, key: str) -> Column:
    """Text after ``key=`` in the last path segment starting with it; NULL when absent.

    The value is not validated or padded, and an empty value stays empty.
    """
    p = _c(path)
    pattern = rf"^(?:.*/)?{key}=([^/]*)/"
    return F.when(p.rlike(pattern), F.regexp_extract(p, pattern, 1))


def first_segment(path: Column | str) -> Column:
    """The first folder of a relative path (the collector)."""
    return F.substring_index(_c(path), "/", 1)
