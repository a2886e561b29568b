"""Typed access to JSON parsed once into Spark's VARIANT type.

A line is parsed a single time with ``try_parse_json``; every field is
then read with cheap path lookups.  The variant keeps what ``from_json``
loses: a JSON ``null`` stays distinguishable from a missing key, and the
JSON type of a value (number, string, object) can be checked, so a
quoted coordinate is not mistaken for a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
DIGITS = r"^[0-9]+\z"


#: Stands behind the line in the array it is parsed in; see ``parse_framed``.
END = "postlytics: end of line"


def parse_framed(line: Column) -> Column:
    """The line parsed as the first of two array elements, for ``unframed``.

    The parser stops after the first value and ignores what follows.
    Within this frame, whatever follows the line's own value keeps the
    second element from being read as it was written.
    """
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(f',"{END}"]')))


def unframed(framed: Column) -> Column:
    """The line as a variant if it is one JSON value and nothing else; else NULL."""
    alone = (F.try_variant_get(framed, "$[1]", "string") == END) & F.variant_get(framed, "$[2]", "variant").isNull()
    return F.when(alone, F.variant_get(framed, "$[0]", "variant"))


def node(v: Column, path: str) -> Column:
    """The variant at ``path``, ``$`` being ``v`` itself; SQL NULL when the key is missing.

    Anything below ``$`` is copied with all that it holds.
    """
    return v if path == "$" else F.variant_get(v, path, "variant")


def present(v: Column, path: str) -> Column:
    """The key exists, even when its value is JSON null."""
    return node(v, path).isNotNull()


def is_json_null(v: Column, path: str) -> Column:
    return F.is_variant_null(node(v, path))


def has_value(v: Column, path: str) -> Column:
    """The key exists and its value is not JSON null."""
    n = node(v, path)
    return n.isNotNull() & ~F.is_variant_null(n)


def kind(v: Column, path: str) -> Column:
    """JSON type name of a scalar at ``path`` (BIGINT, STRING, DECIMAL(..), ...)."""
    return F.schema_of_variant(node(v, path))


def is_number(v: Column, path: str) -> Column:
    k = kind(v, path)
    return k.isin(*INTEGER_KINDS) | k.startswith("DECIMAL") | k.isin("DOUBLE", "FLOAT")


def as_string(v: Column, path: str) -> Column:
    """The value as text: strings unquoted, numbers in their JSON form."""
    return F.try_variant_get(v, path, "string")


def as_double(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "double")


def string_value(v: Column, path: str) -> Column:
    """The value when it is a JSON string, else NULL."""
    return F.when(kind(v, path) == "STRING", as_string(v, path))


def integer_value(v: Column, path: str, sql_type: str = "bigint") -> Column:
    """An integer or a string of digits, exact to the target width; else NULL.

    Numbers beyond 64 bits parse as decimals and are rejected rather than
    rounded.
    """
    k = kind(v, path)
    text = as_string(v, path)
    ok = k.isin(*INTEGER_KINDS) | ((k == "STRING") & text.rlike(DIGITS))
    return F.when(ok, text.try_cast(sql_type))
