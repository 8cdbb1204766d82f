"""Column helpers that read JSON text through Spark's variant type.

A value's JSON kind is read with ``schema_of_variant``: strings report ``STRING``,
integer tokens ``BIGINT`` (or ``DECIMAL(p,0)`` beyond 64 bits), numbers with a
fraction part ``DECIMAL(p,s)``, numbers with an exponent ``DOUBLE``, JSON null
``VOID``, and containers ``ARRAY<...>`` / ``OBJECT<...>``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def object_probe(line: Column, tag: Column) -> Column:
    """Parse ``[line,tag]`` as one JSON variant.

    Spark's JSON parser stops after the first complete value and ignores what
    follows. Appending a second element that depends on the line (its 64-bit hash)
    and then requiring exactly ``[<object>, tag]`` back detects any trailing text, a
    second record on the line or a stray bracket, in a single parse.
    """
    text = F.concat(F.lit("["), line, F.lit(","), tag.cast("string"), F.lit("]"))
    return F.try_parse_json(text)


def object_from_probe(probe: Column, tag: Column) -> Column:
    """The line's top-level object as ``map<string,variant>``, or null when the line is not
    exactly one well-formed JSON object (blank, cut off, trailing text, duplicate key,
    or a top-level value that is not an object)."""
    complete = (F.try_variant_get(probe, "$[1]", "bigint") == tag) & F.try_variant_get(
        probe, "$[2]", "variant").isNull()
    return F.when(complete, F.try_variant_get(probe, "$[0]", "map<string,variant>"))


def kind(value: Column) -> Column:
    """JSON kind of a variant value as reported by ``schema_of_variant``."""
    return F.schema_of_variant(value)


def is_missing(value: Column) -> Column:
    """True when a key is absent (SQL null) or holds JSON null."""
    return value.isNull() | F.is_variant_null(value)


def typed_value(value: Column, sql_type: str) -> Column:
    """Convert a validated variant value to its column type.

    Decimals round half-up to the column's scale and become null when they do not fit.
    """
    return F.try_variant_get(value, "$", sql_type)
