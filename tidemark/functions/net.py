"""Column helpers for comma-separated DNS log lines and IP addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fields(line: Column) -> Column:
    """Split a line at every comma, with no quoting, header handling or trimming.

    Trailing empty fields are not counted (the usual ``String.split`` rule): the
    line's trailing commas are removed before splitting. A line without commas is
    one field, so the empty line gives ``['']``; a line of commas only has no field.
    """
    trimmed = F.rtrim(line, F.lit(","))
    only_commas = (line != "") & (trimmed == "")
    return F.when(only_commas, F.array().cast("array<string>")).otherwise(F.split(trimmed, ",", -1))


def field(parts: Column, i: int) -> Column:
    """0-based field ``i``, or null when the line has fewer fields."""
    return F.get(parts, i)


def has_fields(parts: Column, n: int) -> Column:
    """True when the split line has at least ``n`` fields."""
    return F.size(parts) >= n


def ip_prefix(ip: Column) -> Column:
    """The address up to, not including, its last '.', or null when it holds no '.'.

    No trimming or validation: ' 10.1.2.3' gives ' 10.1.2', '::ffff:10.1.2.3' gives
    '::ffff:10.1.2' and '1.2' gives '1'.
    """
    tail = F.substring_index(ip, ".", -1)
    return F.when(F.instr(ip, ".") > 0, ip.substr(F.lit(1), F.length(ip) - F.length(tail) - 1))


def last_digit(key: Column) -> Column:
    """The numeric value of the key's last character when it is a digit 0-9, else null."""
    last = F.substring(key, -1, 1)
    return F.when(last.rlike("^[0-9]$"), last.cast("int"))
