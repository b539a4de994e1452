"""Strict number parsing for text fields of application files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
_INTEGER = r"^[+-]?[0-9]+$"


def parse_decimal_comma(text: Column) -> Column:
    """A decimal written with a comma or a point: trim, turn every ',' into
    '.', then read an optional sign and digits with at most one point.
    '1.000,50' is not a number, since a point never groups thousands."""
    t = F.translate(F.trim(text), ",", ".")
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def parse_int32(text: Column) -> Column:
    """A base-10 integer with optional sign, surrounding spaces ignored,
    that fits 32 bits; anything else is NULL ('3.0', '12_', '')."""
    t = F.trim(text)
    return F.when(t.rlike(_INTEGER), t.try_cast("int"))
