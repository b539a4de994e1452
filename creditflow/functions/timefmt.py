"""Time helpers that do not depend on the session time zone: every result is
computed from the timestamp's microseconds since the epoch, in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECOND_US = 1_000_000
_DAY_US = 86_400_000_000
_SECONDS_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _DAY_US).cast("int"))


def format_utc_seconds(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' in UTC; fractions are dropped, not rounded."""
    secs = F.pmod(F.floor(F.unix_micros(ts) / _SECOND_US), F.lit(86_400))
    clock = F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                            (F.pmod(secs, F.lit(3600)) / 60).cast("int"), F.pmod(secs, F.lit(60)))
    return F.concat(F.date_format(utc_day(ts), "yyyy-MM-dd"), F.lit(" "), clock)


def parse_utc_seconds(text: Column) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' text as a UTC timestamp (NULL if malformed)."""
    day = F.to_date(F.regexp_extract(text, _SECONDS_TEXT, 1), "yyyy-MM-dd")
    part = [F.regexp_extract(text, _SECONDS_TEXT, i).cast("long") for i in (2, 3, 4)]
    micros = (F.unix_date(day).cast("long") * _DAY_US
              + (part[0] * 3600 + part[1] * 60 + part[2]) * _SECOND_US)
    return F.when(text.rlike(_SECONDS_TEXT), F.timestamp_micros(micros))
