"""Date parsing for open-data extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of request timestamps: the current feed's ISO form with
# milliseconds and the older feed's US form with a 12-hour clock.
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS"
US_12H = "MM/dd/yyyy hh:mm:ss a"
REQUEST_FORMATS = (ISO_MILLIS, US_12H)


def parse_timestamp(col: Column, formats: tuple[str, ...] = REQUEST_FORMATS) -> Column:
    """First format that parses; unparseable or impossible dates give null."""
    return F.coalesce(*[F.try_to_timestamp(col, F.lit(f)) for f in formats])


def parse_double(col: Column) -> Column:
    """Decimal value of a string, else null (also for NaN, Infinity and typed literals)."""
    decimal = F.trim(col).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(decimal, col.try_cast("double"))


def whole_second_hours(start: Column, end: Column) -> Column:
    """Hours between two timestamps, both truncated to the second."""
    return (F.unix_timestamp(end) - F.unix_timestamp(start)) / F.lit(3600.0)
