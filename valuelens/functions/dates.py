"""Parsing of the last-payment text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampNTZType, TimestampType

# A four-digit year, '/', a one- or two-digit month, '/', a one- or two-digit day.
# Anything after this prefix (such as a time of day) is ignored.
PAY_DATE_PREFIX = r"^(\d{4}/\d{1,2}/\d{1,2})"
PAY_DATE_FORMAT = "yyyy/M/d"


def parse_pay_date(col: Column | str, data_type: DataType | None = None) -> Column:
    """Read a last-payment value as a date; text that is not a real date gives null.

    ``2016/7/5``, ``2016/07/05`` and ``2016/7/5 12:30`` all give 2016-07-05.
    ISO dates, two-digit years, impossible dates (2016/2/30) and words give null.
    Date and timestamp columns are converted directly.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, DateType):
        return c
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.to_date(c)
    text = c if data_type is None or isinstance(data_type, StringType) else c.cast("string")
    prefix = F.regexp_extract(text, PAY_DATE_PREFIX, 1)
    return F.try_to_date(F.nullif(prefix, F.lit("")), PAY_DATE_FORMAT)


def day_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp (time zone free for TIMESTAMP_NTZ)."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from ``start`` to ``end``, exact and time-zone free."""
    return F.timestamp_diff("MICROSECOND", start, end)
