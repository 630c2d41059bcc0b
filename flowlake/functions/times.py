"""Parse flow start times independently of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, unix_seconds, when


def seconds_from_digits(text: Column) -> Column:
    """Parse a string of 1 to 10 digits as epoch seconds; otherwise return null."""
    return when(text.rlike(r"\A\d{1,10}\z"), text.try_cast("bigint"))


def seconds_from_utc_text(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm:ss`` UTC timestamp into epoch seconds, or null if invalid."""
    well_formed = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return when(well_formed, unix_seconds(concat(text, lit("Z")).try_cast("timestamp")))
