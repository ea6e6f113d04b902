"""Date helpers for event days."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01"


def event_date(day: Column) -> Column:
    """The calendar date of a yyyymmdd event day, or NULL when it is not a valid date."""
    text = day.cast("string")
    return F.when(text.rlike(r"^[0-9]{8}\z"), F.try_to_date(text, "yyyyMMdd"))


def week_start(day_date: Column) -> Column:
    """Start of the 7-day window holding a date; windows start on dates a multiple of 7
    days after 1970-01-01. Pure date arithmetic, independent of the session time zone."""
    days = F.datediff(day_date, F.lit(EPOCH).cast("date"))
    return F.date_add(F.lit(EPOCH).cast("date"), (F.floor(days / 7) * 7).cast("int"))
