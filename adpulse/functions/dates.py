"""Calendar helpers: day ranges, week starts and compact day labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_date(text: Column) -> Column:
    """A ``yyyy-MM-dd`` string read as a date (NULL when it is not one)."""
    return F.try_to_date(text, "yyyy-MM-dd")


def week_start(day: Column) -> Column:
    """The Monday of the day's week (day arithmetic, no time zone involved)."""
    return F.date_sub(day, (F.dayofweek(day) + 5) % 7)


def hour_start(ts: Column) -> Column:
    """A timestamp without time zone cut down to its whole hour, from its own
    fields, so the session time zone (and its clock changes) plays no part."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def compact_day(day: Column) -> Column:
    """``yyyyMMdd``, as used in file and folder names."""
    return F.date_format(day, "yyyyMMdd")


def day_span(*frames: DataFrame, column: str = "event_date") -> DataFrame:
    """Every calendar day from the least to the greatest ``column`` value found in
    any of the frames, as a one-column ``event_date`` DataFrame.

    Only the global min and max travel; the days are generated from one row, so
    the result is as long as the calendar span, not the data.
    """
    bounds = None
    for frame in frames:
        part = frame.select(F.col(column).cast("date").alias("d"))
        bounds = part if bounds is None else bounds.unionByName(part)
    agg = bounds.agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    return agg.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("event_date")
    )
