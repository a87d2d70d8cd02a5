"""Date expressions and calendars.

List weeks arrive as ``YYYY-MM-DD`` text. Reports only count weeks inside the
reporting calendar; requests follow a weekly calendar of Fridays. Both
calendars are generated from their bounds, so their size is known up front.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Bounds of the reporting calendar (both days included).
REPORT_START = "2020-11-01"
REPORT_END = "2024-02-28"

# Bounds of the weekly request calendar (end included) and its step.
REQUEST_START = "2021-01-01"
REQUEST_END = "2024-03-08"
REQUEST_STEP_DAYS = 7

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(value: str | dt.date) -> dt.date:
    """Parse a calendar bound given as text; unpadded month and day are allowed."""
    if isinstance(value, dt.date):
        return value
    return dt.datetime.strptime(value, "%Y-%m-%d").date()


def parse_week(text: str | Column) -> Column:
    """Strict ``YYYY-MM-DD`` text to a date; null, "" and invalid text give null."""
    c = as_col(text)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def in_calendar(day: str | Column, start: str = REPORT_START, end: str = REPORT_END) -> Column:
    """True when the date lies in [start, end]; null dates are outside."""
    c = as_col(day)
    return c.between(F.lit(parse_day(start)), F.lit(parse_day(end)))


def calendar_date_id(day: str | Column, start: str = REPORT_START, end: str = REPORT_END) -> Column:
    """The dates-dimension key of a date: days since ``start`` plus one, null outside."""
    c = as_col(day)
    return F.when(in_calendar(c, start, end),
                  (F.datediff(c, F.lit(parse_day(start))) + 1).cast("bigint"))


def calendar_days(start: str = REPORT_START, end: str = REPORT_END) -> int:
    """Number of days in the calendar, both ends included (0 if reversed)."""
    return max(0, (parse_day(end) - parse_day(start)).days + 1)


def dates_dimension(spark: SparkSession, start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """One row per calendar day with its key and parts; Sunday is day 0 of the week."""
    first = F.lit(parse_day(start))
    day = F.date_add(first, F.col("id").cast("int"))
    return (spark.range(calendar_days(start, end))
            .select((F.col("id") + 1).alias("date_id"), day.alias("date"))
            .select("date_id", "date",
                    F.year("date").cast("bigint").alias("year"),
                    F.month("date").cast("bigint").alias("month"),
                    F.dayofmonth("date").cast("bigint").alias("day"),
                    (F.dayofweek("date") - 1).cast("bigint").alias("day_of_week"),
                    F.quarter("date").cast("bigint").alias("quarter")))


def weekly_calendar(spark: SparkSession, start: str = REQUEST_START, end: str = REQUEST_END,
                    step_days: int = REQUEST_STEP_DAYS) -> DataFrame:
    """Request dates start + step*k up to and including end; empty when start > end."""
    first, last = parse_day(start), parse_day(end)
    count = 0 if first > last else (last - first).days // step_days + 1
    return spark.range(count).select(
        F.date_add(F.lit(first), (F.col("id") * step_days).cast("int")).alias("request_date"))


def seconds_since_epoch(ts: str | Column) -> Column:
    """Whole seconds of a timestamp without time zone, independent of the session zone."""
    c = as_col(ts)
    days = F.datediff(F.to_date(c), F.lit(dt.date(1970, 1, 1))).cast("bigint")
    return days * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.floor(F.second(c)).cast("bigint")
