"""Tracing raw entries to their list and list week through the lineage ids.

``lists`` is joined to ``snapshots`` first (both far smaller than
``entries``), giving one row per list with its list number and week; entries
then join that once on ``parent_id``. ``row_id`` is unique in every raw table,
so neither join multiplies rows. The planner broadcasts the small sides when
their measured size allows and otherwise sort-merges on the lineage id; a
list id holding unusually many entries is split across tasks by adaptive
execution's skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmart.functions.dates import REPORT_END, REPORT_START, in_calendar, parse_week
from rankmart.sources.tables import RawTables


def list_weeks(raw: RawTables, how: str = "left") -> DataFrame:
    """One row per lists row: its id, list number, load and its snapshot's dates."""
    snaps = raw.snapshots.select(
        F.col("row_id").alias("_snap_id"),
        "published_date", "previous_published_date", "next_published_date")
    lists = raw.lists.select(F.col("row_id").alias("list_row_id"),
                             F.col("parent_id").alias("_snap_ref"), "list_id",
                             F.col("load_id").alias("list_load_id"))
    return (lists.join(snaps, F.col("_snap_ref") == F.col("_snap_id"), how)
            .withColumn("traced", F.col("_snap_id").isNotNull())
            .drop("_snap_ref", "_snap_id")
            .withColumn("week", parse_week("published_date")))


def traced_entries(raw: RawTables, entry_cols: list[str], how: str = "inner") -> DataFrame:
    """Entries with their list's ``list_id`` and snapshot dates.

    ``how='inner'`` keeps entries traced all the way to a snapshot;
    ``how='left'`` keeps every entry, with nulls where a link is missing.
    """
    weeks = list_weeks(raw, how="inner" if how == "inner" else "left")
    if how == "inner":
        weeks = weeks.filter("traced")
    entries = raw.entries.select(*entry_cols, F.col("parent_id").alias("_list_ref"))
    return (entries.join(weeks, F.col("_list_ref") == F.col("list_row_id"), how)
            .drop("_list_ref"))


def entry_weeks(raw: RawTables) -> DataFrame:
    """Every entry with its list number and its list-week dates (no calendar limit)."""
    traced = traced_entries(raw, ["row_id"], how="left")
    return traced.select(
        "row_id", "list_id",
        F.col("week").alias("published_date"),
        parse_week("previous_published_date").alias("previous_published_date"),
        parse_week("next_published_date").alias("next_published_date"))


def chart_rows(raw: RawTables, start: str = REPORT_START, end: str = REPORT_END,
               entry_cols: tuple[str, ...] = ("title", "publisher", "rank")) -> DataFrame:
    """Traced entries whose list week lies in the reporting calendar.

    Columns: the requested entry columns, ``list_id``, ``week`` and its
    ``year`` and ``quarter``. The calendar filter applies to the small
    list-week side before the join with entries.
    """
    weeks = (list_weeks(raw, how="inner")
             .filter(in_calendar("week", start, end))
             .select("list_row_id", "list_id", "week"))
    entries = raw.entries.select(*entry_cols, F.col("parent_id").alias("_list_ref"))
    return (entries.join(weeks, F.col("_list_ref") == F.col("list_row_id"))
            .select(*entry_cols, "list_id", "week",
                    F.year("week").cast("bigint").alias("year"),
                    F.quarter("week").cast("bigint").alias("quarter")))
