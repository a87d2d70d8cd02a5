"""How titles and lists change from week to week.

A list's weeks are those in which it was loaded, so a week that was never
loaded breaks nothing. They are numbered per list, and a title's or a name's
history is read off the numbers. Entries are first reduced to one row per
list, week and title; what follows is bounded by the number of weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankmart.plans.trace import list_weeks
from rankmart.sources.tables import RawTables


def numbered_weeks(raw: RawTables) -> DataFrame:
    """``(list_id, week, number)`` of each list's own weeks, numbered from 1 in order."""
    weeks = list_weeks(raw, how="inner").filter("list_id IS NOT NULL AND week IS NOT NULL").select("list_id", "week").distinct()
    return weeks.withColumn("number", F.row_number().over(Window.partitionBy("list_id").orderBy("week")).cast("bigint"))


def weekly_titles(raw: RawTables) -> DataFrame:
    """``(list_id, title, week, rank)``: the titles on each list and week with their best rank."""
    weeks = (list_weeks(raw, how="inner").filter("list_id IS NOT NULL AND week IS NOT NULL")
             .select(F.col("list_row_id").alias("parent_id"), "list_id", "week"))
    entries = raw.entries.filter("title IS NOT NULL").select("parent_id", "title", "rank")
    return entries.join(weeks, "parent_id").groupBy("list_id", "title", "week").agg(F.min("rank").alias("rank"))


def chart_runs(raw: RawTables) -> DataFrame:
    """Every unbroken run of a title on a list: first and last week, length and best rank."""
    seen = weekly_titles(raw).join(numbered_weeks(raw), ["list_id", "week"])
    place = F.row_number().over(Window.partitionBy("list_id", "title").orderBy("number"))
    # Within a run both numbers grow alike, so their difference names it.
    return (seen.withColumn("run", F.col("number") - place).groupBy("list_id", "title", "run")
            .agg(F.min("week").alias("first_week"), F.max("week").alias("last_week"), F.count("*").alias("weeks"),
                 F.min("rank").alias("best_rank"))
            .drop("run"))


def weekly_chart_changes(raw: RawTables) -> DataFrame:
    """Per list, week and title, how the title moved since the list's week before.

    ``change`` is new, returned, up, down, same or dropped; null if a title on
    both charts lacks a rank. A list's first week has no changes.
    """
    weeks, window = numbered_weeks(raw), Window.partitionBy("list_id", "title").orderBy("number")
    seen = weekly_titles(raw).join(weeks, ["list_id", "week"])
    moves = (seen.withColumn("before", F.lag(F.struct("number", "rank")).over(window))
             .withColumn("after", F.lead("number").over(window)))
    stayed = F.coalesce(F.col("before.number") == F.col("number") - 1, F.lit(False))
    now = moves.filter("number > 1").select(
        "list_id", "number", "title", "rank", F.when(stayed, F.col("before.rank")).alias("previous_rank"),
        F.when(F.col("before").isNull(), "new").when(~stayed, "returned")
        .when(F.col("rank") < F.col("before.rank"), "up").when(F.col("rank") > F.col("before.rank"), "down")
        .when(F.col("rank") == F.col("before.rank"), "same").alias("change"))
    gone = moves.filter("after IS NULL OR after > number + 1").select(
        "list_id", (F.col("number") + 1).alias("number"), "title", F.lit(None).cast("bigint").alias("rank"),
        F.col("rank").alias("previous_rank"), F.lit("dropped").alias("change"))
    return (now.unionByName(gone).join(weeks, ["list_id", "number"])
            .select("list_id", "week", "title", "rank", "previous_rank", "change"))


def list_history_dimension(raw: RawTables) -> DataFrame:
    """The names of each list with the days from and to which they held.

    If a list bears several names in one week, the first in order counts, null
    last. Names that come back later are a version of their own.
    """
    names = ["list_name", "display_name", "updated"]
    weeks = list_weeks(raw, how="inner").filter("list_id IS NOT NULL AND week IS NOT NULL").select("list_row_id", "week")
    ordered = F.struct(*[part for name in names for part in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    named = (raw.lists.join(weeks, F.col("row_id") == F.col("list_row_id"))
             .groupBy("list_id", "week").agg(F.min(ordered).alias("names")))
    window = Window.partitionBy("list_id").orderBy("week")
    begins = named.withColumn("before", F.lag("names").over(window)).filter("NOT names <=> before")
    return begins.select("list_id", F.col("week").alias("valid_from"),
                         F.date_sub(F.lead("week").over(window), 1).alias("valid_to"), *[f"names.{name}" for name in names])
