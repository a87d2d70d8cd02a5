"""What newly landed answers would change, to be looked at before they are loaded.

The landed books are compared with the raw tables as they lie in the files;
nothing is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmart.functions.dates import REPORT_END, REPORT_START, in_calendar, parse_week
from rankmart.functions.responses import as_integer
from rankmart.plans.reports import publishers_rank
from rankmart.plans.trace import chart_rows
from rankmart.sources.landed import entry_rows, list_rows
from rankmart.sources.tables import RawTables

LIST_WEEK = ["published_date", "list_id"]


def refetched_changes(raw: RawTables, good_files: DataFrame) -> DataFrame:
    """Ranks and titles of a list week that only its complete loads or only its landed files hold.

    ``side`` tells which. List weeks found on one side alone are no change, nor
    are those without a date or number. Nulls compare as equal.
    """
    known = " AND ".join(f"{name} IS NOT NULL" for name in LIST_WEEK)
    loads = raw.load_log.filter("status = 0").select("load_id").distinct()
    weeks = raw.snapshots.select(F.col("row_id").alias("parent_id"), "published_date")
    loaded = (raw.lists.join(loads, "load_id").join(weeks, "parent_id").filter(known)
              .select(F.col("row_id").alias("parent_id"), *LIST_WEEK))
    landed = list_rows(good_files, keep_books=True).filter(known).select(*LIST_WEEK, "books")
    both = loaded.select(*LIST_WEEK).intersect(landed.select(*LIST_WEEK))

    old = (raw.entries.select("parent_id", "rank", "title").join(loaded.join(both, LIST_WEEK), "parent_id")
           .select(*LIST_WEEK, "rank", "title", F.lit("loaded").alias("side")))
    new = (landed.join(both, LIST_WEEK).select(*LIST_WEEK, F.explode("books").alias("b"))
           .select(*LIST_WEEK, as_integer("b.rank").alias("rank"), F.col("b.title").alias("title"), F.lit("landed").alias("side")))
    return (old.unionByName(new).groupBy(*LIST_WEEK, "rank", "title")
            .agg(F.min("side").alias("side"), F.max("side").alias("other")).filter("side = other")
            .select(*LIST_WEEK, "side", "rank", "title"))


def restated_publishers_rank(raw: RawTables, good_files: DataFrame) -> DataFrame:
    """Places in the quarterly publisher ranking that differ once the landed files count too.

    A publisher outside the top five has no points and no rank on that side.
    """
    chart = chart_rows(raw).select("title", "publisher", "rank", "week", "year", "quarter")
    landed = (entry_rows(good_files).withColumn("week", parse_week("published_date"))
              .filter(in_calendar("week", REPORT_START, REPORT_END))
              .select("title", "publisher", "rank", "week", F.year("week").cast("bigint").alias("year"),
                      F.quarter("week").cast("bigint").alias("quarter")))
    sides = {"before": chart, "after": chart.unionByName(landed)}
    before, after = (publishers_rank(rows).withColumn("side", F.lit(side)) for side, rows in sides.items())

    def value(name: str, side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(name)))

    return (before.unionByName(after).groupBy(F.col("publisher").alias("publisher_name"), "year", "quarter")
            .agg(value("total_points", "before").alias("points_before"), value("publishers_rank", "before").alias("rank_before"),
                 value("total_points", "after").alias("points_after"), value("publishers_rank", "after").alias("rank_after"))
            .filter("NOT (points_before <=> points_after AND rank_before <=> rank_after)"))
