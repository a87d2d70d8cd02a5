"""Raw tables that hold each list week once.

Answers are fetched again, and loads stop halfway, so a list week can lie in the
raw tables several times or in part. Only complete loads count, and of those
that hold a list week the latest one. The choice is made on the small lists
table and carried down to entries by the lineage ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmart.sources.tables import RawTables


def current_lists(raw: RawTables) -> DataFrame:
    """The lists rows to keep, with their snapshot's ``published_date``.

    Of the complete loads that hold a list week, the one started last is kept,
    then the one with the greater load id. Lists without a number or week match
    no other list and all stay.
    """
    loads = raw.load_log.filter("status = 0").groupBy("load_id").agg(F.max("inserted_at").alias("inserted_at"))
    weeks = raw.snapshots.select(F.col("row_id").alias("parent_id"), "published_date")
    found = raw.lists.join(weeks, "parent_id").join(loads, "load_id")
    latest = (found.filter("list_id IS NOT NULL AND published_date IS NOT NULL")
              .groupBy("list_id", "published_date").agg(F.max(F.struct("inserted_at", "load_id")).alias("latest"))
              .select("list_id", "published_date", F.col("latest.load_id").alias("latest_load")))
    return (found.join(latest, ["list_id", "published_date"], "left")
            .filter("latest_load IS NULL OR load_id = latest_load")
            .select(*raw.lists.columns, "published_date"))


def clean_raw_tables(raw: RawTables, folder: str) -> RawTables:
    """Write the cleaned snapshots, lists and entries to ``folder`` and read them back.

    Snapshots without any list left, and entries of lists that went, go too, so
    every written row has its parent. The load log stays as it is; with it, the
    written tables can be cleaned again, which changes nothing.
    """
    spark = raw.entries.sparkSession

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}.parquet")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}.parquet")

    lists = write("lists", current_lists(raw).select(*raw.lists.columns))
    parents, snapshots = lists.select("row_id"), lists.select(F.col("parent_id").alias("row_id"))
    entries = raw.entries.join(parents.withColumnRenamed("row_id", "parent_id"), "parent_id", "left_semi")
    return RawTables(write("snapshots", raw.snapshots.join(snapshots, "row_id", "left_semi")), lists,
                     write("entries", entries.select(*raw.entries.columns)), write("load_log", raw.load_log))
