"""Data-quality checks and diagnostics over the raw tables and a star build.

Each check is an aggregation or an anti join; results are tiny, one row per
check or per offending key, and all work stays on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankmart.functions.dates import (REPORT_END, REPORT_START, calendar_days, in_calendar,
                                      parse_week)
from rankmart.operators.joins import join_checked
from rankmart.plans.star import FACT_KEYS, Star
from rankmart.plans.trace import traced_entries
from rankmart.sources.tables import RawTables

def _zero():
    return F.lit(0).cast("bigint")


def _check(name: str, count_df: DataFrame) -> DataFrame:
    """A one-row (check, failing_rows) frame from a one-row frame with column ``n``."""
    return count_df.select(F.lit(name).alias("check"),
                           F.coalesce(F.col("n").cast("bigint"), _zero()).alias("failing_rows"))


def _count_where(df: DataFrame, cond) -> DataFrame:
    return df.agg(F.sum(F.when(cond, 1).otherwise(0)).alias("n"))


def _rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """Number of rows whose ``key`` occurs more than once."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("c"))
    return per_key.filter(F.col("c") > 1).agg(F.sum("c").alias("n"))


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def completed_loads(load_log: DataFrame) -> DataFrame:
    return load_log.filter(F.col("status") == 0).select("load_id").distinct()


def _null_counts(df: DataFrame, checks: dict[str, str]) -> list[DataFrame]:
    """One pass over ``df`` counting nulls of several columns; one check row each."""
    sums = df.agg(*[F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).alias(name)
                    for name, c in checks.items()])
    return [_check(name, sums.select(F.col(name).alias("n"))) for name in checks]


def validate_raw_tables(raw: RawTables) -> DataFrame:
    """Ten checks on the raw tables; each counts its failing rows (0 when clean).

    Rows of unfinished loads are counted per load id first (one small row per
    load), so the load-log comparison never touches row-level data.
    """
    snaps, lists, entries = raw.snapshots, raw.lists, raw.entries
    per_load = _union([t.groupBy("load_id").agg(F.count(F.lit(1)).alias("n"))
                       for t in (snaps, lists, entries)])
    incomplete = (per_load.join(completed_loads(raw.load_log), "load_id", "left_anti")
                  .agg(F.sum("n").alias("n")))
    return _union([
        _check("snapshot_row_id_repeats", repeated_rows(snaps, "row_id")),
        _check("list_row_id_repeats", repeated_rows(lists, "row_id")),
        _check("entry_row_id_repeats", repeated_rows(entries, "row_id")),
        _check("lists_without_snapshot", _rows(
            lists.join(snaps.select(F.col("row_id").alias("parent_id")), "parent_id", "left_anti"))),
        _check("entries_without_list", _rows(
            entries.join(lists.select(F.col("row_id").alias("parent_id")), "parent_id", "left_anti"))),
        _check("snapshots_bad_published_date",
               _count_where(snaps, parse_week("published_date").isNull())),
        *_null_counts(lists, {"lists_null_list_id": "list_id"}),
        *_null_counts(entries, {"entries_null_title": "title", "entries_null_rank": "rank"}),
        _check("rows_of_incomplete_loads", incomplete),
    ])


def orphan_entries(raw: RawTables) -> DataFrame:
    """Entries that cannot be traced to a snapshot, and which link is missing."""
    traced = traced_entries(raw, ["row_id", "load_id"], how="left")
    return (traced.filter(~F.coalesce(F.col("traced"), F.lit(False)))
            .select("row_id", "load_id",
                    F.when(F.col("list_row_id").isNull(), F.lit("list"))
                    .otherwise(F.lit("snapshot")).alias("missing")))


def incomplete_loads(raw: RawTables) -> DataFrame:
    """Load ids with raw rows but no completed load-log row, with rows per table."""
    def per_table(df, col):
        return df.groupBy("load_id").agg(F.count(F.lit(1)).alias(col))

    counts = (per_table(raw.snapshots, "snapshot_rows")
              .join(per_table(raw.lists, "list_rows"), "load_id", "full")
              .join(per_table(raw.entries, "entry_rows"), "load_id", "full"))
    unfinished = counts.join(completed_loads(raw.load_log), "load_id", "left_anti")
    first_log = raw.load_log.groupBy("load_id").agg(F.min("request_date").alias("request_date"))
    return (unfinished.join(first_log, "load_id", "left")
            .select("load_id", "request_date",
                    *[F.coalesce(F.col(c), _zero()).cast("bigint").alias(c)
                      for c in ("snapshot_rows", "list_rows", "entry_rows")]))


def reloaded_list_weeks(raw: RawTables) -> DataFrame:
    """(list week text, list number) groups whose lists rows come from two or more loads."""
    lists = raw.lists.select(F.col("row_id").alias("list_row_id"),
                             F.col("parent_id").alias("_snap"), "list_id", "load_id")
    snaps = raw.snapshots.select(F.col("row_id").alias("_snap"), "published_date")
    groups = (lists.join(snaps, "_snap")
              .filter(F.col("published_date").isNotNull() & F.col("list_id").isNotNull()))
    reloaded = (groups.groupBy("published_date", "list_id")
                .agg(F.countDistinct("load_id").cast("bigint").alias("loads"))
                .filter(F.col("loads") >= 2))
    members = groups.join(reloaded.select("published_date", "list_id"),
                          ["published_date", "list_id"], "left_semi")
    per_list = raw.entries.groupBy(F.col("parent_id").alias("list_row_id")).agg(
        F.count(F.lit(1)).alias("n"))
    entry_rows = (members.join(per_list, "list_row_id", "left")
                  .groupBy("published_date", "list_id")
                  .agg(F.coalesce(F.sum("n"), _zero()).cast("bigint").alias("entry_rows")))
    return reloaded.join(entry_rows, ["published_date", "list_id"], "left").select(
        "published_date", "list_id", "loads",
        F.coalesce(F.col("entry_rows"), _zero()).alias("entry_rows"))


def renamed_lists(lists: DataFrame) -> DataFrame:
    """List numbers carrying two or more distinct name tuples (nulls count as values)."""
    tuples = (lists.filter(F.col("list_id").isNotNull())
              .select("list_id", "list_name", "display_name", "updated").distinct())
    return (tuples.groupBy("list_id").agg(F.count(F.lit(1)).cast("bigint").alias("variants"))
            .filter(F.col("variants") >= 2))


def shared_titles(entries: DataFrame) -> DataFrame:
    """Titles carried by two or more distinct author texts."""
    return (entries.filter(F.col("title").isNotNull() & F.col("author").isNotNull())
            .groupBy("title").agg(F.countDistinct("author").cast("bigint").alias("authors"))
            .filter(F.col("authors") >= 2))


def facts_outside_calendar(raw: RawTables, start: str = REPORT_START,
                           end: str = REPORT_END) -> DataFrame:
    """Entries whose list week has no calendar key, counted per week text."""
    traced = traced_entries(raw, ["row_id"], how="left")
    outside = traced.filter(~F.coalesce(in_calendar("week", start, end) & F.col("traced"),
                                        F.lit(False)))
    week_text = F.when(F.coalesce(F.col("traced"), F.lit(False)), F.col("published_date"))
    return (outside.groupBy(week_text.alias("published_date"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("entry_rows")))


def unresolved_fact_keys(star: Star) -> DataFrame:
    """Per fact key column: rows where it is null, next to the total fact rows."""
    sums = star.facts.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        *[F.sum(F.when(F.col(k).isNull(), 1).otherwise(0)).alias(k) for k in FACT_KEYS])
    stacked = ", ".join(f"'{k}', `{k}`" for k in FACT_KEYS)
    return sums.selectExpr(f"stack({len(FACT_KEYS)}, {stacked}) AS (key_name, null_rows)",
                           "fact_rows").select(
        "key_name", F.coalesce(F.col("null_rows"), _zero()).cast("bigint").alias("null_rows"),
        F.col("fact_rows").cast("bigint"))


def validate_star_schema(star: Star, entries: DataFrame) -> DataFrame:
    """Five checks on a star build; each is 0 for a correct build."""
    dims = [(star.authors.df, star.authors.rows), (star.publishers.df, star.publishers.rows),
            (star.books.df, star.books.rows),
            (star.dates.withColumnRenamed("date_id", "id"), calendar_days(star.start, star.end))]

    def gaps(df, rows):
        present = (df.select("id").filter(F.col("id").between(1, rows)).distinct()
                   .agg(F.count(F.lit(1)).alias("present")))
        return present.select((F.lit(rows) - F.col("present")).alias("n"))

    facts = star.facts
    row_balance = (facts.select(F.lit(1).alias("v"))
                   .unionByName(entries.select(F.lit(-1).alias("v")))
                   .agg(F.abs(F.sum("v")).alias("n")))
    calendar = star.dates.select(F.col("date_id").alias("id"))
    key_dims = {"book_id": star.books.df.select("id"),
                "author_id": star.authors.df.select("id"),
                "publisher_id": star.publishers.df.select("id"),
                "list_id": star.lists.select("id").distinct(),
                "published_date_id": calendar,
                "previous_published_date_id": calendar,
                "next_published_date_id": calendar}
    # Distinct key values first (few), then the unmatched ones (normally none),
    # then one broadcast lookup per key: the fact itself is never shuffled.
    dangling = facts.select(*FACT_KEYS)
    broken = None
    for key, ids in key_dims.items():
        marker = f"_rm_bad_{key}"
        values = facts.select(key).filter(F.col(key).isNotNull()).distinct()
        unmatched = (values.join(ids.select(F.col("id").alias(key)), key, "left_anti")
                     .select(key, F.lit(True).alias(marker)))
        dangling = join_checked(dangling, unmatched, key, "left")
        broken = F.col(marker).isNotNull() if broken is None else (broken | F.col(marker).isNotNull())

    def summed(frames):
        return _union(frames).agg(F.sum("n").alias("n"))

    return _union([
        _check("fact_vs_entry_rows", row_balance),
        _check("dimension_id_repeats", summed([
            repeated_rows(df, "id").select(F.coalesce("n", _zero()).alias("n")) for df, _ in dims])),
        _check("dimension_id_gaps", summed([gaps(df, rows) for df, rows in dims])),
        _check("fact_id_repeats", repeated_rows(facts, "id")),
        _check("dangling_keys", _count_where(dangling, broken)),
    ])


def missing_weeks(spark: SparkSession, calendar: DataFrame, load_log: DataFrame,
                  classified_files: DataFrame) -> DataFrame:
    """Calendar request dates with no completed load and no good landed file."""
    covered_by_load = load_log.filter(F.col("status") == 0).select("request_date")
    covered_by_file = classified_files.filter(F.col("reason").isNull()).select("request_date")
    uncovered = (calendar.join(covered_by_load, "request_date", "left_anti")
                 .join(covered_by_file, "request_date", "left_anti"))
    landed = (classified_files.groupBy("request_date")
              .agg(F.countDistinct("source_path").cast("bigint").alias("landed_files")))
    return (uncovered.join(landed, "request_date", "left")
            .select("request_date", F.coalesce(F.col("landed_files"), _zero()).alias("landed_files")))


def rank_history_mismatches(traced: DataFrame) -> DataFrame:
    """Per list and week: entries whose reported last-week rank disagrees with the loaded charts.

    An entry is checked when its list was loaded for the week before (seven
    days earlier); the rank seen then for the same exact title (best over
    loads) must equal ``rank_last_week``, with 0 meaning "not on the list".
    Entries whose rank a week before is not known are skipped. Both sides are
    aggregated to one row per list, title and week before the join, so reloaded weeks do not multiply rows.
    """
    placed = traced.filter("week IS NOT NULL AND list_id IS NOT NULL")
    rows = placed.filter("title IS NOT NULL AND rank_last_week IS NOT NULL")
    seen = (placed.filter("title IS NOT NULL").groupBy("list_id", "title", F.date_add("week", 7).alias("week"))
            .agg(F.min("rank").alias("_rm_seen"), F.lit(True).alias("_rm_listed")))
    loaded = placed.select("list_id", F.date_add("week", 7).alias("week")).distinct()
    checked = join_checked(rows.select("list_id", "title", "week", "rank_last_week"), loaded,
                           ["list_id", "week"], "left_semi")
    compared = (checked.join(seen, ["list_id", "title", "week"], "left")
                .filter("_rm_listed IS NULL OR _rm_seen IS NOT NULL"))
    differs = F.col("rank_last_week") != F.coalesce(F.col("_rm_seen"), F.lit(0))
    return (compared.groupBy("list_id", "week")
            .agg(F.count(F.lit(1)).cast("bigint").alias("checked"),
                 F.sum(F.when(differs, 1).otherwise(0)).cast("bigint").alias("mismatches")))


def weeks_on_list_drift(traced: DataFrame) -> DataFrame:
    """Entries whose ``weeks_on_list`` differs from the distinct loaded weeks counted so far.

    Weeks before the first load can't be counted, so a larger reported number
    is no proof of an error.
    """
    rows = traced.filter("week IS NOT NULL AND list_id IS NOT NULL AND title IS NOT NULL")
    key = ["list_id", "title", "week"]
    so_far = Window.partitionBy("list_id", "title").orderBy("week")  # one row per week at most
    counted = (rows.select(*key).distinct()
               .withColumn("counted_weeks", F.row_number().over(so_far).cast("bigint")))
    return (rows.join(counted, key).filter("weeks_on_list <> counted_weeks")
            .select("row_id", "list_id", "week", "title", "weeks_on_list", "counted_weeks"))


def retrieval_status(calendar: DataFrame, load_log: DataFrame, classified_files: DataFrame) -> DataFrame:
    """Per request date of the calendar: its landing folder, the files there and the loads made of them."""
    good = F.when(F.col("reason").isNull(), F.col("source_path"))
    files = classified_files.groupBy("request_date").agg(
        F.countDistinct("source_path").alias("files"), F.countDistinct(good).alias("good_files"))
    loads = (load_log.filter("status = 0").groupBy("request_date")
             .agg(F.count(F.lit(1)).alias("completed_loads")))
    counts = {name: F.coalesce(F.col(name), _zero()) for name in ("files", "good_files", "completed_loads")}
    return (calendar.select("request_date").join(files, "request_date", "left").join(loads, "request_date", "left")
            .withColumns(counts)
            .select("request_date",
                    F.concat(F.lit("landing/request_date="), F.date_format("request_date", "yyyy-MM-dd"))
                    .alias("landing_folder"), *counts,
                    F.when(F.col("completed_loads") > 0, "loaded").when(F.col("good_files") > 0, "landed")
                    .when(F.col("files") > 0, "failed").otherwise("missing").alias("status")))
