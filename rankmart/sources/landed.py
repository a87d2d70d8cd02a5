"""Landed chart responses: de-duplication, calendar scan, classification, flattening.

A landed file is one row ``(source_path, request_date, received_at,
http_status, body)``. A file is *good* when its status is 200 and its body is
a JSON object whose ``results`` is an object; every other file is rejected
with a reason. Good files are flattened into snapshot, list and entry rows,
each with a deterministic lineage id, under a load id derived from the file
itself, so reloading a file reproduces the same ids and replaces itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmart.functions.dates import seconds_since_epoch
from rankmart.functions.responses import (BOOK_FIELDS, INTEGER_FIELDS, as_integer, parse_body,
                                          reject_reason, shape_schema)
from rankmart.operators.dedupe import drop_copies

# Hex characters kept of each SHA-256 lineage id (128 bits).
ROW_ID_HEX = 32

# Tasks that parse bodies, for each core; several, as files differ in size.
TASKS_PER_CORE = 4


def unique_files(landed: DataFrame) -> DataFrame:
    """One row per ``source_path``; rows sharing a path are identical copies."""
    return drop_copies(landed, "source_path")


def spread_files(files: DataFrame) -> DataFrame:
    """The same files dealt over all cores by path, for work that parses bodies.

    A scan alone doesn't do that: bodies compress so well that thousands of files
    may stand in one row group, which one task reads.
    """
    return files.repartition(TASKS_PER_CORE * files.sparkSession.sparkContext.defaultParallelism, "source_path")


def landed_for_calendar(landed: DataFrame, calendar: DataFrame) -> DataFrame:
    """Distinct landed files whose request date is a calendar date, all columns unchanged.

    ``calendar`` is generated from its bounds (one row per week), so it is
    broadcast. Its first and last date are filtered in the scan, and copies are
    looked for among the remaining files only.
    """
    first, last = calendar.agg(F.min("request_date"), F.max("request_date")).first()
    dates = F.broadcast(calendar.select(F.col("request_date").alias("_rm_day")))
    within = landed.filter(F.col("request_date").between(F.lit(first), F.lit(last)))
    return unique_files(within.join(dates, F.col("request_date") == F.col("_rm_day"), "left_semi"))


def file_load_id(received_at: str | Column = "received_at",
                 source_path: str | Column = "source_path") -> Column:
    """``<unix seconds of arrival>.<digits from the path>``: one stable load id per file.

    The digits are 120 bits of the path's SHA-256, so that no two files ever share an id.
    """
    path = F.col(source_path) if isinstance(source_path, str) else source_path
    digest = F.sha2(path, 256)
    digits = [F.lpad(F.conv(F.substring(digest, at, 15), 16, 10), 19, "0") for at in (1, 16)]
    return F.concat(seconds_since_epoch(received_at).cast("string"), F.lit("."), *digits)


def with_reason(files: DataFrame) -> DataFrame:
    """Files with their reject ``reason`` (null when good), parsed only as far as needed."""
    parsed = files.withColumn("_rm_parsed", parse_body("body", shape_schema()))
    return (parsed.withColumn("reason", reject_reason("http_status", "body", "_rm_parsed"))
            .drop("_rm_parsed"))


def good_bodies(files: DataFrame) -> DataFrame:
    """The good files, all columns kept (body included)."""
    return with_reason(files).filter(F.col("reason").isNull()).drop("reason")


def good_results(files: DataFrame) -> DataFrame:
    """The good files with their load id and parsed ``results``.

    Files are sorted out with a schema of one field, so lists and books of a
    body are parsed once, and only if it is good.
    """
    return good_bodies(files).select("source_path", "request_date", "received_at", file_load_id().alias("load_id"),
                                     parse_body("body").getField("results").alias("results"))


def reject_rows(files: DataFrame) -> DataFrame:
    """One row per rejected file with its reason and load id, without parsing lists or books."""
    return (with_reason(files).filter(F.col("reason").isNotNull())
            .select("source_path", "request_date", "received_at", "http_status", "reason",
                    file_load_id().alias("load_id")))


def classify(files: DataFrame) -> DataFrame:
    """Files with ``reason`` (null when good), ``load_id`` and the parsed ``results``."""
    parsed = files.withColumn("_rm_parsed", parse_body("body"))
    return parsed.select(
        "source_path", "request_date", "received_at", "http_status",
        reject_reason("http_status", "body", "_rm_parsed").alias("reason"),
        file_load_id().alias("load_id"),
        F.col("_rm_parsed.results").alias("results"))


def rejects(classified: DataFrame) -> DataFrame:
    """One row per rejected file with its reason."""
    return (classified.filter(F.col("reason").isNotNull())
            .select("source_path", "request_date", "received_at", "http_status", "reason", "load_id"))


def good(classified: DataFrame) -> DataFrame:
    return (classified.filter(F.col("reason").isNull())
            .select("source_path", "request_date", "received_at", "load_id", "results"))


def _row_id(*parts: Column) -> Column:
    return F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, ROW_ID_HEX)


def snapshot_rows(good_files: DataFrame) -> DataFrame:
    """One row per good file: its lineage id and the list-week dates of ``results``."""
    r = F.col("results")
    return good_files.select(
        "source_path", "request_date", "load_id",
        _row_id(F.lit("snapshot"), F.col("load_id")).alias("row_id"),
        r.bestsellers_date.alias("bestsellers_date"),
        r.published_date.alias("published_date"),
        r.previous_published_date.alias("previous_published_date"),
        r.next_published_date.alias("next_published_date"))


def list_rows(good_files: DataFrame, keep_books: bool = False) -> DataFrame:
    """One row per element of ``results.lists``; an empty or missing array gives none."""
    snaps = good_files.select(
        "source_path", "request_date", "load_id",
        _row_id(F.lit("snapshot"), F.col("load_id")).alias("parent_id"),
        F.col("results.published_date").alias("published_date"),
        # Outer, as Spark would otherwise parse each body once more to look for empty arrays.
        F.posexplode_outer(F.col("results.lists")).alias("list_position", "l")).filter("list_position IS NOT NULL")
    cols = [
        "source_path", "request_date", "load_id", "published_date",
        F.col("list_position").cast("bigint").alias("list_position"),
        _row_id(F.lit("list"), F.col("parent_id"), F.col("list_position")).alias("row_id"),
        "parent_id",
        as_integer("l.list_id").alias("list_id"),
        F.col("l.list_name").alias("list_name"),
        F.col("l.display_name").alias("display_name"),
        F.col("l.updated").alias("updated")]
    if keep_books:
        cols.append(F.col("l.books").alias("books"))
    return snaps.select(*cols)


def entry_rows(good_files: DataFrame) -> DataFrame:
    """One row per element of a list's ``books`` array, with both 0-based indexes."""
    lists = list_rows(good_files, keep_books=True)
    exploded = lists.select(
        "source_path", "request_date", "load_id", "published_date", "list_position",
        F.col("row_id").alias("parent_id"), "list_id", "list_name", "display_name", "updated",
        F.posexplode("books").alias("position", "b"))
    book_cols = [(as_integer(f"b.{f}") if f in INTEGER_FIELDS else F.col(f"b.{f}")).alias(f)
                 for f in BOOK_FIELDS]
    return exploded.select(
        "source_path", "request_date", "load_id", "published_date", "list_position",
        F.col("position").cast("bigint").alias("position"),
        _row_id(F.lit("entry"), F.col("parent_id"), F.col("position")).alias("row_id"),
        "parent_id", "list_id", "list_name", "display_name", "updated", *book_cols)


def lineage_ids(good_files: DataFrame) -> DataFrame:
    """Every snapshot, list and entry row of the good files with its id and parent id."""
    snaps = snapshot_rows(good_files).select(
        F.lit("snapshot").alias("level"), "source_path",
        F.lit(-1).cast("bigint").alias("list_position"), F.lit(-1).cast("bigint").alias("position"),
        "row_id", F.lit(None).cast("string").alias("parent_id"))
    lists = list_rows(good_files).select(
        F.lit("list").alias("level"), "source_path", "list_position",
        F.lit(-1).cast("bigint").alias("position"), "row_id", "parent_id")
    entries = entry_rows(good_files).select(
        F.lit("entry").alias("level"), "source_path", "list_position", "position",
        "row_id", "parent_id")
    return snaps.unionByName(lists).unionByName(entries)


def _size(arr: Column) -> Column:
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("bigint")


def file_summaries(files: DataFrame, *more: Column) -> DataFrame:
    """Per classified file: its list week and how many lists and books it holds, and ``more`` columns."""
    lists = F.col("results.lists")
    books = F.aggregate(lists, F.lit(0).cast("bigint"), lambda acc, lst: acc + _size(lst.books))
    return files.select(
        "source_path", "request_date",
        F.col("results.published_date").alias("published_date"),
        _size(lists).alias("lists"),
        F.coalesce(books, F.lit(0).cast("bigint")).alias("books"),
        "load_id", *more)
