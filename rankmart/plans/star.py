"""The star schema: five dimensions and the best-seller fact table.

Dimensions are rebuilt from all raw rows on every build, and the fact table
from the same build, so every non-null fact key resolves:

* ``authors_dimension`` / ``publishers_dimension``: every distinct author or
  publisher text (exact; a null value is one row), numbered 1..N by name in
  code point order with the null row last.
* ``books_dimension``: one row per non-null title, carrying the attributes of
  the entry with the longest description, numbered by title.
* ``lists_dimension``: distinct (list_id, names) tuples keyed by ``list_id``.
* ``dates_dimension``: one row per reporting-calendar day.
* ``best_sellers_facts``: one row per raw entry with dimension keys.

Ids are assigned in parallel (see ``rankmart.operators.keys``); date keys are
computed arithmetically from the calendar start, so the fact needs no join
with the calendar.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankmart.functions.dates import (REPORT_END, REPORT_START, calendar_date_id, dates_dimension,
                                      parse_week)
from rankmart.operators.keys import number_in_order, number_rows
from rankmart.operators.ranking import best_per_group
from rankmart.operators.skew import hot_keys, spread_join
from rankmart.plans.concurrent import run_together
from rankmart.plans.trace import list_weeks
from rankmart.sources.tables import RawTables

# Book attributes carried by the book dimension, in column order.
BOOK_ATTRIBUTES = ("description", "price", "contributor", "contributor_note", "age_group",
                   "book_review_link", "amazon_product_url", "first_chapter_link")

STAR_TABLES = ("authors_dimension", "publishers_dimension", "books_dimension",
               "lists_dimension", "dates_dimension", "best_sellers_facts")

FACT_KEYS = ("published_date_id", "previous_published_date_id", "next_published_date_id",
             "book_id", "list_id", "author_id", "publisher_id")

# Largest dimension (in rows) joined to the fact as a broadcast; larger ones
# are joined by a shuffle that spreads hot keys over several tasks.
MAX_BROADCAST_DIMENSION_ROWS = 1_000_000


@dataclass(frozen=True)
class Dimension:
    """A dimension table and its exact row count (a proven broadcast bound)."""

    df: DataFrame
    rows: int


def authors_dimension(entries: DataFrame) -> Dimension:
    """Distinct author texts numbered by name, the null author last."""
    names = entries.select(F.col("author").alias("name")).distinct()
    out = number_in_order(names, [F.col("name").asc_nulls_last()])
    return Dimension(out.df.select("id", "name"), out.rows)


def publishers_dimension(entries: DataFrame) -> Dimension:
    """Distinct publisher texts numbered by name, the null publisher last."""
    names = entries.select(F.col("publisher").alias("publisher_name")).distinct()
    out = number_in_order(names, [F.col("publisher_name").asc_nulls_last()])
    return Dimension(out.df.select("id", "publisher_name"), out.rows)


def best_book_rows(entries: DataFrame) -> DataFrame:
    """One row per non-null title: the attributes of its longest-description entry.

    A null description ranks below "". Ties on length go to the greatest
    attribute values, so all eight attributes always come from one entry.
    """
    rows = entries.filter(F.col("title").isNotNull()).select("title", *BOOK_ATTRIBUTES)
    length = F.coalesce(F.length("description"), F.lit(-1))
    return best_per_group(rows, ["title"], [length], "_best")


def books_dimension(entries: DataFrame) -> Dimension:
    out = number_in_order(best_book_rows(entries), [F.col("title").asc()])
    return Dimension(out.df.select("id", "title", *BOOK_ATTRIBUTES), out.rows)


def lists_dimension(lists: DataFrame) -> DataFrame:
    """Distinct list identities and names with a non-null ``list_id``; id is ``list_id``."""
    return (lists.filter(F.col("list_id").isNotNull())
            .select(F.col("list_id").alias("id"), "list_name", "display_name", "updated")
            .distinct())


def _lookup(df: DataFrame, dim: Dimension, left_key: str, right_key: str, alias: str,
            entries: DataFrame) -> DataFrame:
    """Attach ``dim``'s id for ``left_key``: broadcast when the dimension is small
    enough, else a shuffle join whose hot keys (counted on the raw entries) are
    spread across tasks."""
    key = f"_rm_{alias}_key"
    keys = dim.df.select(F.col(right_key).alias(key), F.col("id").alias(alias))
    if dim.rows <= MAX_BROADCAST_DIMENSION_ROWS:
        joined = df.join(F.broadcast(keys), F.col(left_key) == F.col(key), "left")
    else:
        joined = spread_join(df, keys, left_key, key, "left",
                             hot=hot_keys(entries.select(left_key), left_key), spread_by=["id"])
    return joined.drop(key)


def best_sellers_facts(raw: RawTables, authors: Dimension, publishers: Dimension, books: Dimension,
                       start: str = REPORT_START, end: str = REPORT_END) -> DataFrame:
    """One row per raw entry, natural values replaced by dimension keys.

    The fact id is assigned on the entries scan itself (before any shuffle),
    so a retried task reproduces the same ids.
    """
    numbered = number_rows(raw.entries.select(
        "parent_id", "title", "author", "publisher", "rank", "rank_last_week", "weeks_on_list"))
    # Natural values become ids first (broadcast lookups run map-side), so the
    # lineage join below shuffles integers instead of title and name texts.
    facts = _lookup(numbered.df, books, "title", "title", "book_id", raw.entries)
    facts = _lookup(facts, authors, "author", "name", "author_id", raw.entries)
    facts = _lookup(facts, publishers, "publisher", "publisher_name", "publisher_id", raw.entries)
    facts = facts.drop("title", "author", "publisher")
    weeks = list_weeks(raw, how="left").select(
        "list_row_id", "list_id", "published_date", "previous_published_date", "next_published_date")
    facts = facts.join(weeks, F.col("parent_id") == F.col("list_row_id"), "left")

    def date_key(text):
        return calendar_date_id(parse_week(text), start, end)

    return facts.select(
        "id",
        date_key("published_date").alias("published_date_id"),
        date_key("previous_published_date").alias("previous_published_date_id"),
        date_key("next_published_date").alias("next_published_date_id"),
        "book_id", "list_id", "author_id", "publisher_id",
        "rank", "rank_last_week", "weeks_on_list")


@dataclass(frozen=True)
class Star:
    """The six star tables of one build, plus the calendar bounds they use."""

    authors: Dimension
    publishers: Dimension
    books: Dimension
    lists: DataFrame
    dates: DataFrame
    facts: DataFrame
    start: str = REPORT_START
    end: str = REPORT_END

    def tables(self) -> dict[str, DataFrame]:
        return {"authors_dimension": self.authors.df,
                "publishers_dimension": self.publishers.df,
                "books_dimension": self.books.df,
                "lists_dimension": self.lists,
                "dates_dimension": self.dates,
                "best_sellers_facts": self.facts}

    def chart(self, book: str = "book_id", publisher: str = "publisher_id") -> DataFrame:
        """Facts inside the calendar with week, year and quarter, keyed by ids.

        The calendar is generated from its bounds, so broadcasting it is safe.
        """
        dates = F.broadcast(self.dates.select(
            F.col("date_id").alias("published_date_id"), F.col("date").alias("week"),
            "year", "quarter"))
        return (self.facts.select("published_date_id", F.col("book_id").alias(book),
                                  F.col("publisher_id").alias(publisher), "list_id", "rank")
                .join(dates, "published_date_id")
                .drop("published_date_id"))

    def book_titles(self) -> DataFrame:
        return self.books.df.select(F.col("id").alias("book_id"), "title")

    def publisher_names(self) -> DataFrame:
        return self.publishers.df.select(F.col("id").alias("publisher_id"), "publisher_name")


def build_star(spark: SparkSession, raw: RawTables, start: str = REPORT_START,
               end: str = REPORT_END) -> Star:
    """Build all six star tables from every raw row (reloads and partial loads included)."""
    entries = raw.entries
    # The three numbered dimensions are independent: their jobs run together.
    authors, publishers, books = run_together([lambda: authors_dimension(entries),
                                               lambda: publishers_dimension(entries),
                                               lambda: books_dimension(entries)])
    facts = best_sellers_facts(raw, authors, publishers, books, start, end)
    return Star(authors, publishers, books, lists_dimension(raw.lists),
                dates_dimension(spark, start, end), facts, start, end)


FACT_COLUMNS = ("id", "published_date_id", "previous_published_date_id", "next_published_date_id",
                "book_id", "list_id", "author_id", "publisher_id", "rank", "rank_last_week",
                "weeks_on_list")
FACT_SCHEMA = T.StructType([T.StructField(c, T.LongType()) for c in FACT_COLUMNS])


def read_star(spark: SparkSession, folder_of, start: str = REPORT_START,
              end: str = REPORT_END, counts: dict[str, int] | None = None) -> Star:
    """A star written earlier; ``folder_of(name)`` gives each table's folder.

    ``counts`` (as returned by ``write_star``) spares recounting dimensions.
    """
    def read(name):
        return spark.read.parquet(folder_of(name))

    def dim(name):
        df = read(name)
        return Dimension(df, counts[name] if counts and name in counts else df.count())

    # Declared so the partition column reads back as bigint, not as an inferred int.
    facts = spark.read.schema(FACT_SCHEMA).parquet(folder_of("best_sellers_facts"))
    facts = facts.select(*FACT_COLUMNS)
    return Star(dim("authors_dimension"), dim("publishers_dimension"), dim("books_dimension"),
                read("lists_dimension"), read("dates_dimension"), facts, start, end)


def write_star(star: Star, folder_of) -> dict[str, int]:
    """Write the six tables, replacing an earlier build; returns rows read back.

    The fact table is partitioned by list week (``published_date_id``), so a
    report on one year or quarter reads only those weeks' files: the filter on
    the broadcast calendar prunes fact partitions at run time. A rebalance
    before the write evens out file sizes, splitting a heavy week and merging
    light ones.
    """
    spark = star.facts.sparkSession

    def write(name: str, df: DataFrame) -> int:
        path = folder_of(name)
        if name == "best_sellers_facts":
            (df.hint("rebalance", "published_date_id").write.mode("overwrite")
             .partitionBy("published_date_id").parquet(path))
        else:
            df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).count()

    tables = star.tables()
    counts = run_together([lambda n=n, df=df: write(n, df) for n, df in tables.items()])
    # Names this build, so that rows added to an earlier one are never read with it.
    spark.createDataFrame([(uuid.uuid4().hex,)], "build string").write.mode("overwrite").parquet(folder_of("build"))
    return dict(zip(tables, counts))
