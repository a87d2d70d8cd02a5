"""Adding new loads to a written star schema without renumbering it.

Keys that outside users hold must stay valid, so nothing written is changed.
Each refresh adds a folder of new rows beside every table of the build:

* new authors, publishers and books, numbered on from the largest id so far,
* books whose longest description is now another one, under their old id,
* new list names and one fact row per new entry,
* last of all, the loads it holds. Rows of a refresh count only once that is
  written, and the next refresh overwrites what a failed one left.

``read_refreshed`` gives the six tables as they stand after the last refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.operators.keys import number_in_order
from rankmart.plans.concurrent import run_together
from rankmart.plans.star import (BOOK_ATTRIBUTES, FACT_COLUMNS, Dimension, Star, best_book_rows,
                                 best_sellers_facts, lists_dimension, read_star)
from rankmart.sources.tables import RawTables, Warehouse, exists, remove_own_folder

# Dimension tables with numbered members, and the column that names a member.
MEMBERS = {"authors_dimension": "name", "publishers_dimension": "publisher_name", "books_dimension": "title"}


def _added_path(warehouse: Warehouse, build: str, name: str) -> str:
    return f"{warehouse.star_path('added')}/{build}/{name}"


class _Additions:
    """The committed refreshes of one build of the star."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse):
        self.spark, self.warehouse = spark, warehouse
        self.build = spark.read.parquet(warehouse.star_path("build")).first().build
        committed = self.path("loads")
        self.loads = spark.read.parquet(committed) if exists(spark, committed) else None
        self.last = self.loads.agg(F.max("refresh")).first()[0] if self.loads is not None else 0

    def path(self, name: str) -> str:
        return _added_path(self.warehouse, self.build, name)

    def read(self, name: str) -> DataFrame | None:
        """Rows that committed refreshes added to a table, with their ``refresh``."""
        if not self.last:
            return None
        folders = [f"{self.path(name)}/refresh={n}" for n in range(1, self.last + 1)]
        return self.spark.read.option("basePath", self.path(name)).parquet(*folders)

    def write(self, name: str, rows: DataFrame) -> None:
        rows.write.mode("overwrite").parquet(f"{self.path(name)}/refresh={self.last + 1}")


def _with_added(base: DataFrame, added: DataFrame | None) -> DataFrame:
    return base if added is None else base.unionByName(added.select(*base.columns))


def _refreshed_books(base: DataFrame, added: DataFrame | None) -> DataFrame:
    """Each book's row of the latest refresh that holds it, else that of the build."""
    if added is None:
        return base
    values = [name for name in base.columns if name != "id"]
    latest = added.groupBy("id").agg(F.max_by(F.struct(*values), "refresh").alias("book")).select("id", "book.*")
    return base.join(latest.select("id"), "id", "left_anti").unionByName(latest)


def read_refreshed(spark: SparkSession, warehouse: Warehouse) -> Star:
    """The written star with the rows of all committed refreshes."""
    additions, base = _Additions(spark, warehouse), read_star(spark, warehouse.star_path)

    def dimension(name: str, own: Dimension) -> Dimension:
        added = additions.read(name)
        df = _refreshed_books(own.df, added) if name == "books_dimension" else _with_added(own.df, added)
        return Dimension(df, own.rows if added is None else df.count())

    return Star(dimension("authors_dimension", base.authors), dimension("publishers_dimension", base.publishers),
                dimension("books_dimension", base.books), _with_added(base.lists, additions.read("lists_dimension")).distinct(),
                base.dates, _with_added(base.facts, additions.read("best_sellers_facts")))


def _new_members(known: Dimension, names: DataFrame, column: str) -> DataFrame:
    """``(id, column)`` of names that ``known`` lacks, numbered on from its largest id."""
    new = names.alias("n").join(known.df.alias("k"), F.col(f"n.{column}").eqNullSafe(F.col(f"k.{column}")), "left_anti")
    largest = known.df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = number_in_order(new, [F.col(column).asc_nulls_last()]).df
    return numbered.select((F.col("id") + largest).alias("id"), column)


def _changed_books(known: DataFrame, entries: DataFrame, new: DataFrame) -> DataFrame:
    """New books, and old ones whose longest description is now a new entry's."""
    ids = known.select("id", "title").unionByName(new)
    fresh = best_book_rows(entries)
    old = known.join(fresh.select("title"), "title", "left_semi").select("title", *BOOK_ATTRIBUTES)
    best = best_book_rows(old.unionByName(fresh)).join(ids, "title").select("id", "title", *BOOK_ATTRIBUTES)
    return best.exceptAll(known.join(fresh.select("title"), "title", "left_semi").select("id", "title", *BOOK_ATTRIBUTES))


def refresh_star(spark: SparkSession, warehouse: Warehouse) -> int:
    """Add the completed loads that the written star lacks; returns their number.

    A rerun finds no such load and changes nothing. One refresh may run at a time.
    """
    additions = _Additions(spark, warehouse)
    written = warehouse.written_raw(spark)
    loads = written.load_log.filter("status = 0").select("load_id").distinct()
    if additions.loads is not None:
        loads = loads.join(additions.loads, "load_id", "left_anti")
    staging = warehouse.staging_path(f"refresh-{additions.build}-{additions.last + 1}")

    def stage(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{staging}/{name}")
        return spark.read.schema(df.schema).parquet(f"{staging}/{name}")

    loads = stage("loads", loads)
    number = loads.count()
    if number:
        new = RawTables(*(stage(name, df.join(loads, "load_id", "left_semi")) for name, df in
                          (("snapshots", written.snapshots), ("lists", written.lists), ("entries", written.entries))))
        _add(additions, read_refreshed(spark, warehouse), new)
        additions.write("loads", loads)
    remove_own_folder(spark, staging)
    return number


def _add(additions: _Additions, star: Star, new: RawTables) -> None:
    """Write the rows that new raw rows add to each table of the star."""
    entries = new.entries
    names = {"authors_dimension": (star.authors, entries.select(F.col("author").alias("name"))),
             "publishers_dimension": (star.publishers, entries.select(F.col("publisher").alias("publisher_name"))),
             "books_dimension": (star.books, entries.select("title").filter("title IS NOT NULL"))}
    members = dict(zip(names, run_together([
        lambda name=name, known=known, found=found: _new_members(known, found.distinct(), MEMBERS[name])
        for name, (known, found) in names.items()])))

    def grown(name: str) -> Dimension:
        known, new_rows = names[name][0], members[name]
        return Dimension(known.df.select("id", MEMBERS[name]).unionByName(new_rows), known.rows + new_rows.count())

    facts = best_sellers_facts(new, *map(grown, names), star.start, star.end)
    largest = star.facts.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    rows = {"authors_dimension": members["authors_dimension"],
            "publishers_dimension": members["publishers_dimension"],
            "books_dimension": _changed_books(star.books.df, entries, members["books_dimension"]),
            "lists_dimension": lists_dimension(new.lists).exceptAll(star.lists),
            "best_sellers_facts": facts.withColumn("id", F.col("id") + largest).select(*FACT_COLUMNS)}
    run_together([lambda name=name, df=df: additions.write(name, df) for name, df in rows.items()])


def dimension_members(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Every author, publisher and book of the refreshed star, and whether a refresh added it."""
    built, now = read_star(spark, warehouse.star_path), read_refreshed(spark, warehouse)
    parts = []
    for name, old, new in (("authors_dimension", built.authors, now.authors),
                           ("publishers_dimension", built.publishers, now.publishers),
                           ("books_dimension", built.books, now.books)):
        parts.append(new.df.select(F.lit(name).alias("dimension"), "id", F.col(MEMBERS[name]).alias("name"),
                                   (F.col("id") > old.rows).alias("added")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
