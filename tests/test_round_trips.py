"""Queries with no exact reference statement: checked by round trips and brute force."""

from __future__ import annotations

import collections
import glob

import duckdb
import pytest
from pyspark.sql import functions as F

from rankmart import jobs
from rankmart.plans import star as S
from rankmart.plans.trace import traced_entries
from rankmart.sources.tables import RawTables
from tests.oracle import duck_rows


@pytest.fixture(scope="module")
def raw(spark, small):
    return RawTables.read(spark, small)


def test_facts_resolve_back_to_their_entries(spark, raw):
    star = S.build_star(spark, raw)
    facts = star.facts
    names = (facts
             .join(star.book_titles(), "book_id", "left")
             .join(star.authors.df.select(F.col("id").alias("author_id"), "name"), "author_id", "left")
             .join(star.publisher_names(), "publisher_id", "left")
             .join(star.dates.select(F.col("date_id").alias("published_date_id"),
                                     F.col("date").alias("week")), "published_date_id", "left")
             .select("title", "name", "publisher_name", "list_id", "week", "rank"))
    traced = traced_entries(raw, ["title", "author", "publisher", "rank"], how="left")
    in_calendar = F.when(F.col("week").between("2020-11-01", "2024-02-28"), F.col("week"))
    expected = traced.select("title", F.col("author").alias("name"), "publisher", "list_id",
                             in_calendar.alias("week"), "rank")
    got = collections.Counter(tuple(r) for r in names.collect())
    want = collections.Counter(tuple(r) for r in expected.collect())
    assert got == want
    assert sorted(r.id for r in facts.select("id").collect()) == list(range(1, raw.entries.count() + 1))


def test_lineage_ids_cover_every_flattened_row(spark, small):
    ids = jobs.assign_lineage_ids(spark, small)
    levels = {r.level: r.n for r in ids.groupBy("level").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert levels == {"snapshot": jobs.flatten_snapshots(spark, small).count(),
                      "list": jobs.flatten_lists(spark, small).count(),
                      "entry": jobs.flatten_entries(spark, small).count()}
    assert ids.select("row_id").distinct().count() == ids.count()
    children = ids.filter(F.col("level") != "snapshot").alias("c")
    parents = ids.alias("p")
    linked = children.join(parents, F.col("c.parent_id") == F.col("p.row_id"))
    bad = linked.filter(~(((F.col("c.level") == "list") & (F.col("p.level") == "snapshot"))
                          | ((F.col("c.level") == "entry") & (F.col("p.level") == "list")))
                        | (F.col("c.source_path") != F.col("p.source_path")))
    assert linked.count() == children.count() and bad.count() == 0


def _exact_distinct(folder, group_sql):
    sql = f"""
    WITH traced AS (
        SELECT e.title, l.list_id, TRY_CAST(s.published_date AS DATE) AS week
        FROM entries e JOIN lists l ON e.parent_id = l.row_id JOIN snapshots s ON l.parent_id = s.row_id
    )
    SELECT {group_sql}, COUNT(DISTINCT title) FROM traced
    WHERE week BETWEEN DATE '2020-11-01' AND DATE '2024-02-28' GROUP BY ALL"""
    return duck_rows(folder, sql)[1]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approximate_distinct_books_within_five_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = {r[0]: r[1] for r in _exact_distinct(folder, "list_id")}
    got = {r.list_id: r.estimated_distinct_books
           for r in jobs.approx_distinct_books_per_list(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert (got[k] == 0) if n == 0 else abs(got[k] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_approximate_titles_per_quarter_within_five_percent(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = {(r[0], r[1]): r[2] for r in _exact_distinct(folder, "year(week), quarter(week)")}
    got = {(r.year, r.quarter): r.estimated_titles
           for r in jobs.approx_distinct_titles_per_quarter(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in exact.items())


def test_adhoc_sql_matches_brute_force(spark, small):
    got = {tuple(row) for row in jobs.adhoc_sql_report(spark, small).collect()}
    con = duckdb.connect()
    want = con.sql(f"""
        SELECT e.publisher, d.display_name, COUNT(*), COUNT(DISTINCT e.title)
        FROM '{small}/entries.parquet' e
        JOIN '{small}/lists.parquet' l ON e.parent_id = l.row_id
        JOIN (SELECT DISTINCT list_id, list_name, display_name, updated
              FROM '{small}/lists.parquet') d ON l.list_id = d.list_id
        WHERE e.publisher IS NOT NULL
        GROUP BY ALL""").fetchall()
    assert got == set(want)


def test_inferred_schema_round_trip(spark, small):
    inferred = jobs.infer_response_schema(spark, small)
    assert inferred.count() == jobs.flatten_snapshots(spark, small).count()
    books = inferred.select(F.explode("results.lists").alias("l")).select(F.explode("l.books"))
    assert books.count() == jobs.flatten_entries(spark, small).count()


def test_written_csv_is_one_file_with_header(spark, small):
    from rankmart.session import scratch_folder
    from rankmart.plans.pipeline import csv_export
    path = scratch_folder(spark, "test-csv-file") + "/out"
    csv_export(jobs.least_unique_book(spark, small), path)
    parts = glob.glob(path.removeprefix("file:") + "/part-*.csv")
    assert len(parts) == 1
    assert open(parts[0]).readline().strip() == "list_id,distinct_books_count"
