"""Known answers on a hand-made set of entries (nulls, ties, renamed lists, calendar edge)."""

from __future__ import annotations

import datetime as dt

import pytest

from rankmart.plans import reports as R
from rankmart.plans import star as S
from rankmart.plans.checks import validate_star_schema
from rankmart.plans.trace import chart_rows
from tests.edge_tables import ENTRIES, edge_raw


@pytest.fixture(scope="module")
def raw(spark):
    return edge_raw(spark)


@pytest.fixture(scope="module")
def star(spark, raw):
    return S.build_star(spark, raw)


@pytest.fixture(scope="module")
def chart(raw):
    return chart_rows(raw).cache()


def test_author_ids_put_null_last(raw):
    rows = S.authors_dimension(raw.entries).df.orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "Ann"), (2, "Bo"), (3, "Cy"), (4, "Dee"), (5, None)]


def test_publisher_ids_keep_imprints_apart(raw):
    rows = S.publishers_dimension(raw.entries).df.orderBy("id").collect()
    assert [r.publisher_name for r in rows] == ["North", "North Audio", "South, Inc", "West", None]


def test_books_keep_longest_description(raw):
    rows = S.books_dimension(raw.entries).df.orderBy("id").collect()
    got = [(r.id, r.title, r.description) for r in rows]
    # DELTA's two descriptions tie on length; the greater text is kept.
    assert got == [(1, "ALPHA", "a longer text"), (2, "BETA", "b"), (3, "DELTA", "dd"),
                   (4, "ECHO", "e"), (5, "GAMMA", "g"), (6, "ZETA", "z")]


def test_renamed_list_appears_twice(raw):
    rows = S.lists_dimension(raw.lists).collect()
    assert len(rows) == 5
    assert sorted(r.id for r in rows).count(2) == 2


def test_facts_one_row_per_entry_with_null_keys(star):
    facts = star.facts.orderBy("rank", "id").collect()
    assert len(facts) == len(ENTRIES)
    assert sorted(r.id for r in facts) == list(range(1, len(ENTRIES) + 1))
    null_author = [r for r in facts if r.author_id is None]
    assert len(null_author) == 1 and null_author[0].rank == 6
    null_book = [r for r in facts if r.book_id is None]
    assert len(null_book) == 1 and null_book[0].publisher_id is None
    outside = [r for r in facts if r.published_date_id is None]
    assert len(outside) == 1 and outside[0].next_published_date_id is None
    assert outside[0].previous_published_date_id is not None


def test_star_validates_clean(star, raw):
    assert {r.check: r.failing_rows for r in validate_star_schema(star, raw.entries).collect()} == {
        "fact_vs_entry_rows": 0, "dimension_id_repeats": 0, "dimension_id_gaps": 0,
        "fact_id_repeats": 0, "dangling_keys": 0}


def test_least_unique_book(chart, star):
    expected = [(3, 0), (2, 2), (1, 5)]
    assert [tuple(r) for r in R.least_unique_book(chart).collect()] == expected
    assert [tuple(r) for r in R.star_least_unique_book(star).collect()] == expected


def test_most_weeks_counts_rows_not_weeks(chart, star):
    assert [tuple(r) for r in R.most_weeks_in_top_3(chart).collect()] == [("ALPHA", 3)]
    assert [tuple(r) for r in R.star_most_weeks_in_top_3(star).collect()] == [("ALPHA", 3)]


def _ranking(df):
    return {(r.publisher_name, r.year, r.quarter): (r.total_points, r.publishers_rank)
            for r in df.collect()}


def test_publishers_rank_ties_and_nulls(chart, star):
    expected = {
        ("North", 2022, 1): (5, 1), ("North Audio", 2022, 1): (5, 1),
        ("South, Inc", 2022, 1): (5, 1), ("West", 2022, 1): (0, 4),
        ("West", 2023, 1): (8, 1), ("North", 2023, 1): (5, 2),
        ("North Audio", 2023, 1): (5, 2), (None, 2023, 1): (4, 4),
    }
    raw_path = R.publishers_rank(chart).withColumnRenamed("publisher", "publisher_name")
    assert _ranking(raw_path) == expected
    assert _ranking(R.star_publishers_rank(star)) == expected


def test_publishers_rank_keeps_ties_beyond_k(chart):
    ranked = R.publishers_rank(chart, k=2).collect()
    per_quarter = {}
    for r in ranked:
        per_quarter[(r.year, r.quarter)] = per_quarter.get((r.year, r.quarter), 0) + 1
    assert per_quarter == {(2022, 1): 3, (2023, 1): 3}


def test_teams_bought_first_touch(chart, star):
    expected = {"ALPHA": "Jakes team", "DELTA": "Petes team", "ECHO": "Jakes team"}
    assert dict(tuple(r) for r in R.teams_bought(chart).collect()) == expected
    assert dict(tuple(r) for r in R.star_teams_bought(star).collect()) == expected


def test_prior_claim_flags_only_later_other_rank(chart):
    flagged = [(r.title, r.rank, r.week) for r in R.prior_claim_flags(chart).collect() if r.flag]
    assert flagged == [("DELTA", 1, dt.date(2023, 1, 8))]


def test_first_week_per_title(raw):
    from rankmart.plans.trace import traced_entries
    rows = {r.title: (r.first_week, r.best_rank, r.lists)
            for r in R.first_week_per_title(traced_entries(raw, ["title", "rank"])).collect()}
    assert rows["ALPHA"] == (dt.date(2022, 1, 2), 1, 2)
    assert rows["ZETA"] == (dt.date(2024, 3, 3), 1, 1)


def test_star_checks_catch_a_broken_build(star, raw):
    from dataclasses import replace

    from pyspark.sql import functions as F
    broken_facts = star.facts.withColumn(
        "book_id", F.when(F.col("rank") == 6, F.lit(999)).otherwise(F.col("book_id")))
    gappy_authors = S.Dimension(star.authors.df.withColumn(
        "id", F.when(F.col("id") == 5, F.lit(7)).otherwise(F.col("id"))), star.authors.rows)
    bad = replace(star, facts=broken_facts, authors=gappy_authors)
    got = {r.check: r.failing_rows for r in validate_star_schema(bad, raw.entries).collect()}
    assert got["dangling_keys"] == 1
    assert got["dimension_id_gaps"] == 1
    assert got["fact_vs_entry_rows"] == 0
