"""Every query with a reference SQL statement returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from rankmart import jobs
from tests.oracle import canon, duck_rows, reference_sql

PLANS = [
    "validate_raw_tables", "validate_star_schema", "incomplete_loads", "reloaded_list_weeks",
    "orphan_entries", "export_warehouse", "least_unique_book", "most_weeks_in_top_3",
    "publishers_rank", "teams_bought", "run_reports", "elt_run", "prior_claim_flags",
    "distinct_books_per_list", "top3_appearances_per_title", "build_star_schema",
    "authors_dimension", "publishers_dimension", "books_dimension", "lists_dimension",
    "unresolved_fact_keys", "renamed_lists", "shared_titles",
    "facts_outside_calendar", "book_quarter_best_rank", "publisher_quarter_points",
    "top_title_per_year", "teams_bought_by_year", "list_week_number_ones",
    "first_week_per_title", "entry_weeks", "author_quarter_points", "rank_history_mismatches",
    "weekly_list_sizes", "refresh_star_schema", "clean_raw_tables", "chart_runs", "weekly_chart_changes",
    "list_history_dimension", "credited_people", "conform_names", "refetched_changes", "restate_publishers_rank",
]
SOURCES = [
    "response_field_inventory", "ingest_landed_responses", "landed_for_calendar",
    "quarantine_responses", "flatten_snapshots", "flatten_lists", "flatten_entries",
    "append_load", "missing_weeks", "ingest_in_runs",
]
CASES = [("rankmart.plans", n) for n in PLANS] + [("rankmart.sources", n) for n in SOURCES]


def _check(spark, folder, package, name):
    df = getattr(jobs, name)(spark, folder)
    got = canon([tuple(r) for r in df.collect()])
    cols, rows = duck_rows(folder, reference_sql(package, name))
    assert df.columns == cols
    assert got == canon(rows)


def test_dates_dimension_matches_reference_sql(spark, small):
    from rankmart.functions.dates import dates_dimension
    df = dates_dimension(spark)
    cols, rows = duck_rows(small, reference_sql("rankmart.plans", "dates_dimension"))
    assert df.columns == cols
    assert canon([tuple(r) for r in df.collect()]) == canon(rows)
