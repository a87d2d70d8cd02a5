"""Plan shape: no Python in the hot path, no single-partition funnels, pruned scans."""

from __future__ import annotations

import re

from rankmart import jobs
from rankmart.plans import reports as R
from rankmart.plans import star as S
from rankmart.plans.trace import chart_rows
from rankmart.sources.tables import RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, small):
    chart = chart_rows(RawTables.read(spark, small))
    for df in (R.publishers_rank(chart), R.least_unique_book(chart), R.teams_bought(chart),
               R.prior_claim_flags(chart), R.first_week_per_title(chart)):
        plan = _plan(df)
        assert "Python" not in plan
        assert "SinglePartition" not in plan


def test_entries_scan_reads_only_needed_columns(spark, small):
    chart = chart_rows(RawTables.read(spark, small))
    plan = _plan(R.least_unique_book(chart))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    entry_scans = [s for s in schemas if "title" in s]
    assert entry_scans and all("description" not in s for s in entry_scans)


def test_fact_build_has_no_single_partition_step(spark, small):
    raw = RawTables.read(spark, small)
    star = S.build_star(spark, raw)
    plan = _plan(star.facts)
    assert "SinglePartition" not in plan and "Python" not in plan
    # Books carry their best row through a partial aggregation before the shuffle.
    books_plan = _plan(S.best_book_rows(raw.entries))
    assert "partial_max" in books_plan


def test_year_reports_prune_fact_partitions(spark, small):
    from rankmart.session import scratch_folder
    root = scratch_folder(spark, "test-prune")
    S.write_star(S.build_star(spark, RawTables.read(spark, small)), lambda n: f"{root}/{n}")
    star = S.read_star(spark, lambda n: f"{root}/{n}")
    df = R.star_most_weeks_in_top_3(star)
    df.collect()
    assert "dynamicpruning" in _plan(df).lower()


def test_calendar_filter_reaches_the_landing_scan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = _plan(jobs.landed_for_calendar(spark, small))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(request_date,2021-01-01)" in plan
