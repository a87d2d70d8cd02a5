"""Reports on a written star agree with the same reports on the raw tables."""

from __future__ import annotations

import pytest

from rankmart.plans import reports as R
from rankmart.plans import star as S
from rankmart.plans.trace import chart_rows
from rankmart.session import scratch_folder
from rankmart.sources.tables import RawTables
from tests.oracle import canon


@pytest.fixture(scope="module")
def both(spark, data_dir):
    raw = RawTables.read(spark, f"{data_dir}/sf0.01")
    root = scratch_folder(spark, "test-star-reports")
    counts = S.write_star(S.build_star(spark, raw), lambda n: f"{root}/{n}")
    star = S.read_star(spark, lambda n: f"{root}/{n}", counts=counts)
    return star, chart_rows(raw).cache()


def _rows(df):
    return canon([tuple(r) for r in df.collect()])


def test_least_unique_book(both):
    star, chart = both
    assert _rows(R.star_least_unique_book(star, 5)) == _rows(R.least_unique_book(chart, 5))


@pytest.mark.parametrize("year", [2021, 2022, 2023])
def test_most_weeks_and_teams_by_year(both, year):
    star, chart = both
    assert _rows(R.star_most_weeks_in_top_3(star, year, n=3)) == \
        _rows(R.most_weeks_in_top_3(chart, year, n=3))
    assert _rows(R.star_teams_bought(star, year)) == _rows(R.teams_bought(chart, year))


@pytest.mark.parametrize("start,end,k", [("2021-01-01", "2024-01-01", 5), ("2022-04-01", "2022-10-01", 2)])
def test_publishers_rank_ranges(both, start, end, k):
    star, chart = both
    raw_path = R.publishers_rank(chart, start, end, k=k).withColumnRenamed("publisher", "publisher_name")
    assert _rows(R.star_publishers_rank(star, start, end, k=k)) == _rows(raw_path.select(
        "publisher_name", "year", "quarter", "total_points", "publishers_rank"))
