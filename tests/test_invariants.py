"""Results do not depend on how many shuffle partitions the session uses."""

from __future__ import annotations

import collections

import pytest

from rankmart import jobs

QUERIES = ["publishers_rank", "teams_bought", "authors_dimension", "books_dimension",
           "first_week_per_title", "least_unique_book"]


@pytest.fixture(scope="module")
def baseline(spark, odd):
    return {name: collections.Counter(tuple(r) for r in getattr(jobs, name)(spark, odd).collect())
            for name in QUERIES}


@pytest.mark.parametrize("partitions", ["1", "3", "13"])
def test_same_rows_for_any_partition_count(spark, odd, baseline, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for name in QUERIES:
            got = collections.Counter(tuple(r) for r in getattr(jobs, name)(spark, odd).collect())
            assert got == baseline[name], name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
