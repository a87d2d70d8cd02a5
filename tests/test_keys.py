"""Dense ids are exactly 1..N, follow the order, and do not depend on partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rankmart.operators.keys import number_in_order, number_rows


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_ordered_ids_match_a_sort(spark, partitions):
    rng = random.Random(partitions)
    names = sorted({"".join(rng.choice("abcXYZ ñé") for _ in range(rng.randint(0, 6)))
                    for _ in range(500)})
    values = [(n,) for n in names] + [(None,)]
    df = spark.createDataFrame(values, "name string").repartition(5)
    out = number_in_order(df, [F.col("name").asc_nulls_last()], partitions=partitions)
    got = [(r.id, r.name) for r in out.df.orderBy("id").collect()]
    assert out.rows == len(values)
    assert got == [(i + 1, v[0]) for i, v in enumerate(values)]


def test_unordered_ids_are_dense(spark, small):
    entries = spark.read.parquet(f"{small}/entries.parquet")
    out = number_rows(entries.select("row_id"))
    ids = [r.id for r in out.df.collect()]
    assert sorted(ids) == list(range(1, entries.count() + 1))
    again = {r.row_id: r.id for r in number_rows(entries.select("row_id")).df.collect()}
    assert again == {r.row_id: r.id for r in out.df.collect()}


def test_many_partitions_use_an_offset_table(spark, monkeypatch):
    from rankmart.operators import keys
    monkeypatch.setattr(keys, "MAX_LITERAL_OFFSETS", 2)
    df = spark.range(0, 1000, numPartitions=7).select(F.col("id").alias("v"))
    out = number_in_order(df, [F.col("v").desc()], partitions=5)
    assert [(r.id, r.v) for r in out.df.orderBy("id").collect()] == [(i + 1, 999 - i) for i in range(1000)]
    assert sorted(r.id for r in number_rows(df).df.collect()) == list(range(1, 1001))
