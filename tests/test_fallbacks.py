"""The shuffle-based paths taken when a side is too large to broadcast give the same rows."""

from __future__ import annotations

import collections
import re

from rankmart import jobs
from rankmart.operators import dedupe, joins
from rankmart.plans import star as S
from rankmart.sources.tables import RawTables, read_landed


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_fact_lookups_without_broadcast(spark, small, monkeypatch):
    raw = RawTables.read(spark, small)
    star = S.build_star(spark, raw)
    broadcast = _bag(star.facts)
    monkeypatch.setattr(S, "MAX_BROADCAST_DIMENSION_ROWS", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = S.best_sellers_facts(raw, star.authors, star.publishers, star.books)
        plan = shuffled._jdf.queryExecution().sparkPlan().toString()
        assert all(re.search(rf"SortMergeJoin \[{key}#", plan) for key in ("title", "author", "publisher"))
        assert _bag(shuffled) == broadcast
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_copies_dropped_without_broadcast(spark, odd):
    landed = read_landed(spark, odd)
    kept = _bag(dedupe.drop_copies(landed, "source_path"))
    assert _bag(dedupe.drop_copies(landed, "source_path", max_broadcast=0)) == kept
    assert sum(kept.values()) == landed.select("source_path").distinct().count()


def test_checked_joins_without_broadcast(spark, small, monkeypatch):
    flags = _bag(jobs.prior_claim_flags(spark, small))
    stars = _bag(jobs.validate_star_schema(spark, small))
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert _bag(jobs.prior_claim_flags(spark, small)) == flags
    assert _bag(jobs.validate_star_schema(spark, small)) == stars


def test_hot_keys_are_spread_and_rows_kept(spark, small, monkeypatch):
    from rankmart.operators import skew
    raw = RawTables.read(spark, small)
    star = S.build_star(spark, raw)
    broadcast = _bag(star.facts)
    monkeypatch.setattr(S, "MAX_BROADCAST_DIMENSION_ROWS", 0)
    monkeypatch.setattr(skew, "HOT_KEY_SHARE", 0.01)
    monkeypatch.setattr(skew, "SPREAD_WAYS", 4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert skew.hot_keys(raw.entries, "publisher").count() > 0
        spread = S.best_sellers_facts(raw, star.authors, star.publishers, star.books)
        assert "_rm_salt" in spread._jdf.queryExecution().optimizedPlan().toString()
        assert _bag(spread) == broadcast
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_spread_join_inner_and_left(spark):
    from rankmart.operators.skew import spread_join
    # Made-up rows: key "hot" holds most of the big side; "none" has no partner.
    big = spark.createDataFrame([(i, "hot" if i % 5 else k) for i, k in
                                 zip(range(200), ["a", "b", "none", None] * 50)], "id long, k string")
    small = spark.createDataFrame([("hot", 1), ("a", 2), ("b", 3), ("b", 4)], "sk string, v int")
    for how in ("inner", "left"):
        plain = _bag(big.join(small, big.k == small.sk, how))
        spread = _bag(spread_join(big, small, "k", "sk", how, hot=spark.createDataFrame(
            [("hot",)], "_rm_hot_key string"), ways=3))
        assert spread == plain
