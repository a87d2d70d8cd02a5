"""Top-k and first-touch operators built on aggregation and ranking windows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``order``; planned as a bounded top-N, not a full sort."""
    return df.orderBy(*order).limit(n)


def rank_within(df: DataFrame, partition: list[str], score: Column, k: int,
                rank_col: str = "rank") -> DataFrame:
    """Rows whose rank inside their group is at most ``k``; ties share a rank.

    The filter on ``rank()`` lets Spark cut each group to its best rows
    before the shuffle, so a group with many rows stays cheap.
    """
    window = Window.partitionBy(*partition).orderBy(score)
    return df.withColumn(rank_col, F.rank().over(window).cast("bigint")).filter(F.col(rank_col) <= k)


def best_per_group(df: DataFrame, keys: list[str], score: list[Column], value: str) -> DataFrame:
    """Per group, the row holding the greatest ``score`` (compared in order).

    Written as ``max`` of a struct, so partial aggregation runs before the
    shuffle and a hot key never lands whole in one task. Ties on the score go
    to the greatest remaining values, which keeps the choice deterministic.
    """
    cols = [c for c in df.columns if c not in keys]
    packed = F.struct(*[s.alias(f"_rm_s{i}") for i, s in enumerate(score)],
                      *[F.col(c) for c in cols])
    best = df.groupBy(*keys).agg(F.max(packed).alias(value))
    return best.select(*keys, *[F.col(f"{value}.{c}").alias(c) for c in cols])


def earliest_per_group(df: DataFrame, keys: list[str], time: str, then: list[str]) -> DataFrame:
    """Per group, the smallest ``time`` and, within it, the smallest ``then`` values."""
    packed = F.struct(F.col(time), *[F.col(c) for c in then])
    first = df.groupBy(*keys).agg(F.min(packed).alias("_rm_first"))
    return first.select(*keys, *[F.col(f"_rm_first.{c}").alias(c) for c in [time, *then]])
