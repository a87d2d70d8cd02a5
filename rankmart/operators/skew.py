"""Equi-joins that split hot keys across tasks.

When neither side can be broadcast, a sort-merge join sends every row of a
key to one task, so a key holding a large share of the rows (one publisher,
one long-running title) makes one task do that share of the work. Here the
hot keys are found first by a partially aggregated count of the big side's
key column; their rows on the big side are spread over ``ways`` salt values
by a hash of the row, and the small side's rows for those keys are copied
once per salt. Other keys keep salt 0 and join as usual. Rows whose key is null
match nothing and are spread in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with at least this share of the big side's rows counts as hot, so there
# are at most ``1 / HOT_KEY_SHARE`` of them and their list can be broadcast.
HOT_KEY_SHARE = 0.001
# Salt values a hot key's rows are spread over.
SPREAD_WAYS = 32

_HOT = "_rm_hot_key"
_IS_HOT = "_rm_is_hot"
_SALT = "_rm_salt"


def hot_keys(df: DataFrame, key: str, min_share: float | None = None) -> DataFrame:
    """Distinct values of ``key`` that hold at least ``min_share`` of all rows (nulls never match)."""
    share = HOT_KEY_SHARE if min_share is None else min_share
    least = max(2, share * df.count())
    return (df.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias(_HOT))
            .agg(F.count(F.lit(1)).alias("_rm_rows"))
            .filter(F.col("_rm_rows") >= least)
            .select(_HOT))


def _mark(df: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    marker = F.broadcast(hot.withColumn(_IS_HOT, F.lit(True)))
    return (df.join(marker, F.col(key) == F.col(_HOT), "left")
            .drop(_HOT)
            .withColumn(_IS_HOT, F.coalesce(F.col(_IS_HOT), F.lit(False))))


def spread_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, how: str = "left",
                hot: DataFrame | None = None, spread_by: list[str] | None = None,
                ways: int | None = None) -> DataFrame:
    """``big`` joined to ``small`` on ``big_key == small_key`` with hot keys split.

    ``hot`` may be given when the hot keys are cheaper to find elsewhere (for
    example from the raw table the big side was built from); ``spread_by``
    names big-side columns whose hash spreads a hot key's rows (all columns
    by default); ``how`` is ``inner`` or ``left``.
    """
    n_ways = SPREAD_WAYS if ways is None else ways
    hot = hot_keys(big, big_key) if hot is None else hot
    spread_cols: list[Column] = [F.col(c) for c in (spread_by or big.columns)]
    salted_big = (_mark(big, big_key, hot)
                  .withColumn(_SALT, F.when(F.col(_IS_HOT) | F.col(big_key).isNull(), F.pmod(F.xxhash64(*spread_cols), F.lit(n_ways)))
                              .otherwise(F.lit(0)).cast("int"))
                  .drop(_IS_HOT))
    copies = F.when(F.col(_IS_HOT), F.sequence(F.lit(0), F.lit(n_ways - 1))).otherwise(F.array(F.lit(0)))
    salted_small = (_mark(small, small_key, hot)
                    .withColumn("_rm_small_salt", F.explode(copies))
                    .drop(_IS_HOT))
    cond = (F.col(big_key) == F.col(small_key)) & (F.col(_SALT) == F.col("_rm_small_salt"))
    return salted_big.join(salted_small, cond, how).drop(_SALT, "_rm_small_salt")
