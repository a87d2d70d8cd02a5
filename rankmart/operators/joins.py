"""Joins whose broadcast side is counted before it is broadcast.

A side is broadcast only after a count of its rows shows it is small; otherwise the join shuffles, with the left side's hot keys
spread over several tasks (see ``rankmart.operators.skew``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default largest side (in rows) broadcast by ``join_checked``.
MAX_BROADCAST_ROWS = 1_000_000


def is_bounded(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows ."""
    limit = MAX_BROADCAST_ROWS if max_rows is None else max_rows
    return df.count() <= limit


def join_checked(left: DataFrame, right: DataFrame, on, how: str = "inner",
                 max_rows: int | None = None) -> DataFrame:
    """``left.join(right)``, broadcasting ``right`` when it is proven small."""
    if is_bounded(right, max_rows):
        return left.join(F.broadcast(right), on, how)
    if isinstance(on, str) and how in ("inner", "left"):
        from rankmart.operators.skew import spread_join
        key = "_rm_right_key"
        joined = spread_join(left, right.withColumnRenamed(on, key), on, key, how)
        return joined.drop(key)
    return left.join(right, on, how)
