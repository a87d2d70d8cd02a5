"""Dropping delivered copies without shuffling the copied payload.

Landed files can be delivered twice as identical rows. ``dropDuplicates``
would move every (large) body through a shuffle. Instead only the key column
is aggregated to find the extra copies, which are few; they are then removed
with a broadcast anti join whose size was counted first. Beyond the limit the
plain ``dropDuplicates`` takes over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankmart.operators.joins import is_bounded
from rankmart.operators.keys import _MID, _PID, tag_positions

# Largest number of extra copies removed through a broadcast anti join.
MAX_BROADCAST_COPIES = 2_000_000


def drop_copies(df: DataFrame, key: str, max_broadcast: int | None = None) -> DataFrame:
    """Keep one row per ``key`` of a stable scan whose equal-key rows are copies.

    Only the key column is aggregated (partially, before the shuffle), so even
    a key delivered millions of times costs one row per task. The duplicated
    keys and then the extra copies are counted before each is broadcast; past
    the limit, ``dropDuplicates`` (also partially aggregated) takes over.
    """
    limit = MAX_BROADCAST_COPIES if max_broadcast is None else max_broadcast
    tagged = tag_positions(df).drop(_PID)
    keys = tagged.select(key, _MID)
    firsts = (keys.groupBy(key)
              .agg(F.min(_MID).alias("_rm_keep"), F.count(F.lit(1)).alias("_rm_n"))
              .filter(F.col("_rm_n") > 1)
              .select(key, "_rm_keep"))
    if not is_bounded(firsts, limit):
        return df.dropDuplicates([key])
    extra = (keys.join(F.broadcast(firsts), key)
             .filter(F.col(_MID) != F.col("_rm_keep"))
             .select(_MID))
    if not is_bounded(extra, limit):
        return df.dropDuplicates([key])
    return tagged.join(F.broadcast(extra), _MID, "left_anti").drop(_MID)
