"""Dense surrogate keys without funnelling rows through one task.

A SQL ``ROW_NUMBER() OVER (ORDER BY k)`` plans to a single partition. Here
rows are numbered in parallel instead: each partition counts its rows, a
running total of those counts (one number per partition, so bounded by the
partition count, not the data) gives each partition its first id, and every
row adds its position inside its partition. The position comes from
``monotonically_increasing_id``, whose lower 33 bits are the record number
within the partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PID = "_rm_pid"
_MID = "_rm_mid"


@dataclass(frozen=True)
class Numbered:
    """A numbered DataFrame and its exact row count."""

    df: DataFrame
    rows: int


# Up to this many partitions the offsets travel inside the plan as a literal
# array; beyond it they are broadcast as a small table keyed by partition id.
MAX_LITERAL_OFFSETS = 4096


def _number(tagged: DataFrame, id_col: str) -> Numbered:
    """Add ``id_col`` = offset of the row's partition + its position within it + 1."""
    counts = dict(tagged.groupBy(_PID).count().collect())  # one row per partition
    n_parts = (max(counts) + 1) if counts else 0
    offsets, running = [], 0
    for pid in range(n_parts):
        offsets.append(running)
        running += counts.get(pid, 0)
    position = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    if n_parts <= MAX_LITERAL_OFFSETS:
        table = F.array(*[F.lit(o).cast("bigint") for o in offsets]) if offsets else None
        offset = F.element_at(table, F.col(_PID) + 1) if offsets else F.lit(0).cast("bigint")
        numbered = tagged.withColumn(id_col, (offset + position + 1).cast("bigint"))
    else:
        spark = tagged.sparkSession
        table = spark.createDataFrame(list(enumerate(offsets)), f"{_PID} int, _rm_offset bigint")
        numbered = (tagged.join(F.broadcast(table), _PID)
                    .withColumn(id_col, (F.col("_rm_offset") + position + 1).cast("bigint"))
                    .drop("_rm_offset"))
    return Numbered(numbered.drop(_PID, _MID), running)


def tag_positions(df: DataFrame) -> DataFrame:
    """Tag rows with their partition and position; call directly on a stable scan."""
    return df.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())


def number_rows(df: DataFrame, id_col: str = "id") -> Numbered:
    """Ids 1..N in no particular order.

    ``df`` must produce the same partitions on every evaluation, as a file
    scan does; apply it before any shuffle. Ids then survive task retries.
    """
    return _number(tag_positions(df), id_col)


def number_in_order(df: DataFrame, order: list[Column], id_col: str = "id",
                    partitions: int | None = None) -> Numbered:
    """Ids 1..N following ``order``; rows must be unique under ``order``.

    Rows are range-partitioned on the order (balanced by sampling), sorted
    within partitions and checkpointed to the shared checkpoint folder, so the
    counting pass and the numbering pass see identical partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    stable = ranged.checkpoint(eager=True)
    return _number(tag_positions(stable), id_col)
