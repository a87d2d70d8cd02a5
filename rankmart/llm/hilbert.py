"""Sharding rows along a Hilbert curve over several metadata columns.

Each column is quantised to ``2**BITS`` bins of about equal row counts. The bins
are the coordinates of a cell, and cells are visited in the order of a Hilbert
curve, so rows that lie near each other in all columns get neighbouring places.
Rows are numbered in that order and cut into runs. Each run then spans few
values of every column, and the minima and maxima in a file's footer let a
filter on any of the columns skip most runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.operators.keys import number_in_order

BITS = 4    # bins of a column: 2**BITS; cells: 2**(BITS * columns)


def text_rank(text: Column) -> Column:
    """A number that follows the order of a text's first seven bytes."""
    return F.conv(F.rpad(F.substring(F.hex(text), 1, 14), 14, "0"), 16, 10).cast("bigint")


def curve_cells(spark: SparkSession, columns: int, bits: int = BITS) -> DataFrame:
    """``(cell, curve)``: the place of every cell on the curve; ``2**(bits * columns)`` rows.

    The coordinates in a cell's number are turned bit by bit from the highest:
    where a coordinate has the bit, the first one is mirrored below it, else the
    two swap their lower bits. A Gray code of the result gives the place.
    """
    x = [f"x{i}" for i in range(columns)]
    cells = spark.range(1 << (bits * columns)).select(F.col("id").alias("cell"), *[
        F.expr(f"shiftright(id, {bits * (columns - 1 - i)}) & {(1 << bits) - 1}").alias(name)
        for i, name in enumerate(x)])
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for name in x:
            swap = f"IF({name} & {1 << bit} = 0, (x0 ^ {name}) & {low}, 0)"
            mirror = f"IF({name} & {1 << bit} = 0, 0, {low})"
            cells = cells.withColumns({"swap": F.expr(swap), "mirror": F.expr(mirror)})
            cells = cells.withColumn("x0", F.expr("x0 ^ swap ^ mirror"))
            if name != "x0":
                cells = cells.withColumn(name, F.expr(f"{name} ^ swap"))
    for before, name in zip(x, x[1:]):
        cells = cells.withColumn(name, F.expr(f"{name} ^ {before}"))
    turn = " ^ ".join(f"IF({x[-1]} & {1 << bit} = 0, 0, {(1 << bit) - 1})" for bit in range(1, bits)) or "0"
    cells = cells.withColumn("turn", F.expr(turn))
    places = [F.expr(f"shiftleft(shiftright({name} ^ turn, {bit}) & 1, {bit * columns + columns - 1 - i})")
              for i, name in enumerate(x) for bit in range(bits)]
    return cells.select("cell", reduce(Column.__add__, places).cast("bigint").alias("curve"))


def hilbert_shards(df: DataFrame, dimensions: dict[str, Column], shards: int, then: list[str],
                   bits: int = BITS) -> DataFrame:
    """``df`` with its curve place, shard (0 to ``shards - 1``) and gapless slot in the shard.

    ``dimensions`` names numeric expressions to quantise; nulls take the lowest
    bin. ``then`` orders the rows of a cell and should tell rows apart. Shards
    are runs of the curve whose row counts differ by one at most. An empty
    table stays empty.
    """
    bins = 1 << bits
    shares = [i / bins for i in range(1, bins)]
    cuts = df.agg(*[F.percentile_approx(value, shares).alias(name) for name, value in dimensions.items()]).first()
    cell = F.lit(0)
    for name, value in dimensions.items():
        over = reduce(Column.__add__, [F.when(value > cut, 1).otherwise(0) for cut in cuts[name] or []], F.lit(0))
        cell = cell * bins + over
    cells = F.broadcast(curve_cells(df.sparkSession, len(dimensions), bits))  # 2**(bits * columns) rows
    placed = df.withColumn("cell", cell.cast("bigint")).join(cells, "cell").drop("cell")
    numbered = number_in_order(placed, [F.col(name) for name in ["curve", *then]], "place")
    rows = numbered.rows
    return (numbered.df.withColumn("shard", F.expr(f"CAST((place - 1) * {shards} DIV {max(rows, 1)} AS INT)"))
            .withColumn("slot", F.expr(f"place - 1 - (shard * {rows}L + {shards - 1}) DIV {shards}"))
            .drop("place"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder per shard, its rows in curve order, for pruning by any dimension."""
    (sharded.repartition("shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
