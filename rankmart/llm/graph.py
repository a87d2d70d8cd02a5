"""Connected components of a distributed list of links."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.session import scratch_folder
from rankmart.sources.tables import remove_own_folder


# Paths of the tables written in each open block of ``temporary_tables``, the innermost last.
_blocks: ContextVar[tuple[list[tuple[SparkSession, str]], ...]] = ContextVar("blocks", default=())


def stored(df: DataFrame, purpose: str, outlives: bool = False) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    It cuts the lineage, survives lost executors, and gives a join on it an
    exchange of its own, so that adaptive execution can split hot keys. The
    innermost block of ``temporary_tables`` removes it at its end; one that
    ``outlives`` it is left to the next block outside.
    """
    spark = df.sparkSession
    path, blocks = scratch_folder(spark, purpose), _blocks.get()
    if len(blocks) > outlives:
        blocks[-1 - outlives].append((spark, path))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove the tables ``stored`` within this block when it ends."""
    tables: list[tuple[SparkSession, str]] = []
    token = _blocks.set((*_blocks.get(), tables))
    try:
        yield
    finally:
        _blocks.reset(token)
        for spark, path in tables:
            remove_own_folder(spark, path)


def without_rows(rows: DataFrame, dropped: DataFrame, key: str) -> DataFrame:
    """``rows`` without those whose ``key`` is in ``dropped``.

    Keys come from ``monotonically_increasing_id`` and lie close together. Those
    to drop are listed as places of two bytes in blocks of 4,096 keys. So short a
    list is mostly broadcast, and wide rows need not be shuffled.
    """
    block, place = F.expr(f"shiftright({key}, 12)"), F.expr(f"CAST({key} & 4095 AS SMALLINT)")
    blocks = stored(dropped.groupBy(block.alias("block")).agg(F.collect_set(place).alias("places")), "dropped-rows")
    return (rows.join(blocks, block == F.col("block"), "left")
            .filter(F.col("places").isNull() | ~F.array_contains("places", place)).select(*rows.columns))


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` of every linked id; a component is named by its smallest id.

    ``links`` holds pairs ``(a, b)`` of integers in any order. Each round first
    ties a node's larger neighbours to its smallest one, then its smaller
    neighbours (large star and small star), until every node is either a root or
    tied to a root alone. That takes a number of rounds that grows with the
    logarithm of the longest chain.
    """
    with temporary_tables():
        pairs = stored(links.filter("a <> b").selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
                       .distinct(), "links")
        while True:
            both = pairs.unionByName(pairs.selectExpr("other AS node", "node AS other"))
            nodes = stored(both.groupBy("node").agg(F.expr("least(min(other), node) AS least"),
                                                    F.expr("count_if(other < node) AS smaller"),
                                                    F.expr("count_if(other > node) AS larger")), "links")
            if not nodes.agg(F.expr("bool_or(smaller > 1 OR smaller = 1 AND larger > 0)")).first()[0]:
                return stored(nodes.selectExpr("node AS id", "least AS component"), "components", outlives=True)
            pairs = stored(both.join(nodes, "node").filter("other > node")
                           .selectExpr("other AS node", "least AS other").distinct(), "links")
            least = stored(pairs.groupBy("node").agg(F.min("other").alias("least")), "links")
            pairs = stored(pairs.join(least, "node")
                           .selectExpr("IF(other = least, node, other) AS node", "least AS other").distinct(), "links")
