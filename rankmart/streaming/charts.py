"""The current chart of every list, kept up to date as responses land.

The table holds one chart per list: that of the latest list week, then of the
file received last, then of the greater path. So files may arrive in any order,
copies included, and a late older week changes nothing.

Every batch merges its charts with those of the batch before it and writes them
to one of two folders in turn. The other one keeps the batch before, so that
readers always find a whole table and a repeated batch starts from the same one.
The table is all the state there is: a batch costs no state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rankmart.functions.dates import parse_week
from rankmart.functions.responses import as_integer
from rankmart.sources import landed as L
from rankmart.sources.tables import exists
from rankmart.streaming.ingest import landed_stream

COLUMNS = ("list_id", "list_position", "position", "week", "display_name", "rank", "title", "author")


def list_charts(files: DataFrame) -> DataFrame:
    """``(list_id, chart)``: each list of each usable file; the greatest ``chart`` of a list is the current one.

    A file is usable if it is good and its week a valid date. A list that
    stands in a file several times has all its places in one chart.
    """
    good = L.good_results(files).withColumn("week", parse_week("results.published_date"))
    places = F.transform("results.lists", lambda item, at: F.struct(
        as_integer(item["list_id"]).alias("list_id"), at.cast("bigint").alias("list_position"),
        item["display_name"].alias("display_name"),
        F.transform(item["books"], lambda book: F.struct(
            as_integer(book["rank"]).alias("rank"), book["title"].alias("title"), book["author"].alias("author"))).alias("books")))
    listed = good.select("week", "received_at", "source_path", places.alias("places"))
    # Each list gets its own places before the rows are made, so that no row carries all lists of its file. Files
    # without a week go after that, as Spark would otherwise parse each body once more to look for it.
    lists = F.transform(F.array_distinct("places.list_id"), lambda list_id: F.struct(
        list_id.alias("list_id"), F.filter("places", lambda place: place.list_id == list_id).alias("places")))
    each = listed.select("week", "received_at", "source_path", F.inline_outer(F.when(F.col("week").isNotNull(), lists)))
    return each.filter("list_id IS NOT NULL").select(
        "list_id", F.struct("week", "received_at", "source_path", "places").alias("chart"))


def chart_rows(current: DataFrame) -> DataFrame:
    """One row per book of the charts ``(list_id, chart)``."""
    lists = current.select("list_id", "chart.week", F.explode("chart.places").alias("place"))
    books = lists.select("list_id", "week", "place", F.posexplode("place.books").alias("position", "book"))
    return books.select("list_id", "place.list_position", F.col("position").cast("bigint").alias("position"), "week",
                        "place.display_name", "book.rank", "book.title", "book.author")


def _folder(path: str, batch: int) -> str:
    return f"{path}/{'even' if batch % 2 == 0 else 'odd'}"


def stream_current_charts(spark: SparkSession, landing_path: str, charts_path: str, checkpoint_path: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start keeping the table of current charts at ``charts_path``."""
    def merge(files: DataFrame, batch: int) -> None:
        found = list_charts(L.spread_files(files))
        if batch > 0:
            before = files.sparkSession.read.schema(found.schema).parquet(_folder(charts_path, batch - 1))
            found = found.unionByName(before)
        current = found.groupBy("list_id").agg(F.max("chart").alias("chart"))
        current.withColumn("batch", F.lit(batch).cast("bigint")).write.mode("overwrite").parquet(_folder(charts_path, batch))

    writer = (landed_stream(spark, landing_path, max_files_per_trigger).writeStream
              .foreachBatch(merge).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current_charts(spark: SparkSession, charts_path: str) -> DataFrame:
    """The charts as of the last finished batch."""
    finished = [path for path in (_folder(charts_path, 0), _folder(charts_path, 1)) if exists(spark, f"{path}/_SUCCESS")]
    tables = {path: spark.read.parquet(path) for path in finished}
    last = max(finished, key=lambda path: tables[path].agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0])
    return chart_rows(tables[last]).select(*COLUMNS)
