"""The ingest job: landed responses into the raw tables of a warehouse.

A run takes the landed files that the warehouse's manifest doesn't hold yet,
parses each body once into a staging table, and writes from it rejects,
snapshots, lists and entries, all under the run's own partition. The manifest
is written last: it records for every file the run that took it, and rows count
only through it. So a run that stops halfway leaves nothing behind that is
read, repeating a run adds nothing, and a retried file replaces only its own rows.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankmart.plans.concurrent import run_together
from rankmart.sources import landed as L
from rankmart.sources.tables import ENTRIES_SCHEMA, LISTS_SCHEMA, SNAPSHOTS_SCHEMA, Warehouse, remove_own_folder


def _append(df: DataFrame, path: str, run: str, batch: str) -> None:
    (df.withColumn("batch", F.lit(batch)).withColumn("run", F.lit(run))
     .write.mode("append").partitionBy("run").parquet(path))


def _raw(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*schema.fieldNames())


def ingest(spark: SparkSession, landed: DataFrame, warehouse: Warehouse, run: str | None = None,
           retry: bool = False, started_at: dt.datetime | None = None) -> int:
    """Load landed responses into the raw tables; returns how many files were taken.

    ``run`` names the partition (by default one for this call). Files that the
    manifest holds are skipped before their bodies are read, unless ``retry``
    asks for loading them again.
    """
    started = started_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    # Batches sort by their start, so that of two loads of a file the later one counts.
    batch = f"{started:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    files, known = L.unique_files(landed), warehouse.manifest(spark)
    if known is not None and not retry:
        files = files.join(known.select("source_path"), "source_path", "left_anti")
    staging = warehouse.staging_path(f"responses-{batch}")
    L.classify(L.spread_files(files)).write.parquet(staging)
    staged = spark.read.parquet(staging)
    taken = staged.count()
    if taken:
        _write_run(spark, staged, warehouse, run or batch, batch, retry, started)
    remove_own_folder(spark, staging)
    return taken


def _write_run(spark: SparkSession, staged: DataFrame, warehouse: Warehouse, run: str, batch: str, retry: bool,
               started: dt.datetime) -> None:
    spark.createDataFrame([(batch,)], "batch string").write.mode("append").parquet(warehouse.raw_path("attempts"))
    good = L.good(staged)
    tables = {"rejects": L.rejects(staged), "snapshots": _raw(L.snapshot_rows(good), SNAPSHOTS_SCHEMA),
              "lists": _raw(L.list_rows(good).withColumnRenamed("list_position", "position"), LISTS_SCHEMA),
              "entries": _raw(L.entry_rows(good), ENTRIES_SCHEMA)}
    run_together([lambda df=df, name=name: _append(df, warehouse.raw_path(name), run, batch)
                  for name, df in tables.items()])
    status = F.when(F.col("reason").isNull(), "loaded").otherwise("rejected")
    manifest = L.file_summaries(staged, status.alias("status"), F.lit(retry).alias("retry"),
                                F.lit(started).cast("timestamp_ntz").alias("inserted_at"))
    _append(manifest, warehouse.raw_path("manifest"), run, batch)


def ingest_by_month(spark: SparkSession, landed: DataFrame, warehouse: Warehouse) -> int:
    """One run per calendar month in which files were received, the earliest first; returns the files taken."""
    month = F.date_format("received_at", "yyyy-MM")
    taken = 0
    for name in sorted(row[0] for row in landed.select(month).distinct().collect()):
        first = dt.datetime.strptime(name, "%Y-%m")
        after = (first + dt.timedelta(days=32)).replace(day=1)
        received = (F.col("received_at") >= F.lit(first)) & (F.col("received_at") < F.lit(after))
        taken += ingest(spark, landed.filter(received), warehouse, run=name)
    return taken


def manifest_rows(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Per file the run that holds it, its status, and the list and entry rows stored for it."""
    stored = warehouse.written_raw(spark)
    lists = stored.lists.groupBy("load_id").agg(F.count("*").alias("list_rows"))
    entries = stored.entries.groupBy("load_id").agg(F.count("*").alias("entry_rows"))
    return (warehouse.manifest(spark).join(lists, "load_id", "left").join(entries, "load_id", "left")
            .select("source_path", "run", "status", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
                                                      for name in ("list_rows", "entry_rows")]))


def loaded_entries(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """The stored book rows with their file, list and list week."""
    stored = warehouse.written_raw(spark)
    files = warehouse.manifest(spark).filter("status = 'loaded'").select("source_path", "request_date", "load_id")
    snapshots = stored.snapshots.join(files, "load_id").select(
        F.col("row_id").alias("snapshot_id"), "source_path", "request_date", "published_date")
    lists = stored.lists.select(F.col("row_id").alias("list_row_id"), F.col("parent_id").alias("snapshot_id"),
                                F.col("position").alias("list_position"), "list_id", "list_name", "display_name", "updated")
    return (stored.entries.join(lists.join(snapshots, "snapshot_id"), F.col("parent_id") == F.col("list_row_id"))
            .select("source_path", "list_position", "position", "request_date", "published_date", "list_id",
                    "list_name", "display_name", "updated", "rank", "rank_last_week", "weeks_on_list",
                    "title", "author", "publisher", "description", "primary_isbn13"))


def raw_row_counts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Row count of each raw table of the warehouse, seed rows included."""
    raw = warehouse.raw(spark)
    counts = [(name, df.count()) for name, df in
              (("snapshots", raw.snapshots), ("lists", raw.lists), ("entries", raw.entries))]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
