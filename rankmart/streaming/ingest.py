"""Structured Streaming ingest of landed responses.

Landed files arrive as Parquet files of ``(source_path, request_date,
received_at, http_status, body)`` rows in a landing folder. A file-source
stream picks them up in arrival order; each micro-batch runs the batch ingest
job through ``foreachBatch``. The manifest tells which files are loaded, so a batch
replayed after a failure, or a copy of a file that arrives in a later batch,
adds nothing. Together with the stream checkpoint this gives exactly-once
results across stops and restarts without any state store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rankmart.plans.ingest import ingest
from rankmart.sources import landed as L
from rankmart.sources.tables import LANDED_SCHEMA, Warehouse


def landed_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files as a stream, oldest files first."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path)


def stream_ingest(spark: SparkSession, landing_path: str, warehouse: Warehouse,
                  checkpoint_path: str, max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Start loading landed files into the warehouse as they arrive, one partition per day."""
    def load_batch(batch: DataFrame, _batch_id: int) -> None:
        ingest(spark, batch, warehouse, run=f"{dt.date.today()}")

    writer = (landed_stream(spark, landing_path, max_files_per_trigger).writeStream
              .foreachBatch(load_batch).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_quarantine(spark: SparkSession, landing_path: str, warehouse: Warehouse,
                      checkpoint_path: str, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start writing rejected landed files to the rejects table as they arrive."""
    def reject_batch(batch: DataFrame, batch_id: int) -> None:
        bad = L.reject_rows(L.spread_files(L.unique_files(batch)))
        # A replayed batch overwrites its own folder; copies in later ones are dropped on reading.
        bad.write.mode("overwrite").parquet(f"{warehouse.raw_path('rejects')}/run=quarantine-{batch_id}")

    writer = (landed_stream(spark, landing_path, max_files_per_trigger).writeStream
              .foreachBatch(reject_batch).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
