"""Streaming ingest: a stop and restart neither loses nor repeats a file."""

from __future__ import annotations

from rankmart.plans.ingest import ingest
from rankmart.session import scratch_folder
from rankmart.sources.tables import Warehouse
from rankmart.streaming import charts
from rankmart.streaming.ingest import run_to_completion, stream_ingest, stream_quarantine
from tests.landed_rows import ROWS, landed


def _arrive(spark, landing, rows):
    landed(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def _table(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_restart_gives_the_batch_result(spark):
    root = scratch_folder(spark, "test-stream")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    streamed = Warehouse(f"{root}/streamed")
    # First arrivals, then a stop; the rest (with a repeated copy) after a restart.
    _arrive(spark, landing, ROWS[:3])
    _arrive(spark, landing, ROWS[3:5])
    run_to_completion(stream_ingest(spark, landing, streamed, checkpoint, max_files_per_trigger=1))
    _arrive(spark, landing, ROWS[5:] + ROWS[:1])
    run_to_completion(stream_ingest(spark, landing, streamed, checkpoint, max_files_per_trigger=1))

    batch = Warehouse(f"{root}/batch")
    ingest(spark, landed(spark), batch)
    for name in ("snapshots", "lists", "entries"):
        cols = [c for c in getattr(batch.raw(spark), name).columns]
        assert _table(getattr(streamed.raw(spark), name), *cols) == \
            _table(getattr(batch.raw(spark), name), *cols)
    assert _table(streamed.loaded_files(spark), "source_path", "lists", "books") == \
        _table(batch.loaded_files(spark), "source_path", "lists", "books")
    assert streamed.rejects(spark).count() == 6


def test_quarantine_stream_writes_each_reject_once(spark):
    root = scratch_folder(spark, "test-quarantine")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    warehouse = Warehouse(f"{root}/warehouse")
    _arrive(spark, landing, ROWS[:4])
    run_to_completion(stream_quarantine(spark, landing, warehouse, checkpoint))
    _arrive(spark, landing, ROWS[2:])  # repeats one reject already seen
    run_to_completion(stream_quarantine(spark, landing, warehouse, checkpoint))
    paths = [r.source_path for r in warehouse.rejects(spark).collect()]
    assert len(paths) == len(set(paths)) == 6


def test_current_charts_need_no_state_beside_their_table(spark, tmp_path):
    landing, table, checkpoint = f"{tmp_path}/landing", f"{tmp_path}/charts", tmp_path / "checkpoint"
    for rows in (ROWS[:4], ROWS[4:]):
        _arrive(spark, landing, rows)
        run_to_completion(charts.stream_current_charts(spark, landing, table, str(checkpoint)))
    assert not (checkpoint / "state").exists()
    _arrive(spark, f"{tmp_path}/all", ROWS)
    run_to_completion(charts.stream_current_charts(spark, f"{tmp_path}/all", f"{tmp_path}/once", f"{tmp_path}/other"))
    found, expected = (_table(charts.read_current_charts(spark, path), *charts.COLUMNS) for path in (table, f"{tmp_path}/once"))
    assert found and found == expected
