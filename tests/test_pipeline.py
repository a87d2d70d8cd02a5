"""The end-to-end job: rerunning it on the same input changes nothing."""

from __future__ import annotations

import glob

from rankmart.plans import pipeline as P
from rankmart.plans.ingest import raw_row_counts
from rankmart.session import scratch_folder
from rankmart.sources.tables import RawTables, Warehouse, read_landed


def test_elt_rerun_is_idempotent(spark, small):
    warehouse = Warehouse(scratch_folder(spark, "test-elt"), RawTables.read(spark, small))
    landed = read_landed(spark, small)
    first = sorted(tuple(r) for r in P.elt_run(spark, landed, warehouse).collect())
    counts = sorted(tuple(r) for r in raw_row_counts(spark, warehouse).collect())
    second = sorted(tuple(r) for r in P.elt_run(spark, landed, warehouse).collect())
    assert first == second and all(status == "ok" for _, status, _ in first)
    assert sorted(tuple(r) for r in raw_row_counts(spark, warehouse).collect()) == counts
    root = warehouse.root.removeprefix("file:")
    reports = sorted(p.split("/")[-2] for p in glob.glob(f"{root}/reports/*/part-*.csv"))
    assert reports == sorted(P.NAMED_REPORTS)
    exported = {p.split("/")[-1] for p in glob.glob(f"{root}/export/*")}
    assert exported == {"snapshots", "lists", "entries", "authors_dimension", "publishers_dimension",
                        "books_dimension", "lists_dimension", "dates_dimension",
                        "best_sellers_facts"}
    log = warehouse.written_raw(spark).load_log
    assert log.count() == log.select("load_id").distinct().count()


def test_failing_report_does_not_stop_the_others(spark, small):
    warehouse = Warehouse(scratch_folder(spark, "test-fail"), RawTables.read(spark, small))
    star = P.build_and_write_star(spark, warehouse.raw(spark), warehouse)

    def broken(_star):
        raise ValueError("made-up failure for the test")

    reports = {"broken": broken, **P.NAMED_REPORTS}
    statuses = {r.report: r.status for r in P.run_reports(star, warehouse, reports).collect()}
    assert statuses["broken"] == "failed"
    assert all(statuses[name] == "ok" for name in P.NAMED_REPORTS)
