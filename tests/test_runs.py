"""Repeated ingest runs, lasting star keys and cleaned raw tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from rankmart.plans import ingest as I
from rankmart.plans.cleaning import clean_raw_tables
from rankmart.plans.refresh import dimension_members, read_refreshed, refresh_star
from rankmart.plans.star import build_star, write_star
from rankmart.session import scratch_folder
from rankmart.sources import landed as L
from rankmart.sources.tables import RawTables, Warehouse
from tests.edge_tables import edge_raw
from tests.landed_rows import ROWS, _book, body, landed


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _manifest(spark, warehouse):
    return _rows(I.manifest_rows(spark, warehouse))


def test_runs_can_be_repeated_and_files_retried(spark):
    warehouse = Warehouse(scratch_folder(spark, "test-runs"))
    assert I.ingest_by_month(spark, landed(spark), warehouse) == 9
    first, raw = _manifest(spark, warehouse), warehouse.written_raw(spark)
    entries = _rows(raw.entries)
    assert {row[1] for row in first} == {"2022-01"} and len(first) == 9
    assert I.ingest_by_month(spark, landed(spark), warehouse) == 0

    longer = body("2022-01-02", [{"list_id": 1, "books": [_book(i, f"T{i}", 0) for i in range(5)]}])
    file = (*ROWS[0][:4], longer)  # what the file holds by now
    assert I.ingest(spark, landed(spark, [file]), warehouse, run="2022-01", retry=True) == 1
    again = _manifest(spark, warehouse)
    assert [row for row in again if row[0] != file[0]] == [row for row in first if row[0] != file[0]]
    assert [row[2:] for row in again if row[0] == file[0]] == [("loaded", 1, 5)]
    kept = [row for row in entries if row[4] not in ("ALPHA", "Beta ñ") or row[11] == "0.00"]
    stored = warehouse.written_raw(spark)
    assert {row for row in _rows(stored.entries) if not str(row[4]).startswith("T")} == set(kept)
    assert stored.load_log.count() == 3


def test_a_run_that_stops_halfway_is_not_read(spark, monkeypatch):
    warehouse = Warehouse(scratch_folder(spark, "test-stopped"))
    I.ingest(spark, landed(spark, ROWS[:1]), warehouse)
    write = I._append

    def stop(df, path, run, batch):
        if path.endswith("manifest"):
            raise RuntimeError("stopped")
        write(df, path, run, batch)

    monkeypatch.setattr(I, "_append", stop)
    with pytest.raises(RuntimeError):
        I.ingest(spark, landed(spark), warehouse)
    assert warehouse.written_raw(spark).entries.count() == 2
    monkeypatch.setattr(I, "_append", write)
    assert I.ingest(spark, landed(spark), warehouse) == 8
    assert warehouse.written_raw(spark).entries.count() == 4


def test_bodies_with_anything_behind_them_are_rejected(spark):
    good = body("2022-01-02", [])
    texts = [good, f" {good}\n", f"{good}]", f"{good}] and more", f"{good}],[", f"{good},", f"{good}{good}", f'{good},"x"', f"[{good}]"]
    rows = [(f"p{i}", dt.date(2022, 1, 7), dt.datetime(2022, 1, 8), 200, text) for i, text in enumerate(texts)]
    found = {row.source_path: row.reason for row in L.with_reason(landed(spark, rows)).collect()}
    assert found == {f"p{i}": None if i < 2 else "unparseable" for i in range(len(texts))}


def test_each_body_is_parsed_once(spark):
    plan = L.entry_rows(L.good_results(landed(spark)))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("StructField(books") == 1


def test_refresh_keeps_keys_and_adds_once(spark):
    warehouse = Warehouse(scratch_folder(spark, "test-refresh"), edge_raw(spark))
    write_star(build_star(spark, warehouse.seed), warehouse.star_path)
    before = _rows(dimension_members(spark, warehouse))
    assert not any(row[3] for row in before)
    assert refresh_star(spark, warehouse) == 0

    book = {**_book(1, "ALPHA", "9", {}), "description": "the longest text of all", "author": None}
    files = [("a", dt.date(2022, 1, 7), dt.datetime(2022, 1, 8), 200, body("2022-01-09", [
        {"list_id": 1, "display_name": "Renamed", "books": [book, {**_book(2, "AARDVARK", 0), "publisher": "Aa"}]}]))]
    I.ingest(spark, landed(spark, files), warehouse)
    assert refresh_star(spark, warehouse) == 1
    after = _rows(dimension_members(spark, warehouse))
    assert [row for row in after if not row[3]] == before
    new = {row[:3] for row in after if row[3]}
    sizes = {name: sum(row[0] == name for row in before) for name in {row[0] for row in before}}
    assert new == {("authors_dimension", sizes["authors_dimension"] + 1, "Ann "),
                   ("publishers_dimension", sizes["publishers_dimension"] + 1, "Aa"),
                   ("books_dimension", sizes["books_dimension"] + 1, "AARDVARK")}
    star = read_refreshed(spark, warehouse)
    assert {row.title: row.description for row in star.books.df.collect()}["ALPHA"] == "the longest text of all"
    assert star.facts.count() == 15 and star.facts.select("id").distinct().count() == 15
    assert star.lists.filter("display_name = 'Renamed'").count() == 1

    I.ingest(spark, landed(spark, [("b", *files[0][1:])]), warehouse)
    assert refresh_star(spark, warehouse) == 1 and refresh_star(spark, warehouse) == 0
    assert _rows(dimension_members(spark, warehouse)) == after
    assert read_refreshed(spark, warehouse).facts.count() == 17


def test_cleaning_twice_changes_nothing_and_leaves_no_orphans(spark, odd):
    root = scratch_folder(spark, "test-clean")
    once = clean_raw_tables(RawTables.read(spark, odd), f"{root}/once")
    twice = clean_raw_tables(once, f"{root}/twice")
    for name, df in once.as_dict().items():
        assert _rows(df) == _rows(twice.as_dict()[name])
    assert once.entries.join(once.lists, once.entries.parent_id == once.lists.row_id, "left_anti").count() == 0
    assert once.lists.join(once.snapshots, once.lists.parent_id == once.snapshots.row_id, "left_anti").count() == 0


def test_query_batch_reports_every_outcome(spark):
    from rankmart.plans.pipeline import run_query_batch
    session = spark.newSession()
    warehouse = Warehouse(scratch_folder(spark, "test-batch"))
    raw = edge_raw(session)
    queries = [("bad", "SELECT no_such_column FROM entries"), ("none", "SELECT title, rank FROM entries WHERE rank = 99"),
               ("worse", "SELEC"), ("stops", "SELECT raise_error('too late') FROM entries"), ("fine", "SELECT DISTINCT title FROM entries")]
    found = {row.query: row for row in run_query_batch(session, queries, raw, build_star(session, raw), warehouse).collect()}
    assert {name: row.status for name, row in found.items()} == {
        "bad": "failed", "none": "ok", "worse": "failed", "stops": "failed", "fine": "ok"}
    assert "no_such_column" in found["bad"].error and "too late" in found["stops"].error
    assert (found["none"].row_count, found["fine"].row_count, found["fine"].error) == (0, 7, None)
    assert [line.value for line in session.read.text(warehouse.report_path("none")).collect()] == ["title,rank"]


def test_current_charts_ignore_the_order_of_arrival(spark):
    from rankmart.streaming.charts import read_current_charts, stream_current_charts
    from rankmart.streaming.ingest import run_to_completion

    def file(path, day, received, *lists):
        return path, dt.date(2022, 1, 7), dt.datetime(2022, 2, received), 200, json.dumps({"results": {
            "published_date": day, "lists": [{"list_id": i, "display_name": path, "books": [{"rank": 1, "title": t} for t in titles]}
                                             for i, titles in lists]}})

    files = [file("new", "2022-01-09", 3, (1, ["A", "B"]), (2, ["C"]), (1, ["D"])), file("older", "2022-01-02", 9, (1, ["X"]), (3, ["E"])),
             file("again", "2022-01-09", 5, (2, ["F"])), file("last", "2022-01-09", 5, (4, [])), file("bad", "2022-13-09", 9, (1, ["Y"]))]
    expected = [(1, 0, 0, "A"), (1, 0, 1, "B"), (1, 2, 0, "D"), (2, 0, 0, "F"), (3, 1, 0, "E")]
    for order in ([0, 1, 2, 3, 4, 0], [1, 4, 3, 2, 1, 0]):
        root = scratch_folder(spark, "test-charts")
        for half in (order[:3], order[3:]):  # the second half arrives after a stop
            for i in half:
                landed(spark, [files[i]]).coalesce(1).write.mode("append").parquet(f"{root}/landing")
            run_to_completion(stream_current_charts(spark, f"{root}/landing", f"{root}/charts", f"{root}/checkpoint", 1))
        rows = read_current_charts(spark, f"{root}/charts").collect()
        assert sorted((r.list_id, r.list_position, r.position, r.title) for r in rows) == expected
