"""Loading landed responses: rejects, flattening, lineage, idempotent reloads."""

from __future__ import annotations

import pytest

from rankmart.plans.ingest import ingest, loaded_entries, raw_row_counts
from rankmart.plans.inventory import field_inventory, infer_responses
from rankmart.session import scratch_folder
from rankmart.sources import landed as L
from rankmart.sources.tables import Warehouse
from tests.landed_rows import EXPECTED_REASONS, ROWS, landed


@pytest.fixture(scope="module")
def files(spark):
    return L.unique_files(landed(spark))


def test_copies_count_once(files):
    paths = [r.source_path for r in files.collect()]
    assert len(paths) == len(set(paths)) == 9


def test_rejects_carry_first_failing_reason(files):
    got = {r.source_path: r.reason for r in L.rejects(L.classify(files)).collect()}
    assert got == EXPECTED_REASONS


def test_flattening_keeps_values_exact(files):
    good = L.good(L.classify(files))
    assert good.count() == 3
    lists = L.list_rows(good).collect()
    assert len(lists) == 3  # the empty books array still gives its list row
    entries = L.entry_rows(good).orderBy("published_date", "position").collect()
    assert [e.title for e in entries] == ["ALPHA", "Beta ñ", "ALPHA", None]
    assert entries[0].author == "Ann " and entries[0].description == ""
    assert entries[0].price == "0" and entries[2].price == "0.00"
    assert entries[3].rank is None  # "" where a number belongs gives null


def test_lineage_ids_link_and_repeat(files):
    good = L.good(L.classify(files))
    first = {(r.level, r.source_path, r.list_position, r.position): (r.row_id, r.parent_id)
             for r in L.lineage_ids(good).collect()}
    again = {(r.level, r.source_path, r.list_position, r.position): (r.row_id, r.parent_id)
             for r in L.lineage_ids(good).collect()}
    assert first == again
    ids = [v[0] for v in first.values()]
    assert len(ids) == len(set(ids)) and all(ids)
    by_id = {v[0]: k for k, v in first.items()}
    for (level, _, _, _), (_, parent) in first.items():
        if level == "snapshot":
            assert parent is None
        else:
            assert by_id[parent][0] == ("snapshot" if level == "list" else "list")


def test_rerun_adds_no_rows(spark):
    warehouse = Warehouse(scratch_folder(spark, "test-ingest"))
    assert ingest(spark, landed(spark), warehouse) == 9
    assert loaded_entries(spark, warehouse).count() == 4
    first = {r.table_name: r.row_count for r in raw_row_counts(spark, warehouse).collect()}
    assert ingest(spark, landed(spark), warehouse) == 0
    second = {r.table_name: r.row_count for r in raw_row_counts(spark, warehouse).collect()}
    assert first == second == {"snapshots": 3, "lists": 3, "entries": 4}
    log = warehouse.raw(spark).load_log.collect()
    assert len(log) == 3 and all(r.status == 0 for r in log)
    assert warehouse.rejects(spark).count() == 6


def test_field_inventory_sees_drift(spark):
    rows = {(r.level, r.field): r for r in field_inventory(landed(spark)).collect()}
    assert rows[("book", "buy_links")].files == 1
    assert rows[("list", "list_image")].first_request_date.isoformat() == "2022-01-07"
    assert rows[("results", "lists")].files == 3


def test_inferred_schema_gains_new_columns(spark):
    df = infer_responses(spark, landed(spark), scratch_folder(spark, "test-infer"))
    book = df.schema["results"].dataType["lists"].dataType.elementType["books"].dataType.elementType
    assert "buy_links" in book.fieldNames()
    assert df.count() == 3


def test_light_classification_agrees_with_full_parse(files):
    full = {r.source_path: r.reason for r in L.rejects(L.classify(files)).collect()}
    light = {r.source_path: r.reason for r in L.reject_rows(files).collect()}
    assert light == full
    assert {r.source_path for r in L.good_bodies(files).collect()} == \
        {r.source_path for r in L.good(L.classify(files)).collect()}


def test_files_of_one_part_are_parsed_by_several_tasks(spark, tmp_path):
    good = ROWS[0]
    rows = [(f"made-up-{i}.json", *good[1:]) for i in range(40)]
    landed(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/landed")
    warehouse = Warehouse(f"{tmp_path}/warehouse")
    assert ingest(spark, spark.read.parquet(f"{tmp_path}/landed"), warehouse, run="one") == 40
    assert len(list((tmp_path / "warehouse/raw/entries/run=one").glob("*.parquet"))) > 1
    assert warehouse.raw(spark).entries.count() == 80
