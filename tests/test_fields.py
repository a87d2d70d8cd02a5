"""Loading responses with all their fields, compared with a plain walk through the same JSON."""

from __future__ import annotations

import datetime as dt
import json

from rankmart.plans.fields import NAMES, FieldStore
from rankmart.session import scratch_folder
from tests.landed_rows import landed

# Made-up answers: new fields, nested objects and arrays, other cases and types, nulls.
OLD = {"published_date": "2022-01-02", "later": None, "none": None, "lists": [
    {"list_id": 1, "books": [{"title": "A", "price": 0, "Age": "x"}, {"title": None, "price": 1.5}]}, {"list_id": 2, "books": []}]}
NEW = {"published_date": "", "later": ["a", None, {"b": 1}], "info": {"by": "x", "at": {"hour": 3}, "tags": [1, 2]}, "lists": [
    {"list_id": 1, "image": "i", "books": [{"title": "B", "price": "0.00", "age": "y", "buy_links": [
        {"name": "shop", "url": "u"}, {"name": "other", "url": None, "prices": [{"eur": 1}]}]}]}]}


def _walk(tables, name, item):
    """Add an item's row to its table, and those of all arrays in it to theirs."""
    row = {}
    tables.setdefault(name, []).append(row)

    def put(values, before=""):
        for key, value in values.items():
            column = (before + key).lower()
            if isinstance(value, dict):
                row.setdefault(column, dict)
                put(value, f"{column}__")
            elif isinstance(value, list):
                row[column] = list
                for element in value:
                    _walk(tables, NAMES.get(f"{name}__{column}", f"{name}__{column}"), element)
            else:
                row[column] = value

    put(item if isinstance(item, dict) else {} if item is None else {"value": item})


def _expected(*results):
    tables, out = {}, set()
    for result in results:
        _walk(tables, "snapshots", result)
    for name, rows in tables.items():
        for column in {column for row in rows for column in row}:
            values = [row.get(column) for row in rows]
            filled = sum(value is not None and value not in (dict, list) for value in values)
            if filled or not {dict, list} & {value for value in values if isinstance(value, type)}:
                out.add((name, column, len(rows), filled))
    return out


def _file(path, results):
    return path, dt.date(2022, 1, 7), dt.datetime(2022, 1, 8), 200, json.dumps({"results": results})


def test_runs_widen_the_tables(spark):
    files = [_file("old", OLD), _file("new", NEW), ("bad", *_file("", NEW)[1:3], 500, None)]
    once = FieldStore(spark, scratch_folder(spark, "test-fields"))
    assert once.load(landed(spark, files), "all") == 2
    assert set(map(tuple, once.filled_columns().collect())) == _expected(OLD, NEW)

    twice = FieldStore(spark, scratch_folder(spark, "test-fields"))
    assert twice.load(landed(spark, files[:1]), "one") == 1
    assert set(map(tuple, twice.filled_columns().collect())) == _expected(OLD)
    assert twice.load(landed(spark, files), "two") == 1 and twice.load(landed(spark, files), "three") == 0
    assert set(map(tuple, twice.filled_columns().collect())) == _expected(OLD, NEW)
    assert {(row.title, row.age, row.price) for row in twice.read("entries").collect()} == {
        ("A", "x", "0"), (None, None, "1.5"), ("B", "y", "0.00")}
    for child, parent in (("lists", "snapshots"), ("entries", "lists"), ("entries__buy_links", "entries"),
                          ("entries__buy_links__prices", "entries__buy_links")):
        rows = twice.read(child)
        assert rows.count() and rows.join(twice.read(parent).selectExpr("row_id AS parent_id"), "parent_id", "left_anti").count() == 0
