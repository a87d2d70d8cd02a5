"""Checks on loaded history, with answers worked out by hand over small made-up tables."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import functions as F

from rankmart.functions.responses import parse_body, reject_reason
from rankmart.operators.skew import spread_join
from rankmart.plans import checks as C
from rankmart.plans import pipeline as P
from rankmart.plans import reports as R
from rankmart.plans.ingest import ingest
from rankmart.sources.landed import file_load_id
from rankmart.sources.tables import LANDED_SCHEMA, RAW_SCHEMAS, RawTables, Warehouse
from rankmart.session import scratch_folder

W1, W2, W3 = (dt.date(2022, 1, day) for day in (2, 9, 16))


def test_rank_history_with_unknown_ranks(spark):
    rows = [(1, W1, "A", 1, None), (1, W1, "B", None, 0), (1, W1, "C", 3, 0),
            (1, W2, "A", 1, 1),      # right, although last week's own rank_last_week is null
            (1, W2, "B", 2, 5),      # last week's rank is unknown: skipped
            (1, W2, "C", 3, 2),      # wrong: it was 3
            (1, W2, "C", 3, 3),      # the week was loaded twice; this load is right
            (1, W2, "D", 4, 0)]      # right: not listed
    traced = spark.createDataFrame(rows, "list_id long, week date, title string, rank long, rank_last_week long")
    assert [tuple(r) for r in C.rank_history_mismatches(traced).collect()] == [(1, W2, 4, 1)]


def test_weeks_on_list_drift(spark):
    rows = [("a", 1, W1, "A", 1), ("b", 1, W2, "A", 2), ("c", 1, W2, "A", 3), ("d", 1, W3, "A", None),
            ("e", 1, W3, "B", 7), ("f", 2, W3, "A", 1), ("g", 1, W3, None, 9)]
    traced = spark.createDataFrame(rows, "row_id string, list_id long, week date, title string, weeks_on_list long")
    found = {(r.row_id, r.counted_weeks) for r in C.weeks_on_list_drift(traced).collect()}
    assert found == {("c", 2), ("e", 1)}


def test_list_without_books_is_listed(spark):
    def table(name, rows):
        names = [field.name for field in RAW_SCHEMAS[name].fields]
        return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], RAW_SCHEMAS[name])
    raw = RawTables(
        table("snapshots", [{"row_id": "s", "load_id": "1", "published_date": "2022-01-02"}]),
        table("lists", [{"row_id": "l", "parent_id": "s", "load_id": "1", "list_id": 1},
                        {"row_id": "m", "parent_id": "s", "load_id": "1", "list_id": 2}]),
        table("entries", [{"row_id": "e", "parent_id": "l", "load_id": "1", "title": None}]))
    assert {tuple(r) for r in R.weekly_list_sizes(raw).collect()} == {(1, W1, 1, 0, 1), (2, W1, 0, 0, 1)}


def test_retrieval_status(spark):
    calendar = spark.createDataFrame([(W1,), (W2,), (W3,)], "request_date date")
    log = spark.createDataFrame([(W1, 0), (W2, None)], "request_date date, status long")
    files = spark.createDataFrame([("a", W2, None), ("b", W2, "http_status"), ("b", W2, "http_status")],
                                  "source_path string, request_date date, reason string")
    found = {r.request_date: tuple(r)[1:] for r in C.retrieval_status(calendar, log, files).collect()}
    assert found == {W1: ("landing/request_date=2022-01-02", 0, 0, 1, "loaded"),
                     W2: ("landing/request_date=2022-01-09", 2, 1, 0, "landed"),
                     W3: ("landing/request_date=2022-01-16", 0, 0, 0, "missing")}


def test_files_of_one_second_keep_their_rows(spark):
    body = '{"results": {"published_date": "2022-01-09", "lists": [{"list_id": 1, "books": [{"title": "A"}]}]}}'
    arrived, paths = dt.datetime(2022, 1, 8), [
        f"landing/request_date=2022-01-07/response-{n}.json" for n in ("0126820", "0163211")]
    warehouse = Warehouse(scratch_folder(spark, "same-second"))
    for path in paths:
        ingest(spark, spark.createDataFrame([(path, dt.date(2022, 1, 7), arrived, 200, body)], LANDED_SCHEMA), warehouse)
    raw = warehouse.raw(spark)
    assert raw.entries.count() == 2
    assert raw.entries.select("row_id").distinct().count() == raw.load_log.select("load_id").distinct().count() == 2
    ids = spark.range(200_000).select(file_load_id(F.lit(arrived), F.col("id").cast("string")).alias("load_id"))
    assert ids.distinct().count() == 200_000


def test_text_behind_a_body_is_unparseable(spark):
    good = '{"results": {"lists": []}}'
    bad = [good + "}", good + good, good + ",{}", good + " x}"]
    bodies = spark.createDataFrame([(b,) for b in [good, good + " ", *bad]], "body string")
    reasons = bodies.withColumn("parsed", parse_body("body")).select(reject_reason(F.lit(200), "body", "parsed"))
    assert [r[0] for r in reasons.collect()] == [None, None] + ["unparseable"] * 4


def test_null_keys_are_spread(spark):
    big = spark.range(3000).select("id", F.lit(None).cast("string").alias("k"))
    small = spark.createDataFrame([("a", 1)], "sk string, v int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spread_join(big, small, "k", "sk", "left")
        assert joined.count() == 3000
        assert joined.select(F.spark_partition_id()).distinct().count() > 2
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_small_groups_are_estimated_exactly(spark):
    sizes = F.pmod("id", F.lit(16)) + 5
    rows = (spark.range(5000).select(F.col("id").alias("list_id"), sizes.alias("n"))
            .withColumn("title", F.explode(F.expr("transform(sequence(1, n), i -> concat(list_id, '-', i))"))))
    found = R.approx_distinct_books_per_list(rows).withColumn("n", F.pmod("list_id", F.lit(16)) + 5)
    assert found.filter("abs(estimated_distinct_books - n) > 0.05 * n").count() == 0


def test_failed_report_is_logged(spark, caplog):
    def broken(star):
        raise ValueError("no such column")
    star = type("Star", (), {"facts": spark.range(1)})()
    with caplog.at_level(logging.ERROR):
        statuses = P.run_reports(star, Warehouse(scratch_folder(spark, "failed")), {"broken": broken})
    assert [tuple(r) for r in statuses.collect()] == [("broken", "failed", 0)]
    assert "no such column" in caplog.text


def test_csv_keeps_line_breaks_and_order(spark):
    path = scratch_folder(spark, "breaks")
    rows = spark.createDataFrame([(2, "two\nlines"), (1, 'a "quote"')], "n int, t string")
    assert P.csv_export(rows, path, ["n"]) == 2
    back = spark.read.options(**P.CSV_OPTIONS, multiLine="true").csv(path).collect()
    assert [tuple(r) for r in back] == [("1", 'a "quote"'), ("2", "two\nlines")]
