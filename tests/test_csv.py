"""CSV output: header, quotes only where needed, row order kept."""

from __future__ import annotations

import glob

from rankmart.plans import reports as R
from rankmart.plans.pipeline import csv_export, sql_report
from rankmart.plans.trace import chart_rows
from rankmart.session import scratch_folder
from tests.edge_tables import edge_raw


def test_csv_bytes(spark):
    ranked = R.ordered_publishers_rank(
        R.publishers_rank(chart_rows(edge_raw(spark))).withColumnRenamed("publisher", "publisher_name")
        .select("publisher_name", "year", "quarter", "total_points", "publishers_rank"))
    path = scratch_folder(spark, "test-csv") + "/publishers_rank"
    assert csv_export(ranked, path) == 8
    local = path.removeprefix("file:")
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(f"{local}/part-*.csv")))
    lines = text.splitlines()
    assert lines[0] == "publisher_name,year,quarter,total_points,publishers_rank"
    assert lines[1:5] == ["North,2022,1,5,1", "North Audio,2022,1,5,1", '"South, Inc",2022,1,5,1',
                          "West,2022,1,0,4"]
    assert lines[-1] == ",2023,1,4,4"


def test_sql_results_are_written_in_parallel(spark):
    folder = scratch_folder(spark, "test-csv")
    for single_file, files in ((False, 4), (True, 1)):
        path = f"{folder}/{single_file}"
        sql_report(spark, "SELECT id FROM range(0, 100, 1, 4)", edge_raw(spark), out_path=path, single_file=single_file)
        parts = sorted(glob.glob(f"{path.removeprefix('file:')}/part-*.csv"))
        lines = [line for part in parts for line in open(part, encoding="utf-8").read().splitlines()[1:]]
        assert len(parts) == files and lines == [str(i) for i in range(100)]
