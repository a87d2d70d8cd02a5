"""Report, export and end-to-end jobs over a warehouse.

* ``run_reports``: build the star once, run the four named reports on it and
  write each as a CSV file named after it; one failing report does not stop
  the others.
* ``export_warehouse``: publish the raw and star tables, one folder each.
* ``elt_run``: ingest landed files, rebuild and write the star, run the
  reports and export, in one job.
* ``sql_report``: caller-supplied SQL over the registered raw and star tables.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rankmart.functions.dates import REPORT_END, REPORT_START
from rankmart.plans import reports as R
from rankmart.plans.concurrent import run_together
from rankmart.plans.ingest import ingest
from rankmart.plans.star import Star, build_star, read_star, write_star
from rankmart.sources.tables import RAW_TABLES, RawTables, Warehouse

log = logging.getLogger(__name__)

# Options that make Spark's CSV writer quote only where needed, keep spaces and
# write empty strings unquoted.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

@dataclass(frozen=True)
class ReportParams:
    """Parameters of the four named reports (defaults: the original report years)."""

    least_unique_n: int = R.LEAST_UNIQUE_N
    top3_year: int = R.TOP3_YEAR
    top3_max_rank: int = R.TOP3_MAX_RANK
    top3_n: int = R.TOP3_N
    ranking_start: str = R.RANKING_START
    ranking_end: str = R.RANKING_END
    ranking_top: int = R.RANKING_TOP
    teams_year: int = R.TEAMS_YEAR


def named_reports(params: ReportParams | None = None) -> dict[str, Callable[[Star], DataFrame]]:
    """The four named reports over a star build, in their presentation order."""
    p = params or ReportParams()
    return {
        "least_unique_book": lambda star: R.star_least_unique_book(star, p.least_unique_n),
        "most_weeks_in_top_3": lambda star: R.star_most_weeks_in_top_3(
            star, p.top3_year, p.top3_max_rank, p.top3_n),
        "publishers_rank": lambda star: R.star_publishers_rank(
            star, p.ranking_start, p.ranking_end, k=p.ranking_top),
        "teams_bought": lambda star: R.star_teams_bought(star, p.teams_year),
    }


NAMED_REPORTS = named_reports()


def report_order(name: str) -> Sequence[str | Column]:
    """Row order of a written report; those not named here come out of a top-k in order."""
    return {"publishers_rank": R.publishers_rank_order(), "teams_bought": ["title"]}.get(name, ())


def csv_export(df: DataFrame, path: str, order: Sequence[str | Column] = (),
               single_file: bool = True) -> int:
    """Write ``df`` as CSV (header, minimal quoting, row order kept); returns rows written.

    By default the result becomes one file, sorted by ``order`` in the task
    that writes it. With ``single_file=False`` it becomes part files, each with
    a header, in ``order`` by part number; choose that for results too large
    for one task.
    """
    if single_file:
        out = df.repartition(1).sortWithinPartitions(*order) if order else df.coalesce(1)
    else:
        out = df.orderBy(*order) if order else df
    written = Observation()
    (out.observe(written, F.count(F.lit(1)).alias("rows"))
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))
    return written.get["rows"]


def run_reports(star: Star, warehouse: Warehouse,
                reports: dict[str, Callable[[Star], DataFrame]] | None = None) -> DataFrame:
    """Run each report on one star and write it; one status row per report."""
    spark = star.facts.sparkSession

    def one(name: str, build: Callable[[Star], DataFrame]) -> tuple[str, str, int]:
        try:
            return name, "ok", csv_export(build(star), warehouse.report_path(name), report_order(name))
        except Exception:  # a failing report is recorded and the others still run
            log.exception("report %s failed", name)
            return name, "failed", 0

    chosen = reports or NAMED_REPORTS
    statuses = run_together([lambda n=n, b=b: one(n, b) for n, b in chosen.items()])
    return spark.createDataFrame(statuses, "report string, status string, row_count bigint")


def export_tables(tables: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Write each table to the export folder (replacing earlier output) and count it back."""
    spark = next(iter(tables.values())).sparkSession

    def write(name: str, df: DataFrame) -> tuple[str, int]:
        path = warehouse.export_path(name)
        df.write.mode("overwrite").parquet(path)
        return name, spark.read.parquet(path).count()

    counts = run_together([lambda n=n, df=df: write(n, df) for n, df in tables.items()])
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def export_warehouse(spark: SparkSession, raw: RawTables, star: Star,
                     warehouse: Warehouse) -> DataFrame:
    """Publish the three raw tables unchanged and the six star tables."""
    tables = {name: df for name, df in raw.as_dict().items() if name in RAW_TABLES}
    tables.update(star.tables())
    return export_tables(tables, warehouse)


def build_and_write_star(spark: SparkSession, raw: RawTables, warehouse: Warehouse,
                         start: str = REPORT_START, end: str = REPORT_END) -> Star:
    """Rebuild all six star tables, replace the previous build, and read it back."""
    counts = write_star(build_star(spark, raw, start, end), warehouse.star_path)
    return read_star(spark, warehouse.star_path, start, end, counts=counts)


def elt_run(spark: SparkSession, landed: DataFrame, warehouse: Warehouse,
            start: str = REPORT_START, end: str = REPORT_END,
            params: ReportParams | None = None) -> DataFrame:
    """Ingest, model, report and export in one job; returns the report statuses.

    ``start``/``end`` bound the reporting calendar; ``params`` the reports.
    """
    ingest(spark, landed, warehouse)
    raw = warehouse.raw(spark)
    star = build_and_write_star(spark, raw, warehouse, start, end)
    statuses = run_reports(star, warehouse, named_reports(params))
    export_warehouse(spark, raw, star, warehouse)
    return statuses


def register_tables(spark: SparkSession, raw: RawTables, star: Star | None = None) -> list[str]:
    """Register the raw (and star) tables as temporary views; returns their names."""
    tables = dict(raw.as_dict())
    if star is not None:
        tables.update(star.tables())
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def sql_report(spark: SparkSession, sql: str, raw: RawTables, star: Star | None = None,
               out_path: str | None = None, single_file: bool = False) -> DataFrame:
    """Run Spark SQL over the registered tables; optionally write the result as CSV.

    A result may have any size, so by default it becomes part files, in its
    order by part number; see ``csv_export``.
    """
    register_tables(spark, raw, star)
    result = spark.sql(sql)
    if out_path is not None:
        csv_export(result, out_path, single_file=single_file)
    return result



def run_query_batch(spark: SparkSession, queries: Sequence[tuple[str, str]], raw: RawTables, star: Star,
                    warehouse: Warehouse) -> DataFrame:
    """Run named SQL texts over the raw and star tables, each written as a CSV file named after it.

    Returns one row per query: ``status`` is ok or failed, ``row_count`` the
    rows written, ``error`` the engine's reason. A query that fails doesn't
    stop those behind it.
    """
    register_tables(spark, raw, star)

    def one(name: str, sql: str) -> tuple[str, str, int | None, str | None]:
        try:
            return name, "ok", csv_export(spark.sql(sql), warehouse.report_path(name)), None
        except Exception as error:  # whatever stops a caller's query is reported, not raised
            log.warning("query %s failed: %s", name, error)
            return name, "failed", None, str(error)

    outcomes = [one(name, sql) for name, sql in queries]
    return spark.createDataFrame(outcomes, "query string, status string, row_count bigint, error string")
