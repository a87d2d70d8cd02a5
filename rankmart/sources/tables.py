"""Raw and landed table schemas, readers and the warehouse folder layout.

Raw tables are ``snapshots`` (one row per loaded answer), ``lists`` (one per
list of an answer) and ``entries`` (one per book on a list), linked by
``row_id``/``parent_id``, plus ``load_log``. Rows written by this library are
partitioned by ingest run, and a manifest records which run holds each file; a
warehouse can also start from existing ("seed") raw tables that are read but
never rewritten.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankmart.operators.joins import join_checked

_TYPES = {"string": T.StringType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
          "bigint": T.LongType()}


def _schema(spec: str) -> T.StructType:
    """A flat schema from ``"name type, name type, ..."`` with the types above."""
    fields = [part.split() for part in spec.split(",")]
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in fields])


LANDED_SCHEMA = _schema(
    "source_path string, request_date date, received_at timestamp_ntz, http_status bigint, body string")

SNAPSHOTS_SCHEMA = _schema(
    "row_id string, load_id string, bestsellers_date string, published_date string, "
    "previous_published_date string, next_published_date string")

LISTS_SCHEMA = _schema(
    "row_id string, parent_id string, position bigint, load_id string, list_id bigint, "
    "list_name string, display_name string, updated string")

ENTRIES_SCHEMA = _schema(
    "row_id string, parent_id string, position bigint, load_id string, title string, author string, "
    "publisher string, rank bigint, rank_last_week bigint, weeks_on_list bigint, description string, "
    "price string, contributor string, contributor_note string, age_group string, "
    "book_review_link string, amazon_product_url string, first_chapter_link string, primary_isbn13 string")

LOAD_LOG_SCHEMA = _schema(
    "load_id string, request_date date, inserted_at timestamp_ntz, status bigint")

REJECTS_SCHEMA = _schema(
    "source_path string, request_date date, received_at timestamp_ntz, http_status bigint, "
    "reason string, load_id string")

LOADED_FILES_SCHEMA = _schema(
    "source_path string, request_date date, published_date string, lists bigint, books bigint, "
    "load_id string")

MANIFEST_SCHEMA = T.StructType([*LOADED_FILES_SCHEMA.fields, T.StructField("status", T.StringType()),
                                T.StructField("retry", T.BooleanType()), T.StructField("inserted_at", T.TimestampNTZType())])

RAW_SCHEMAS = {
    "snapshots": SNAPSHOTS_SCHEMA,
    "lists": LISTS_SCHEMA,
    "entries": ENTRIES_SCHEMA,
    "load_log": LOAD_LOG_SCHEMA,
}

RAW_TABLES = ("snapshots", "lists", "entries")


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """The landed responses table of a data folder (declared schema: no footer inference)."""
    return read_parquet(spark, f"{folder}/landed_responses.parquet", LANDED_SCHEMA)


@dataclass(frozen=True)
class RawTables:
    """The three linked raw tables and the load log."""

    snapshots: DataFrame
    lists: DataFrame
    entries: DataFrame
    load_log: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, folder: str, with_log: bool = True) -> RawTables:
        """Read ``<folder>/<table>.parquet`` for each raw table, with the declared schemas."""
        def one(name):
            return read_parquet(spark, f"{folder}/{name}.parquet", RAW_SCHEMAS[name])
        return cls(one("snapshots"), one("lists"), one("entries"),
                   one("load_log") if with_log else None)

    def union(self, other: RawTables) -> RawTables:
        """Rows of both, matched by column name."""
        def u(a, b):
            if a is None:
                return b
            if b is None:
                return a
            return a.unionByName(b, allowMissingColumns=True)
        return RawTables(u(self.snapshots, other.snapshots), u(self.lists, other.lists),
                         u(self.entries, other.entries), u(self.load_log, other.load_log))

    def as_dict(self) -> dict[str, DataFrame]:
        out = {"snapshots": self.snapshots, "lists": self.lists, "entries": self.entries}
        if self.load_log is not None:
            out["load_log"] = self.load_log
        return out


class Warehouse:
    """Folder layout of one warehouse.

    ``raw/<table>`` (partitioned by run), ``raw/rejects``, ``raw/manifest``,
    ``star/<table>``, ``reports/<report>`` (CSV) and
    ``export/<table>``.
    """

    def __init__(self, root: str, seed: RawTables | None = None):
        self.root = root.rstrip("/")
        self.seed = seed

    def raw_path(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def star_path(self, name: str) -> str:
        return f"{self.root}/star/{name}"

    def report_path(self, name: str) -> str:
        return f"{self.root}/reports/{name}"

    def export_path(self, name: str) -> str:
        return f"{self.root}/export/{name}"

    def staging_path(self, name: str) -> str:
        return f"{self.root}/staging/{name}"

    def _read(self, spark: SparkSession, name: str, schema: T.StructType) -> DataFrame | None:
        """All rows ever written to a raw table, those of failed runs included."""
        path = self.raw_path(name)
        own = T.StructType([*schema.fields, T.StructField("batch", T.StringType()), T.StructField("run", T.StringType())])
        return read_parquet(spark, path, own) if exists(spark, path) else None

    def manifest(self, spark: SparkSession) -> DataFrame | None:
        """The current load of every file taken so far; None before the first run."""
        rows = self._read(spark, "manifest", MANIFEST_SCHEMA)
        replaced = self._replaced(rows)
        return rows if replaced is None else rows.join(replaced, ["load_id", "batch"], "left_anti")

    def _replaced(self, manifest: DataFrame | None) -> DataFrame | None:
        """Loads that a later one of the same file replaced; None if there are none."""
        if manifest is None or manifest.filter("retry").isEmpty():
            return None
        again = manifest.join(manifest.filter("retry").select("source_path").distinct(), "source_path", "left_semi")
        latest = again.groupBy("source_path").agg(F.max("batch").alias("latest"))
        return again.join(latest, "source_path").filter("batch < latest").select("load_id", "batch")

    def written_raw(self, spark: SparkSession) -> RawTables:
        """Only the raw rows this warehouse wrote itself, each file's current load."""
        manifest = self._read(spark, "manifest", MANIFEST_SCHEMA)
        if manifest is None:
            return RawTables(*(spark.createDataFrame([], RAW_SCHEMAS[name]) for name in (*RAW_TABLES, "load_log")))
        replaced, failed = self._replaced(manifest), self._failed(spark, manifest)

        def current(name: str) -> DataFrame:
            rows = self._read(spark, name, RAW_SCHEMAS[name]).filter(~F.col("batch").isin(failed))
            if replaced is not None:
                rows = join_checked(rows, replaced, ["load_id", "batch"], "left_anti")
            return rows.select(*RAW_SCHEMAS[name].fieldNames())

        log = self.manifest(spark).filter("status = 'loaded'")
        return RawTables(*map(current, RAW_TABLES),
                         load_log=log.select("load_id", "request_date", "inserted_at", F.lit(0).cast("bigint").alias("status")))

    def _failed(self, spark: SparkSession, manifest: DataFrame) -> list[str]:
        """Runs that began to write rows and never finished; few, as they are exceptions."""
        attempts = spark.read.schema("batch string").parquet(self.raw_path("attempts"))
        return [row.batch for row in attempts.join(manifest.select("batch").distinct(), "batch", "left_anti").collect()]

    def raw(self, spark: SparkSession) -> RawTables:
        """Seed rows plus the rows written here."""
        written = self.written_raw(spark)
        return written if self.seed is None else self.seed.union(written)

    def rejects(self, spark: SparkSession) -> DataFrame:
        """Every rejected file once."""
        rows = self._read(spark, "rejects", REJECTS_SCHEMA)
        return spark.createDataFrame([], REJECTS_SCHEMA) if rows is None else (
            rows.select(*REJECTS_SCHEMA.fieldNames()).dropDuplicates(["source_path"]))

    def loaded_files(self, spark: SparkSession) -> DataFrame:
        """Every loaded file with its list week and what it held."""
        manifest = self.manifest(spark)
        return spark.createDataFrame([], LOADED_FILES_SCHEMA) if manifest is None else (
            manifest.filter("status = 'loaded'").select(*LOADED_FILES_SCHEMA.fieldNames()))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run (e.g. a staging table)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)
