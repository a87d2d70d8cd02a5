"""Loading everything that the responses carry, whatever their fields.

Bodies are parsed once into Spark's variant type. Each run then looks up which
keys occur at every level, and writes one table per array, at any depth:
``snapshots``, ``lists`` and ``entries`` for the known ones, else the parent
table's name and the key, such as ``entries__buy_links``. Objects inside a row
become columns ``key__subkey``. All values are text.

The keys that a run met are written last, as its commit. Together they are the
stored tables' schema, which so widens from run to run; rows loaded before a
field first came have null there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.plans.concurrent import run_together
from rankmart.sources import landed as L
from rankmart.sources.tables import exists, remove_own_folder

ROOT = "snapshots"
# Tables with a name of their own; others are called parent__key.
NAMES = {"snapshots__lists": "lists", "lists__books": "entries"}
ELEMENT = "value"       # the column of elements that are no objects
OWN_COLUMNS = ("row_id", "parent_id", "position", "source_path")
PLAIN, EMPTY, NESTED = "plain", "empty", "nested"


@dataclass(frozen=True)
class Field:
    """A key of a table's rows: its column, where it lies, and what it held."""

    column: str
    paths: tuple[str, ...]      # one for each spelling in upper and lower case
    kinds: frozenset[str]       # of plain, empty (null), OBJECT, ARRAY

    def get(self, kind: str) -> Column:
        """The value as this type, null where it has another one."""
        return F.coalesce(*[F.try_variant_get("v", F.lit(path), kind) for path in self.paths])


def _kind(value: Column) -> Column:
    name = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return F.when(name.isin("OBJECT", "ARRAY"), name).when(name == "VOID", EMPTY).otherwise(PLAIN)


def _fields(rows: DataFrame, within: str = "", before: tuple[str, ...] = ("$",)) -> Iterator[Field]:
    """The keys of all rows ``v``, those of objects inside them included."""
    each = [F.explode(F.try_variant_get("v", F.lit(path), "map<string,variant>")).alias("key", "item") for path in before]
    met: dict[str, dict[str, set[str]]] = {}
    for path, keys in zip(before, each):
        for row in rows.select(keys).select("key", _kind(F.col("item")).alias("kind")).distinct().collect():
            found = met.setdefault(within + row.key.lower(), {"paths": set(), "kinds": set()})
            found["paths"].add(f"{path}['{row.key}']")
            found["kinds"].add(row.kind)
    for column, found in sorted(met.items()):
        field = Field(column, tuple(sorted(found["paths"])), frozenset(found["kinds"]))
        yield field
        if "OBJECT" in field.kinds:
            yield from _fields(rows, f"{column}__", field.paths)


def _row_id(*parts: str | Column) -> Column:
    return F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, L.ROW_ID_HEX)


def _text(field: Field) -> Column:
    """The value as text, if it is a plain one."""
    plain = [F.when(_kind(F.try_variant_get("v", F.lit(path), "variant")) == PLAIN,
                    F.try_variant_get("v", F.lit(path), "string")) for path in field.paths]
    return F.coalesce(*plain).alias(field.column)


def _tables(name: str, rows: DataFrame) -> Iterator[tuple[str, DataFrame, list[tuple[str, str]]]]:
    """Name, rows and ``(column, kind)`` of a table and of all tables below it."""
    fields = list(_fields(rows))
    kinds = [(f.column, kind if kind in (PLAIN, EMPTY) else NESTED) for f in fields for kind in f.kinds]
    columns = [_text(f) for f in fields if PLAIN in f.kinds]
    elements = _kind(F.col("v"))
    if name != ROOT and not rows.filter(elements == PLAIN).isEmpty():
        columns.append(F.when(elements == PLAIN, F.col("v").try_cast("string")).alias(ELEMENT))
        kinds.append((ELEMENT, PLAIN))
    yield name, rows.select(*OWN_COLUMNS, *columns), kinds
    for field in fields:
        if "ARRAY" in field.kinds:
            child = NAMES.get(f"{name}__{field.column}", f"{name}__{field.column}")
            items = rows.select("source_path", F.col("row_id").alias("parent_id"),
                                F.posexplode(field.get("array<variant>")).alias("position", "v"))
            yield from _tables(child, items.withColumn("position", F.col("position").cast("bigint"))
                               .withColumn("row_id", _row_id(F.lit(child), "parent_id", F.col("position").cast("string"))))


class FieldStore:
    """Tables with every field of the responses, in one folder with one partition per run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _committed(self, name: str, schema: str) -> DataFrame:
        path = f"{self.root}/runs/{name}"
        return self.spark.read.schema(schema).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def columns(self) -> dict[str, list[str]]:
        """The columns of every table by now: keys that ever held a plain value, or never anything but null."""
        kinds: dict[tuple[str, str], set[str]] = {}
        for row in self._committed("fields", "table_name STRING, column_name STRING, kind STRING").distinct().collect():
            kinds.setdefault((row.table_name, row.column_name), set()).add(row.kind)
        out: dict[str, list[str]] = {}
        for (table, column), found in sorted(kinds.items()):
            out.setdefault(table, []).extend([column] if PLAIN in found or found == {EMPTY} else [])
        return out

    def read(self, name: str) -> DataFrame:
        """A table with all its columns, of finished runs."""
        schema = ", ".join(f"`{column}` {'BIGINT' if column == 'position' else 'STRING'}" for column in
                           (*OWN_COLUMNS, *[c for c in self.columns()[name] if c not in OWN_COLUMNS], "run"))
        runs = [row.run for row in self._committed("files", "source_path STRING, run STRING").select("run").distinct().collect()]
        return self.spark.read.schema(schema).parquet(f"{self.root}/tables/{name}").filter(F.col("run").isin(runs)).drop("run")

    def load(self, landed: DataFrame, run: str) -> int:
        """Load the good files that no finished run holds; returns their number.

        A run that failed may be repeated under its name, which replaces what it left.
        """
        known = self._committed("files", "source_path STRING, run STRING")
        files = L.good_bodies(L.spread_files(L.unique_files(landed).join(known, "source_path", "left_anti")))
        staging = f"{self.root}/staging/{run}"
        body = F.try_variant_get(F.parse_json("body"), "$.results", "variant").alias("v")
        files.select("source_path", body).write.mode("overwrite").parquet(staging)
        staged = self.spark.read.parquet(staging)
        number = staged.count()
        if number:
            rows = staged.select("source_path", F.lit(None).cast("string").alias("parent_id"), F.lit(0).cast("bigint").alias("position"),
                                 _row_id(F.lit(ROOT), "source_path").alias("row_id"), "v")
            tables = list(_tables(ROOT, rows))
            run_together([lambda name=name, df=df: df.write.mode("overwrite").parquet(f"{self.root}/tables/{name}/run={run}")
                          for name, df, _ in tables])
            fields = [(name, column, kind) for name, _, kinds in tables for column, kind in kinds]
            self.spark.createDataFrame(fields, "table_name string, column_name string, kind string").write.mode(
                "append").parquet(f"{self.root}/runs/fields")
            staged.select("source_path", F.lit(run).alias("run")).write.mode("append").parquet(f"{self.root}/runs/files")
        remove_own_folder(self.spark, staging)
        return number

    def filled_columns(self) -> DataFrame:
        """One row per table and column: the table's rows, and how many have a value there."""
        def count(name: str, columns: list[str]) -> list[tuple[str, str, int, int]]:
            row = self.read(name).agg(F.count("*"), *[F.count(f"`{column}`") for column in columns]).first()
            return [(name, column, row[0], filled) for column, filled in zip(columns, row[1:])]

        counted = run_together([lambda n=n, c=c: count(n, c) for n, c in self.columns().items() if c])
        return self.spark.createDataFrame([row for rows in counted for row in rows],
                                          "table_name string, column_name string, table_rows bigint, filled_rows bigint")
