"""Schema drift of landed responses.

``field_inventory`` records which keys the good responses carry at each
nesting level (``results``, each list, each book) and between which request
dates each key appeared. ``infer_responses`` loads the responses with no
declared schema, so keys added in later weeks become new nullable columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.sources import landed as L


def _tagged_keys(level: str, obj) -> Column:
    """(level, key) structs for the keys of one JSON object text; none when not an object."""
    keys = F.coalesce(F.json_object_keys(obj), F.array().cast("array<string>"))
    return F.transform(keys, lambda k: F.struct(F.lit(level).alias("level"), k.alias("field")))


def _json_array(text) -> Column:
    items = F.from_json(text, "array<string>")
    return F.coalesce(items, F.array().cast("array<string>"))


def field_inventory(landed: DataFrame) -> DataFrame:
    """One row per (level, key): files carrying it and its first and last request date.

    Each good file is parsed once into the distinct (level, key) pairs it
    carries, so the final aggregation counts files without a distinct-count
    shuffle and a key present in millions of books costs one row per file.
    """
    results = F.get_json_object("body", "$.results")
    lists = _json_array(F.get_json_object("_rm_results", "$.lists"))
    list_keys = F.flatten(F.transform(lists, lambda lst: _tagged_keys("list", lst)))
    book_keys = F.flatten(F.transform(lists, lambda lst: F.flatten(F.transform(
        _json_array(F.get_json_object(lst, "$.books")), lambda b: _tagged_keys("book", b)))))
    per_file = (L.good_bodies(L.unique_files(landed))
                .select("request_date", results.alias("_rm_results"))
                .select("request_date", F.explode(F.array_distinct(F.concat(
                    _tagged_keys("results", F.col("_rm_results")), list_keys, book_keys))).alias("k")))
    return (per_file.groupBy(F.col("k.level").alias("level"), F.col("k.field").alias("field"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("files"),
                 F.min("request_date").alias("first_request_date"),
                 F.max("request_date").alias("last_request_date")))


def infer_responses(spark: SparkSession, landed: DataFrame, staging_path: str) -> DataFrame:
    """Good responses with a schema inferred from the data itself.

    Each good file becomes one JSON line ``{source_path, request_date,
    results}`` written under ``staging_path``; the JSON reader then infers
    the schema in a distributed pass over every line, so keys seen in any
    week become columns (null elsewhere) and a value that is a number in some
    weeks and text in others widens to text.
    """
    head = F.to_json(F.struct("source_path", F.col("request_date").cast("string").alias("request_date")))
    results = F.get_json_object("body", "$.results")
    line = F.concat(F.expr("substring(_rm_head, 1, length(_rm_head) - 1)"),
                    F.lit(',"results":'), results, F.lit("}"))
    (L.good_bodies(L.unique_files(landed))
     .withColumn("_rm_head", head)
     .select(line.alias("value"))
     .write.mode("errorifexists").text(staging_path))
    return spark.read.json(staging_path)
