"""From raw documents to packed training windows, one stage after another.

Every stage takes ``(spark, docs, data_folder)`` and returns a DataFrame. ``run``
writes each result as Parquet and hands what it reads back to the next stage.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankmart.llm import decontaminate, language, minhash, packing, pseudonyms
from rankmart.llm.graph import stored, temporary_tables, without_rows
from rankmart.llm.jobs import pseudonym_key, vocabulary
from rankmart.session import scratch_folder
from rankmart.sources.tables import remove_own_folder


def _set_aside(docs: DataFrame) -> DataFrame:
    """``docs`` with every column but ``text`` renamed by its place, so that an operator's own never clash."""
    return docs.toDF(*[name if name == "text" else f"column_{i}" for i, name in enumerate(docs.columns)])


def _put_back(docs: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns that ``_set_aside`` renamed, some of them ``changed``."""
    own = [name if name == "text" else f"column_{i}" for i, name in enumerate(columns)]
    return docs.select(*[changed.get(name, F.col(own)).alias(name) for name, own in zip(columns, own)])


def identify_language(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Set ``lang`` to the predicted language; documents without any letter go.

    If no document has a language to learn from, all get ``und``.
    """
    model = language.train(docs)
    known = language.identify(_set_aside(docs).filter(F.col("text").rlike(r"\p{L}")), model)
    return _put_back(known, docs.columns, lang=F.col("lang_pred"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles.

    It is the one with the smallest doc_id. Rows count one by one, also where
    doc_id is null or repeated.
    """
    rows = stored(_set_aside(docs).withColumn("row_key", F.monotonically_increasing_id()), "rows")
    ids = rows.select("row_key", F.col(f"column_{docs.columns.index('doc_id')}").alias("doc_id"))
    with temporary_tables():
        groups = minhash.near_duplicates(rows.selectExpr("row_key AS doc_id", "text")).selectExpr("doc_id AS row_key", "component_id")
        kept = groups.join(ids, "row_key").groupBy("component_id").agg(
            F.expr("min(struct(doc_id IS NULL, doc_id, row_key)).row_key").alias("row_key"))
        dropped = stored(ids.select("row_key").join(kept.select("row_key"), "row_key", "left_anti"), "dropped", outlives=True)
    return _put_back(without_rows(rows, dropped, "row_key"), docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    benchmark = spark.read.parquet(f"{data_folder}/benchmark.parquet")
    # By text, as doc_id may be null or repeated.
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    with temporary_tables():
        leaks = decontaminate.contaminated(texts, benchmark).selectExpr("doc_id AS text_key").distinct()
        leaks = stored(leaks, "leaks", outlives=True)
    clean = _set_aside(docs).withColumn("text_key", F.xxhash64("text")).join(leaks, "text_key", "left_anti")
    return _put_back(clean, docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms of the same format."""
    return _put_back(pseudonyms.replace_personal_data(_set_aside(docs), pseudonym_key()), docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, data_folder: str) -> DataFrame:
    """Pack the remaining documents into training windows."""
    return packing.pack_documents(docs, vocabulary(), end_id=2)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces.

    A stage's result is removed once the next one's is written.
    """
    docs, before = spark.read.parquet(f"{data_folder}/documents.parquet"), None
    for name, stage in STAGES:
        path = scratch_folder(spark, f"stage-{name}")
        with temporary_tables():
            stage(spark, docs, data_folder).write.parquet(path)
        if before:
            remove_own_folder(spark, before)
        docs, before = spark.read.parquet(path), path
    return docs
