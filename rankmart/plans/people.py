"""Who is behind the names in the entries: single people, and one spelling for each name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What joins two people's names in an author text.
BETWEEN_PEOPLE = " and | with "


def people_of(author: Column) -> Column:
    """The different people that an author text names."""
    parts = F.transform(F.split(author, BETWEEN_PEOPLE), lambda name: F.trim(name))
    return F.array_distinct(F.filter(parts, lambda name: name != ""))


def credits(entries: DataFrame) -> DataFrame:
    """``(person, title, joint, best_rank)``: one row per person and title that an entry credits them with.

    ``joint`` tells whether any entry of the title also credits somebody else.
    Entries are first reduced to their different author texts and titles.
    """
    texts = (entries.filter("author IS NOT NULL AND title IS NOT NULL")
             .groupBy("author", "title").agg(F.min("rank").alias("rank")))
    people = texts.select("title", "rank", people_of(F.col("author")).alias("people"))
    return (people.select("title", "rank", (F.size("people") > 1).alias("joint"), F.explode("people").alias("person"))
            .groupBy("person", "title").agg(F.max("joint").alias("joint"), F.min("rank").alias("best_rank")))


def credited_people(entries: DataFrame) -> DataFrame:
    """Per person the number of titles, how many of them were shared, and the best rank."""
    return (credits(entries).groupBy("person")
            .agg(F.count("*").alias("titles"), F.count_if("joint").alias("joint_titles"),
                 F.min("best_rank").alias("best_rank")))


def plain_name(name: Column) -> Column:
    """A name without regard to letter case, spaces around it and repeated spaces inside."""
    return F.lower(F.trim(F.regexp_replace(name, " +", " ")))


def conform_names(entries: DataFrame) -> DataFrame:
    """Every author and publisher name with the standard spelling of all names alike.

    Names are alike if ``plain_name`` makes them equal. The standard is the one
    with the most entries, then the first in code point order.
    """
    kinds = F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("name")) for kind in ("author", "publisher")])
    names = (entries.groupBy("author", "publisher").count().select("count", F.inline(kinds))
             .filter("name IS NOT NULL").groupBy("kind", "name").agg(F.sum("count").alias("entry_rows"))
             .withColumn("plain", plain_name(F.col("name"))))
    standard = names.groupBy("kind", "plain").agg(F.min(F.struct(-F.col("entry_rows"), "name")).alias("best"))
    return (names.join(standard, ["kind", "plain"])
            .select("kind", "name", F.col("best.name").alias("standard_name"), "entry_rows"))
