"""Benchmark items in documents, re-parameterised copies included.

Texts are brought to templates: a number becomes ``<num>``, a unit behind a
number ``<unit>`` and a capitalised word inside a sentence ``<name>``. Windows
of ``WINDOW`` template words of the documents are joined by hash with those of
the benchmark. A document that repeats an item with other numbers and names
then still matches, and the values that fill the slots tell whether it is the
same question: one value of the item must always stand for one value of the
document.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8          # template words of a window; a shorter item is one window
COMMON_ITEMS = 20   # a window of more different items than this is an ordinary phrase
BROADCAST_ROWS = 2_000_000  # benchmark windows (40 bytes each) sent to every executor at most

UNITS = "kg|g|mg|lb|lbs|oz|km|m|cm|mm|mi|miles?|feet|ft|inch(?:es)?|l|ml|litres?|liters?|s|sec|min|minutes?|h|hours?|days?|weeks?|years?|dollars?|euros?|cents?|percent|%"


def words(text: Column) -> Column:
    """Words of a text without the marks around them."""
    between = r"""[.,;:!?)\]"'’”»]*\s+[(\["'‘“„«¿¡]*"""
    return F.array_remove(F.split(F.concat(F.lit(" "), text, F.lit(" ")), between), "")


def templates(text: Column) -> Column:
    """The words of a text's template; one for each word of ``words(text)``."""
    out = F.regexp_replace(text, r"\p{Lu}(?<=[\p{L}\p{N},;:] \p{Lu})[\p{L}'’-]*", "<name>")
    out = F.lower(F.regexp_replace(out, r"\d[\d.,:/%-]*", "<num>"))
    return words(F.regexp_replace(out, rf"<num> (?:{UNITS})(?![\p{{L}}\p{{N}}])", "<num> <unit>"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _starts(found: Column, length: Column) -> Column:
    """Where windows of this length start; a shorter text is one window."""
    return F.sequence(F.lit(0), F.greatest(F.size(found) - length, F.lit(0)))


def _item_windows(items: DataFrame) -> DataFrame:
    """``(family, item_at, length, exact, hash)`` of all windows of the items.

    Windows with more slots than words are ``exact``: their hash is that of the
    words themselves, as lists of numbers would match each other. A capital at
    the start of an item may look like a name inside a document's sentence, so
    the first window has a second hash for that.
    """
    length = F.least(F.size("template"), F.lit(WINDOW))
    cut = items.select("family", "asked", "template", length.alias("length"),
                       F.explode(_starts(F.col("template"), length)).alias("item_at"))
    part = F.slice("template", F.col("item_at") + 1, F.col("length"))
    exact = F.size(F.filter(part, lambda word: word.like("<%>"))) > F.expr("length DIV 2")
    said = F.transform(F.slice("asked", F.col("item_at") + 1, F.col("length")), F.lower)
    named = F.concat(F.array(F.lit("<name>")), F.slice("template", 2, F.col("length") - 1))
    hashes = F.when(exact, F.array(F.xxhash64(said))).when(
        (F.col("item_at") == 0) & F.col("asked")[0].rlike(r"^\p{Lu}"), F.array(F.xxhash64(part), F.xxhash64(named))
    ).otherwise(F.array(F.xxhash64(part)))
    return cut.select("family", "item_at", "length", exact.alias("exact"), F.explode(hashes).alias("hash")).distinct()


def _telling(windows: DataFrame) -> DataFrame:
    """``windows`` without ordinary phrases, but for items that consist of nothing else."""
    held = windows.groupBy("hash").agg((F.count_distinct("family") > COMMON_ITEMS).alias("common"))
    marked = windows.join(held, "hash")
    plain = marked.groupBy("family").agg(F.bool_and("common").alias("only_common"))
    return marked.join(plain, "family").filter("only_common OR NOT common").drop("common", "only_common")


def _document_windows(text: Column, forms: list[tuple[int, bool]]) -> Column:
    """Start and hash of the windows of each form ``(length, exact)``, one at every word."""
    def cut(found: Column, length: int) -> Column:
        return F.transform(_starts(found, F.lit(length)), lambda at: F.struct(
            at.alias("at"), F.xxhash64(F.slice(found, at + 1, length)).alias("hash")))

    def kind(found: Column, exact: bool) -> list[Column]:
        lengths = [length for length, own in forms if own == exact]
        return [_once(found, lambda once: F.concat(*[cut(once, length) for length in lengths]))] if lengths else []

    return F.concat(*kind(templates(text), False), *kind(words(F.lower(text)), True))


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that it repeats.

    Columns: doc_id, item_id, ``matched_windows``, and ``changed_slots``, the
    number of slots filled with other values than the item's where most windows
    match. Any shared run of ``WINDOW`` template words is found, and any whole
    item that is shorter, unless over ``COMMON_ITEMS`` different items hold it
    and the item has others. Of items with equal templates the one with the fewest
    changed slots is reported for each place, then the smallest item_id. Texts
    that are null or have no words match nothing.
    """
    items = (benchmark.select("item_id", words(F.col("text")).alias("asked"), templates(F.col("text")).alias("template"))
             .filter("size(template) > 0").withColumn("family", F.xxhash64("template")))
    known = _telling(_item_windows(items))
    forms = [(row.length, row.exact) for row in known.groupBy("length", "exact").count().collect()]
    if known.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)
    texts = docs.filter("text IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = (texts.select("doc_id", "text_key", F.inline(_document_windows(F.col("text"), forms or [(WINDOW, False)])))
             .join(known.select("family", "item_at", "hash"), "hash")
             .groupBy("doc_id", "text_key", "family", F.expr("at - item_at").alias("shift"))
             .agg(F.collect_set("item_at").alias("places")))
    return _same_question(found, texts, items)


def _same_question(found: DataFrame, texts: DataFrame, items: DataFrame) -> DataFrame:
    """Keep matches whose slots can be explained by replacing each value by one other value.

    Each alignment of an item with a document is judged by the slots inside its
    own matched windows, and one that can be explained is enough.
    """
    def pieces(row: Column) -> Column:
        def piece(part: Column) -> Column:
            first, size = F.array_min(part.places), F.array_max(part.places) - F.array_min(part.places) + WINDOW
            return F.struct(part.family.alias("family"), part["shift"].alias("shift"), part.places.alias("places"),
                            F.slice(row.said, first + part["shift"] + 1, size).alias("said"),
                            F.slice(row.template, first + part["shift"] + 1, size).alias("other"))

        return F.transform(row.parts, piece)

    length, first = F.least(F.size("template"), F.lit(WINDOW)), F.array_min("places")

    def covered(places: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(places, lambda at: F.sequence(at, at + length - 1))))

    def judge(places: Column) -> Column:
        cells = F.transform(covered(places), lambda i: F.struct(
            F.get("asked", i).alias("asked"), F.get("said", i - first).alias("said"),
            F.get("template", i).alias("kind"), F.get("other", i - first).alias("other")))

        def verdict(cells: Column) -> Column:
            slots = F.filter(cells, lambda c: c.kind.like("<%>"))
            pairs = F.array_distinct(F.transform(slots, lambda c: F.struct(c.asked, c.said)))
            values = F.array_distinct(F.transform(slots, lambda c: c.asked))
            alike = F.forall(cells, lambda c: (c.kind == c.other) | (F.lower(c.asked) == F.lower(c.said)))
            return F.struct(((F.size(cells) > 0) & alike & (F.size(pairs) == F.size(values))).alias("same"),
                            F.size(F.filter(slots, lambda c: c.asked != c.said)).alias("changed_slots"))

        return _once(cells, verdict)

    # Where only a part is quoted, a name or number next to it may be the document's own.
    def is_edge(at: Column) -> Column:
        return ((at > 0) & F.get("template", at).like("<%>")
                | (at + length < F.size("template")) & F.get("template", at + length - 1).like("<%>"))

    inner = F.filter("places", lambda at: ~is_edge(at) & (F.size(covered(F.col("places"))) < F.size("template")))
    verdicts = F.filter(F.array(judge(F.col("places")), judge(inner)), lambda v: v.same)

    parts = found.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("family", "shift", "places")).alias("parts"))
    row = F.struct(words(F.col("text")).alias("said"), templates(F.col("text")).alias("template"), "parts")
    return (texts.alias("t").join(parts.alias("p"), F.expr("t.text_key = p.text_key AND t.doc_id <=> p.doc_id"))
            .select("t.doc_id", "t.text_key", F.inline(_once(row, pieces))).join(items, "family")
            .select("doc_id", "text_key", "family", "shift", "item_id", "places", F.get(verdicts, F.lit(0)).alias("slots"))
            .filter("slots IS NOT NULL")
            .groupBy("doc_id", "text_key", "family", "shift")
            .agg(F.min(F.struct("slots.changed_slots", "item_id", "places")).alias("best"))
            .groupBy("doc_id", "best.item_id")
            .agg(F.size(F.array_distinct(F.flatten(F.collect_list("best.places")))).cast("long").alias("matched_windows"),
                 F.expr("min(struct(-size(best.places) AS n, best.changed_slots AS changed_slots)).changed_slots")
                 .alias("changed_slots")))
