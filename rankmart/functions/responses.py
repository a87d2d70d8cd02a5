"""Parsing and classifying landed chart responses.

A response body is JSON: ``{"status", "copyright", "num_results", "results"}``
where ``results`` holds the list-week dates and a ``lists`` array whose items
hold a ``books`` array. Every leaf is read as text and cast afterwards, so a
number that turns into text in later answers (``price``), or an empty string
where a number was expected, never spoils a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankmart.functions.dates import as_col

# Scalar keys of the ``results`` object that are kept.
RESULT_FIELDS = ("bestsellers_date", "published_date", "published_date_description",
                 "previous_published_date", "next_published_date")

# Scalar keys of each list object that are kept.
LIST_FIELDS = ("list_id", "list_name", "list_name_encoded", "display_name", "updated")

# Keys of each book object that are kept, in the raw entries table's order.
BOOK_FIELDS = ("title", "author", "publisher", "rank", "rank_last_week", "weeks_on_list",
               "description", "price", "contributor", "contributor_note", "age_group",
               "book_review_link", "amazon_product_url", "first_chapter_link", "primary_isbn13")

# Book and list keys that hold integers.
INTEGER_FIELDS = frozenset({"list_id", "rank", "rank_last_week", "weeks_on_list"})

CORRUPT_FIELD = "_corrupt_record"

# Rejection reasons, in the order they are tested.
REASON_STATUS = "http_status"
REASON_UNPARSEABLE = "unparseable"
REASON_NO_RESULTS = "no_results"


def _text_struct(names) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def response_schema() -> T.StructType:
    """Declared schema of a body: all leaves as text, plus the corrupt-record column."""
    book = _text_struct(BOOK_FIELDS)
    lst = T.StructType(list(_text_struct(LIST_FIELDS).fields)
                       + [T.StructField("books", T.ArrayType(book))])
    results = T.StructType(list(_text_struct(RESULT_FIELDS).fields)
                           + [T.StructField("lists", T.ArrayType(lst))])
    return T.StructType([T.StructField("results", results),
                         T.StructField(CORRUPT_FIELD, T.StringType())])


def shape_schema() -> T.StructType:
    """Just enough of a body to classify it: the parser still reads the whole text
    (so truncation is caught) but builds no list or book values."""
    return T.StructType([T.StructField("results", _text_struct(("published_date",))),
                         T.StructField(CORRUPT_FIELD, T.StringType())])


def parse_body(body: str | Column, schema: T.StructType | None = None) -> Column:
    """Parse a body (full schema by default); malformed text sets the corrupt column."""
    return F.from_json(as_col(body), schema or response_schema(),
                       {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD})


def reject_reason(http_status: str | Column, body: str | Column, parsed: str | Column) -> Column:
    """The first failing check of a landed file, or null for a good file.

    'http_status' when the status is not 200; 'unparseable' when the body is
    null or not one complete JSON object; 'no_results' when ``results`` is
    missing or not an object. The full-text validity check only runs for the
    few bodies the schema parse already flagged.
    """
    status, text, p = as_col(http_status), as_col(body), as_col(parsed)
    # The parser stops after the first complete value. Read as an array with the
    # body's hash behind it, a body that isn't one value keeps the hash from second place.
    mark = F.sha2(text, 256)
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>")
    closed = F.coalesce((F.size(both) == 2) & (F.get(both, F.lit(1)) == mark), F.lit(False))
    malformed = ((p.getField(CORRUPT_FIELD).isNotNull() & F.json_object_keys(text).isNull())
                 | ~closed)
    return (F.when(status.isNull() | (status != 200), F.lit(REASON_STATUS))
            .when(text.isNull() | p.isNull() | malformed, F.lit(REASON_UNPARSEABLE))
            .when(p.getField("results").isNull(), F.lit(REASON_NO_RESULTS)))


def as_integer(text: str | Column) -> Column:
    """Text of a JSON integer to bigint; anything else gives null."""
    return as_col(text).try_cast("bigint")
