"""Hand-made landed responses: good, failed, truncated, drifting and copied files.

All bodies, titles and paths are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from rankmart.sources.tables import LANDED_SCHEMA


def _book(rank, title, price, extra=None):
    book = {"rank": rank, "rank_last_week": 0, "weeks_on_list": 1, "title": title,
            "author": "Ann ", "publisher": "North", "description": "", "price": price,
            "contributor": "by Ann", "contributor_note": "", "age_group": "",
            "book_review_link": "", "amazon_product_url": "https://example.invalid/b",
            "first_chapter_link": "", "primary_isbn13": "9780000000001"}
    book.update(extra or {})
    return book


def body(week, lists, next_week="x"):
    results = {"bestsellers_date": week, "published_date": week,
               "published_date_description": "", "previous_published_date": week,
               "next_published_date": next_week if next_week != "x" else week, "lists": lists}
    return json.dumps({"status": "OK", "copyright": "made up", "num_results": 1, "results": results})


GOOD_OLD = body("2022-01-02", [
    {"list_id": 1, "list_name": "One", "display_name": "One", "updated": "WEEKLY",
     "books": [_book(1, "ALPHA", 0), _book(2, "Beta ñ", 0)]},
    {"list_id": 2, "list_name": "Two", "display_name": "Two", "updated": "WEEKLY", "books": []}])

GOOD_NEW = body("2022-01-09", [
    {"list_id": 1, "list_name": "One", "display_name": "One", "updated": "WEEKLY",
     "list_image": "img.png",
     "books": [_book(1, "ALPHA", "0.00", {"buy_links": [{"name": "shop", "url": "u"}]}),
               _book("", None, None)]}], next_week="")

EMPTY_LISTS = body("2022-01-16", [])

ROWS = [
    ("landing/request_date=2021-12-31/response-1.json", dt.date(2021, 12, 31),
     dt.datetime(2022, 1, 1, 5, 0, 0), 200, GOOD_OLD),
    ("landing/request_date=2021-12-31/response-1.json", dt.date(2021, 12, 31),
     dt.datetime(2022, 1, 1, 5, 0, 0), 200, GOOD_OLD),
    ("landing/request_date=2022-01-07/response-2.json", dt.date(2022, 1, 7),
     dt.datetime(2022, 1, 8, 5, 0, 0), 429, '{"fault": {"faultstring": "Rate limit"}}'),
    ("landing/request_date=2022-01-07/response-3.json", dt.date(2022, 1, 7),
     dt.datetime(2022, 1, 8, 9, 0, 0), 200, GOOD_NEW),
    ("landing/request_date=2022-01-14/response-4.json", dt.date(2022, 1, 14),
     dt.datetime(2022, 1, 15, 5, 0, 0), 502, None),
    ("landing/request_date=2022-01-14/response-5.json", dt.date(2022, 1, 14),
     dt.datetime(2022, 1, 15, 6, 0, 0), 200, GOOD_OLD[:200]),
    ("landing/request_date=2022-01-14/response-6.json", dt.date(2022, 1, 14),
     dt.datetime(2022, 1, 15, 7, 0, 0), 200, '{"status": "ERROR", "errors": ["not yet"]}'),
    ("landing/request_date=2022-01-14/response-7.json", dt.date(2022, 1, 14),
     dt.datetime(2022, 1, 15, 8, 0, 0), 200, EMPTY_LISTS),
    ("landing/request_date=2022-01-14/response-8.json", dt.date(2022, 1, 14),
     dt.datetime(2022, 1, 15, 9, 0, 0), 200, EMPTY_LISTS + " trailing text"),
    ("landing/request_date=2022-01-14/response-9.json", dt.date(2022, 1, 14),
     dt.datetime(2022, 1, 15, 10, 0, 0), 200, '{"status": "OK", "results": "not an object"}\n'),
]

EXPECTED_REASONS = {
    "landing/request_date=2022-01-07/response-2.json": "http_status",
    "landing/request_date=2022-01-14/response-4.json": "http_status",
    "landing/request_date=2022-01-14/response-5.json": "unparseable",
    "landing/request_date=2022-01-14/response-6.json": "no_results",
    "landing/request_date=2022-01-14/response-8.json": "unparseable",
    "landing/request_date=2022-01-14/response-9.json": "no_results",
}


def landed(spark, rows=None):
    return spark.createDataFrame(rows or ROWS, LANDED_SCHEMA)
