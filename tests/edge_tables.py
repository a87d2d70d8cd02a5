"""A small hand-made set of raw tables exercising nulls, ties, renames and the calendar edge.

Titles, names and texts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from rankmart.sources.tables import ENTRIES_SCHEMA, LISTS_SCHEMA, LOAD_LOG_SCHEMA, SNAPSHOTS_SCHEMA
from rankmart.sources.tables import RawTables

WEEKS = ["2022-01-02", "2022-01-09", "2023-01-01", "2023-01-08", "2024-03-03"]

# (week, list_id, rank, title, author, publisher, description)
ENTRIES = [
    ("2022-01-02", 1, 1, "ALPHA", "Ann", "North", "short"),
    ("2022-01-02", 1, 2, "BETA", "Bo", "South, Inc", "b"),
    ("2022-01-02", 2, 1, "ALPHA", "Ann", "North Audio", "a longer text"),
    ("2022-01-09", 1, 1, "BETA", "Bo", "South, Inc", None),
    ("2022-01-09", 1, 3, "ALPHA", "Ann", "North", "short"),
    ("2022-01-09", 1, 6, "GAMMA", None, "West", "g"),
    ("2023-01-01", 1, 3, "DELTA", "Cy", "North", "dd"),
    ("2023-01-01", 1, 1, "ALPHA", "Dee", "West", "other"),
    ("2023-01-01", 3, 2, None, "Cy", None, "n"),
    ("2023-01-08", 1, 1, "DELTA", "Cy", "North", "cc"),
    ("2023-01-08", 1, 3, "ECHO", "Bo", "West", "e"),
    ("2023-01-08", 2, 1, "ECHO", "Bo", "North Audio", "e"),
    ("2024-03-03", 4, 1, "ZETA", "Ann", "North", "z"),
]


def _shift(day: str, days: int) -> str:
    return (dt.date.fromisoformat(day) + dt.timedelta(days=days)).isoformat()


def edge_raw(spark) -> RawTables:
    load = "1700000000.000001"
    snaps = [(f"s{i}", load, _shift(w, -7), w, _shift(w, -7), _shift(w, 7))
             for i, w in enumerate(WEEKS)]
    list_rows, list_ids = [], {}
    for week, list_id, *_ in ENTRIES:
        key = (week, list_id)
        if key not in list_ids:
            list_ids[key] = f"l{len(list_ids)}"
            display = "Renamed Two" if (list_id == 2 and week >= "2023") else f"List {list_id}"
            list_rows.append((list_ids[key], f"s{WEEKS.index(week)}", len(list_rows), load, list_id,
                              f"list-{list_id}", display, "WEEKLY"))
    entry_rows = []
    for i, (week, list_id, rank, title, author, publisher, desc) in enumerate(ENTRIES):
        entry_rows.append((f"e{i}", list_ids[(week, list_id)], i, load, title, author, publisher,
                           rank, 0, 1, desc, "0.00", None, None, "", None, None, None, None))
    log = [(load, dt.date(2021, 12, 31), dt.datetime(2022, 1, 1), 0)]
    return RawTables(spark.createDataFrame(snaps, SNAPSHOTS_SCHEMA),
                     spark.createDataFrame(list_rows, LISTS_SCHEMA),
                     spark.createDataFrame(entry_rows, ENTRIES_SCHEMA),
                     spark.createDataFrame(log, LOAD_LOG_SCHEMA))
