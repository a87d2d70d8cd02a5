"""Column expressions: calendars, strict week parsing, points and labels."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankmart.functions.dates import (calendar_date_id, dates_dimension, parse_week,
                                      weekly_calendar)
from rankmart.functions.scoring import RANK_POINTS, rank_points, team_label


def test_weekly_calendar_bounds(spark):
    days = [r.request_date for r in weekly_calendar(spark, "2021-01-01", "2024-01-01").collect()]
    assert len(days) == 157 and days[-1] == dt.date(2023, 12, 29)
    assert weekly_calendar(spark, "2021-1-1", "2021-01-01").count() == 1
    assert weekly_calendar(spark, "2021-01-08", "2021-01-01").count() == 0


def test_dates_dimension_first_row_and_size(spark):
    dates = dates_dimension(spark)
    assert dates.count() == 1215
    first = dates.orderBy("date_id").first()
    assert tuple(first) == (1, dt.date(2020, 11, 1), 2020, 11, 1, 0, 4)


def _python_week(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


week_texts = st.one_of(
    st.none(), st.just(""), st.text(alphabet="0123456789-", max_size=12),
    st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)).map(lambda d: d.isoformat()),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1990, 2030),
              st.integers(0, 13), st.integers(0, 32)))


@settings(max_examples=25, deadline=None)
@given(st.lists(week_texts, min_size=1, max_size=40))
def test_parse_week_is_strict(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.w for r in df.select(parse_week("t").alias("w")).collect()]
    assert got == [_python_week(t) for t in texts]


def test_calendar_date_id_is_days_since_start(spark):
    df = spark.createDataFrame([(dt.date(2020, 11, 1),), (dt.date(2024, 2, 28),),
                                (dt.date(2024, 2, 29),), (None,)], "d date")
    assert [r.k for r in df.select(calendar_date_id("d").alias("k")).collect()] == [1, 1215, None, None]


def test_points_and_labels(spark):
    df = spark.createDataFrame([(r,) for r in [None, 0, 1, 2, 3, 4, 5, 6]], "r bigint")
    rows = df.select(rank_points("r").alias("p"), team_label("r").alias("t")).collect()
    assert [r.p for r in rows] == [0, 0] + [RANK_POINTS[k] for k in range(1, 6)] + [0]
    assert [r.t for r in rows] == [None, None, "Jakes team", None, "Petes team", None, None, None]


def test_points_are_a_parameter(spark):
    df = spark.range(1, 4).select(F.col("id").alias("r"))
    assert [r.p for r in df.select(rank_points("r", {1: 10}).alias("p")).collect()] == [10, 0, 0]
