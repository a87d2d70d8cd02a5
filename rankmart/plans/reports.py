"""The chart reports.

Every report reads a *chart*: one row per list entry whose list week lies in
the reporting calendar, with ``list_id``, ``rank``, ``week``, ``year``,
``quarter`` and a book and a publisher key. From the raw tables the keys are
the exact title and publisher texts (``chart_rows``); from a star build they
are the integer ids (``Star.chart``), and names are attached only after
aggregation, when few rows remain. Grouping by a title or by its id forms the
same groups, so both give the same answers.

All aggregations are partial-then-final, so a hot publisher, author or title
never gathers its rows in one task before they are combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankmart.functions.dates import parse_day
from rankmart.functions.scoring import TEAM_BY_RANK, rank_points, team_label
from rankmart.operators.joins import join_checked
from rankmart.operators.ranking import earliest_per_group, rank_within, top_k
from rankmart.plans.trace import list_weeks
from rankmart.sources.tables import RawTables

# Default parameters of the four named reports.
LEAST_UNIQUE_N = 3
TOP3_YEAR = 2022
TOP3_MAX_RANK = 3
TOP3_N = 1
RANKING_START = "2021-01-01"   # first day counted by the publisher ranking
RANKING_END = "2024-01-01"     # first day no longer counted
RANKING_TOP = 5
TEAMS_YEAR = 2023


def distinct_books_per_list(chart: DataFrame, book: str = "title") -> DataFrame:
    """Distinct non-null books per list number (a null list number is one group)."""
    return (chart.groupBy("list_id")
            .agg(F.countDistinct(book).cast("bigint").alias("distinct_books_count")))


def least_unique_book(chart: DataFrame, n: int = LEAST_UNIQUE_N, book: str = "title") -> DataFrame:
    """The ``n`` lists with the fewest distinct books; ties go to the smaller list number."""
    counts = distinct_books_per_list(chart, book)
    return top_k(counts, [F.col("distinct_books_count").asc(), F.col("list_id").asc_nulls_last()], n)


def top3_appearances_per_title(chart: DataFrame, year: int = TOP3_YEAR,
                               max_rank: int = TOP3_MAX_RANK, book: str = "title") -> DataFrame:
    """Rows at rank <= ``max_rank`` in ``year`` per book; every list and load counts."""
    return (chart.filter((F.col("rank") <= max_rank) & (F.col("year") == year)
                         & F.col(book).isNotNull())
            .groupBy(book).agg(F.count(F.lit(1)).cast("bigint").alias("weeks_in_top_3")))


def most_weeks_in_top_3(chart: DataFrame, year: int = TOP3_YEAR, max_rank: int = TOP3_MAX_RANK,
                        n: int = TOP3_N, book: str = "title") -> DataFrame:
    """The ``n`` books with the most top-three appearances; ties go to the smaller title."""
    counts = top3_appearances_per_title(chart, year, max_rank, book)
    return top_k(counts, [F.col("weeks_in_top_3").desc(), F.col(book).asc()], n)


def top_title_per_year(chart: DataFrame, max_rank: int = TOP3_MAX_RANK,
                       book: str = "title") -> DataFrame:
    """For each year, every book whose top-three count equals that year's maximum."""
    counts = (chart.filter((F.col("rank") <= max_rank) & F.col(book).isNotNull())
              .groupBy("year", book)
              .agg(F.count(F.lit(1)).cast("bigint").alias("weeks_in_top_3")))
    return (rank_within(counts, ["year"], F.col("weeks_in_top_3").desc(), 1, "_rm_rank")
            .drop("_rm_rank"))


def _in_range(chart: DataFrame, start: str, end: str) -> DataFrame:
    return chart.filter((F.col("week") >= F.lit(parse_day(start)))
                        & (F.col("week") < F.lit(parse_day(end))))


def book_quarter_best_rank(chart: DataFrame, start: str = RANKING_START, end: str = RANKING_END,
                           book: str = "title", publisher: str = "publisher") -> DataFrame:
    """Smallest non-null rank per book, publisher, year and quarter in [start, end)."""
    return (_in_range(chart, start, end)
            .groupBy(book, publisher, "year", "quarter")
            .agg(F.min("rank").alias("best_rank")))


def publisher_quarter_points(chart: DataFrame, start: str = RANKING_START, end: str = RANKING_END,
                             points: dict[int, int] | None = None, book: str = "title",
                             publisher: str = "publisher") -> DataFrame:
    """Points per publisher and quarter, each book scoring once on its best rank."""
    best = book_quarter_best_rank(chart, start, end, book, publisher)
    return (best.groupBy(publisher, "year", "quarter")
            .agg(F.sum(rank_points("best_rank", points)).cast("bigint").alias("total_points")))


def publishers_rank(chart: DataFrame, start: str = RANKING_START, end: str = RANKING_END,
                    points: dict[int, int] | None = None, k: int = RANKING_TOP,
                    book: str = "title", publisher: str = "publisher") -> DataFrame:
    """Per quarter, publishers ranked by points (ties share a rank, gaps follow), rank <= k."""
    totals = publisher_quarter_points(chart, start, end, points, book, publisher)
    return rank_within(totals, ["year", "quarter"], F.col("total_points").desc(), k,
                       "publishers_rank")


def _candidates(chart: DataFrame, teams: dict[int, str], book: str) -> DataFrame:
    return chart.filter(F.col("rank").isin(*sorted(teams)) & F.col(book).isNotNull())


def teams_bought_by_year(chart: DataFrame, teams: dict[int, str] | None = None,
                         book: str = "title") -> DataFrame:
    """For each year and book, the team covering its earliest candidate week.

    Within that week the smallest candidate rank decides, so a week holding
    both ranks goes to the rank-1 team.
    """
    table = TEAM_BY_RANK if teams is None else teams
    firsts = earliest_per_group(_candidates(chart, table, book), ["year", book], "week", ["rank"])
    return firsts.select("year", book, team_label("rank", table).alias("bought_by"))


def teams_bought(chart: DataFrame, year: int = TEAMS_YEAR, teams: dict[int, str] | None = None,
                 book: str = "title") -> DataFrame:
    """First-touch attribution of each book to a review team, for one year."""
    return (teams_bought_by_year(chart.filter(F.col("year") == year), teams, book)
            .drop("year"))


def prior_claim_flags(chart: DataFrame, year: int = TEAMS_YEAR,
                      teams: dict[int, str] | None = None, book: str = "title") -> DataFrame:
    """Each candidate row, flagged 1 when another rank saw the same book in an earlier week.

    Per book and rank the earliest week is aggregated first; a row is flagged
    when some other rank's earliest week is before its own. This replaces a
    correlated self-join by one aggregation and one join on the book key; the
    per-book side is broadcast when counted small, so a hot book never lands
    whole in one task.
    """
    table = TEAM_BY_RANK if teams is None else teams
    cands = _candidates(chart.filter(F.col("year") == year), table, book).select(book, "rank", "week")
    firsts = cands.groupBy(book).agg(*[
        F.min(F.when(F.col("rank") == r, F.col("week"))).alias(f"_rm_first_{r}") for r in sorted(table)])
    joined = join_checked(cands, firsts, book)
    earlier = None
    for r in sorted(table):
        cond = (F.col("rank") != r) & (F.col(f"_rm_first_{r}") < F.col("week"))
        earlier = cond if earlier is None else (earlier | cond)
    return joined.select(book, "rank", "week",
                         F.when(F.coalesce(earlier, F.lit(False)), 1).otherwise(0).cast("int").alias("flag"))


def approx_distinct_books_per_list(chart: DataFrame, precision: int = 14,
                                   book: str = "title") -> DataFrame:
    """HyperLogLog estimate of distinct books per list (``2**precision`` buckets)."""
    return (chart.groupBy("list_id")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(book, precision)).cast("double").alias("estimated_distinct_books")))


def approx_distinct_titles_per_quarter(chart: DataFrame, precision: int = 14,
                                       book: str = "title") -> DataFrame:
    """HyperLogLog estimate of distinct books charting in each quarter."""
    return (chart.groupBy("year", "quarter")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(book, precision)).cast("double").alias("estimated_titles")))


def list_week_number_ones(traced: DataFrame) -> DataFrame:
    """Distinct (list number, week, title) at rank 1; a null title is kept as a value."""
    return (traced.filter((F.col("rank") == 1) & F.col("week").isNotNull()
                          & F.col("list_id").isNotNull())
            .select("list_id", "week", "title").distinct())


def weekly_list_sizes(raw: RawTables) -> DataFrame:
    """Per list and week: entry rows, distinct titles and loads, to spot short or doubled lists.

    A list that arrived without any book is there with no entries.
    """
    weeks = list_weeks(raw, how="inner").filter("week IS NOT NULL AND list_id IS NOT NULL")
    entries = raw.entries.select("title", F.col("parent_id").alias("list_row_id"), F.lit(1).alias("_rm_entry"))
    counted = (weeks.join(entries, "list_row_id", "left").groupBy("list_id", "week")
               .agg(F.count("_rm_entry").alias("entries"), F.countDistinct("title").alias("titles")))
    loads = weeks.groupBy("list_id", "week").agg(F.countDistinct("list_load_id").alias("loads"))
    return counted.join(loads, ["list_id", "week"])


def first_week_per_title(traced: DataFrame) -> DataFrame:
    """Each title's earliest week, its best rank that week and how many lists carried it.

    Three partial aggregations (per title, week and list; per title and week;
    per title) instead of a window over each title's rows.
    """
    rows = traced.filter(F.col("week").isNotNull() & F.col("title").isNotNull())
    per_list = rows.groupBy("title", "week", "list_id").agg(F.min("rank").alias("r"))
    per_week = per_list.groupBy("title", "week").agg(
        F.min("r").alias("best_rank"), F.count("list_id").cast("bigint").alias("lists"))
    return earliest_per_group(per_week, ["title"], "week", ["best_rank", "lists"]).select(
        "title", F.col("week").alias("first_week"), "best_rank", "lists")


# ---------------------------------------------------------------------------
# The four named reports over a star build: aggregate on ids, then attach names.

def _with_titles(df: DataFrame, star) -> DataFrame:
    return df.join(star.book_titles(), "book_id", "left")


def star_least_unique_book(star, n: int = LEAST_UNIQUE_N) -> DataFrame:
    """``least_unique_book`` on a star build: distinct book ids per list."""
    return least_unique_book(star.chart(), n, book="book_id")


def star_most_weeks_in_top_3(star, year: int = TOP3_YEAR, max_rank: int = TOP3_MAX_RANK,
                             n: int = TOP3_N) -> DataFrame:
    """``most_weeks_in_top_3`` on a star build; titles attached to the per-book counts."""
    counts = _with_titles(top3_appearances_per_title(star.chart(), year, max_rank, "book_id"), star)
    return top_k(counts.select("title", "weeks_in_top_3"),
                 [F.col("weeks_in_top_3").desc(), F.col("title").asc()], n)


def star_publishers_rank(star, start: str = RANKING_START, end: str = RANKING_END,
                         points: dict[int, int] | None = None, k: int = RANKING_TOP) -> DataFrame:
    """``publishers_rank`` on a star build; names attached to the ranked rows only."""
    ranked = publishers_rank(star.chart(), start, end, points, k, book="book_id",
                             publisher="publisher_id")
    return (ranked.join(star.publisher_names(), "publisher_id", "left")
            .select("publisher_name", "year", "quarter", "total_points", "publishers_rank"))


def star_teams_bought(star, year: int = TEAMS_YEAR, teams: dict[int, str] | None = None) -> DataFrame:
    """``teams_bought`` on a star build, attributed per book id, then titled."""
    bought = teams_bought(star.chart(), year, teams, book="book_id")
    return _with_titles(bought, star).select("title", "bought_by")


def publishers_rank_order() -> list[str | Column]:
    """The ranking's presentation order: by quarter, then rank, then name."""
    return ["year", "quarter", "publishers_rank", F.col("publisher_name").asc_nulls_last()]


def ordered_publishers_rank(df: DataFrame) -> DataFrame:
    """The ranking in its presentation order."""
    return df.orderBy(*publishers_rank_order())
