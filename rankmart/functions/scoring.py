"""Scoring and labelling expressions used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rankmart.functions.dates import as_col

# Points a book earns from its best rank in a quarter: ranks 1..5 score 5..1.
RANK_POINTS = {1: 5, 2: 4, 3: 3, 4: 2, 5: 1}

# The review team covering each rank, as the first-touch report labels them.
TEAM_BY_RANK = {1: "Jakes team", 3: "Petes team"}


def rank_points(rank: str | Column, points: dict[int, int] | None = None) -> Column:
    """Points for a best rank; any other rank, null included, scores 0."""
    table = RANK_POINTS if points is None else points
    c = as_col(rank)
    expr = None
    for r, p in sorted(table.items()):
        expr = F.when(c == r, F.lit(p)) if expr is None else expr.when(c == r, F.lit(p))
    if expr is None:
        return F.lit(0).cast("bigint")
    return expr.otherwise(F.lit(0)).cast("bigint")


def team_label(rank: str | Column, teams: dict[int, str] | None = None) -> Column:
    """The team label of a rank; null for a rank no team covers."""
    table = TEAM_BY_RANK if teams is None else teams
    c = as_col(rank)
    expr = None
    for r, label in sorted(table.items()):
        expr = F.when(c == r, F.lit(label)) if expr is None else expr.when(c == r, F.lit(label))
    return expr
