"""Per-tenant paging and top-k.

A page is taken with ``row_number() <= page * limit`` inside each tenant, a
form Spark turns into a ``WindowGroupLimit`` that keeps only the leading rows
of every tenant *before* the shuffle, so a tenant holding a large share of the
rows never lands whole in one task. The number of matches is a grouped count
(partial aggregation before the shuffle) joined back to the page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                *, position: str = "position", upto: int | None = None) -> DataFrame:
    """Number rows 1.. within each group in ``order``; keep the first ``upto``."""
    w = Window.partitionBy(*group).orderBy(*order)
    out = df.withColumn(position, F.row_number().over(w))
    if upto is not None:
        out = out.where(F.col(position) <= F.lit(upto))
    return out


def page_rows(df: DataFrame, group: Sequence[str], order: Sequence[Column],
              limit: int, page: int, *, position: str = "position") -> DataFrame:
    """Keep positions ``(page-1)*limit+1 .. page*limit`` of each group.

    Paging applies only when both ``limit`` and ``page`` are positive;
    otherwise every row is kept with its position.
    """
    if limit > 0 and page > 0:
        out = number_rows(df, group, order, position=position, upto=page * limit)
        return out.where(F.col(position) > F.lit((page - 1) * limit))
    return number_rows(df, group, order, position=position)


def match_counts(matches: DataFrame, group: Sequence[str], *,
                 name: str = "total_matches") -> DataFrame:
    """Number of matches per group, independent of any page (a page past the
    end has no rows, but its group still has a count)."""
    return matches.groupBy(*group).agg(F.count(F.lit(1)).alias(name))


def with_match_count(page: DataFrame, matches: DataFrame, group: Sequence[str],
                     *, name: str = "total_matches") -> DataFrame:
    """Attach the number of matches per group (counted before paging)."""
    return page.join(match_counts(matches, group, name=name), list(group), "inner")
