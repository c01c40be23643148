"""Intermediate tables that later steps read more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.materialize import stored


def numbered(docs: DataFrame) -> DataFrame:
    """``document``, a struct of the columns of ``docs``, and ``row``, a number
    that no other row has. Stored, so that it stays the same in every use."""
    return stored(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")))


BROADCAST_ITEMS = 500_000


def join_few(large: DataFrame, few: DataFrame, on: str, items: str = "1") -> DataFrame:
    """Join texts to a stored table of small rows, of which ``items`` tells the
    size. Up to ``BROADCAST_ITEMS`` go to every task, so that the texts stay
    where they are; more are joined by a shuffle."""
    size = few.agg(F.sum(F.expr(items))).first()[0] or 0
    return large.join(F.broadcast(few) if size <= BROADCAST_ITEMS else few, on)
