"""Sparse patches of document headers.

A patch names a row by (id, company_id, branch_id) and carries the fields to
overwrite; a NULL or empty field is not given. A patch that gives nothing,
or names no stored row of that tenant, is rejected and changes nothing.
When several patches name one row, the last given value of each field wins
(by ``seq`` when present).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.columns import TENANT, given

KEY = ["id", *TENANT]


def sparse_patch(table: DataFrame, patches: DataFrame,
                 fields: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Returns ``(patched_table, outcomes)``; outcomes hold the key, ``accepted``
    and the row's fields after the change (NULL when rejected)."""
    order = F.col("seq") if "seq" in patches.columns else F.lit(0)
    cleaned = patches.select(*KEY, order.alias("_order"), *[
        F.when(given(F.col(f).cast("string")), F.col(f)).alias(f) for f in fields])
    folded = cleaned.groupBy(*KEY).agg(*[
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("_order"))).alias(f) for f in fields])
    current = table.select(*KEY, *[F.col(f).alias("_old_" + f) for f in fields],
                           F.lit(True).alias("_found"))
    joined = folded.join(current, KEY, "left")
    any_given = F.lit(False)
    for f in fields:
        any_given = any_given | F.col(f).isNotNull()
    ok = F.coalesce(F.col("_found"), F.lit(False)) & any_given
    outcomes = joined.select(*KEY, ok.alias("accepted"), *[
        F.when(ok, F.coalesce(F.col(f), F.col("_old_" + f))).alias(f) for f in fields])
    changes = outcomes.where("accepted").select(
        *KEY, F.lit(True).alias("_hit"), *[F.col(f).alias("_new_" + f) for f in fields])
    patched = table.join(changes, KEY, "left").select(*[
        (F.when(F.col("_hit").isNotNull(), F.col("_new_" + c)).otherwise(F.col(c))
         if c in fields else F.col(c)).alias(c)
        for c in table.columns])
    return patched, outcomes


def patch_sales(table: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Overwrite a sale's client and payment method when given; the ledger is
    left alone, so a later void books to the new method."""
    return sparse_patch(table, patches, ["client_id", "payment_method"])


def patch_purchases(table: DataFrame, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Overwrite a purchase's supplier, description and payment method when given."""
    return sparse_patch(table, patches, ["supplier_id", "description", "payment_method"])
