"""Merge the copies of a product that transfers leave in a branch.

A transfer clones each moved product into the target branch, so a good that is
moved there again and again ends up as many products with the same name and
prices. Merging leaves one of them, with the stock of all, and lets every sale,
purchase and transfer line name it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.materialize import materialize
from kassa.sources.schemas import LINE_DOCUMENT_KEY
from kassa.sources.store import Change, Store

OUTER_SPACE = " \t\r\n"
SAME = ("company_id", "branch_id", "name", "bill_format", "incoming_price", "standard_price")
STOCK_RANGE = (-(2**31), 2**31 - 1)


def merge_copies(store: Store) -> tuple[Store, DataFrame, DataFrame]:
    """The store after the merge, ``merged`` and ``groups``.

    Copies agree in company, branch and both prices, and in name and bill format
    but for case and outer spaces, tabs and line breaks; missing values agree with
    each other. The copy created first stays (undated ones last, then the smallest
    id), with its own name, category and image. Copies whose joint stock does not
    fit the stock column stay apart.

    ``merged`` has the ``product_id`` of each removed copy and the ``kept_id`` that
    took its place. ``groups`` has one row per merged product: what its copies agree
    in, ``kept_id``, how many ``copies`` there were, their ``total_count`` and the
    number of document ``lines`` that name it now.
    """
    plain = lambda c: F.lower(F.btrim(c, F.lit(OUTER_SPACE))).alias(c)
    products = store.products.select(
        "id", *[plain(c) if c in ("name", "bill_format") else c for c in SAME], "total_count", "created_at")
    age = F.struct(F.col("created_at").isNull(), "created_at", "id")
    groups = materialize(products.groupBy(*SAME).agg(
        F.min(age)["id"].alias("kept_id"), F.count("*").alias("copies"),
        F.coalesce(F.sum("total_count"), F.lit(0)).alias("total_count"),
    ).where((F.col("copies") > 1) & F.col("total_count").between(*STOCK_RANGE)))

    group, product = groups.alias("g"), products.alias("p")
    agree = [F.col(f"p.{c}").eqNullSafe(F.col(f"g.{c}")) for c in SAME]
    members = materialize(product.join(group, agree).select(F.col("p.id").alias("product_id"), "g.kept_id"))
    merged = members.where("product_id != kept_id")

    changes, named = {}, None
    for table, document in LINE_DOCUMENT_KEY.items():
        lines = getattr(store, table)
        counts = lines.groupBy("product_id").agg(F.count("*").alias("lines"))
        named = counts if named is None else named.unionByName(counts)
        changes[table] = _renamed(lines, document, merged)
    lines = members.join(named, "product_id").groupBy("kept_id").agg(F.sum("lines").alias("lines"))
    groups = groups.join(lines, "kept_id", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))

    total = groups.select(F.col("kept_id").alias("id"), F.col("total_count").alias("_total"))
    kept = store.products.join(total, "id").withColumn("total_count", F.col("_total"))
    changes["products"] = Change(kept, members.select(F.col("product_id").alias("id")))
    return store.change(**changes), merged, groups


def _renamed(lines: DataFrame, document: str, merged: DataFrame) -> Change:
    """Lines are stored by document: those with a line of a removed copy are
    written anew, with all their lines."""
    touched = materialize(lines.join(merged, "product_id", "left_semi").select(document).distinct())
    anew = lines.join(touched, document, "left_semi").join(merged, "product_id", "left")
    return Change(anew.withColumn("product_id", F.coalesce("kept_id", "product_id")).select(*lines.columns), touched)


def follow_merges(earlier: DataFrame, merged: DataFrame) -> DataFrame:
    """All merges so far: a product that an earlier merge kept may be gone by now."""
    later = merged.select(F.col("product_id").alias("kept_id"), F.col("kept_id").alias("_now"))
    return earlier.join(later, "kept_id", "left").select(
        "product_id", F.coalesce("_now", "kept_id").alias("kept_id")).unionByName(merged)
