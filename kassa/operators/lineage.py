"""Where transferred products came from.

A transfer clones each moved product into the target branch. ``clone_sources``
records, for each clone, the product it was made from, which is often a clone
itself. Chains of such links are followed by pointer jumping: each round joins
every open link to the one that its end has reached so far, which doubles the
links covered. A chain of ``n`` links takes about ``log2(n)`` rounds, whatever
``n`` is.

Links that run into a cycle never end. But no chain without a cycle can have
more links than there are clones, so one that grows beyond that is given up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.materialize import materialize
from kassa.sources.store import Store

OPEN, TRACED, LOST = "open", "traced", "lost"


def trace_origins(clone_sources: DataFrame) -> DataFrame:
    """One row per clone: ``product_id``, ``branch_id`` (where it went),
    ``state`` (``traced`` or ``lost``), and, if traced, ``origin_id``, the first
    product of its chain, ``origin_branch_id`` and ``hops``, the number of links."""
    state = lambda end: F.when(end.isNull(), LOST).otherwise(OPEN)
    links = materialize(clone_sources.select(
        "product_id", F.col("to_branch_id").alias("branch_id"), F.col("source_product_id").alias("origin_id"),
        F.col("from_branch_id").alias("origin_branch_id"), F.lit(1).cast("bigint").alias("hops"),
        state(F.col("source_product_id")).alias("state")))
    clones = links.count()
    while not links.where(F.col("state") == OPEN).isEmpty():
        reached = links.select(
            F.col("product_id").alias("origin_id"), F.col("origin_id").alias("_origin"),
            F.col("origin_branch_id").alias("_branch"), F.col("hops").alias("_hops"), F.col("state").alias("_state"))
        hops = F.col("hops") + F.col("_hops")
        moved = links.where(F.col("state") == OPEN).join(reached, "origin_id", "left").select(
            "product_id", "branch_id", F.when(F.col("_state").isNull(), F.col("origin_id")).otherwise(F.col("_origin")).alias("origin_id"),
            F.coalesce("_branch", "origin_branch_id").alias("origin_branch_id"), F.coalesce(hops, "hops").alias("hops"),
            F.when(F.col("_state").isNull(), TRACED).when(hops > clones, LOST).otherwise(F.col("_state")).alias("state"))
        links = materialize(links.where(F.col("state") != OPEN).unionByName(moved))
    traced = F.col("state") == TRACED
    return links.select("product_id", "branch_id", "state", *[
        F.when(traced, F.col(c)).alias(c) for c in ("origin_id", "origin_branch_id", "hops")])


def transfer_clone_lineage(clone_sources: DataFrame, products: DataFrame) -> DataFrame:
    """Each clone with its original product, that product's branch and current
    name (NULL when it is no longer stored), and the number of transfers between."""
    names = products.select(F.col("id").alias("origin_id"), F.col("name").alias("original_name"))
    return trace_origins(clone_sources).join(names, "origin_id", "left").select(
        "product_id", "branch_id", (F.col("state") == TRACED).alias("traced"),
        F.col("origin_id").alias("original_product_id"), F.col("origin_branch_id").alias("original_branch_id"),
        "original_name", "hops")


TRANSFER_CLONE_LINEAGE_SQL = """
WITH RECURSIVE chain AS (
    SELECT product_id AS clone_id, source_product_id AS reached, from_branch_id, CAST(1 AS BIGINT) AS hops FROM clone_sources
    UNION ALL
    SELECT c.clone_id, s.source_product_id, s.from_branch_id, c.hops + 1
    FROM chain c JOIN clone_sources s ON s.product_id = c.reached
    WHERE c.hops <= (SELECT count(*) FROM clone_sources)),
origin AS (
    SELECT * FROM chain
    WHERE reached IS NOT NULL AND reached NOT IN (SELECT product_id FROM clone_sources))
SELECT s.product_id, s.to_branch_id AS branch_id, o.clone_id IS NOT NULL AS traced, o.reached AS original_product_id,
       o.from_branch_id AS original_branch_id, p.name AS original_name, o.hops
FROM clone_sources s LEFT JOIN origin o ON o.clone_id = s.product_id LEFT JOIN products p ON p.id = o.reached
"""


def linked_products(clone_sources: DataFrame) -> DataFrame:
    """``product_id`` and ``good`` of every clone with a source: products that links
    join, in whichever direction, have the same ``good``. It is the product at the
    end of their chain, which has no source itself, or the smallest id of the cycle
    that the chain runs into.

    Each product has one source at most, so pointer jumping finds that end. On the
    way each link keeps the smallest id that it has passed; once the jumps are longer
    than any chain can be, what is still moving goes round in a cycle, and has
    passed all of it."""
    links = materialize(clone_sources.where("source_product_id is not null").select(
        "product_id", F.col("source_product_id").alias("end"), F.col("product_id").alias("least"), F.lit(True).alias("moving")))
    most, passed = links.count(), 1
    while True:
        ahead = links.select(F.col("product_id").alias("end"), F.col("end").alias("_end"), F.col("least").alias("_least"), F.col("moving").alias("_moving"))
        if passed > most:
            in_cycle = links.where("moving").join(ahead, "end").select("product_id", F.col("_least").alias("good"))
            return links.where("not moving").select("product_id", F.col("end").alias("good")).unionByName(in_cycle)
        moved = links.where("moving").join(ahead, "end", "left").select(
            "product_id", F.coalesce("_end", "end").alias("end"), F.least("least", "_least").alias("least"),
            F.coalesce("_moving", F.lit(False)).alias("moving"))
        links = materialize(links.where("not moving").unionByName(moved))
        passed = most + 1 if links.where("moving").isEmpty() else 2 * passed


def stock_across_branches(store: Store, clone_sources: DataFrame) -> DataFrame:
    """Stock and sales of each good in the whole company: the products that transfers
    made of one another count together, whatever they are called now. A good is
    known by the smallest id of its stored products."""
    sold = store.sales_items.groupBy("product_id").agg(F.sum("quantity").alias("sold"))
    products = store.products.select(F.col("id").alias("product_id"), "company_id", "branch_id", "total_count")
    of = products.join(linked_products(clone_sources), "product_id", "left").join(sold, "product_id", "left")
    # Summed by branch first: that also counts the branches, and splits a good with very many products.
    by_branch = of.groupBy(F.coalesce("good", "product_id").alias("good"), "branch_id").agg(
        F.min(F.struct("product_id", "company_id")).alias("first"), F.count("*").alias("products"),
        F.sum("total_count").alias("total_count"), F.sum("sold").alias("units_sold"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    return by_branch.groupBy("good").agg(
        F.min("first").alias("first"), total("products"), F.count("*").alias("branches"), total("total_count"), total("units_sold"),
    ).select(F.col("first.product_id").alias("good_id"), "first.company_id", "products", "branches", "total_count", "units_sold")


STOCK_ACROSS_BRANCHES_SQL = """
WITH RECURSIVE link AS (
    SELECT product_id AS a, source_product_id AS b FROM clone_sources WHERE source_product_id IS NOT NULL
    UNION SELECT source_product_id, product_id FROM clone_sources WHERE source_product_id IS NOT NULL),
reach AS (
    SELECT id AS start, id AS at FROM products
    UNION SELECT r.start, l.b FROM reach r JOIN link l ON l.a = r.at),
good AS (
    SELECT r.start AS id, min(p.id) AS good_id FROM reach r JOIN products p ON p.id = r.at GROUP BY r.start),
sold AS (
    SELECT product_id, sum(quantity) AS units FROM (SELECT DISTINCT id, product_id, quantity FROM sales_items) GROUP BY product_id)
SELECT g.good_id, max(p.company_id) FILTER (p.id = g.good_id) AS company_id, count(*) AS products,
       count(DISTINCT p.branch_id) AS branches, CAST(coalesce(sum(p.total_count), 0) AS BIGINT) AS total_count,
       CAST(coalesce(sum(s.units), 0) AS BIGINT) AS units_sold
FROM good g JOIN products p ON p.id = g.id LEFT JOIN sold s ON s.product_id = p.id
GROUP BY g.good_id
"""
