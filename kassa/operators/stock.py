"""Stock balances: lookups, checks, set-based changes and movement reports.

``products.total_count`` is a stored balance, not a sum of movements. Batch
changes decide coverage with a running demand per product in document order
(see ``kassa.functions.prefix``): a document is covered when every product it
takes stays within the opening balance counting the demand of all earlier
documents, covered or not. Stock therefore never goes negative. This equals
one-at-a-time processing whenever everything fits, and is stricter
otherwise; refused documents can be resubmitted in a later batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.columns import in_range
from kassa.functions.prefix import running_total
from kassa.sources.store import Change, Store


def get_stock_levels(store: Store, product_ids: DataFrame) -> DataFrame:
    """Stored balance of each requested product id (column ``product_id``)."""
    keys = product_ids.select(F.col("product_id").alias("id")).distinct()
    return store.products.join(keys, "id", "left_semi").select(
        F.col("id").alias("product_id"), "total_count")


def check_stock(store: Store, baskets: DataFrame) -> DataFrame:
    """Whether stored stock covers every line of each basket on its own.

    Baskets: request_id, items array<struct<product_id, quantity, ...>>.
    """
    lines = baskets.select("request_id", F.explode("items").alias("item")).select(
        "request_id", F.col("item.product_id").alias("id"), F.col("item.quantity").alias("quantity"))
    stock = store.products.select("id", F.coalesce("total_count", F.lit(0)).alias("_stock"),
                                  F.lit(True).alias("_known"))
    checked = lines.join(stock, "id", "left").select(
        "request_id",
        (F.col("_known").isNull() | (F.col("_stock") < F.col("quantity"))).alias("_short"),
        (F.col("quantity") == 0).alias("_zero"),
    )
    per_basket = checked.groupBy("request_id").agg(
        F.count(F.when(F.col("_short"), 1)).alias("short_lines"),
        F.bool_or(F.coalesce("_zero", F.lit(False))).alias("_any_zero"))
    out = baskets.select("request_id", F.size(F.coalesce("items", F.array())).alias("lines")) \
        .join(per_basket, "request_id", "left")
    short = F.coalesce("short_lines", F.lit(0))
    return out.select(
        "request_id", F.col("lines").cast("int"), short.cast("int").alias("short_lines"),
        ((F.col("lines") > 0) & (short == 0) & ~F.coalesce("_any_zero", F.lit(False))).alias("passes"),
    )


def add_stock(store: Store, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add (product_id, quantity) changes, summed per product.

    An unknown product or a balance that would fall below zero is rejected
    and keeps its stock. Tenants are not checked; the id alone decides.
    """
    deltas = changes.groupBy("product_id").agg(F.sum("quantity").cast("bigint").alias("delta"))
    current = store.products.select(F.col("id").alias("product_id"),
                                    F.col("total_count").alias("_count"), F.lit(True).alias("_known"))
    joined = deltas.join(current, "product_id", "left")
    new_total = F.coalesce(F.col("_count"), F.lit(0)).cast("bigint") + F.col("delta")
    ok = F.coalesce(F.col("_known"), F.lit(False)) & (new_total >= 0)
    decided = joined.select("product_id", ok.alias("accepted"), "delta",
                            F.when(ok, new_total).alias("total_count"))
    table = apply_balances(store.products, decided.where("accepted").select(
        F.col("product_id").alias("id"), F.col("total_count").alias("_new")))
    return table, decided


def apply_balances(products: DataFrame, balances: DataFrame) -> DataFrame:
    """Products with ``total_count`` replaced from ``balances`` (id, _new)."""
    return products.join(balances, "id", "left").select(*[
        (F.coalesce(F.col("_new").cast("int"), F.col(c)) if c == "total_count" else F.col(c)).alias(c)
        for c in products.columns])


def stock_change(products: DataFrame, deltas: DataFrame) -> Change:
    """The rows of the products in ``deltas`` (id, delta) with their new balance."""
    moved = products.join(deltas.select("id").distinct(), "id", "left_semi")
    return Change(apply_deltas(moved, deltas), deltas.select("id").distinct())


def apply_deltas(products: DataFrame, deltas: DataFrame) -> DataFrame:
    """Products with ``delta`` (id, delta) added to ``total_count`` (NULL as 0)."""
    summed = deltas.groupBy("id").agg(F.sum("delta").alias("_delta"))
    return products.join(summed, "id", "left").select(*[
        (F.when(F.col("_delta").isNull(), F.col(c))
         .otherwise((F.coalesce(F.col(c), F.lit(0)) + F.col("_delta")).cast("int"))
         if c == "total_count" else F.col(c)).alias(c)
        for c in products.columns])


def cover_in_order(demand: DataFrame, stock: DataFrame, *, doc: str, order: Sequence[Column],
                   bucket: Column) -> DataFrame:
    """Decide which documents are covered by stock.

    ``demand``: one row per (doc, product_id) with positive ``quantity`` and the
    document's order columns. ``stock``: (product_id, available). Returns one
    row per document of ``demand`` with ``covered``.
    """
    running = running_total(demand, ["product_id"], order, "quantity", bucket)
    checked = running.join(stock, "product_id", "left").select(
        doc, (F.col("running") <= F.coalesce(F.col("available"), F.lit(0))).alias("_fits"))
    return checked.groupBy(doc).agg(F.bool_and("_fits").alias("covered"))


def remove_stock(store: Store, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Take documents' lines out of stock, a whole document or nothing.

    ``documents``: doc_id, created_at, id-ordered lines as (product_id,
    quantity) rows. Order is created_at ascending (NULLs last), then doc_id.
    """
    demand = (
        documents.groupBy("doc_id", "created_at", "product_id")
        .agg(F.sum("quantity").alias("quantity"))
        .where(F.col("quantity") > 0)
    )
    stock = store.products.select(F.col("id").alias("product_id"),
                                  F.coalesce("total_count", F.lit(0)).alias("available"))
    day = F.coalesce(F.datediff(F.col("created_at"), F.lit("1970-01-01").cast("date")),
                     F.lit(1 << 30)).cast("long")
    covered = cover_in_order(
        demand, stock, doc="doc_id",
        order=[F.col("created_at").asc_nulls_last(), F.col("doc_id")], bucket=day)
    units = demand.groupBy("doc_id").agg(F.sum("quantity").cast("bigint").alias("units"))
    docs = documents.select("doc_id").distinct()
    outcomes = docs.join(units, "doc_id", "left").join(covered, "doc_id", "left").select(
        F.col("doc_id").alias("sale_id"),
        F.coalesce("covered", F.lit(True)).alias("covered"),
        F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))
    taken = demand.join(covered.where("covered"), "doc_id", "left_semi").select(
        F.col("product_id").alias("id"), (-F.col("quantity")).alias("delta"))
    return apply_deltas(store.products, taken), outcomes


def stock_movements(store: Store) -> DataFrame:
    """Units sold, bought and moved out per product next to its balance."""
    sold = store.sales_items.groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    bought = store.purchase_items.groupBy("product_id").agg(F.sum("quantity").alias("_bought"))
    moves = store.transfers.where(F.col("from_branch_id") != F.col("to_branch_id")).select(
        F.col("id").alias("product_transfers_id"))
    moved = store.transfer_products.join(moves, "product_transfers_id", "left_semi") \
        .groupBy("product_id").agg(F.sum("quantity").alias("_moved"))
    out = store.products.select(F.col("id").alias("product_id"), "company_id", "branch_id",
                                "total_count")
    for part in (sold, bought, moved):
        out = out.join(part, "product_id", "left")
    return out.select(
        "product_id", "company_id", "branch_id", "total_count",
        F.coalesce("_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce("_bought", F.lit(0)).cast("bigint").alias("units_purchased"),
        F.coalesce("_moved", F.lit(0)).cast("bigint").alias("units_transferred_out"))


def stock_as_of(store: Store, moment: str) -> DataFrame:
    """Each product's balance at a past moment, rebuilt backwards.

    Starting from the stored balance, documents dated after ``moment`` are
    undone: units sold since are added back, units bought since are taken
    away, units moved out since are added back. Products created after the
    moment (including transfer clones) did not exist yet and are left out.
    Lines without a dated header cannot be placed in time and are ignored;
    a balance overwritten by hand since then cannot be recovered either.
    """
    def after(col: str) -> Column:
        return in_range(F.col(col), None, None) & (F.col(col) > F.lit(moment).cast("timestamp_ntz"))

    sold = store.sales_items.join(
        store.sales.where(after("created_at")).select(F.col("id").alias("sale_id")), "sale_id", "left_semi"
    ).groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    bought = store.purchase_items.join(
        store.purchases.where(after("created_at")).select(F.col("id").alias("purchase_id")),
        "purchase_id", "left_semi",
    ).groupBy("product_id").agg(F.sum("quantity").alias("_bought"))
    moves = store.transfers.where(
        after("created_at") & (F.col("from_branch_id") != F.col("to_branch_id"))
    ).select(F.col("id").alias("product_transfers_id"))
    moved = store.transfer_products.join(moves, "product_transfers_id", "left_semi") \
        .groupBy("product_id").agg(F.sum("quantity").alias("_moved"))
    existing = store.products.where(
        F.col("created_at").isNull() | (F.col("created_at") <= F.lit(moment).cast("timestamp_ntz")))
    out = existing.select(F.col("id").alias("product_id"), "company_id", "branch_id", "total_count")
    for part in (sold, bought, moved):
        out = out.join(part, "product_id", "left")
    zero = F.lit(0)
    rebuilt = (F.coalesce("total_count", zero) + F.coalesce("_sold", zero)
               - F.coalesce("_bought", zero) + F.coalesce("_moved", zero))
    return out.select(
        "product_id", "company_id", "branch_id", F.lit(moment).cast("timestamp_ntz").alias("as_of"),
        F.col("total_count").alias("current_count"),
        F.coalesce("_sold", zero).cast("bigint").alias("sold_since"),
        F.coalesce("_bought", zero).cast("bigint").alias("bought_since"),
        F.coalesce("_moved", zero).cast("bigint").alias("moved_out_since"),
        rebuilt.cast("bigint").alias("count_as_of"))


STOCK_MOVEMENTS_SQL = """
WITH s AS (SELECT product_id, sum(quantity) AS q FROM (SELECT DISTINCT * FROM sales_items) GROUP BY 1),
b AS (SELECT product_id, sum(quantity) AS q FROM (SELECT DISTINCT * FROM purchase_items) GROUP BY 1),
m AS (SELECT l.product_id, sum(l.quantity) AS q
      FROM (SELECT DISTINCT * FROM transfer_products) l
      WHERE l.product_transfers_id IN (SELECT id FROM transfers WHERE from_branch_id <> to_branch_id)
      GROUP BY 1)
SELECT p.id AS product_id, p.company_id, p.branch_id, p.total_count,
       CAST(coalesce(s.q, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(b.q, 0) AS BIGINT) AS units_purchased,
       CAST(coalesce(m.q, 0) AS BIGINT) AS units_transferred_out
FROM products p LEFT JOIN s ON s.product_id = p.id LEFT JOIN b ON b.product_id = p.id
LEFT JOIN m ON m.product_id = p.id
"""

CHECK_STOCK_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, items FROM sale_requests),
i AS (SELECT request_id, UNNEST(items) AS it FROM r),
s AS (SELECT i.request_id,
             count(*) FILTER (WHERE p.id IS NULL OR coalesce(p.total_count, 0) < it.quantity) AS short,
             coalesce(bool_or(it.quantity = 0), false) AS any_zero
      FROM i LEFT JOIN products p ON p.id = it.product_id GROUP BY 1)
SELECT r.request_id, CAST(len(coalesce(r.items, [])) AS INTEGER) AS lines,
       CAST(coalesce(s.short, 0) AS INTEGER) AS short_lines,
       len(coalesce(r.items, [])) > 0 AND coalesce(s.short, 0) = 0
         AND NOT coalesce(s.any_zero, false) AS passes
FROM r LEFT JOIN s ON s.request_id = r.request_id
"""

GET_STOCK_LEVELS_SQL = """
WITH i AS (SELECT UNNEST(items) AS it FROM sale_requests)
SELECT id AS product_id, total_count FROM products WHERE id IN (SELECT it.product_id FROM i)
"""
