"""Purchases: pricing, posting and voiding in batches.

Posting adds the bought units to stock per product in arrival order; a
change that would leave a balance below zero is skipped for that product
while the purchase itself stands. Most products never come near zero, so
their balances follow from a running sum; only the changes of a product after
its running sum has left the range are read one at a time, in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.columns import TENANT, method_or_uzs
from kassa.functions.ids import derived_id, may_be_derived
from kassa.functions.materialize import materialize
from kassa.functions.prefix import running_total, seq_bucket
from kassa.operators.cash import (
    PURCHASE_EXPENSE, PURCHASE_VOID_INCOME, ledger_rows, valid_method,
)
from kassa.operators.sales import unknown_products, first_valid_void, once_per_request
from kassa.operators.stock import cover_in_order, stock_change
from kassa.sources import schemas as S
from kassa.sources.store import Change, Store

EXACT = "decimal(38,6)"
MOST_STOCK = 2**31 - 1


def _product(x: Column) -> Column:
    return x["quantity"].cast("decimal(10,0)") * x["price"]


def price_purchase_baskets(requests: DataFrame) -> DataFrame:
    """Add ``kept`` (items with quantity other than 0), ``line_count``,
    ``total_cost``, ``rounded_line_sum`` and ``price_reason``."""
    staged = requests.withColumn(
        "kept", F.filter(F.coalesce("items", F.array()), lambda x: x["quantity"] != 0))
    exact = F.aggregate("kept", F.lit(0).cast(EXACT), lambda acc, x: (acc + _product(x)).cast(EXACT))
    rounded = F.aggregate("kept", F.lit(0).cast("decimal(38,2)"),
                          lambda acc, x: (acc + F.round(_product(x), 2)).cast("decimal(38,2)"))
    empty = F.col("items").isNull() | (F.size("items") == 0)
    total = F.round(exact, 2).try_cast(S.MONEY)
    # Returns may cancel out in the total, but each line is stored as well.
    too_large = F.exists("kept", lambda x: F.round(_product(x), 2).try_cast(S.MONEY).isNull())
    return staged.select(
        "*", F.size("kept").alias("line_count"),
        total.alias("total_cost"),
        rounded.alias("rounded_line_sum"),
        F.when(empty, F.lit("empty basket"))
        .when(total.isNull() | too_large, F.lit("total too large")).alias("price_reason"))


def price_purchases(requests: DataFrame) -> DataFrame:
    """Priced outcome per distinct purchase request."""
    priced = price_purchase_baskets(once_per_request(requests))
    ok = F.col("price_reason").isNull()
    return priced.select(
        "request_id", ok.alias("accepted"),
        F.when(ok, F.col("line_count")).cast("int").alias("line_count"),
        F.when(ok, F.col("total_cost")).alias("total_cost"),
        F.when(ok, F.col("rounded_line_sum")).alias("rounded_line_sum"))


def _in_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the changes of each product in order, skipping those that would leave
    the range of stock. Rows come sorted; only one balance is held at a time."""
    product, balance = None, 0
    for batch in batches:
        applied = []
        for name, delta, start in zip(*(batch.column(c).to_pylist() for c in ("product_id", "quantity", "start")), strict=True):
            if name != product:
                product, balance = name, start
            applied.append(0 <= balance + delta <= MOST_STOCK)
            balance += delta if applied[-1] else 0
        yield batch.drop_columns(["start"]).append_column("applied", pa.array(applied, pa.bool_()))


def add_in_order(changes: DataFrame, stock: DataFrame) -> DataFrame:
    """Decide which (request, product) stock changes apply.

    ``changes``: request_id, seq, product_id, quantity. ``stock``:
    product_id, available. Returns changes with ``applied``.

    Until a product's running balance would first leave the range from zero to
    the largest stored stock, every change applies; that part is a bucketed
    running sum. Only the changes from there on are read one by one, starting
    from the balance just before.
    """
    running = running_total(changes, ["product_id"], [F.col("seq"), F.col("request_id")],
                            "quantity", seq_bucket("seq"))
    with_stock = running.join(stock, "product_id", "left").withColumn(
        "available", F.coalesce("available", F.lit(0)).cast("bigint"))
    total = F.col("available") + F.col("running")
    first_out = with_stock.where(~total.between(0, MOST_STOCK)).groupBy("product_id").agg(
        F.min(F.struct("seq", "request_id", (total - F.col("quantity")).alias("start"))).alias("out"))
    marked = with_stock.join(first_out, "product_id", "left")
    later = F.col("out").isNotNull() & (F.struct("seq", "request_id") >= F.struct("out.seq", "out.request_id"))
    cols = ["request_id", "seq", "product_id", "quantity"]
    tail = marked.where(later).select(*cols, F.col("out.start").alias("start"))
    schema = T.StructType([*tail.drop("start").schema.fields, T.StructField("applied", T.BooleanType())])
    tail = tail.repartition("product_id").sortWithinPartitions("product_id", "seq", "request_id").mapInArrow(_in_range, schema)
    return marked.where(~later).select(*cols, F.lit(True).alias("applied")).unionByName(tail)


def post_purchases(store: Store, requests: DataFrame,
                   available: DataFrame | None = None) -> tuple[Store, DataFrame]:
    """Post purchase requests (doc_requests of kind purchase).

    Outcome columns: request_id, accepted, reason, purchase_id, total_cost,
    line_count, units_added. ``available`` (product_id, available) replaces
    the stored balances the additions start from.
    """
    priced = price_purchase_baskets(once_per_request(requests)).withColumn(
        "purchase_id", derived_id("purchase", "request_id"))
    items = priced.select("request_id", "seq", "purchase_id", *TENANT,
                          F.posexplode("kept").alias("pos", "item")).select(
        "request_id", "seq", "purchase_id", *TENANT, "pos",
        F.col("item.product_id").alias("product_id"), F.col("item.quantity").alias("quantity"),
        F.col("item.price").alias("price"))
    unknown = unknown_products(items, store).withColumn("_unknown", F.lit(True))
    stored = store.purchases.where(may_be_derived(F.col("id"))).select(
        F.col("id").alias("purchase_id")).withColumn("_stored", F.lit(True))
    screened = priced.join(unknown, "request_id", "left").join(stored, "purchase_id", "left")
    reason = (F.when(F.col("_stored").isNotNull(), F.lit("already posted"))
              .when(F.col("price_reason").isNotNull(), F.col("price_reason"))
              .when(~valid_method(), F.lit("invalid payment method"))
              .when(F.col("_unknown").isNotNull(), F.lit("unknown product")))
    screened = materialize(
        screened.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))
    accepted = screened.where("accepted")

    changes = (
        items.join(accepted.select("request_id"), "request_id", "left_semi")
        .groupBy("request_id", "seq", "product_id").agg(F.sum("quantity").alias("quantity"))
    )
    stock = available if available is not None else store.products.select(
        F.col("id").alias("product_id"), F.coalesce("total_count", F.lit(0)).alias("available"))
    decided = materialize(add_in_order(changes, stock))
    added = decided.where("applied").groupBy("request_id").agg(
        F.sum("quantity").cast("bigint").alias("units_added"))
    outcomes = screened.join(added, "request_id", "left").select(
        "request_id", "accepted", "reason",
        F.when(F.col("accepted"), F.col("purchase_id")).alias("purchase_id"),
        F.when(F.col("accepted"), F.col("total_cost")).alias("total_cost"),
        F.when(F.col("accepted"), F.col("line_count")).cast("int").alias("line_count"),
        F.when(F.col("accepted"), F.coalesce("units_added", F.lit(0)))
        .cast("bigint").alias("units_added"))

    headers = accepted.select(
        F.col("purchase_id").alias("id"), F.col("party_id").alias("supplier_id"),
        F.col("actor_id").alias("purchased_by"), "total_cost",
        method_or_uzs().alias("payment_method"),
        F.coalesce("description", F.lit("")).alias("description"), *TENANT,
        F.col("at").alias("created_at"))
    line_rows = items.join(accepted.select("request_id"), "request_id", "left_semi").select(
        derived_id("purchase-line", "request_id", "pos").alias("id"), "purchase_id", "product_id",
        "quantity", F.round("price", 2).cast(S.MONEY).alias("purchase_price"),
        F.round(F.col("quantity").cast("decimal(10,0)") * F.col("price"), 2)
        .cast(S.MONEY).alias("total_price"), *TENANT)
    expense = ledger_rows(accepted.select(
        "request_id", F.col("actor_id").alias("user_id"), F.col("total_cost").alias("amount"),
        F.lit(PURCHASE_EXPENSE).alias("description"), "payment_method", *TENANT, "at"),
        "expense", "cash-purchase")
    deltas = decided.where("applied").select(F.col("product_id").alias("id"),
                                             F.col("quantity").alias("delta"))
    new = store.change(
        purchases=Change(headers), purchase_items=Change(line_rows), cash_flow=Change(expense),
        products=stock_change(store.products, deltas))
    return new, outcomes


def void_purchases(store: Store, requests: DataFrame,
                   available: DataFrame | None = None) -> tuple[Store, DataFrame]:
    """Void purchases: take their units back out of stock, delete lines and
    header and book an income; short stock rejects the whole void.

    ``available`` (product_id, available) replaces the stored balances as the
    limit of the running demand."""
    reqs = once_per_request(requests)
    purchases = store.purchases.select(
        F.col("id").alias("doc_id"), *TENANT, "total_cost", F.col("payment_method").alias("_method"))
    found = materialize(first_valid_void(reqs, purchases))
    # A request that is refused for short stock leaves the purchase to later ones.
    attempts = found.where("reason is null or reason = 'already voided'").select("request_id", "seq", F.col("doc_id").alias("purchase_id"))
    lines = store.purchase_items.join(attempts.select("purchase_id").distinct(), "purchase_id", "left_semi")
    per_purchase = materialize(lines.groupBy("purchase_id", "product_id").agg(F.sum("quantity").alias("quantity")))
    stock = available if available is not None else store.products.select(
        F.col("id").alias("product_id"), F.coalesce("total_count", F.lit(0)).alias("available"))
    voided = attempts.groupBy("purchase_id").agg(F.min("seq").alias("voided"))
    while True:
        # Voided at these requests, if the last guess holds; those after them no longer count.
        open_ = F.coalesce(F.col("seq") <= F.col("voided"), F.lit(True))
        candidates = attempts.join(voided, "purchase_id", "left").where(open_)
        demand = materialize(per_purchase.join(candidates.select("purchase_id", "request_id", "seq"), "purchase_id"))
        covered = cover_in_order(demand, stock, doc="request_id", order=[F.col("seq")], bucket=seq_bucket("seq"))
        covered = materialize(candidates.join(covered, "request_id", "left").withColumn("covered", F.coalesce("covered", F.lit(True))))
        now = covered.where("covered").groupBy("purchase_id").agg(F.min("seq").alias("now"))
        same = open_ == F.coalesce(F.col("seq") <= F.col("now"), F.lit(True))
        if attempts.join(voided, "purchase_id", "left").join(now, "purchase_id", "left").where(~same).isEmpty():
            break
        voided = materialize(now.withColumnRenamed("now", "voided"))
    units = demand.groupBy("request_id").agg(F.sum("quantity").cast("bigint").alias("_units"))
    decided = found.join(covered.select("request_id", "covered"), "request_id", "left").join(units, "request_id", "left").withColumn(
        "reason", F.when((F.col("reason") == "already voided") & F.col("covered").isNotNull(), None).otherwise(F.col("reason")))
    reason = F.when(F.col("reason").isNotNull(), F.col("reason")).when(
        ~F.coalesce("covered", F.lit(True)), F.lit("short stock"))
    decided = materialize(decided.withColumn("reason", reason))
    ok = F.col("reason").isNull()
    outcomes = decided.select(
        "request_id", ok.alias("accepted"), "reason",
        F.when(ok, F.col("doc_id")).alias("purchase_id"),
        F.when(ok, F.col("total_cost")).alias("income_amount"),
        F.when(ok, F.coalesce("_units", F.lit(0))).cast("bigint").alias("units_removed"))
    accepted = decided.where(ok)
    income = ledger_rows(accepted.select(
        "request_id", F.col("actor_id").alias("user_id"), F.col("total_cost").alias("amount"),
        F.lit(PURCHASE_VOID_INCOME).alias("description"), F.col("_method").alias("payment_method"),
        *TENANT, "at"), "income", "cash-purchase-void")
    taken = demand.join(accepted.select("request_id"), "request_id", "left_semi").select(
        F.col("product_id").alias("id"), (-F.col("quantity")).alias("delta"))
    voided = accepted.select(F.col("doc_id").alias("id"))
    new = store.change(
        purchases=Change(removed=voided), purchase_items=Change(removed=voided), cash_flow=Change(income),
        products=stock_change(store.products, taken))
    return new, outcomes


PRICE_PURCHASES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, items FROM doc_requests WHERE kind = 'purchase'),
v AS (SELECT request_id, coalesce(len(items), 0) > 0 AS ok,
             list_filter(coalesce(items, []), lambda x: x.quantity <> 0) AS kept FROM r)
SELECT request_id, ok AS accepted,
       CASE WHEN ok THEN CAST(len(kept) AS INTEGER) END AS line_count,
       CASE WHEN ok THEN CAST(round(coalesce(list_sum(list_transform(kept,
            lambda x: CAST(x.quantity AS DECIMAL(10,0)) * x.price)), 0), 2) AS DECIMAL(15,2)) END
         AS total_cost,
       CASE WHEN ok THEN CAST(coalesce(list_sum(list_transform(kept,
            lambda x: round(CAST(x.quantity AS DECIMAL(10,0)) * x.price, 2))), 0) AS DECIMAL(38,2)) END
         AS rounded_line_sum
FROM v
"""
