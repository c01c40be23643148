"""Sales: pricing, posting and voiding in batches.

A batch of sale requests becomes new header, line and ledger rows plus a
set of stock deltas; nothing is updated in place. Pricing works on the
basket array of each request (no shuffle). Stock coverage uses the running
demand per product in arrival (``seq``) order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.columns import TENANT, method_or_uzs
from kassa.functions.ids import derived_id, may_be_derived
from kassa.functions.materialize import materialize
from kassa.functions.prefix import seq_bucket
from kassa.operators.cash import SALE_INCOME, SALE_REFUND_PREFIX, ledger_rows, valid_method
from kassa.operators.stock import cover_in_order, stock_change
from kassa.sources import schemas as S
from kassa.sources.store import Change, Store

EXACT = "decimal(38,6)"


def _product(x: Column, price: str) -> Column:
    return x["quantity"].cast("decimal(10,0)") * x[price]


def price_baskets(requests: DataFrame, *, price: str = "sale_price") -> DataFrame:
    """Add the priced basket of each sale request.

    Adds ``kept`` (items with quantity > 0), ``line_count``, ``exact_total``,
    ``total_sale_price`` (the unrounded sum rounded once), ``rounded_line_sum``
    and ``price_reason`` (NULL when the basket prices).
    """
    kept = F.filter(F.coalesce("items", F.array()), lambda x: x["quantity"] > 0)
    staged = requests.withColumn("kept", kept)
    exact = F.aggregate("kept", F.lit(0).cast(EXACT),
                        lambda acc, x: (acc + _product(x, price)).cast(EXACT))
    rounded = F.aggregate("kept", F.lit(0).cast("decimal(38,2)"),
                          lambda acc, x: (acc + F.round(_product(x, price), 2)).cast("decimal(38,2)"))
    negative = F.exists("kept", lambda x: x[price] < 0)
    total = F.round(exact, 2).try_cast(S.MONEY)
    reason = (F.when(F.size("kept") == 0, F.lit("empty basket"))
              .when(negative, F.lit("negative price"))
              .when(total.isNull(), F.lit("total too large")))
    return staged.select(
        "*", F.size("kept").alias("line_count"), exact.alias("exact_total"),
        total.alias("total_sale_price"),
        rounded.alias("rounded_line_sum"), reason.alias("price_reason"))


def once_per_request(requests: DataFrame) -> DataFrame:
    """Requests delivered more than once (identical rows) are kept once."""
    return requests.dropDuplicates(["request_id"])


def price_sales(requests: DataFrame) -> DataFrame:
    """Priced outcome per distinct sale request."""
    priced = price_baskets(once_per_request(requests))
    ok = F.col("price_reason").isNull()
    return priced.select(
        "request_id", ok.alias("accepted"),
        F.when(ok, F.col("line_count")).cast("int").alias("line_count"),
        F.when(ok, F.col("total_sale_price")).alias("total_sale_price"),
        F.when(ok, F.col("rounded_line_sum")).alias("rounded_line_sum"))


def unknown_products(items: DataFrame, store: Store, *, branch: str = "branch_id") -> DataFrame:
    """Requests having an item whose product is not in the request's tenant."""
    products = store.products.select(
        F.col("id").alias("product_id"), "company_id", F.col("branch_id").alias(branch),
        F.lit(True).alias("_known"))
    checked = items.join(products, ["product_id", "company_id", branch], "left")
    return checked.where(F.col("_known").isNull()).select("request_id").distinct()


def post_sales(store: Store, requests: DataFrame,
               available: DataFrame | None = None) -> tuple[Store, DataFrame]:
    """Post sale requests; returns the new store and one outcome per request.

    Outcome columns: request_id, accepted, reason, sale_id, total_sale_price,
    line_count, stock_applied. ``available`` (product_id, available) replaces
    the stored balances as the limit of the running demand; a stream passes
    the limits left by its earlier micro-batches.
    """
    priced = price_baskets(once_per_request(requests))
    priced = priced.withColumn("sale_id", derived_id("sale", "request_id"))
    items = priced.select("request_id", "seq", "sale_id", *TENANT,
                          F.posexplode("kept").alias("pos", "item"))
    items = items.select("request_id", "seq", "sale_id", *TENANT, "pos",
                         F.col("item.product_id").alias("product_id"),
                         F.col("item.quantity").alias("quantity"),
                         F.col("item.sale_price").alias("sale_price"))
    unknown = unknown_products(items, store).withColumn("_unknown", F.lit(True))
    stored = store.sales.where(may_be_derived(F.col("id"))).select(
        F.col("id").alias("sale_id")).withColumn("_stored", F.lit(True))
    screened = priced.join(unknown, "request_id", "left").join(stored, "sale_id", "left")
    reason = (F.when(F.col("_stored").isNotNull(), F.lit("already posted"))
              .when(F.col("price_reason").isNotNull(), F.col("price_reason"))
              .when(~valid_method(), F.lit("invalid payment method"))
              .when(F.col("_unknown").isNotNull(), F.lit("unknown product")))
    screened = materialize(
        screened.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()))
    accepted = screened.where("accepted")

    demand = (
        items.join(accepted.select("request_id"), "request_id", "left_semi")
        .groupBy("request_id", "seq", "product_id").agg(F.sum("quantity").alias("quantity"))
    )
    stock = available if available is not None else store.products.select(
        F.col("id").alias("product_id"), F.coalesce("total_count", F.lit(0)).alias("available"))
    covered = cover_in_order(demand, stock, doc="request_id",
                             order=[F.col("seq")], bucket=seq_bucket("seq"))
    outcomes = materialize(screened.join(covered, "request_id", "left").select(
        "request_id", "accepted", "reason",
        F.when(F.col("accepted"), F.col("sale_id")).alias("sale_id"),
        F.when(F.col("accepted"), F.col("total_sale_price")).alias("total_sale_price"),
        F.when(F.col("accepted"), F.col("line_count")).cast("int").alias("line_count"),
        F.when(F.col("accepted"), F.coalesce("covered", F.lit(True))).alias("stock_applied")))
    return apply_sales(store, accepted, items, demand, outcomes), outcomes


def sale_demand(requests: DataFrame) -> DataFrame:
    """Summed quantity per (request, product) of the kept items of each request."""
    priced = price_baskets(once_per_request(requests))
    return priced.select("request_id", F.explode("kept").alias("item")).groupBy(
        "request_id", F.col("item.product_id").alias("product_id")
    ).agg(F.sum("item.quantity").alias("quantity"))


def apply_sales(store: Store, accepted: DataFrame, items: DataFrame, demand: DataFrame,
                outcomes: DataFrame) -> Store:
    """Store headers, lines and income entries of accepted sales, and take the
    stock of those whose demand was covered."""
    headers = accepted.select(
        F.col("sale_id").alias("id"), "client_id", "sold_by", "total_sale_price",
        F.coalesce("is_for_debt", F.lit(False)).alias("is_for_debt"),
        F.coalesce("paid_amount", "total_sale_price").alias("paid_amount"),
        method_or_uzs().alias("payment_method"), "branch_id", "company_id",
        F.col("at").alias("created_at"))
    line_rows = items.join(accepted.select("request_id", "at"), "request_id", "inner").select(
        derived_id("sale-line", "request_id", "pos").alias("id"), "sale_id", "product_id",
        "quantity", F.col("sale_price").cast(S.MONEY).alias("sale_price"),
        F.col("at").alias("created_at"), "branch_id", "company_id",
        F.round(F.col("quantity").cast("decimal(10,0)") * F.col("sale_price"), 2)
        .cast(S.MONEY).alias("total_price"))
    income = ledger_rows(accepted.select(
        "request_id", F.col("sold_by").alias("user_id"), F.col("total_sale_price").alias("amount"),
        F.lit(SALE_INCOME).alias("description"), "payment_method", *TENANT, "at"),
        "income", "cash-sale")
    taken = demand.join(outcomes.where("stock_applied"), "request_id", "left_semi").select(
        F.col("product_id").alias("id"), (-F.col("quantity")).alias("delta"))
    return store.change(
        sales=Change(headers), sales_items=Change(line_rows), cash_flow=Change(income),
        products=stock_change(store.products, taken))


def first_valid_void(requests: DataFrame, docs: DataFrame, *, doc_key: str = "doc_id") -> DataFrame:
    """Screen void requests: the document must exist in the request's tenant,
    and only the earliest such request (by seq) per document may void it.

    ``docs`` holds the known documents as (doc_id, company_id, branch_id, ...).
    Adds ``reason`` (NULL when the request may go ahead).
    """
    found = requests.join(docs.withColumn("_found", F.lit(True)), [doc_key, *TENANT], "left")
    earliest = Window.partitionBy(doc_key).orderBy("seq", "request_id")
    # Only requests whose document exists compete for it.
    competing = found.where(F.col("_found").isNotNull()).withColumn(
        "_rank", F.row_number().over(earliest))
    missing = found.where(F.col("_found").isNull()).withColumn("_rank", F.lit(None).cast("int"))
    both = competing.unionByName(missing)
    reason = (F.when(F.col("_found").isNull(), F.lit("unknown document"))
              .when(F.col("_rank") > 1, F.lit("already voided")))
    return both.withColumn("reason", reason).drop("_found", "_rank")


def void_sales(store: Store, requests: DataFrame) -> tuple[Store, DataFrame]:
    """Void sales: restore stock, delete lines and header, book a refund.

    Requests: request_id, seq, at, company_id, branch_id, doc_id, actor_id.
    """
    reqs = once_per_request(requests)
    sales = store.sales.select(
        F.col("id").alias("doc_id"), *TENANT, "total_sale_price",
        F.col("payment_method").alias("_sale_method"))
    screened = materialize(first_valid_void(reqs, sales))
    accepted = screened.where(F.col("reason").isNull())
    lines = store.sales_items.join(accepted.select(F.col("doc_id").alias("sale_id")),
                                   "sale_id", "left_semi")
    per_sale = lines.groupBy("sale_id").agg(
        F.sum("quantity").cast("bigint").alias("units_restored"),
        F.count(F.lit(1)).cast("bigint").alias("line_count"))
    outcomes = screened.join(per_sale, screened["doc_id"] == per_sale["sale_id"], "left").select(
        "request_id", F.col("reason").isNull().alias("accepted"), "reason",
        F.when(F.col("reason").isNull(), F.col("doc_id")).alias("sale_id"),
        F.when(F.col("reason").isNull(), F.col("total_sale_price")).alias("refund_amount"),
        F.when(F.col("reason").isNull(), F.coalesce("units_restored", F.lit(0)))
        .cast("bigint").alias("units_restored"),
        F.when(F.col("reason").isNull(), F.coalesce("line_count", F.lit(0)))
        .cast("bigint").alias("line_count"))
    refunds = ledger_rows(accepted.select(
        "request_id", F.col("actor_id").alias("user_id"), F.col("total_sale_price").alias("amount"),
        F.concat(F.lit(SALE_REFUND_PREFIX), F.col("doc_id")).alias("description"),
        F.col("_sale_method").alias("payment_method"), *TENANT, "at"), "expense", "cash-refund")
    restored = lines.select(F.col("product_id").alias("id"), F.col("quantity").alias("delta"))
    voided = accepted.select(F.col("doc_id").alias("id"))
    new = store.change(
        sales=Change(removed=voided), sales_items=Change(removed=voided), cash_flow=Change(refunds),
        products=stock_change(store.products, restored))
    return new, outcomes


PRICE_SALES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, items FROM sale_requests),
k AS (SELECT request_id, list_filter(coalesce(items, []), lambda x: x.quantity > 0) AS kept FROM r),
v AS (SELECT request_id, kept,
             len(kept) > 0 AND len(list_filter(kept, lambda x: x.sale_price < 0)) = 0 AS ok
      FROM k)
SELECT request_id, ok AS accepted,
       CASE WHEN ok THEN CAST(len(kept) AS INTEGER) END AS line_count,
       CASE WHEN ok THEN CAST(round(list_sum(list_transform(kept,
            lambda x: CAST(x.quantity AS DECIMAL(10,0)) * x.sale_price)), 2) AS DECIMAL(15,2)) END
         AS total_sale_price,
       CASE WHEN ok THEN CAST(list_sum(list_transform(kept,
            lambda x: round(CAST(x.quantity AS DECIMAL(10,0)) * x.sale_price, 2))) AS DECIMAL(38,2)) END
         AS rounded_line_sum
FROM v
"""
