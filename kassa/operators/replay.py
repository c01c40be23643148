"""Apply both request logs one request at a time, in arrival order.

Every stock check sees the balances left by all earlier requests: sales
take stock when every product is covered, purchases add per product unless
the balance would go negative, sale voids give stock back, purchase voids
and transfers are refused unless covered. Requests couple products (one
basket holds several), so no single window computes this.

Most products never run short, whatever is decided: their stored balance
covers all that the requests could take. The events of the others are read
product by product, in order and with one balance held at a time, assuming for
each request that its other products decide as they did before. This is repeated
until no such assumption changes. The earliest request that was decided on a
wrong one is always right in the next round, so the rounds end, at the
one-at-a-time answer. A round settles all that depends on one product alone;
only chains that lead from product to product take several. Each round is
checkpointed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.columns import TENANT
from kassa.functions.materialize import materialize, together
from kassa.operators import purchases as purchase_ops
from kassa.operators import sales as sale_ops
from kassa.operators.sales import first_valid_void, once_per_request, unknown_products
from kassa.operators.stock import apply_deltas
from kassa.operators import transfers as transfer_ops
from kassa.operators.transfers import decide_transfers
from kassa.sources.store import Store

# How a request's effect on one product is decided:
#   take   - all-or-nothing, needs balance >= quantity on every product (sales,
#            purchase voids, transfers); the effect is -quantity
#   add    - per product, applied unless the balance would go negative
#   give   - always applied (sale voids restore their lines)
#   check  - all-or-nothing like take, but moves nothing (same-branch transfers)
EVENT = ("request_id", "seq", "product_id", "quantity", "mode", "voids", "sure", "available")


def _sale_events(store: Store, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    priced = sale_ops.price_baskets(once_per_request(requests))
    items = priced.select("request_id", "seq", *TENANT, F.explode("kept").alias("item")).select(
        "request_id", "seq", *TENANT, F.col("item.product_id").alias("product_id"),
        F.col("item.quantity").alias("quantity"))
    unknown = unknown_products(items, store).withColumn("_unknown", F.lit(True))
    screened = materialize(priced.join(unknown, "request_id", "left").select(
        "request_id", "seq", F.lit("sale").alias("kind"),
        (F.col("price_reason").isNull() & sale_ops.valid_method()
         & F.col("_unknown").isNull()).alias("valid")))
    events = items.join(screened.where("valid").select("request_id"), "request_id", "left_semi") \
        .groupBy("request_id", "seq", "product_id").agg(F.sum("quantity").alias("quantity")) \
        .withColumn("mode", F.lit("take"))
    return screened, events


def _purchase_events(store: Store, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    priced = purchase_ops.price_purchase_baskets(once_per_request(requests))
    items = priced.select("request_id", "seq", *TENANT, F.explode("kept").alias("item")).select(
        "request_id", "seq", *TENANT, F.col("item.product_id").alias("product_id"),
        F.col("item.quantity").alias("quantity"))
    unknown = unknown_products(items, store).withColumn("_unknown", F.lit(True))
    screened = materialize(priced.join(unknown, "request_id", "left").select(
        "request_id", "seq", F.lit("purchase").alias("kind"),
        (F.col("price_reason").isNull() & sale_ops.valid_method()
         & F.col("_unknown").isNull()).alias("valid")))
    events = items.join(screened.where("valid").select("request_id"), "request_id", "left_semi") \
        .groupBy("request_id", "seq", "product_id").agg(F.sum("quantity").alias("quantity")) \
        .withColumn("mode", F.lit("add"))
    return screened, events


def _void_events(store: Store, requests: DataFrame, kind: str) -> tuple[DataFrame, DataFrame]:
    if kind == "void_sale":
        docs = store.sales.select(F.col("id").alias("doc_id"), *TENANT)
        lines, key, mode = store.sales_items, "sale_id", "give"
    else:
        docs = store.purchases.select(F.col("id").alias("doc_id"), *TENANT)
        lines, key, mode = store.purchase_items, "purchase_id", "take"
    screened = first_valid_void(once_per_request(requests), docs)
    if kind == "void_purchase":
        # One refused for short stock leaves the purchase to later ones, so all of them are decided in turn.
        stocked = lines.select(F.col(key).alias("doc_id")).distinct().withColumn("_stocked", F.lit(True))
        again = (F.col("reason") == "already voided") & F.col("_stocked").isNotNull()
        screened = screened.join(stocked, "doc_id", "left").withColumn("reason", F.when(~F.coalesce(again, F.lit(False)), F.col("reason")))
    screened = materialize(screened)
    valid = screened.where(F.col("reason").isNull()).select("request_id", "seq",
                                                          F.col("doc_id").alias(key))
    events = lines.join(valid, key, "inner").groupBy("request_id", "seq", key, "product_id").agg(
        F.sum("quantity").alias("quantity")).withColumn("mode", F.lit(mode)).withColumnRenamed(key, "voids")
    return screened.select("request_id", "seq", F.lit(kind).alias("kind"),
                         F.col("reason").isNull().alias("valid")), events


def _transfer_events(store: Store, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    screened, items = decide_transfers(store, requests)
    # Only the stock-independent reasons count here; stock is decided by the replay.
    base_ok = F.col("reason").isNull() | (F.col("reason") == "short stock")
    valid = screened.select("request_id", "seq", F.lit("transfer").alias("kind"), base_ok.alias("valid"))
    events = items.join(valid.where("valid").select("request_id"), "request_id", "left_semi") \
        .groupBy("request_id", "seq", "cross", "product_id").agg(F.sum("quantity").alias("quantity")) \
        .select("request_id", "seq", "product_id", "quantity",
                F.when(F.col("cross"), F.lit("take")).otherwise(F.lit("check")).alias("mode"))
    return valid, events


def _never_short(events: DataFrame, stock: DataFrame) -> DataFrame:
    """Products (``product_id``) on which every event fits, whichever of the others apply."""
    moved = F.when(F.col("mode") == "take", -F.col("quantity")).when(F.col("mode") == "check", 0).otherwise(F.col("quantity"))
    reach = events.groupBy("product_id").agg(
        F.sum(F.least(moved, F.lit(0))).alias("_down"), F.sum(F.greatest(moved, F.lit(0))).alias("_up"),
        F.max(F.when(F.col("mode") == "check", F.col("quantity")).otherwise(0)).alias("_checked"))
    start = F.coalesce("available", F.lit(0))
    return reach.join(stock, "product_id", "left").where(
        (start + F.col("_down") >= F.greatest("_checked", F.lit(0))) & (start + F.col("_up") <= purchase_ops.MOST_STOCK)
    ).select("product_id")


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whether each event fits the balance of its product. Rows come sorted; only
    one balance is held at a time."""
    product, balance = None, 0
    for batch in batches:
        fits = []
        columns = (batch.column(c).to_pylist() for c in ("product_id", "quantity", "mode", "sure", "allowed", "available"))
        for name, quantity, mode, sure, allowed, available in zip(*columns, strict=True):
            if name != product:
                product, balance = name, available
            if mode == "add":
                fit = sure or 0 <= balance + quantity <= purchase_ops.MOST_STOCK
                balance += quantity if fit else 0
            elif mode == "give":
                fit = True
                balance += quantity if allowed else 0
            else:
                fit = sure or balance >= quantity
                balance -= quantity if fit and allowed and mode == "take" else 0
            fits.append(fit)
        yield batch.append_column("fits", pa.array(fits, pa.bool_()))


def _decide(events: DataFrame) -> DataFrame:
    """One round. ``allowed`` tells of an event whether nothing but its own product
    can stand in its way, ``was_allowed`` what this round assumed of that."""
    events = events.select(*EVENT, "allowed")
    schema = T.StructType([*events.schema.fields, T.StructField("fits", T.BooleanType())])
    read = events.repartition("product_id").sortWithinPartitions("product_id", "seq", "request_id").mapInArrow(_in_order, schema)
    # Purchases add what fits, product by product; no product stands in the way of another.
    short = (~F.col("fits") & (F.col("mode") != "add")).cast("int")
    rival = F.coalesce("voids", "request_id")
    counted = read.withColumn("rival", rival).repartition("rival").withColumn(
        "short", F.sum(short).over(Window.partitionBy("rival", "request_id")))
    # Of the voids of one document, the first that can be done is the only one.
    me = F.struct("seq", "request_id")
    first = F.min(F.when(F.col("short") == 0, me)).over(Window.partitionBy("rival"))
    return counted.withColumn("first", first).select(
        *EVENT, "fits", F.col("allowed").alias("was_allowed"),
        ((F.col("short") == short) & F.coalesce(F.col("first") >= me, F.lit(True))).alias("allowed"))


def replay_sequential(spark, store: Store, sale_requests: DataFrame,
                      doc_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns (outcomes, products after the last request).

    Outcomes: request_id, kind, accepted, stock_applied (NULL except for
    accepted sales), rounds.
    """
    parts = together(
        spark,
        lambda: _sale_events(store, sale_requests),
        lambda: _purchase_events(store, doc_requests.where(F.col("kind") == "purchase")),
        lambda: _void_events(store, doc_requests.where(F.col("kind") == "void_sale"), "void_sale"),
        lambda: _void_events(store, doc_requests.where(F.col("kind") == "void_purchase"), "void_purchase"),
        lambda: _transfer_events(store, doc_requests.where(F.col("kind") == "transfer")))
    screened = parts[0][0]
    events = parts[0][1]
    for j, e in parts[1:]:
        screened = screened.unionByName(j)
        events = events.unionByName(e, allowMissingColumns=True)
    stock = store.products.select(F.col("id").alias("product_id"),
                                  F.coalesce("total_count", F.lit(0)).cast("bigint").alias("available"))
    events = materialize(events)
    sure = _never_short(events, stock).withColumn("sure", F.lit(True))
    events = materialize(events.join(sure, "product_id", "left").join(stock, "product_id", "left").select(
        "request_id", "seq", "product_id", F.col("quantity").cast("bigint").alias("quantity"), "mode", "voids",
        F.coalesce("sure", F.lit(False)).alias("sure"), F.coalesce("available", F.lit(0)).cast("bigint").alias("available")))
    # Voids of one document compete, even where stock is plentiful.
    settled = F.col("sure") & F.col("voids").isNull()
    open_ = events.where(~settled).withColumn("allowed", F.lit(True))
    rounds = 0
    while True:
        rounds += 1
        open_ = materialize(_decide(open_))
        if open_.where(F.col("allowed") != F.col("was_allowed")).isEmpty():
            break
    applied = F.when(F.col("mode") == "add", F.col("fits")).otherwise(F.col("fits") & F.col("allowed"))
    decided = open_.select("request_id", "product_id", "quantity", "mode", applied.alias("applied"))
    per_request = decided.groupBy("request_id").agg(F.bool_and("applied").alias("_all"))
    outcomes = materialize(screened.join(per_request, "request_id", "left").select(
        "request_id", "kind",
        (F.col("valid") & (F.col("kind").isin("sale", "purchase", "void_sale")
                           | F.coalesce("_all", F.lit(True)))).alias("accepted"),
        F.when((F.col("kind") == "sale") & F.col("valid"), F.coalesce("_all", F.lit(True)))
        .alias("stock_applied"),
        F.lit(rounds).alias("rounds")))
    refused = per_request.where(~F.col("_all")).select("request_id")
    plenty = events.where(settled)
    plenty = plenty.where(F.col("mode") == "add").unionByName(
        plenty.where(F.col("mode") != "add").join(refused, "request_id", "left_anti"))
    deltas = decided.where("applied").drop("applied").unionByName(plenty.select("request_id", "product_id", "quantity", "mode")) \
        .where(F.col("mode") != "check").select(
            F.col("product_id").alias("id"),
            F.when(F.col("mode") == "take", -F.col("quantity")).otherwise(F.col("quantity")).alias("delta"))
    return outcomes, materialize(apply_deltas(store.products, deltas))


def apply_replay(store: Store, outcomes: DataFrame, balances: DataFrame,
                 sale_requests: DataFrame, doc_requests: DataFrame) -> Store:
    """The store after the replay.

    The accepted requests are posted with the batch operators, with stock
    checks lifted (the replay already decided them), which stores their
    headers, lines, ledger entries, transfer clones and categories. They name
    documents that were stored before, so each kind is posted to the store as it
    was, all at the same time. Stored products then take the replayed balances;
    clones keep their own.
    """
    accepted = outcomes.where("accepted").select("request_id")

    def unlimited(available: int) -> DataFrame:
        return store.products.select(F.col("id").alias("product_id"), F.lit(available).cast("bigint").alias("available"))

    def only(requests: DataFrame, kind: str | None = None) -> DataFrame:
        if kind is not None:
            requests = requests.where(F.col("kind") == kind)
        return requests.join(accepted, "request_id", "left_semi")

    posted = together(
        store.products.sparkSession,
        lambda: sale_ops.void_sales(store, only(doc_requests, "void_sale")),
        lambda: purchase_ops.void_purchases(store, only(doc_requests, "void_purchase"), available=unlimited(1 << 62)),
        lambda: sale_ops.post_sales(store, only(sale_requests), available=unlimited(1 << 62)),
        lambda: purchase_ops.post_purchases(store, only(doc_requests, "purchase"), available=unlimited(purchase_ops.MOST_STOCK // 2)),
        lambda: transfer_ops.post_transfers(store, only(doc_requests, "transfer"), available=unlimited(1 << 62)))
    after = store
    for step, _ in posted:
        after = after.change(**{name: change for name, change in step.changes().items() if name != "products"})
    # Only transfers add products.
    products = posted[-1][0].products
    replayed = balances.select("id", F.col("total_count").alias("_replayed"))
    return after.replace(products=products.join(replayed, "id", "left").select(*[
        (F.coalesce(F.col("_replayed"), F.col(c)) if c == "total_count" else F.col(c)).alias(c)
        for c in products.columns]))
