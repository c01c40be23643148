"""Stock transfers between branches of one company.

A transfer takes each product out of the source branch and clones it into
the target branch, under the target's ``transferred_from_branch`` category,
with the moved quantity as its stock. Coverage uses the running moved
quantity per source product in arrival order. A same-branch transfer is
checked against stock but moves nothing, so it adds no demand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.ids import derived_id, may_be_derived
from kassa.functions.materialize import materialize
from kassa.functions.prefix import running_total, seq_bucket
from kassa.operators.catalog import DEFAULT_IMAGE, TRANSFER_CATEGORY
from kassa.operators.sales import once_per_request
from kassa.operators.stock import apply_deltas, stock_change
from kassa.sources.store import Change, Store


def decide_transfers(store: Store, requests: DataFrame,
                     available: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Screen transfer requests (doc_requests of kind transfer).

    Returns ``(screened, items)``: one row per request with ``reason`` (NULL
    when accepted) and one row per item with its source product.
    """
    reqs = once_per_request(requests).withColumn("transfer_id", derived_id("transfer", "request_id"))
    reqs = reqs.withColumn("cross", F.col("branch_id") != F.col("to_branch_id"))
    items = reqs.select(
        "request_id", "seq", "company_id", "branch_id", "to_branch_id", "cross", "actor_id", "at",
        "transfer_id", F.posexplode("items").alias("pos", "item"),
    ).select(
        "request_id", "seq", "company_id", "branch_id", "to_branch_id", "cross", "actor_id", "at",
        "transfer_id", (F.col("pos") + 1).alias("position"),
        F.col("item.product_id").alias("product_id"), F.col("item.quantity").alias("quantity"))
    sources = store.products.select(
        F.col("id").alias("product_id"), "company_id", "branch_id",
        F.col("total_count").alias("_count"), F.lit(True).alias("_known"))
    checked = items.join(sources, ["product_id", "company_id", "branch_id"], "left")
    per_request = checked.groupBy("request_id").agg(
        F.bool_or(F.col("quantity") < 0).alias("_negative"),
        F.bool_or(F.col("_known").isNull()).alias("_unknown"))
    stored = store.transfers.where(may_be_derived(F.col("id"))).select(
        F.col("id").alias("transfer_id")).withColumn("_stored", F.lit(True))
    first = reqs.join(per_request, "request_id", "left").join(stored, "transfer_id", "left")
    pre_reason = (F.when(F.col("_stored").isNotNull(), F.lit("already posted"))
                  .when(F.coalesce("_negative", F.lit(False)), F.lit("negative quantity"))
                  .when(F.coalesce("_unknown", F.lit(False)), F.lit("unknown product")))
    first = first.withColumn("reason", pre_reason)

    # Stock: running cross-branch demand per source product in seq order.
    candidates = first.where(F.col("reason").isNull()).select("request_id")
    demand = (
        items.join(candidates, "request_id", "left_semi")
        .groupBy("request_id", "seq", "cross", "product_id").agg(F.sum("quantity").alias("_q"))
        .withColumn("quantity", F.when(F.col("cross"), F.col("_q")).otherwise(F.lit(0)))
    )
    running = running_total(demand, ["product_id"], [F.col("seq")], "quantity", seq_bucket("seq"))
    stock = available if available is not None else store.products.select(
        F.col("id").alias("product_id"), F.coalesce("total_count", F.lit(0)).alias("available"))
    fits = running.join(stock, "product_id", "left").select(
        "request_id",
        (F.col("running") - F.col("quantity") + F.col("_q")
         <= F.coalesce("available", F.lit(0))).alias("_fits"))
    covered = fits.groupBy("request_id").agg(F.bool_and("_fits").alias("_covered"))
    screened = materialize(first.join(covered, "request_id", "left").withColumn(
        "reason", F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(~F.coalesce("_covered", F.lit(True)), F.lit("short stock"))))
    return screened, materialize(checked)


def _clone_categories(store: Store, moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Target categories for clones: the smallest existing id named
    ``transferred_from_branch`` in the target branch, or a new one made by the
    first accepted transfer (by seq) that needs it."""
    key = ["company_id", "to_branch_id"]
    existing = (
        store.product_categories.where(F.col("name") == TRANSFER_CATEGORY)
        .groupBy("company_id", F.col("branch_id").alias("to_branch_id"))
        .agg(F.min("id").alias("_existing"))
    )
    earliest = Window.partitionBy(*key).orderBy("seq", "request_id", "position")
    firsts = moves.withColumn("_rank", F.row_number().over(earliest)).where("_rank = 1").select(
        *key, F.col("request_id").alias("_first_request"), F.col("position").alias("_first_position"),
        F.col("actor_id").alias("_first_actor"), F.col("at").alias("_first_at"))
    chosen = firsts.join(existing, key, "left").withColumn(
        "category_id", F.coalesce("_existing", derived_id("category", F.col("_first_request"),
                                                          F.col("to_branch_id"))))
    fresh = chosen.where(F.col("_existing").isNull()).select(
        F.col("category_id").alias("id"), F.lit(TRANSFER_CATEGORY).alias("name"),
        F.lit(DEFAULT_IMAGE).alias("image_url"), F.col("to_branch_id").alias("branch_id"),
        "company_id", F.col("_first_actor").alias("created_by"),
        F.col("_first_at").alias("created_at"))
    return chosen, fresh


def move_stock(store: Store, requests: DataFrame,
               available: DataFrame | None = None) -> tuple[Store, DataFrame, DataFrame]:
    """Check, subtract and clone. Returns the new store (products and
    categories changed), one row per moved item, and the screened requests."""
    screened, items = decide_transfers(store, requests, available)
    accepted = screened.where(F.col("reason").isNull())
    moves = items.join(accepted.select("request_id"), "request_id", "left_semi").where("cross")
    chosen, fresh = _clone_categories(store, moves)
    source = store.products.select(
        F.col("id").alias("product_id"), F.col("name").alias("clone_name"),
        F.col("image_url").alias("_image"), F.col("bill_format").alias("clone_bill_format"),
        "incoming_price", "standard_price")
    placed = materialize(moves.join(source, "product_id", "inner").join(
        chosen.select("company_id", "to_branch_id", "category_id", "_existing", "_first_request",
                      "_first_position"),
        ["company_id", "to_branch_id"], "inner"))
    clones = placed.select(
        derived_id("transfer-clone", "request_id", "position").alias("id"), "category_id",
        F.col("clone_name").alias("name"), F.col("_image").alias("image_url"),
        F.col("clone_bill_format").alias("bill_format"), "incoming_price", "standard_price",
        F.col("quantity").alias("total_count"), F.col("to_branch_id").alias("branch_id"),
        "company_id", F.col("actor_id").alias("created_by"), F.col("at").alias("created_at"))
    taken = moves.select(F.col("product_id").alias("id"), (-F.col("quantity")).alias("delta"))
    after = apply_deltas(store.products, taken).select(
        F.col("id").alias("product_id"), F.col("total_count").cast("bigint").alias("source_total_count"))
    moved = placed.join(after, "product_id", "left").select(
        "request_id", F.col("position").cast("int"), F.col("product_id").alias("source_product_id"),
        "to_branch_id", "quantity", "source_total_count", "clone_name", "clone_bill_format",
        F.col("quantity").alias("clone_total_count"),
        (F.col("_existing").isNull() & (F.col("request_id") == F.col("_first_request"))
         & (F.col("position") == F.col("_first_position"))).alias("clone_category_created"))
    new = store.change(products=stock_change(store.products, taken), product_categories=Change(fresh))
    return new.change(products=Change(clones)), moved, screened


def post_transfers(store: Store, requests: DataFrame,
                   available: DataFrame | None = None) -> tuple[Store, DataFrame]:
    """Move stock, then store transfer headers and lines (source product ids).

    Outcome columns: request_id, accepted, reason, transfer_id, units_moved,
    clones_created.
    """
    moved_store, moved, screened = move_stock(store, requests, available)
    accepted = screened.where(F.col("reason").isNull())
    per_request = moved.groupBy("request_id").agg(
        F.sum("quantity").cast("bigint").alias("_units"), F.count(F.lit(1)).alias("_clones"))
    ok = F.col("reason").isNull()
    outcomes = screened.join(per_request, "request_id", "left").select(
        "request_id", ok.alias("accepted"), "reason",
        F.when(ok, F.col("transfer_id")).alias("transfer_id"),
        F.when(ok, F.coalesce("_units", F.lit(0))).cast("bigint").alias("units_moved"),
        F.when(ok, F.coalesce("_clones", F.lit(0))).cast("int").alias("clones_created"))
    headers = accepted.select(
        F.col("transfer_id").alias("id"), F.col("actor_id").alias("transferred_by"),
        F.col("branch_id").alias("from_branch_id"), "to_branch_id",
        F.coalesce("description", F.lit("")).alias("description"),
        F.col("at").alias("created_at"), "company_id")
    lines = accepted.select("request_id", "transfer_id", F.posexplode("items").alias("pos", "item")) \
        .select(derived_id("transfer-line", "request_id", "pos").alias("id"),
                F.col("transfer_id").alias("product_transfers_id"),
                F.col("item.product_id").alias("product_id"),
                F.col("item.quantity").alias("quantity"))
    new = moved_store.change(transfers=Change(headers), transfer_products=Change(lines))
    return new, outcomes
