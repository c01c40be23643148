"""Runnable change jobs: apply a batch of requests and publish a snapshot.

A change job reads the store (the latest published snapshot of the job, or
the raw export on the first run), applies one operator to the requests not
yet decided, and publishes what changed together with the outcomes as a new
snapshot. Rows that did not change are referenced, not rewritten. Jobs that are
given the same ``store_dir`` work on one store: a sale posted there can be voided
and reported there.
Because new row ids derive from request ids and decided requests are
skipped, a rerun after a stop never applies a request twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import catalog, change_log, lineage, merging, purchases, replay, sales, stock, transfers
from kassa.sources.store import (
    Store, current_snapshot, open_snapshot, open_store, publish_store, raw_manifest, read_raw,
    read_snapshot_table, snapshot_manifest,
)
from kassa.sources.workspace import job_folder, shared_root

Operate = Callable[[Store, DataFrame], tuple[Store, DataFrame]]
OUTCOMES = "outcomes"
MERGED, MERGED_GROUPS = "merged_products", "merged_groups"


def run_batch(spark: SparkSession, data_dir: str, job: str, requests: DataFrame,
              operate: Operate, columns: Sequence[str], *, key: str | tuple[str, str] = "request_id",
              root: str | None = None) -> DataFrame:
    """Apply ``operate`` to the undecided requests and publish the result.

    ``root`` is the folder of the store. Jobs that share one see each other's
    changes; by default each job has its own. ``key`` names the request column
    that identifies a request, or a pair (request column, outcome column) when
    the outcome names it differently. Returns the outcomes of every request of
    this job decided so far (this run and earlier runs), restricted to
    ``columns``.
    """
    request_key, outcome_key = (key, key) if isinstance(key, str) else key
    root = root or job_folder(spark, job, data_dir)
    kept = f"{OUTCOMES}-{job}"
    previous = current_snapshot(spark, root)
    store = open_snapshot(spark, previous) if previous else open_store(spark, data_dir)
    manifest = snapshot_manifest(spark, previous) if previous else raw_manifest(data_dir)
    done = read_snapshot_table(spark, previous, kept) if previous else None
    if done is not None:
        requests = requests.join(done.select(F.col(outcome_key).alias(request_key)), request_key, "left_anti")
        if requests.isEmpty():
            return done.select(*columns)
    new_store, outcomes = operate(store, requests)
    folder = publish_store(spark, root, new_store, manifest, {kept: outcomes})
    return read_snapshot_table(spark, folder, kept).select(*columns)


def _table_change(table: str, change: Callable[[Store, DataFrame], tuple[DataFrame, DataFrame]]) -> Operate:
    """Wrap a one-table change ``(store, requests) -> (table, outcomes)``."""
    def operate(store: Store, requests: DataFrame) -> tuple[Store, DataFrame]:
        new_table, outcomes = change(store, requests)
        return store.replace(**{table: new_table}), outcomes
    return operate


def publish_table_change(spark: SparkSession, data_dir: str, job: str, table: str,
                         change: Callable[[Store, DataFrame], tuple[DataFrame, DataFrame]],
                         requests: DataFrame, columns: Sequence[str], *,
                         key: str | tuple[str, str] = "request_id") -> DataFrame:
    """Run a one-table catalogue, stock or ledger change as a published batch."""
    return run_batch(spark, data_dir, job, requests, _table_change(table, change), columns, key=key)


def _requests_of(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_raw(spark, data_dir, "doc_requests").where(F.col("kind") == kind)


# ------------------------------------------------------------------- jobs

def post_sales(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Post the sale request log."""
    return run_batch(
        spark, data_dir, "post_sales", read_raw(spark, data_dir, "sale_requests"), sales.post_sales,
        ["request_id", "accepted", "sale_id", "total_sale_price", "line_count", "stock_applied"], root=store_dir)


def void_sales(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply the sale void requests of the document request log."""
    return run_batch(
        spark, data_dir, "void_sales", _requests_of(spark, data_dir, "void_sale"), sales.void_sales,
        ["request_id", "accepted", "sale_id", "refund_amount", "units_restored", "line_count"], root=store_dir)


def post_purchases(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Post the purchase requests of the document request log."""
    return run_batch(
        spark, data_dir, "post_purchases", _requests_of(spark, data_dir, "purchase"),
        purchases.post_purchases,
        ["request_id", "accepted", "purchase_id", "total_cost", "line_count", "units_added"], root=store_dir)


def void_purchases(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply the purchase void requests of the document request log."""
    return run_batch(
        spark, data_dir, "void_purchases", _requests_of(spark, data_dir, "void_purchase"),
        purchases.void_purchases,
        ["request_id", "accepted", "purchase_id", "income_amount", "units_removed"], root=store_dir)


def post_transfers(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply the transfer requests of the document request log."""
    return run_batch(
        spark, data_dir, "post_transfers", _requests_of(spark, data_dir, "transfer"),
        transfers.post_transfers,
        ["request_id", "accepted", "transfer_id", "units_moved", "clones_created"], root=store_dir)


def merge_cloned_products(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Post the transfer requests, then merge the copies of products that transfers
    leave in a branch. One row per merged product of the last merge that found any.

    The store keeps a table ``merged_products`` from every removed product id to the
    one that took its place."""
    root = store_dir or job_folder(spark, "merge_cloned_products", data_dir)
    post_transfers(spark, data_dir, root)
    merge_products(spark, root)
    return read_snapshot_table(spark, current_snapshot(spark, root), MERGED_GROUPS).select(
        *merging.SAME, "copies", "total_count", "lines")


def merge_products(spark: SparkSession, root: str) -> None:
    """Merge product copies in the store at ``root``. Where there are none, nothing
    is written but the empty tables of a first run."""
    previous = current_snapshot(spark, root)
    store, merged, groups = merging.merge_copies(open_snapshot(spark, previous))
    earlier = read_snapshot_table(spark, previous, MERGED)
    if earlier is not None:
        if merged.isEmpty():
            return
        merged = merging.follow_merges(earlier, merged)
    publish_store(spark, root, store, snapshot_manifest(spark, previous), {}, {MERGED: merged, MERGED_GROUPS: groups})


def apply_change_requests(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Apply the log of catalogue, stock, document and ledger changes. Voids of
    receipts belong to the sale requests and are left to them."""
    requests = read_raw(spark, data_dir, "change_requests").where(~F.col("kind").eqNullSafe("void_receipt"))
    return run_batch(spark, data_dir, "apply_change_requests", requests, change_log.apply_changes,
                     ["request_id", "kind", "accepted", "name", "total_count"], root=store_dir)


def move_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move stock for the transfer requests; one row per moved item."""
    def operate(store: Store, requests: DataFrame) -> tuple[Store, DataFrame]:
        new_store, moved, screened = transfers.move_stock(store, requests)
        # Outcomes keep every decided request; rejected ones carry no item.
        decided = screened.select("request_id", "reason").join(moved, "request_id", "left")
        return new_store, decided

    columns = ["request_id", "position", "source_product_id", "to_branch_id", "quantity",
               "source_total_count", "clone_name", "clone_bill_format", "clone_total_count",
               "clone_category_created"]
    out = run_batch(spark, data_dir, "move_stock", _requests_of(spark, data_dir, "transfer"),
                    operate, ["reason", *columns])
    return out.where(F.col("reason").isNull() & F.col("position").isNotNull()).select(*columns)


def price_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every sale request (no stock, no store change)."""
    return sales.price_sales(read_raw(spark, data_dir, "sale_requests"))


def price_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every purchase request (no store change)."""
    return purchases.price_purchases(_requests_of(spark, data_dir, "purchase"))


def check_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether stored stock covers each sale request's basket on its own."""
    baskets = sales.once_per_request(read_raw(spark, data_dir, "sale_requests"))
    return stock.check_stock(open_store(spark, data_dir), baskets)


def get_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored balance of every product named in the sale requests."""
    requested = read_raw(spark, data_dir, "sale_requests").select(
        F.explode("items").alias("item")).select(F.col("item.product_id").alias("product_id"))
    return stock.get_stock_levels(open_store(spark, data_dir), requested)


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold, bought and moved out per product next to its balance."""
    return stock.stock_movements(open_store(spark, data_dir))


def stock_as_of(spark: SparkSession, data_dir: str, moment: str = "2026-06-30 23:59:59") -> DataFrame:
    """Each product's balance at a past moment, rebuilt from documents since."""
    return stock.stock_as_of(open_store(spark, data_dir), moment)


def list_categories(spark: SparkSession, data_dir: str, name: str = "i", limit: int = 3,
                    page: int = 2) -> DataFrame:
    """Second page of three categories per branch whose name contains "i"."""
    return catalog.list_categories(open_store(spark, data_dir), name=name, limit=limit, page=page)


def list_products(spark: SparkSession, data_dir: str, low_stock: int = 5, limit: int = 50,
                  page: int = 1) -> DataFrame:
    """First page of each branch's products with at most five in stock."""
    return catalog.list_products(open_store(spark, data_dir), low_stock=low_stock, limit=limit,
                                 page=page)


def transfer_clone_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every product cloned by a transfer to its original product."""
    return lineage.transfer_clone_lineage(
        read_raw(spark, data_dir, "clone_sources"), read_raw(spark, data_dir, "products"))


def replay_requests_sequential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply both request logs one request at a time in arrival order; publish
    the documents, ledger entries and products after the last request with
    the outcome of every request."""
    shared_root(spark)
    store = open_store(spark, data_dir)
    sale_requests = read_raw(spark, data_dir, "sale_requests")
    doc_requests = read_raw(spark, data_dir, "doc_requests")
    outcomes, balances = replay.replay_sequential(spark, store, sale_requests, doc_requests)
    after = replay.apply_replay(store, outcomes, balances, sale_requests, doc_requests)
    folder = publish_store(spark, job_folder(spark, "replay_requests_sequential", data_dir), after, raw_manifest(data_dir),
                           {OUTCOMES: outcomes})
    return read_snapshot_table(spark, folder, OUTCOMES).select(
        "request_id", "kind", "accepted", "stock_applied")
