"""Post sale requests continuously as they arrive.

Each micro-batch is posted with the batch rules of ``post_sales`` and
published as a new store snapshot. What decides ``stock_applied`` is the
running demand of accepted sales per product against the balances at the
start; the stream carries the limit each product has left (its starting
balance minus the demand of every accepted sale so far, covered or not) in
a ``stock_left`` table of the snapshot, so micro-batch boundaries never
change an outcome. Requests already decided are skipped, so a request
delivered twice, or a batch replayed after a restart, is posted once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import sales
from kassa.sources import schemas as S
from kassa.sources.store import (
    current_snapshot, open_snapshot, open_store, publish_store, raw_manifest, read_snapshot_table,
    snapshot_manifest,
)
from kassa.streaming.batches import file_stream, run_available

OUTCOMES = "outcomes"
STOCK_LEFT = "stock_left"
COLUMNS = ["request_id", "accepted", "sale_id", "total_sale_price", "line_count", "stock_applied"]


def post_batch(spark: SparkSession, data_dir: str, root: str, batch: DataFrame) -> None:
    """Post one micro-batch of sale requests and publish the new snapshot."""
    previous = current_snapshot(spark, root)
    if previous:
        store = open_snapshot(spark, previous)
        manifest = snapshot_manifest(spark, previous)
        done = read_snapshot_table(spark, previous, OUTCOMES)
        left = read_snapshot_table(spark, previous, STOCK_LEFT)
        batch = batch.join(done.select("request_id"), "request_id", "left_anti")
    else:
        store = open_store(spark, data_dir)
        manifest = raw_manifest(data_dir)
        left = None
    if batch.isEmpty():
        return
    current = store.products.select(F.col("id").alias("product_id"),
                                    F.coalesce("total_count", F.lit(0)).cast("bigint").alias("_now"))
    if left is None:
        available = current.select("product_id", F.col("_now").alias("available"))
    else:
        available = current.join(left, "product_id", "left").select(
            "product_id", F.coalesce("available", "_now").alias("available"))
    new_store, outcomes = sales.post_sales(store, batch, available=available)
    demand = sales.sale_demand(batch).join(
        outcomes.where("accepted").select("request_id"), "request_id", "left_semi"
    ).groupBy("product_id").agg(F.sum("quantity").alias("_taken"))
    touched = demand.select("product_id")
    if left is not None:
        touched = touched.unionByName(left.select("product_id")).distinct()
    new_left = touched.join(available, "product_id", "inner").join(demand, "product_id", "left") \
        .select("product_id", (F.col("available") - F.coalesce("_taken", F.lit(0)))
                .cast("bigint").alias("available"))
    publish_store(spark, root, new_store, manifest, {OUTCOMES: outcomes}, {STOCK_LEFT: new_left})


def stream_post_sales(spark: SparkSession, source: str, data_dir: str, work: str, *,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Post the request stream to the end of its input; return all outcomes."""
    root = os.path.join(work, "store")
    stream = file_stream(spark, source, S.SALE_REQUESTS, max_files_per_trigger)
    run_available(stream, os.path.join(work, "checkpoint"),
                  lambda batch, batch_id: post_batch(spark, data_dir, root, batch))
    folder = current_snapshot(spark, root)
    if folder is None:
        return spark.createDataFrame([], "request_id string, accepted boolean, sale_id string, "
                                         "total_sale_price decimal(15,2), line_count int, "
                                         "stock_applied boolean")
    return read_snapshot_table(spark, folder, OUTCOMES).select(*COLUMNS)
