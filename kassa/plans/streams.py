"""Runnable streaming jobs over a raw export folder.

Each job reads its table as a file stream (with the declared schema) and
runs until the input available now is processed; its progress and output
live in a folder under the shared work folder, so a rerun resumes instead
of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kassa.sources.store import open_store, raw_path
from kassa.sources.workspace import job_folder
from kassa.streaming import ingest, postings, totals


def stream_cash_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.stream_cash_totals(spark, raw_path(data_dir, "cash_flow"),
                                     job_folder(spark, "stream_cash_totals", data_dir, grows=True))


def stream_sale_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals.stream_sale_statistics(spark, raw_path(data_dir, "sales"),
                                         job_folder(spark, "stream_sale_statistics", data_dir, grows=True))


def stream_ingest_sales_items(spark: SparkSession, data_dir: str) -> DataFrame:
    store = open_store(spark, data_dir)
    return ingest.stream_ingest_sales_items(
        spark, raw_path(data_dir, "sales_items"), store.sales, store.products,
        job_folder(spark, "stream_ingest_sales_items", data_dir, grows=True))


def stream_post_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return postings.stream_post_sales(spark, raw_path(data_dir, "sale_requests"), data_dir,
                                      job_folder(spark, "stream_post_sales", data_dir, grows=True))
