"""Runnable lookups and paged lists over a raw export folder.

Defaults are the questions a back office asks daily: November 2026 sales
with bread ("non") lines, restock purchases of November 2026, outbound
transfers of shampoo-like ("sh") products, and June 2026 expenses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import documents
from kassa.sources.store import open_store, read_raw


def _void_targets(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_raw(spark, data_dir, "doc_requests").where(F.col("kind") == kind).select(
        F.col("doc_id").alias("id"), "company_id", "branch_id")


def get_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales that void requests name, with their lines."""
    return documents.get_sales(open_store(spark, data_dir), _void_targets(spark, data_dir, "void_sale"))


def get_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchases that void requests name, with their lines."""
    return documents.get_purchases(open_store(spark, data_dir),
                                   _void_targets(spark, data_dir, "void_purchase"))


def list_sales(spark: SparkSession, data_dir: str, start: str = "2026-11-01",
               end: str = "2026-11-30", product_name: str = "non", limit: int = 20,
               page: int = 1) -> DataFrame:
    return documents.list_sales(open_store(spark, data_dir), start=start, end=end,
                                product_name=product_name, limit=limit, page=page)


def list_purchases(spark: SparkSession, data_dir: str, description: str = "RESTOCK",
                   created_at_text: str = "2026-11", limit: int = 10, page: int = 1) -> DataFrame:
    return documents.list_purchases(open_store(spark, data_dir), description=description,
                                    created_at_text=created_at_text, limit=limit, page=page)


def list_transfers(spark: SparkSession, data_dir: str, product_name: str = "  sh ",
                   limit: int = 10, page: int = 1) -> DataFrame:
    return documents.list_transfers(open_store(spark, data_dir), product_name=product_name,
                                    limit=limit, page=page)


def list_cash_flow(spark: SparkSession, data_dir: str, start: str = "2026-06-01 00:00:00",
                   end: str = "2026-06-30 00:00:00", description: str = "a",
                   transaction_type: str = "expense", limit: int = 25, page: int = 1) -> DataFrame:
    return documents.list_cash_flow(open_store(spark, data_dir), start=start, end=end,
                                    description=description, transaction_type=transaction_type,
                                    limit=limit, page=page)
