"""Daily totals kept up to date from streams, late entries included.

Every micro-batch is aggregated on its own (partial sums and counts per
group) and written as that batch's partial. The current totals are the
partials summed again, so an entry that arrives weeks late simply adds to
its old day; no entry is dropped for lateness and no watermark is needed.
Partials stay small (one row per group touched by the batch).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.columns import TENANT, method_or_uzs
from kassa.sources import schemas as S
from kassa.streaming.batches import file_stream, read_batches, run_available, write_batch

CASH_KEY = [*TENANT, "day", "payment_method"]
CASH_PARTIAL = T.StructType([
    T.StructField("company_id", T.StringType()), T.StructField("branch_id", T.StringType()),
    T.StructField("day", T.DateType()), T.StructField("payment_method", T.StringType()),
    T.StructField("entries", T.LongType()), T.StructField("income", T.DecimalType(38, 2)),
    T.StructField("expense", T.DecimalType(38, 2)),
])

SALES_KEY = [*TENANT, "bucket_date", "payment_method"]
SALES_PARTIAL = T.StructType([
    T.StructField("company_id", T.StringType()), T.StructField("branch_id", T.StringType()),
    T.StructField("bucket_date", T.DateType()), T.StructField("payment_method", T.StringType()),
    T.StructField("sales", T.LongType()), T.StructField("total_price", T.DecimalType(38, 2)),
])


def cash_partial(entries: DataFrame) -> DataFrame:
    """Per (tenant, day, method): entries, income and expense of a batch."""
    zero = F.lit(0).cast("decimal(38,2)")
    amount = F.col("amount")
    typ = F.col("transaction_type")
    return entries.where(F.col("transaction_date").isNotNull()).groupBy(
        *TENANT, F.to_date("transaction_date").alias("day"), method_or_uzs().alias("payment_method"),
    ).agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(F.sum(F.when(typ == "income", amount)), zero).cast("decimal(38,2)").alias("income"),
        F.coalesce(F.sum(F.when(typ == "expense", amount)), zero).cast("decimal(38,2)").alias("expense"),
    )


def merge_cash(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*CASH_KEY).agg(
        F.sum("entries").cast("bigint").alias("entries"),
        F.sum("income").cast("decimal(38,2)").alias("income"),
        F.sum("expense").cast("decimal(38,2)").alias("expense"))


def sales_partial(headers: DataFrame) -> DataFrame:
    """Per (tenant, day, method): number and total of a batch's sales."""
    return headers.where(F.col("created_at").isNotNull()).groupBy(
        *TENANT, F.to_date("created_at").alias("bucket_date"), method_or_uzs().alias("payment_method"),
    ).agg(F.count(F.lit(1)).alias("sales"),
          F.sum("total_sale_price").cast("decimal(38,2)").alias("total_price"))


def merge_sales(partials: DataFrame) -> DataFrame:
    return partials.groupBy(*SALES_KEY).agg(
        F.sum("sales").cast("bigint").alias("sales"),
        F.sum("total_price").cast("decimal(38,2)").alias("total_price"))


def stream_cash_totals(spark: SparkSession, source: str, work: str, *,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the ledger stream to the end of its input; return current totals."""
    stream = file_stream(spark, source, S.CASH_FLOW, max_files_per_trigger)
    run_available(stream, os.path.join(work, "checkpoint"),
                  lambda df, bid: write_batch(cash_partial(df), work, "partials", bid))
    return merge_cash(read_batches(spark, work, "partials", CASH_PARTIAL))


def stream_sale_statistics(spark: SparkSession, source: str, work: str, *,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the sale header stream to the end of its input; return daily totals."""
    stream = file_stream(spark, source, S.SALES, max_files_per_trigger)
    run_available(stream, os.path.join(work, "checkpoint"),
                  lambda df, bid: write_batch(sales_partial(df), work, "partials", bid))
    return merge_sales(read_batches(spark, work, "partials", SALES_PARTIAL))
