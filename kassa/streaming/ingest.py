"""Land sale lines from a stream into the lines table.

Repeated deliveries are dropped by Spark's streaming de-duplication on the
line id, whose state lives in the checkpoint, so a copy arriving in a later
micro-batch, or after a restart, is dropped too. Each new line is checked
against the headers and products (stream-static joins): good lines are
landed, bad ones go to quarantine with the rules they break.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.sources import schemas as S
from kassa.streaming.batches import file_stream, read_batches, run_available, write_batch

QUARANTINE = T.StructType([
    *S.SALES_ITEMS.fields,
    T.StructField("broken_rules", T.ArrayType(T.StringType())),
])


def check_lines(lines: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``broken_rules`` (names of the rules a line breaks)."""
    sales = headers.select(F.col("id").alias("sale_id"), F.col("company_id").alias("_sale_company"),
                           F.col("branch_id").alias("_sale_branch"), F.lit(True).alias("_sale"))
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_product")).distinct()
    joined = lines.join(sales, "sale_id", "left").join(known, "product_id", "left")
    rules = [
        F.when(F.col("_sale").isNull(), F.lit("unknown_sale")),
        F.when(F.col("_product").isNull(), F.lit("unknown_product")),
        F.when(~(F.col("quantity") > 0), F.lit("quantity_not_positive")),
        F.when(F.col("sale_price") < 0, F.lit("negative_price")),
        F.when(F.col("_sale").isNotNull()
               & ((F.col("branch_id") != F.col("_sale_branch"))
                  | (F.col("company_id") != F.col("_sale_company"))), F.lit("tenant_mismatch")),
    ]
    return joined.select(*S.SALES_ITEMS.fieldNames(),
                         F.filter(F.array(*rules), lambda r: r.isNotNull()).alias("broken_rules"))


def stream_ingest_sales_items(spark: SparkSession, source: str, headers: DataFrame,
                              products: DataFrame, work: str, *,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Land the line stream; returns the landed table."""
    stream = file_stream(spark, source, S.SALES_ITEMS, max_files_per_trigger).dropDuplicates(["id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = check_lines(batch, headers, products).persist()
        write_batch(checked.where(F.size("broken_rules") == 0).drop("broken_rules"),
                    work, "landed", batch_id)
        write_batch(checked.where(F.size("broken_rules") > 0), work, "quarantine", batch_id)
        checked.unpersist()

    run_available(stream, os.path.join(work, "checkpoint"), handle)
    return read_batches(spark, work, "landed", S.SALES_ITEMS)


def quarantined_lines(spark: SparkSession, work: str) -> DataFrame:
    """Lines refused by the ingest, each once, with their broken rules."""
    return read_batches(spark, work, "quarantine", QUARANTINE)
