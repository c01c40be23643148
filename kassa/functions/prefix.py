"""Running totals that stay parallel when one key is very hot.

A plain ``sum() over (partition by key order by seq)`` sends every row of a
key to one task; when one product is on a tenth of all sale lines that task
holds a tenth of the data. Here the order is cut into buckets (a monotone
function of the order, such as ``seq div 65536`` or the day): each
``(key, bucket)`` is summed with partial aggregation, the bucket sums are
turned into offsets with a window over that small table, and rows are then
summed only within their own ``(key, bucket)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEQ_BUCKET_WIDTH = 1 << 16


def seq_bucket(col: str = "seq", width: int = SEQ_BUCKET_WIDTH) -> Column:
    """Bucket of a long arrival number."""
    return F.floor(F.col(col) / F.lit(width)).cast("long")


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  value: str, bucket: Column, *, out: str = "running") -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``keys`` up to
    and including this row in ``order``.

    ``order`` must be a total order within a key and ``bucket`` must never
    decrease along it.
    """
    keys = list(keys)
    staged = df.withColumn("_bucket", bucket)
    bucket_sums = staged.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_bucket_sum"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = bucket_sums.select(
        *keys, "_bucket",
        F.coalesce(F.sum("_bucket_sum").over(before), F.lit(0)).alias("_offset"),
    )
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    summed = staged.withColumn("_within", F.sum(value).over(within))
    return (
        summed.join(offsets, [*keys, "_bucket"], "inner")
        .withColumn(out, F.col("_offset") + F.col("_within"))
        .drop("_bucket", "_offset", "_within")
    )
