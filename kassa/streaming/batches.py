"""Exactly-once micro-batch output for file streams.

Each micro-batch writes its result into its own attempt folder,
``<root>/<table>/batch=<id>-<attempt>``. Spark's checkpoint guarantees a
batch id always covers the same input files, so a batch re-run after a
stop produces the same rows; readers keep one finished attempt per batch, so
nothing is counted twice, a half-written attempt is never read, and nothing is
deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BATCH = "batch"


def batch_folder(root: str, table: str, batch_id: int) -> str:
    """A new attempt folder for one micro-batch's rows of ``table``."""
    return os.path.join(root, table, f"{BATCH}={batch_id:012d}-{uuid.uuid4().hex}")


def write_batch(df: DataFrame, root: str, table: str, batch_id: int) -> None:
    df.write.mode("errorifexists").parquet(batch_folder(root, table, batch_id))


def read_batches(spark: SparkSession, root: str, table: str, schema: T.StructType) -> DataFrame:
    """All rows written for ``table``, one finished attempt per micro-batch.

    Spark adds ``_SUCCESS`` to a folder once all its files are in place."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(os.path.join(root, table, f"{BATCH}=*", "_SUCCESS"))
    fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    attempts: dict[str, str] = {}
    for status in fs.globStatus(done) or []:
        folder = str(status.getPath().getParent())
        attempts.setdefault(os.path.basename(folder).split("-")[0], folder)
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*attempts.values())


def run_available(stream: DataFrame, checkpoint: str,
                  handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now, in micro-batches, then stop.

    Progress is kept in ``checkpoint``; a rerun resumes after the last
    committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def file_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema, oldest files first.

    ``path`` is a folder that receives new files, or one file, which is then
    picked out of its folder by name.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
