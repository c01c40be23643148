"""Materialise an intermediate result once.

Change jobs write several tables from the same decisions. Checkpointing
the decisions to the shared checkpoint folder computes them once, cuts the
lineage, and lets every table write start from the stored rows; a lost
executor does not force the whole plan to be recomputed.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kassa.sources.workspace import shared_root


def materialize(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the shared folder: compressed, read
    by column, and safe from the loss of an executor."""
    path = f"{shared_root(df.sparkSession)}/stored-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def together(spark: SparkSession, *steps: Callable[[], Any], at_once: int = 5) -> list[Any]:
    """Run steps that do not need each other at the same time; their results in
    order. Small jobs spend most of their time on planning and on their last
    tasks, which leaves room for others. If a step fails, so does this."""
    shared_root(spark)
    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        return [step.result() for step in running]
