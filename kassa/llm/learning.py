"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fold(folds: int) -> F.Column:
    """Number of the fold that a document belongs to, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``label`` and ``text`` of at most ``rows`` documents for each label,
    the same ones in every run, and ``weight``, how many labelled documents each
    stands for. ``labels`` has ``doc_id`` and the label;
    documents without one, or without text, are left out. Only ids and labels
    are ranked, of each label about twice as many as are taken: those with the
    smallest hashes. The ids sent to the tasks are bounded by ``rows``."""
    known = labels.select("doc_id", F.col(label).alias("label"), F.xxhash64("doc_id").alias("hash")).where(
        "doc_id is not null and label is not null")
    sizes = known.groupBy("label").agg(F.count("*").alias("n"))  # a row for each class
    place = (F.col("hash") / F.lit(2.0 ** 64) + 0.5) * F.col("n")
    order = Window.partitionBy("label").orderBy("hash", "doc_id")
    chosen = (
        known.join(F.broadcast(sizes), "label").where(place <= 2 * rows + 50)
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows)
        .select("doc_id", "label", (F.col("n") / F.least("n", F.lit(rows))).alias("weight")))
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("label", "text", "weight")


def odds_ratio(positive: np.ndarray, weight: np.ndarray) -> float:
    """The odds of a positive label among all labelled documents, as a multiple
    of those in the sample; 1 if the sample has one kind only."""
    if positive.all() or not positive.any():
        return 1.0
    return float(weight[positive].mean() / weight[~positive].mean())
