"""Prepare a corpus for training: from a table of documents to packed sequences.

``STAGES`` are applied in order. Each takes ``(spark, docs, sf_dir)`` and
returns the documents that it keeps, with the columns of ``documents``; the
last one returns the places of their pieces in training sequences. ``run``
writes the result of each stage and reads it again for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm import decontamination, language, near_duplicates, packing, secrets
from kassa.llm.jobs import BYTE_RANKS
from kassa.llm.stored import stored

LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without words, and those of which no language is likely.

    Languages are learnt from the documents' own ``lang``. If none can be, as
    when it is null everywhere, every document that has a letter is kept."""
    languages = language.fit_languages(docs, docs)
    if not languages.names:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    told = language.tell_languages(docs, languages)
    return told.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_SCORE)).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of the benchmark."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials by a mark, and count the characters anew."""
    clean = secrets.redact_secrets(docs, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 1024, with the tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], BYTE_RANKS), with_ids=True)


STAGES = [
    ("language ID", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
