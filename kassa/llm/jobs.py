"""Runnable jobs ``(spark, data_dir)``: read the tables of a folder, run an
operator over all documents and return its figures for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm import (
    decontamination, fingerprints, language, manifest, near_duplicates, packing, quality, repeated_chunks, repeated_strings,
    secrets, similar_prints, toxicity, vector_codes)
from kassa.llm.learning import fold

BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _vocabulary(folder: str | None, name: str) -> str:
    """Path of a tokenizer's file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items."""
    docs, items = _read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark")
    found = decontamination.find_passages(docs, items, keep=["doc_id"])
    n_hit = decontamination.hit_words(F.col("hits"))
    return found.select(
        "document.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def secret_spans(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The secrets of each document: how many of each form, and where."""
    found = secrets.find_secrets(
        _read(spark, data_dir, "documents"), _vocabulary(tokenizer_dir, BYTE_RANKS), keep=["doc_id"])

    def listed(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "document.doc_id", *map(count, ("assign", "access", "hex")),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of the
    labelled ones; ``held_out`` marks the others."""
    docs = _read(spark, data_dir, "documents")
    held_out = fold(4) == 2
    languages = language.fit_languages(docs, docs.where(~held_out))
    found = language.tell_languages(docs, languages, keep=["doc_id"]).select("document.doc_id", "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, learnt from four fifths of the labelled
    ones; ``held_out`` marks the others."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    held_out = fold(5) == 0
    trees = quality.fit_quality(docs, labels.where(~held_out))
    found = quality.score_quality(docs, trees, keep=["doc_id"]).select("document.doc_id", "score")
    return _predicted(found, held_out)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, learnt from three quarters of the
    labelled ones; ``held_out`` marks the others."""
    docs, labels = _read(spark, data_dir, "documents"), _read(spark, data_dir, "labels")
    held_out = fold(4) == 2
    compressors = toxicity.fit_toxicity(docs, labels.where(~held_out))
    found = toxicity.score_toxicity(docs, compressors, keep=["doc_id"]).select("document.doc_id", "score")
    return _predicted(found, held_out)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document, and how near it stays to an edited
    text and to the next document."""
    return fingerprints.compare_with_next(_read(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document goes in training sequences of 1024 tokens."""
    return packing.pack(_read(spark, data_dir, "documents"), _vocabulary(tokenizer_dir, BYTE_RANKS))


def _predicted(found: DataFrame, held_out, threshold: float = 0.3) -> DataFrame:
    return found.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of each document, by shingles of four
    words, and whether it is the one that is kept."""
    groups = near_duplicates.group_near_duplicates(_read(spark, data_dir, "documents"), shingle_words=4)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without the passages that an earlier one has already."""
    found = repeated_chunks.remove_repeats(_read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("document.doc_id", "n_bytes", "n_repeated", "n_removed", "n_spans", F.col("kept").alias("text"))


def repeated_strings_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that are
    found more than once."""
    return repeated_strings.remove_repeated_strings(_read(spark, data_dir, "documents")).drop("kept")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle proof of each document, and whether it finds out documents
    that were changed: those with an even checksum of their id lose their line
    breaks before they are verified."""
    docs = _read(spark, data_dir, "documents")
    own = lambda text: manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    leaves = docs.select("source", "doc_id", own(F.col("text")).alias("leaf"), own(F.coalesce(tampered, "text")).alias("delivered"))
    found = manifest.proofs(leaves, "source", ["doc_id"])
    beside = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return found.select(
        "item.doc_id", "leaf", "subroot", "root", F.sha2(beside, 256).alias("proof_sha256"),
        manifest.fold(F.col("item.delivered"), F.col("path")).alias("folded_root")).withColumn(
            "verified", F.col("folded_root") == F.col("root"))


def similar_fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document, and the group of those that differ in
    at most three bits, directly or through others."""
    found = similar_prints.group_similar(_read(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as eight code bytes, with the error of the code and that
    of all embeddings with its label."""
    rows = _read(spark, data_dir, "embeddings")
    codebooks, coded = vector_codes.compress(rows)
    errors = coded.groupBy(F.col("item.label").alias("of")).agg(F.sum("error").alias("label_error"))
    entries = ",".join(str(x) for part in codebooks for entry in part for x in entry)
    return coded.join(errors, F.col("item.label").eqNullSafe(F.col("of"))).select(
        "item.vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.sha2(F.lit(entries), 256).alias("codebooks_sha256"))
