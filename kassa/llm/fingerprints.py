"""Fingerprint documents so that similar texts get similar bits.

Each word pair of a text, and each longer word, is hashed; every hash bit votes
for or against the same bit of the fingerprint with the weight of its term, and
the sign of the sum decides. The share of bits in which two fingerprints differ
tells the angle between the texts' term weights.

``near_pairs`` finds all fingerprints within a Hamming radius: their bits are
cut into blocks, and two that differ in at most ``radius`` bits agree in all
but ``radius`` blocks, so one table for each choice of blocks brings them
together.

Equal texts have equal fingerprints. A null text is empty; texts without a
word have the fingerprint 0.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.text import BYTE_VALUES, LOWER, RunHashes, bounded, mix, slices, words

BITS = 128
SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
BUCKETS_PER_TASK = 8

_SIGNS = (np.arange(256)[:, None] >> np.arange(8) & 1) * 2.0 - 1


def fingerprints(texts: pa.Array, bits: int = BITS) -> np.ndarray:
    """One row of ``bits / 8`` bytes for each text."""
    found = [np.zeros((0, bits // 8), dtype=np.uint8)]
    for _, offsets, data in slices(texts):
        n = len(offsets) - 1
        low = LOWER[data]
        starts, ends, owner = words(low, offsets, ~SPACE)
        hashes = RunHashes(BYTE_VALUES[low])(starts, ends)
        pair = np.flatnonzero(owner[1:] == owner[:-1])
        terms = np.concatenate((hashes, mix(hashes[pair] * np.uint64(3) + hashes[pair + 1])))
        # Long words are rare ones; short ones say little about a text.
        weights = np.concatenate((np.clip((ends - starts) - 4, 0.05, 4) / 4, np.ones(len(pair))))
        at = np.concatenate((owner, owner[pair])) * 256
        rows = np.empty((n, bits // 8), dtype=np.uint8)
        for block in range(bits // 64):
            value = mix(terms + np.uint64(block * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
            for byte in range(8):
                part = (value >> np.uint64(8 * byte) & np.uint64(255)).astype(np.int64)
                votes = np.bincount(at + part, weights, n * 256).reshape(n, 256) @ _SIGNS
                rows[:, block * 8 + byte] = np.packbits(votes > 1e-9, axis=1)[:, 0]
        found.append(rows)
    return np.concatenate(found)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated cosine between the term weights of two texts, 0 at least."""
    return np.clip(np.cos(np.pi * np.bitwise_count(a ^ b).sum(1) / (8 * a.shape[1])), 0, 1)


def near_pairs(prints: DataFrame, radius: int, *, spare: int = 2) -> DataFrame:
    """Pairs ``a < b`` of different fingerprints (column ``fingerprint``, lower-case
    hexadecimal) at most ``radius`` bits apart, with their ``distance``. Join them
    to the documents to see whose they are. Nulls are left out.

    Fingerprints are cut into ``radius + spare`` blocks, of which any pair in
    reach shares ``spare``; more spare blocks make longer keys and more tables."""
    distinct = prints.select("fingerprint").where("fingerprint is not null").distinct()
    blocks = radius + spare
    size, digits = F.char_length("fingerprint"), range(blocks)
    edge = lambda i: F.floor(size * i / blocks).cast("int")
    part = [F.substring("fingerprint", edge(i) + 1, edge(i + 1) - edge(i)) for i in digits]
    keys = [F.concat(F.lit(f"{n}:"), *[part[i] for i in chosen]) for n, chosen in enumerate(combinations(digits, spare))]
    keyed = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    a, b = keyed.select(F.col("fingerprint").alias("a"), "key"), keyed.select(F.col("fingerprint").alias("b"), "key")
    words_of = lambda c: [F.conv(F.substring(c, 8 * i + 1, 8), 16, 10).cast("long") for i in range(BITS // 32)]
    distance = sum(F.bit_count(x.bitwiseXOR(y)) for x, y in zip(words_of("a"), words_of("b"), strict=True))
    return (a.join(b, "key").where(F.col("a") < F.col("b")).where(distance <= radius)
            .select("a", "b", distance.alias("distance")).distinct())


def compare_with_next(docs: DataFrame, *, bits: int = BITS) -> DataFrame:
    """How the fingerprint of each text stands an edit: per document its
    ``n_chars``, the ``edited_sha256`` of the text whose second half is replaced
    by the start of the next document (by ``doc_id``; the first follows the
    last), both fingerprints, and their likeness: ``near_edited`` to the edited
    text, ``near_next`` to the next document. A null ``doc_id`` comes first;
    documents with the same one are ordered by their texts."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copies, ids, texts = [], [], []
        for batch in batches:
            for part in bounded(batch):
                copies += part.column(0).to_pylist()
                ids += part.column(1).to_pylist()
                texts += part.column(2).to_pylist()
                yield _compared(ids, texts, copies, bits)
                copies, ids, texts = copies[-1:], ids[-1:], texts[-1:]

    return _with_followers(docs).mapInArrow(
        compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def _compared(ids: list, texts: list, copies: list, bits: int) -> pa.RecordBatch:
    """Rows for all but the last text, each compared with the one after it;
    copies only serve the text before them."""
    own = [i for i in range(len(ids) - 1) if not copies[i]]
    edited = []
    for i in own:
        half = len(texts[i]) // 2
        edited.append(texts[i][:len(texts[i]) - half] + texts[i + 1][:half])
    prints = fingerprints(pa.array(texts, pa.large_string()), bits)
    changed = fingerprints(pa.array(edited, pa.large_string()), bits)
    at = np.array(own, dtype=np.int64)
    return pa.RecordBatch.from_arrays([
        pa.array([ids[i] for i in own], pa.int64()), pa.array([len(texts[i]) for i in own], pa.int64()),
        pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
        pa.array([row.tobytes().hex() for row in prints[at]], pa.string()), pa.array([row.tobytes().hex() for row in changed], pa.string()),
        pa.array(likeness(prints[at], changed)), pa.array(likeness(prints[at], prints[at + 1]))],
        ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def _with_followers(docs: DataFrame) -> DataFrame:
    """The documents in order within buckets of neighbouring ids, each bucket
    ended by a copy of the document that follows it. The texts are shuffled
    once; the driver sees two numbers a bucket."""
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    buckets = BUCKETS_PER_TASK * tasks
    cuts = docs.agg(F.percentile_approx("doc_id", [i / buckets for i in range(1, buckets)], 20 * buckets)).first()[0]
    cuts = sorted(set(cuts or []))
    placed = docs.withColumn("bucket", _place(F.coalesce("doc_id", F.lit(-(1 << 63))), cuts))
    order = F.struct("doc_id", F.xxhash64("text").alias("hash"))
    firsts = placed.groupBy("bucket").agg(F.min(order).alias("first")).orderBy("bucket").collect()
    if not firsts:
        return placed.select(F.lit(False).alias("copy"), "doc_id", "text")
    before = {firsts[i]["bucket"]: firsts[i - 1]["bucket"] for i in range(len(firsts))}
    first = spark.createDataFrame(
        [(row["bucket"], row["first"]["doc_id"], row["first"]["hash"], before[row["bucket"]]) for row in firsts],
        "bucket int, id long, hash long, before int")
    copies = placed.join(F.broadcast(first), "bucket").where(
        F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("hash"))).dropDuplicates(["bucket"])
    return (placed.select("bucket", F.lit(False).alias("copy"), "doc_id", "text")
            .union(copies.select("before", F.lit(True), "doc_id", "text"))
            .repartition(tasks, "bucket").sortWithinPartitions("bucket", "copy", "doc_id", F.xxhash64("text"))
            .select("copy", "doc_id", "text"))


def _place(value, cuts: list[int]) -> F.Column:
    """Number of ``cuts`` (sorted) up to ``value``, by bisection."""
    if not cuts:
        return F.lit(0)
    depth = len(cuts).bit_length()
    table = F.lit(cuts + [(1 << 63) - 1] * ((1 << depth) - len(cuts)))
    step = lambda low, size: F.when(F.element_at(table, low + size) <= value, low + size).otherwise(low)
    return F.aggregate(F.lit([1 << i for i in reversed(range(depth))]), F.lit(0), step)
