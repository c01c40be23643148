"""Remove passages that documents share, by content-defined chunks.

A gear hash rolls over the bytes of each text and ends a chunk wherever its
top bits are zero. The hash sees only the last 16 bytes, so the same passage is
cut at the same places wherever it stands, and an insertion shifts nothing
beyond the chunk it falls in. Chunks are then deduplicated by digest: the
smallest ``doc_id`` that has a chunk keeps it, in its first place there. Each
row counts as a document of its own: of rows with the same ``doc_id`` one comes
first, and those with a null ``doc_id`` come after all others. Of rows that are
equal in both ``doc_id`` and text, any one keeps the text.

Single chunks are short and may repeat by chance or as common phrases. So each
is compared together with the next one, and they go only in runs of
``LEAST_BYTES`` or more in which each pair overlaps the one before. Null and empty
texts have no chunks.

At either end of a shared passage the bytes up to the next cut stay: about 32 at
its start and 16 at its end, by chance more. Nearly all passages of 50 words are
still long enough between the cuts; a few are not, and stay whole.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.stored import stored
from kassa.llm.text import BYTE_VALUES, RunHashes, annotate, slices

ZERO_BITS = 4
LEAST_BYTES = 100
GEAR = (BYTE_VALUES >> np.uint64(48)).astype(np.uint16)
SEEN = 16
# Chunks that a sample of the documents shows to be frequent are spread over many tasks.
SAMPLE = 0.01
FREQUENT = 20
MOST_FREQUENT = 100_000
TASKS = 256


def edges(data: np.ndarray, offsets: np.ndarray, zero_bits: int = ZERO_BITS) -> np.ndarray:
    """Where chunks end, exclusive, in order; every text ends one."""
    gear = GEAR[data]
    for span in (1, 2, 4, 8):  # doubles the bytes that each hash has seen
        gear[span:] += gear[:-span] << np.uint16(span)
    end = np.zeros(len(data) + 1, dtype=bool)
    end[1:] = gear >> np.uint16(16 - zero_bits) == 0
    end[:-1] &= data & 0xC0 != 0x80  # never within a character
    for back in range(SEEN):  # the first hashes of a text have seen the one before
        at = offsets[:-1] + back
        end[at[at < offsets[1:]]] = False
    end[offsets[1:][np.diff(offsets) > 0]] = True
    return np.flatnonzero(end)


def _chunks(texts: pa.Array) -> list[pa.Array]:
    places, digests, counts = [], [], []
    for _, offsets, data in slices(texts):
        ends = edges(data, offsets)
        begin = np.concatenate(([0], ends[:-1])).astype(np.int64)[:len(ends)]
        owner = np.searchsorted(offsets, begin, side="right") - 1
        until = ends.copy()  # each with the next one of its text
        until[:-1] = np.where(owner[1:] == owner[:-1], ends[1:], ends[:-1])
        places.append((begin - offsets[owner]) << 32 | until - begin)
        digests.append(RunHashes(BYTE_VALUES[data])(begin, until).view(np.int64))
        counts.append(np.bincount(owner, minlength=len(offsets) - 1))
    join = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.int64)
    first = np.concatenate(([0], np.cumsum(join(counts)))).astype(np.int32)
    rows = pa.StructArray.from_arrays([pa.array(join(places), pa.int64()), pa.array(join(digests), pa.int64())], ["place", "digest"])
    return [pa.ListArray.from_arrays(pa.array(first), rows)]


def find_repeats(docs: DataFrame) -> DataFrame:
    """The documents (``id``, their ``doc_id`` or 0, and ``key``, a hash of it and
    their text) that have chunks found elsewhere too. ``repeats`` has a number
    for each: the byte where it starts, times 2 ** 32, plus its size, and below 0
    if the chunk is kept in another place. Rows equal in both are listed as one."""
    chunks = _digests(docs)
    order = [F.col("doc_id").isNull().alias("last"), F.col("doc_id"), F.col("key"), F.col("place")]
    firsts = stored(chunks.join(F.broadcast(_frequent(docs)), "digest", "left_semi").groupBy("digest").agg(
        F.min(F.struct(*order)).alias("first"), (F.count("*") > 1).alias("several")))
    # What is known of a frequent chunk goes along, so that its rows may go to any task.
    known = chunks.join(F.broadcast(firsts), "digest", "left").select(
        F.when(F.col("first").isNull(), F.col("digest")).otherwise(F.xxhash64("digest", F.pmod("key", F.lit(TASKS)))).alias("digest"),
        "doc_id", "key", "place", F.when(F.col("several"), F.when(F.struct(*order) == F.col("first"), 1).otherwise(2))
        .when(~F.col("several"), 0).alias("found"))
    same = Window.partitionBy("digest").orderBy(F.asc_nulls_last("doc_id"), "key", "place")
    usual = F.when(F.row_number().over(same) > 1, 2).when(F.lead("key").over(same).isNotNull(), 1).otherwise(0)
    placed = known.select("doc_id", "key", "place", F.coalesce("found", usual).alias("found")).where("found > 0")
    return placed.groupBy(_id(docs).alias("id"), "key").agg(
        F.collect_list(F.when(F.col("found") == 2, -F.col("place")).otherwise(F.col("place"))).alias("repeats"))


def _frequent(docs: DataFrame) -> DataFrame:
    """Digests of frequent chunks, fewer than ``MOST_FREQUENT``. They are only
    handled apart, so that a sample may tell which they are."""
    counts = stored(_digests(docs.sample(SAMPLE, 1)).groupBy("digest").agg(F.count("*").alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.where(F.col("n") > max(FREQUENT, total // MOST_FREQUENT)).select("digest")


def _digests(docs: DataFrame) -> DataFrame:
    """A row for each chunk of each text."""
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    return annotate(rows, _chunks, "chunks array<struct<place: long, digest: long>>", ["doc_id", "key"]).select(
        "document.doc_id", "document.key", F.inline("chunks"))


def _id(docs: DataFrame) -> F.Column:
    return F.coalesce("doc_id", F.lit(0).cast(docs.schema["doc_id"].dataType))


def remove_repeats(docs: DataFrame, *, least_bytes: int = LEAST_BYTES) -> DataFrame:
    """All documents: ``document`` (their columns) and, apart from it, ``kept``
    (the text without chunks kept elsewhere), ``n_bytes``, ``n_repeated`` (bytes
    in runs of repeated chunks, kept or not), ``n_removed`` and ``n_spans``
    (removed runs)."""
    found = find_repeats(docs.select("doc_id", "text"))
    rows = docs.select(F.struct("*").alias("document"), _id(docs).alias("id"), F.xxhash64("doc_id", "text").alias("key"))
    equal = Window.partitionBy("id", "key").orderBy("key")
    joined = rows.withColumn("copy", F.row_number().over(equal) > 1).join(found, ["id", "key"], "left").select("document", "repeats", "copy")
    fields = "kept string, n_bytes long, n_repeated long, n_removed long, n_spans long"
    schema = rows.select("document", F.expr(f"from_json('', '{fields}')").alias("of")).select("document", "of.*").schema

    def cut(batches):
        for batch in batches:
            documents = batch.column(0)
            columns = zip(*map(_cut, documents.field("text").to_pylist(), batch.column(1).to_pylist(), batch.column(2).to_pylist(),
                               repeat(least_bytes))) if len(batch) else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [documents, *[pa.array(c, t) for c, t in zip(columns, [pa.string()] + [pa.int64()] * 4, strict=True)]], schema.fieldNames())

    return joined.mapInArrow(cut, schema)


def _cut(text: str | None, repeats: list[int] | None, copy: bool, least_bytes: int) -> tuple:
    """What is left of a text; of a ``copy`` of another row, nothing that repeats."""
    data = (text or "").encode()
    if not repeats:
        return text, len(data), 0, 0, 0
    # Chunks of equal rows are listed for each; one of those places may be the one that stays.
    stays = set() if copy else {place for place in repeats if place > 0}
    repeated, extra = [], []
    for place in sorted(set(map(abs, repeats))):
        start, end = place >> 32, (place >> 32) + (place & 0xFFFFFFFF)
        _extend(repeated, start, end)
        if place not in stays:
            _extend(extra, start, end)
    repeated, extra = ([run for run in runs if run[1] - run[0] >= least_bytes] for runs in (repeated, extra))
    at = [0, *(end for _, end in extra)]
    kept = b"".join(data[i:j] for i, j in zip(at, [*(start for start, _ in extra), len(data)], strict=True))
    return kept.decode(), len(data), _total(repeated), _total(extra), len(extra)


def _extend(runs: list[list[int]], start: int, end: int) -> None:
    if runs and runs[-1][1] > start:
        runs[-1][1] = max(end, runs[-1][1])
    else:
        runs.append([start, end])


def _total(runs: list[list[int]]) -> int:
    return sum(end - start for start, end in runs)
