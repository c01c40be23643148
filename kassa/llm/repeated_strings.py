"""Remove every byte that lies in a long string found more than once.

The work of a suffix array, kept to what strings of ``length`` bytes need.
Instead of all suffixes, a sample is sorted first: of the shorter strings within
each window of ``length`` bytes, the one with the smallest hash. Like a
difference cover, it meets any two equal windows at the same offset, but it
takes one position in a hundred.

A sampled string names the windows around it. Windows whose name is unique are
unique. Where the text around a name, which spans all its windows, is found
again whole, they all repeat. Only what remains, names in different
surroundings, needs its windows ranked one by one: by the hash of their
``length`` bytes, equal prefixes coming together.

Texts are UTF-8 bytes, a null text is empty, and strings never span documents.
Removal is judged on the input: of two copies both go. ``doc_id`` must be
unique and not null; rows that share one are cut alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.stored import join_few, stored
from kassa.llm.text import BYTE_VALUES, RunHashes, annotate, slices

LENGTH = 400


def remove_repeated_strings(docs: DataFrame, *, length: int = LENGTH) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (maximal removed runs), ``kept_sha256`` and ``kept``, the remaining bytes if
    any were removed, else null."""
    docs = docs.select("doc_id", "text")
    spans = stored(find_repeated_strings(docs, length=length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_cut(text, runs) for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = pa.int64(), pa.int64(), pa.string(), pa.binary()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, kinds)], ["id", "n_removed", "n_spans", "kept_sha256", "kept"])

    changed = join_few(docs, spans, "doc_id", "size(spans)").select("doc_id", "text", "spans").mapInArrow(
        cut, "id long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    whole = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha256"))
    none = F.lit(0).cast("long")
    return whole.join(changed, F.col("doc_id") == F.col("id"), "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"), "kept")


def find_repeated_strings(docs: DataFrame, *, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and ``spans`` (``start`` and ``end`` in bytes, in order and
    apart) of the documents with a string of ``length`` bytes that also starts
    elsewhere."""
    sampled = annotate(
        docs, lambda texts: _sample(texts, length),
        "names array<struct<start: int, windows: int, name: long, around: long>>", ["doc_id"]).select("document.doc_id", F.inline("names"))
    variants = stored(sampled.groupBy("name", "around").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first")))
    mixed = variants.groupBy("name").agg(F.count("*").alias("variants")).where("variants > 1").select("name", F.lit(True).alias("mixed"))
    open_ = variants.join(mixed, "name", "left").where("copies > 1 or mixed")
    found = stored(sampled.join(open_, ["name", "around"]).select(
        "doc_id", "start", "windows", (F.col("copies") > 1).alias("settled"),
        (F.col("mixed").isNotNull() & (F.col("doc_id") == F.col("first"))).alias("ranked")))

    ranges = stored(found.where("ranked").groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "settled")).alias("ranges")))
    windows = docs.join(ranges, "doc_id").select("doc_id", "text", "ranges").mapInArrow(
        lambda batches: _rank(batches, length), "doc_id long, start int, settled boolean, rank long")
    equal = windows.groupBy("rank").agg(F.count("*").alias("n")).where("n > 1").select("rank")
    alone = windows.where("not settled").join(equal, "rank").select("doc_id", "start", F.lit(1).alias("windows"))
    repeated = found.where("settled").select("doc_id", "start", "windows").union(alone).groupBy("doc_id").agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))
    return repeated.mapInArrow(
        lambda batches: _merge(batches, length), "doc_id long, spans array<struct<start: int, end: int>>")


def _sample(texts: pa.Array, length: int) -> list[pa.Array]:
    """For each text the sampled strings: the first of the windows that each
    names, their number, its hash, and the hash of all they cover."""
    short = length // 2
    span = length - short + 1
    columns, counts = [[] for _ in range(4)], []
    for _, offsets, data in slices(texts):
        counts.append(np.zeros(len(offsets) - 1, dtype=np.int64))
        if len(data) < length:
            continue
        hashes, at = RunHashes(BYTE_VALUES[data]), np.arange(len(data) - short + 1)
        names = hashes(at, at + short)
        least = names >> np.uint64(32) << np.uint64(32) | at.astype(np.uint64)  # of equal ones the leftmost
        seen = 1
        while seen < span:
            step = min(seen, span - seen)
            least = np.minimum(least[:-step], least[step:])
            seen += step
        at = np.arange(len(least))
        owner = np.searchsorted(offsets, at, side="right") - 1
        whole = at + length <= offsets[owner + 1]
        at, owner, least = at[whole], owner[whole], least[whole]
        new = np.ones(len(at), dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        windows = np.diff(np.append(first, len(at)))
        start, name = at[first], names[(least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)]
        around = hashes(start, start + windows + length - 1)
        for column, values in zip(columns, (start - offsets[owner[first]], windows, name.view(np.int64), around.view(np.int64)), strict=True):
            column.append(values)
        counts[-1] += np.bincount(owner[first], minlength=len(offsets) - 1)
    kinds = [("start", pa.int32()), ("windows", pa.int32()), ("name", pa.int64()), ("around", pa.int64())]
    join = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.int64)
    rows = pa.StructArray.from_arrays([pa.array(join(c), kind) for c, (_, kind) in zip(columns, kinds, strict=True)], fields=list(map(pa.field, *zip(*kinds))))
    return [pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(join(counts)))), pa.int32()), rows)]


def _rank(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A row for each window of the ranges, with the hash of its bytes."""
    for batch in batches:
        for part in (batch.slice(i, 1) for i in range(batch.num_rows)):
            ranges = part.column(2)[0].as_py()
            for _, _, data in slices(part.column(1)):
                at = np.concatenate([np.arange(r["start"], r["start"] + r["windows"]) for r in ranges])
                settled = np.repeat([r["settled"] for r in ranges], [r["windows"] for r in ranges])
                at, settled = at[at + length <= len(data)], settled[at + length <= len(data)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(at), part.column(0)[0].as_py()), pa.int64()), pa.array(at, pa.int32()), pa.array(settled),
                    pa.array(RunHashes(BYTE_VALUES[data])(at, at + length).view(np.int64))], ["doc_id", "start", "settled", "rank"])


def _merge(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The windows of each document as the runs of bytes that they cover."""
    for batch in batches:
        spans = []
        for starts, windows in zip(batch.column(1), batch.column(2), strict=True):
            starts, windows = starts.values.to_numpy(), windows.values.to_numpy()
            order = np.argsort(starts)
            starts, ends = starts[order], np.maximum.accumulate(starts[order] + windows[order] + length - 1)
            apart = np.flatnonzero(starts[1:] > ends[:-1])
            first, last = np.concatenate(([0], apart + 1)), np.append(apart, len(starts) - 1)
            spans.append([{"start": a, "end": b} for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])


def _cut(text: str | None, spans: list[dict]) -> tuple[int, int, str, bytes]:
    data = (text or "").encode()
    at = [0, *(span["end"] for span in spans)]
    kept = b"".join(data[i:j] for i, j in zip(at, [*(span["start"] for span in spans), len(data)], strict=True))
    return len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept
