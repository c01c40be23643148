"""Find and remove passages of evaluation items in training documents.

The items' word windows form a hash set that is sent to every task; the
documents stream past it once. A hit on the hash is confirmed on the words.
The set is sent in blocks of bounded size: for a larger benchmark the
documents are read once per block, and nothing else changes.

Words are runs of ASCII letters and digits and of all non-ASCII characters,
after lower-casing A-Z. A window is ``WINDOW`` consecutive words of an item;
a shorter item is one window. Null or wordless texts and items match nothing.
Repeated items count once per ``item_id``; a null ``item_id`` marks words but
names no item.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.materialize import materialize
from kassa.llm.text import BYTE_VALUES, LOWER, RunHashes, annotate, slices, words

WINDOW = 13
BLOCK_BYTES = 16 << 20

LETTERS = np.zeros(256, dtype=bool)
LETTERS[48:58] = LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True

FOUND = "n_words long, hits array<struct<start: int, end: int>>, items array<string>"


def find_passages(docs: DataFrame, items: DataFrame, *, keep: list[str] | None = None,
                  window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: ``document`` (its columns), ``n_words``, ``hits`` (maximal
    runs of words inside any item window, as word numbers, end exclusive) and
    ``items`` (sorted ids of the items with such a window)."""
    spark = docs.sparkSession
    items = items.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        known = spark.sparkContext.broadcast(_benchmark(rows, window))

        def scan(texts: pa.Array, known=known) -> list[pa.Array]:
            return _scan(texts, known.value)

        if found is None:
            found = annotate(docs, scan, FOUND, keep if blocks == 1 else None)
            continue
        earlier = materialize(found)
        again = annotate(earlier.select(F.struct("*").alias("earlier"), "document.text"), scan, FOUND, ["earlier"])
        found = again.select(
            "document.earlier.document", "n_words",
            _merged(F.concat("document.earlier.hits", "hits")).alias("hits"),
            F.array_sort(F.array_union("document.earlier.items", "items")).alias("items"))
    return found


def decontaminate(docs: DataFrame, items: DataFrame, *, share: float = 0.05) -> DataFrame:
    """The documents, with all their columns, of whose words less than
    ``share`` lie in windows of benchmark items."""
    found = find_passages(docs, items)
    hit = hit_words(F.col("hits"))
    return found.where((hit == 0) | (hit < F.lit(share) * F.col("n_words"))).select("document.*")


def cut_passages(docs: DataFrame, items: DataFrame, **limits) -> DataFrame:
    """All documents, their texts without the words that lie in windows of
    benchmark items and what stands between those words."""
    found = find_passages(docs, items, **limits)

    def cut(rows):
        for batch in rows:
            texts = batch.column(0).field("text").to_pylist()
            hits = batch.column(1).to_pylist()
            kept = [_cut(text, runs) if runs else text for text, runs in zip(texts, hits, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string())], ["document", "kept"])

    shape = found.select("document", F.lit(None).cast("string").alias("kept")).schema
    clean = found.select("document", "hits").mapInArrow(cut, shape)
    return clean.select(*[
        F.col("kept").alias("text") if name == "text" else F.col(f"document.`{name}`") for name in docs.columns])


def hit_words(hits) -> F.Column:
    """Number of words in runs that do not overlap."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])


def _cut(text: str, runs: list[dict]) -> str:
    data = text.encode()
    raw = np.frombuffer(data, dtype=np.uint8)
    starts, ends, _ = words(raw, np.array([0, len(raw)]), LETTERS)
    at, kept = 0, []
    for run in runs:
        kept.append(data[at:starts[run["start"]]])
        at = ends[run["end"] - 1]
    return b"".join([*kept, data[at:]]).decode()


def _merged(hits) -> F.Column:
    """The union of runs of words as sorted runs that do not touch."""
    return F.aggregate(
        F.array_sort(hits), F.slice(hits, 1, 0),
        lambda done, run: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= run["start"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["end"], run["end"]).alias("end")))),
        ).otherwise(F.concat(done, F.array(run))))


def _word_hashes(data: np.ndarray, offsets: np.ndarray):
    low = LOWER[data]
    starts, ends, owner = words(low, offsets, LETTERS)
    return low, starts, ends, owner, RunHashes(RunHashes(BYTE_VALUES[low])(starts, ends))


class Windows(NamedTuple):
    """Item windows of one length, by ascending hash: where their words stand in
    ``Benchmark.text``, and the row of their item."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


class Benchmark(NamedTuple):
    """Items as flat arrays, of some 6 times the size of their texts: ``text`` holds
    their words, each followed by a space."""
    text: bytes
    item_ids: pa.Array
    windows: dict[int, Windows]

    def items_with(self, length: int, first: int, words: bytes) -> list[int]:
        """Rows of the items with these words, which have the hash of window ``first``."""
        own = self.windows[length]
        last = np.searchsorted(own.hashes, own.hashes[first], side="right")
        spans = zip(own.rows[first:last].tolist(), own.starts[first:last].tolist(), own.ends[first:last].tolist(), strict=True)
        return [row for row, start, end in spans if self.text[start:end] == words]


def _benchmark(rows: pa.Table, window: int) -> Benchmark:
    texts, size, parts = [], 0, {}
    for first, offsets, data in slices(rows["text"].combine_chunks()):
        low, starts, ends, owner, hashes = _word_hashes(data, offsets)
        lengths = ends - starts
        after = np.cumsum(lengths + 1)
        moved = after - 1 - ends
        joined = np.full(after[-1] if len(after) else 0, ord(" "), dtype=np.uint8)
        letters = np.flatnonzero(LETTERS[low])
        joined[letters + np.repeat(moved, lengths)] = low[letters]
        texts.append(joined.tobytes())
        counts = np.bincount(owner, minlength=len(offsets) - 1)
        own, until = np.minimum(counts, window)[owner], np.cumsum(counts)[owner]
        for length in np.unique(own).tolist():
            at = np.flatnonzero((own == length) & (np.arange(len(own)) + length <= until))
            last = at + length - 1
            parts.setdefault(length, []).append((
                hashes(at, last + 1), (starts[at] + moved[at] + size).astype(np.uint32),
                (ends[last] + moved[last] + size).astype(np.uint32), (owner[at] + first).astype(np.uint32)))
        size += len(joined)
    windows = {}
    for length, found in parts.items():
        columns = [np.concatenate(c) for c in zip(*found, strict=True)]
        order = np.argsort(columns[0])
        windows[length] = Windows(*[c[order] for c in columns])
    return Benchmark(b"".join(texts), rows["item_id"].combine_chunks(), windows)


def _scan(texts: pa.Array, known: Benchmark) -> list[pa.Array]:
    counts, hits, items = [], [], []
    for _, offsets, data in slices(texts):
        low, starts, ends, owner, hashes = _word_hashes(data, offsets)
        n = len(offsets) - 1
        marks = np.zeros(len(starts) + 1, dtype=np.int32)
        named: dict[int, set] = {}
        seen: dict[bytes, list[int]] = {}
        for length, (keys, *_) in known.windows.items():
            at = np.arange(max(0, len(starts) - length + 1))
            at = at[owner[at] == owner[at + length - 1]]
            own = hashes(at, at + length)
            near = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            same = keys[near] == own
            for i, first in zip(at[same].tolist(), near[same].tolist(), strict=True):
                text = b" ".join(low[starts[k]:ends[k]].tobytes() for k in range(i, i + length))
                if text not in seen:
                    seen[text] = known.items_with(length, first, text)
                if seen[text]:
                    marks[i] += 1
                    marks[i + length] -= 1
                    named.setdefault(int(owner[i]), set()).update(seen[text])
        counts.append(np.bincount(owner, minlength=n))
        inside = np.cumsum(marks)[:-1] > 0
        per_text: list[list] = [[] for _ in range(n)]
        for text in named:
            first, last = np.searchsorted(owner, [text, text + 1])
            edges = np.flatnonzero(np.diff(np.concatenate(([0], inside[first:last].view(np.int8), [0]))))
            per_text[text] = [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]
        hits += per_text
        items += [sorted({known.item_ids[k].as_py() for k in named.get(i, ())} - {None}) for i in range(n)]
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return [pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(hits, kind), pa.array(items, pa.list_(pa.string()))]
