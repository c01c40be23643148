"""Group documents whose 64-bit fingerprints differ in only a few bits.

The shingles of a text are hashed (XXH64), and each bit of its fingerprint is
the one that most of the hashes have. To find all fingerprints within
``RADIUS`` bits of each other, a hierarchical index compares whole groups:

- Sorted by their rank as Gray codes, neighbouring fingerprints share many bits.
  Runs of neighbours form a node, runs of nodes the next one above.
- The bits that all fingerprints below a node share are kept there, once; a
  lower node keeps only those that it has in addition.
- A search goes down from the top and adds up in how many of these bits the
  fingerprint differs. Beyond the radius the whole group is left out.

Cut into ``RADIUS + SPARE`` blocks, two such fingerprints agree in ``SPARE`` of
them. So each choice of blocks gives a bucket, and each bucket an index of its
own. A bucket of any size is cut into parts along the Gray order, and two parts
are searched together unless the bits that each of them shares rule it out.

Words are separated by ASCII white space, after lower-casing A-Z; a text of
fewer words than a shingle has is one shingle. A text without words, or a null
one, has the fingerprint 0, which is linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.components import components
from kassa.llm.stored import stored
from kassa.llm.text import annotate

BITS = 64
SHINGLE_WORDS = 3
HASH_SEED = 42
RADIUS = 3
SPARE = 2
PART_ROWS = 2048
FAN = 8
# Comparisons held in memory at once, and hashes whose bits are counted at once.
STEP = 1 << 20
HASHES = 1 << 16


def group_similar(docs: DataFrame, *, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (a long with its 64 bits) and
    ``component_id``, the smallest ``doc_id`` that links lead to. Documents with
    the same fingerprint belong together, also if their ``doc_id`` is null."""
    signed = stored(annotate(docs, lambda texts: [_fingerprints(texts, shingle_words)], "fingerprint long", ["doc_id"])
                    .select("document.doc_id", "fingerprint"))
    classes = stored(signed.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    found = components(links(classes.where("id is not null"), radius))
    of = classes.join(found, "id", "left").select("fingerprint", F.coalesce("component_id", "id").alias("component_id"))
    return signed.join(of, "fingerprint").select("doc_id", "fingerprint", "component_id")


def links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` between the ids of ``prints`` (``id`` and a
    ``fingerprint`` that no other row has), so that chains of them join exactly
    those that chains of fingerprints within ``radius`` bits join."""
    blocks = radius + SPARE
    edge = [BITS * i // blocks for i in range(blocks + 1)]
    bits = [(1 << edge[i + 1]) - (1 << edge[i]) for i in range(blocks)]
    masks = np.array([sum(bits[i] for i in chosen) for chosen in combinations(range(blocks), SPARE)], dtype=np.uint64)
    tables = F.lit([int(m) for m in masks.view(np.int64)])
    buckets = prints.select("id", "fingerprint", F.posexplode(tables).alias("table", "mask"))
    order = ["table", "key", "rank"]
    rows = buckets.select("id", "fingerprint", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"),
                          _gray_rank(F.col("fingerprint")).alias("rank"))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.withColumn("part", F.expr(f"monotonically_increasing_id() div {PART_ROWS}")))

    parts = rows.groupBy("table", "key", "part").agg(
        F.count("*").alias("n"), F.bit_and("fingerprint").alias("ones"), F.bit_or("fingerprint").alias("some"))
    same = F.col("ones").bitwiseOR(F.bitwise_not("some"))
    parts = stored(parts.select("table", "key", F.struct("part", "n", "ones", same.alias("same")).alias("x")))
    known = F.col("x.same").bitwiseAND(F.col("y.same"))
    apart = F.bit_count(F.col("x.ones").bitwiseXOR(F.col("y.ones")).bitwiseAND(known))
    searches = parts.join(parts.withColumnRenamed("x", "y"), ["table", "key"]).where(
        ((F.col("x.part") < F.col("y.part")) & (apart <= radius)) | ((F.col("x.part") == F.col("y.part")) & (F.col("x.n") > 1)))
    searches = stored(searches.select("table", "key", F.array_distinct(F.array("x.part", "y.part")).alias("parts"))
                      .withColumn("search", F.monotonically_increasing_id()))
    sides = searches.select("table", "key", "search", F.explode("parts").alias("part"))
    sought = rows.join(sides, ["table", "key", "part"]).select("search", "rank", "id", "fingerprint")
    sought = sought.repartition("search").sortWithinPartitions("search", "rank")
    return sought.select("search", "id", "fingerprint").mapInArrow(lambda batches: _search(batches, radius), "a long, b long")


def _gray_rank(code: F.Column) -> F.Column:
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code


def _fingerprints(texts: pa.Array, size: int) -> pa.Array:
    found = np.zeros(len(texts), dtype=np.uint64)
    for i, text in enumerate(texts.cast(pa.large_binary())):
        words = (text.as_py() or b"").lower().split()
        if words:
            size_here = min(size, len(words))
            shingles = map(b" ".join, zip(*[words[k:] for k in range(size_here)], strict=False))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=np.uint64)
            votes = sum(np.unpackbits(hashes[k:k + HASHES, None].view(np.uint8), axis=1, bitorder="little").sum(0, dtype=np.int64)
                        for k in range(0, len(hashes), HASHES))
            found[i] = np.packbits(2 * votes > len(hashes), bitorder="little").view(np.uint64)[0]
    return pa.array(found.view(np.int64))


def _search(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links within each search; its rows follow each other, in Gray order."""
    held = None
    for batch in batches:
        table = np.stack([batch.column(i).to_numpy() for i in range(3)])
        held = table if held is None else np.concatenate((held, table), axis=1)
        whole = np.searchsorted(held[0], held[0, -1]) if held.size else 0
        yield _joined(held[:, :whole], radius)
        held = held[:, whole:]
    if held is not None:
        yield _joined(held, radius)


def _joined(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    """Each row linked with the first one of those that chains of near
    fingerprints join it with."""
    search, ids, prints = rows[0], rows[1], np.ascontiguousarray(rows[2]).view(np.uint64)
    first = np.arange(len(ids))
    for a, b in _near(search, prints, radius):
        while len(a):
            low, high = np.minimum(first[a], first[b]), np.maximum(first[a], first[b])
            apart = low < high
            a, b = a[apart], b[apart]
            np.minimum.at(first, high[apart], low[apart])
            while (first != first[first]).any():
                first = first[first]
    joined = np.flatnonzero(first != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[first[joined]])], ["a", "b"])


def _near(search: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows of one search whose fingerprints differ in at most
    ``radius`` bits, in several runs."""
    if not len(search):
        return
    levels = _index(search, prints)
    new = np.concatenate(([True], search[1:] != search[:-1]))
    tree = np.cumsum(new) - 1
    runs = np.cumsum(np.bincount(tree)[tree]) // STEP
    for rows in np.split(np.arange(len(search)), np.flatnonzero(np.diff(runs)) + 1):
        node, differing = tree[rows], np.zeros(len(rows), dtype=np.int64)
        for bits, mask, last, begin, end in reversed(levels):
            if begin is not None:
                n = end[node] - begin[node]
                child = np.repeat(begin[node] - np.cumsum(n) + n, n) + np.arange(n.sum())
                rows, differing, node = np.repeat(rows, n), np.repeat(differing, n), child
            differing = differing + np.bitwise_count((prints[rows] ^ bits[node]) & mask[node])
            keep = (differing <= radius) & (last[node] > rows)
            rows, differing, node = rows[keep], differing[keep], node[keep]
        yield rows, node


def _index(search: np.ndarray, prints: np.ndarray) -> list[tuple]:
    """The levels of the index from the single fingerprints up to one node per
    search: for each node the shared bits, the mask of those that the node above
    does not hold already, its last row, and, but for the highest level, where
    the children of the nodes above begin and end."""
    ones, some, last = prints, prints, np.arange(len(prints))
    levels = []
    while True:
        same = ones | ~some
        new = np.concatenate(([True], search[1:] != search[:-1]))
        if new.all():
            return [*levels, (ones, same, last, None, None)]
        at = np.arange(len(search))
        begin = np.flatnonzero((at - at[new][np.cumsum(new) - 1]) % FAN == 0)
        end = np.append(begin[1:], len(search))
        above_ones, above_some = np.bitwise_and.reduceat(ones, begin), np.bitwise_or.reduceat(some, begin)
        held = np.repeat(above_ones | ~above_some, end - begin)
        levels.append((ones, same & ~held, last, begin, end))
        ones, some, last, search = above_ones, above_some, last[end - 1], search[begin]
