"""Compress vectors into a few bytes each, by product quantisation.

Components become integers, vectors are cut into equal parts, and each part is
replaced by the number of the nearest entry in a codebook for its position. The
codebooks are learnt from all vectors: each round puts every part to its nearest
entry and moves the entries to the means of their parts. All arithmetic is on
integers, so that the result does not depend on how Spark splits the rows.

The nearest entry is found by an equal-average search. Entries are sorted by the
sum of their components. By the Cauchy-Schwarz inequality, two parts of ``w``
components whose sums are ``gap`` apart have a squared distance of at least
``gap ** 2 / w``. So the search goes outward from the part's own sum and ends
where that bound exceeds the best distance.

Vectors that are null, or hold null or non-finite components, are left out. One
of another length than the vector with the smallest id has no code (null).
Components beyond ``2 ** 30 / w`` after scaling count as that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096

Codebooks = list[list[list[int]]]


def compress(rows: DataFrame, *, key: str = "vec_id", vector: str = "embedding", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[Codebooks, DataFrame]:
    """The codebooks (by part, entry and position), and for each vector
    ``item``, a struct of the other columns of its row, ``code``, a byte for
    each part, and ``error``, the squared distance to what the code stands for.

    Codebooks start as the parts of the vectors with the smallest keys."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = rows.where(F.col(vector).isNotNull() & finite)
    first = [r[0] for r in kept.orderBy(F.col(key).asc_nulls_last(), vector).select(vector).limit(entries).collect()]
    size = len(first[0]) if first else 0
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    first = pa.array([v for v in first if len(v) == size], pa.list_(pa.float64()))
    books = _cut(first, size, parts, scale)[1].transpose(1, 0, 2)
    for _ in range(rounds if size else 0):
        books = _moved(kept.select(vector), books, size, scale)
    others = [c for c in rows.columns if c != vector]
    packed = kept.select(F.struct(*[kept[c] for c in others]).alias("item"), kept[vector].alias("vector"))
    schema = T.StructType([packed.schema["item"], T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    return books.tolist(), packed.mapInArrow(lambda batches: _coded(batches, books, size, scale), schema)


def nearest(vectors: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the entry in ``book`` nearest to each vector, the first of
    several, and its squared distance."""
    width = book.shape[1]
    order = np.argsort(book.sum(1), kind="stable")
    entries, sums = book[order], book.sum(1)[order]
    own = vectors.sum(1)
    code, best = np.zeros(len(vectors), dtype=np.int64), np.full(len(vectors), np.iinfo(np.int64).max // width)
    above = np.searchsorted(sums, own)
    below, at = above - 1, np.arange(len(vectors))
    far = np.iinfo(np.int64).max
    while len(at):
        down = np.where(below >= 0, own[at] - sums[below], far)
        up = np.where(above < len(sums), sums[np.minimum(above, len(sums) - 1)] - own[at], far)
        gap, lower = np.minimum(down, up), down <= up
        reach = gap < far
        reach[reach] = gap[reach] ** 2 <= best[at[reach]] * width
        at, lower, below, above = at[reach], lower[reach], below[reach], above[reach]
        tried = np.where(lower, below, above)
        distance = ((vectors[at] - entries[tried]) ** 2).sum(1)
        better = (distance < best[at]) | ((distance == best[at]) & (order[tried] < code[at]))
        code[at[better]], best[at[better]] = order[tried[better]], distance[better]
        below, above = below - lower, above + ~lower
    return code, best


def _cut(vectors: pa.Array, size: int, parts: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``size`` components, and the integer parts of those."""
    whole = pc.equal(pc.list_value_length(vectors), size)
    values = pc.list_flatten(vectors.filter(whole)).to_numpy(zero_copy_only=False).astype(np.float64)
    width = max(size // parts, 1)
    bound = (1 << 30) // width
    whole = whole.to_numpy(zero_copy_only=False)
    cut = np.clip(np.floor(values * scale), -bound, bound).astype(np.int64)
    return whole, cut.reshape(whole.sum(), parts, size // parts)


def _moved(vectors: DataFrame, books: np.ndarray, size: int, scale: int) -> np.ndarray:
    """The codebooks with each entry at the mean of the parts nearest to it. Each
    task sends sums of the size of the codebooks, whatever it reads."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(books), np.zeros(books.shape[:2], dtype=np.int64)
        for batch in batches:
            _, cut = _cut(batch.column(0), size, len(books), scale)
            for part, book in enumerate(books):
                code, _ = nearest(cut[:, part], book)
                np.add.at(totals[part], code, cut[:, part])
                counts[part] += np.bincount(code, minlength=len(book))
        counts = np.broadcast_to(counts[:, :, None], books.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(books.size)), pa.array(totals.ravel()), pa.array(counts.ravel())], ["place", "total", "n"])

    sums = vectors.mapInArrow(add_up, "place long, total long, n long").groupBy("place").agg(F.sum("total"), F.sum("n"))
    moved = books.copy()
    for place, total, n in sums.collect():
        if n:
            moved.flat[place] = total // n
    return moved


def _coded(batches: Iterator[pa.RecordBatch], books: np.ndarray, size: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        whole, cut = _cut(batch.column(1), size, len(books), scale)
        found = [nearest(cut[:, part], book) for part, book in enumerate(books)]
        codes, errors = np.full(len(whole), None), np.zeros(len(whole), dtype=np.int64)
        codes[whole] = [row.tobytes() for row in np.stack([code for code, _ in found], axis=1).astype(np.uint8)]
        errors[whole] = sum(error for _, error in found)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(codes, pa.binary()), pa.array(errors, mask=~whole)], ["item", "code", "error"])
