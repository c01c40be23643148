"""Vectorised work on the UTF-8 bytes of a text column.

Operators that Spark's own functions cannot express run over Arrow batches.
``annotate`` passes the documents through such a function; the other helpers
give it numpy views of many texts at once, so that no Python code runs per
word or per byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 18

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def annotate(docs: DataFrame, function: Callable[[pa.Array], Sequence[pa.Array]],
             fields: str, keep: Sequence[str] | None = None) -> DataFrame:
    """One row per document: ``document``, a struct of its columns (or those in
    ``keep``), and the columns ``fields`` that ``function`` computes from the
    texts. A null text is passed as null. The struct keeps further columns of
    the documents apart from the new ones, whatever their names are."""
    names = list(keep) if keep is not None else docs.columns
    quoted = lambda name: docs[f"`{name.replace('`', '``')}`"]
    within = "text" in names
    packed = docs.select(F.struct(*map(quoted, names)).alias("document"), *([] if within else [docs["text"].alias("text")]))
    added = T._parse_datatype_string(fields)
    schema = T.StructType([packed.schema["document"], *added.fields])
    out = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field("text") if within else batch.column(1)
            for part in bounded(pa.RecordBatch.from_arrays([batch.column(0), texts], ["document", "text"])):
                yield pa.RecordBatch.from_arrays([part.column(0), *function(part.column(1))], out)

    return packed.mapInArrow(run, schema)


def bounded(batch: pa.RecordBatch, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts (its last column) take at most
    about ``limit`` bytes; a longer text comes alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
    for start, end in _runs(sizes, limit):
        yield batch.slice(start, end - start)


def _runs(sizes: np.ndarray, limit: int, most: int = 1 << 62) -> Iterator[tuple[int, int]]:
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        base = ends[start - 1] if start else 0
        end = min(start + most, max(start + 1, int(np.searchsorted(ends, base + limit, side="right"))))
        yield start, end
        start = end


def slices(texts: pa.Array, limit: int = SLICE_BYTES, most: int = 1 << 62) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, offsets, bytes)`` for runs of at most ``most`` texts and
    about ``limit`` bytes; text ``i`` of a run is ``bytes[offsets[i]:offsets[i + 1]]``. A null
    text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    for start, end in _runs(np.diff(offsets), limit, most):
        own = offsets[start:end + 1]
        yield start, own - own[0], data[own[0]:own[-1]]


def words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each maximal run of bytes that
    ``letters`` (a table of 256 booleans) marks; runs end with their text."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = letters[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(first[:-1])
    return starts, np.flatnonzero(last) + 1, np.searchsorted(offsets, starts, side="right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits of the result are usable."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base = 0x9E3779B97F4A7C15
    up = np.cumprod(np.full(size, base, dtype=np.uint64))
    return up, np.cumprod(np.full(size, pow(base, -1, 1 << 64), dtype=np.uint64))


class RunHashes:
    """64-bit hashes of any runs of a sequence, from prefix sums; equal runs
    have equal hashes wherever they stand."""

    def __init__(self, values: np.ndarray):
        up, self.down = _powers(max(SLICE_BYTES, 1 << len(values).bit_length()))
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * up[:len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
