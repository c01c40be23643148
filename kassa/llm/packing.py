"""Pack tokenized documents into sequences of a fixed length.

Only the number of pieces of each length decides how well they pack, and there
are at most ``CAPACITY`` lengths. So the plan is made on that small histogram:
around the longest piece left, a branch-and-bound search looks for the filling
that wastes least, and the filling is repeated as long as its pieces last. The
pieces themselves stay where they were cut; each finds its place from its rank
among those of its length.

The search covers one sequence at a time and keeps it; earlier ones are not
opened again.

A document is its token ids and an end mark. One longer than a sequence is cut
into full pieces, of which the first may be shorter. A null text is empty: one
piece that holds the end mark.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.stored import stored
from kassa.llm.text import annotate
from kassa.llm.tokens import tokenizer

CAPACITY = 1024
END = 2
SEARCH_STEPS = 20_000

PIECES = "pieces array<struct<piece: int, start: long, length: long, ids_crc32: long, nth: long{ids}>>"


def pack(docs: DataFrame, vocabulary: str, *, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Per piece of a document: ``doc_id``, ``piece`` (its number from 0),
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` (of
    its ids as little-endian 32-bit numbers), ``ids`` if asked for, and where it
    goes: ``sequence_id`` and ``offset``."""
    pieces = stored(cut(docs, vocabulary, capacity=capacity, with_ids=with_ids))
    counts = pieces.groupBy("length").count().collect()  # at most `capacity` rows
    slots = plan({row["length"]: row["count"] for row in counts}, capacity)
    spark = docs.sparkSession
    places = spark.createDataFrame(slots, "of long, first_rank long, end_rank long, times long, first_sequence long, first_offset long")
    # A piece's rank is its number among those of its length in its task, after all of the tasks before.
    tasks = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task")
    tasks = tasks.select("length", "task", (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    ranked = pieces.join(tasks, ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth"))
    # One row for each length in each filling: thousands at most.
    found = ranked.join(
        F.broadcast(places), (F.col("length") == F.col("of")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank")))
    nth = F.col("rank") - F.col("first_rank")
    return found.select(
        *[c for c in pieces.columns if c not in ("task", "nth")], (F.col("first_sequence") + F.floor(nth / F.col("times"))).alias("sequence_id"),
        (F.col("first_offset") + nth % F.col("times") * F.col("length")).alias("offset"))


def cut(docs: DataFrame, vocabulary: str, *, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """The pieces of all documents, without a place. ``nth`` numbers those of one
    length in each ``task``, from 0."""
    seen: Counter = Counter()  # each task works on its own copy

    def number(length: int) -> int:
        seen[length] += 1
        return seen[length] - 1

    def split(texts: pa.Array) -> list[pa.Array]:
        encode = tokenizer(vocabulary).encode
        rows = []
        for text in texts.to_pylist():
            ids = np.array([*encode(text or "", allowed_special="all"), END], dtype="<u4")
            edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)] if len(ids) > capacity else [0, len(ids)]
            rows.append([
                {"piece": n, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes()), "nth": number(b - a)}
                | ({"ids": ids[a:b].astype("<i4")} if with_ids else {})
                for n, (a, b) in enumerate(zip(edges, edges[1:], strict=False))])
        kinds = {"piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "nth": pa.int64()}
        return [pa.array(rows, pa.list_(pa.struct(kinds | ({"ids": pa.list_(pa.int32())} if with_ids else {}))))]

    found = annotate(docs, split, PIECES.format(ids=", ids: array<int>" if with_ids else ""), ["doc_id"])
    return found.select("document.doc_id", F.spark_partition_id().alias("task"), F.inline("pieces"))


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Fillings for pieces of which ``counts`` has the number by length.

    A row ``(length, first rank, end rank, times, first sequence, first offset)``
    sends the pieces of that length with those ranks, ``times`` to a sequence,
    to consecutive sequences from the first one, at that offset and after it."""
    left = dict(sorted(counts.items(), reverse=True))
    used: Counter = Counter()
    slots, sequence = [], 0
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        filling = Counter([longest, *best_filling(left, capacity - longest)])
        left[longest] += 1
        repeat = min(left[length] // times for length, times in filling.items())
        offset = 0
        for length, times in filling.items():
            slots.append((length, used[length], used[length] + repeat * times, times, sequence, offset))
            offset += times * length
            used[length] += repeat * times
            left[length] -= repeat * times
            if not left[length]:
                del left[length]
        sequence += repeat
    return slots


def best_filling(left: dict[int, int], room: int, steps: int = SEARCH_STEPS) -> list[int]:
    """Pieces of ``left`` (counts by falling length) that fill ``room`` best.

    Longer pieces are tried first, so the first filling found is the best-fit
    one; it is kept until another wastes less. A branch ends where no sums of
    the lengths left can waste less. The search stops at a perfect filling, or
    with the best one after ``steps`` branches."""
    lengths = [length for length, count in left.items() if count and length <= room]
    # reach[i]: bit s is set if some of lengths[i:], each any number of times, add up to s.
    reach = [1]
    for length in reversed(lengths):
        sums, shift = reach[-1], length
        while shift <= room:
            sums |= sums << shift
            shift *= 2
        reach.append(sums & ((1 << room + 1) - 1))
    reach.reverse()
    best: tuple[int, list[int]] = (room, [])
    stack = [(0, room, [])]
    while stack and best[0] and steps:
        steps -= 1
        at, free, chosen = stack.pop()
        if free < best[0]:
            best = (free, chosen)
        if at == len(lengths):
            continue
        fits = reach[at] & ((1 << free + 1) - 1)
        if free - (fits.bit_length() - 1) >= best[0]:
            continue
        length = lengths[at]
        for times in range(min(left[length], free // length) + 1):
            stack.append((at + 1, free - times * length, [*chosen, *[length] * times]))
    return best[1]
