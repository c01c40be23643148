"""Find near-duplicate documents and keep one of each group.

A document is the set of its distinct word shingles. The shingles fall into
``BINS`` bins by hash, and the smallest of each bin is a MinHash sample.
Folded into a bitmap in which each sample flips a bit, the samples of two
documents cancel out where they agree, so the number of bits in which two such
odd sketches differ tells how much the sets differ, most precisely when that is
little. Bands of further MinHash values propose pairs, the odd sketches rule
most of them out, and the full sets decide.

Groups may be large, so pairs are not listed whole. Documents with equal sets
count as one. In each band bucket all others are first compared with the one
that shares most buckets, usually the text the others were made from; after
that only pairs that no chain of links joins yet are compared.

Words are separated by ASCII white space, after lower-casing A-Z; a text of
fewer words than a shingle has is one shingle, and one without words is linked
with nothing. Groups are told by ``doc_id``: rows with the same one share a
group, and a null one has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.llm.components import components
from kassa.llm.stored import join_few, numbered, stored
from kassa.llm.text import BYTE_VALUES, LOWER, RunHashes, annotate, bounded, mix, slices, words

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, BAND_VALUES = 24, 4
# Sketches of so many bits are most precise at high similarities with about as many samples.
BINS = 2048
SKETCH_WORDS = 32
# Texts whose sketches are made at once; each takes some 50 KB meanwhile.
SKETCHED_TEXTS = 128
# Pairs are ruled out only so many standard deviations below the limit.
DEVIATIONS = 5

SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
FACTORS = mix(np.arange(1, BANDS * BAND_VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def group_near_duplicates(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` that links lead to. Two documents are linked when they
    share at least ``percent`` of the shingles that either has."""
    signed = stored(annotate(
        docs, lambda texts: _signatures(texts, shingle_words),
        "n_shingles long, digest long, bands array<long>, sketch array<long>", ["doc_id"]).select("document.doc_id", "n_shingles", "digest", "bands", "sketch"))
    some = signed.where("n_shingles > 0 and doc_id is not null")
    classes = some.groupBy("digest", "n_shingles").agg(F.min("doc_id").alias("id"))
    firsts = some.join(classes.select("id", "digest"), "digest").where("doc_id = id").dropDuplicates(["id"])
    members = stored(_members(firsts))
    of = stored(members.select("id").distinct())
    texts = stored(join_few(docs.select(F.col("doc_id").alias("id"), "text"), of, "id").dropDuplicates(["id"]))

    near = _confirmed(_with_hubs(members), texts, shingle_words, percent)
    found = components(near)
    links = _confirmed(_across(members, firsts, found, texts, shingle_words, percent), texts, shingle_words, percent)
    found = components(links.union(found.select("id", "component_id")))

    of_class = classes.join(found, "id", "left").select("digest", F.coalesce("component_id", "id").alias("component_id"))
    of_class = of_class.withColumnRenamed("digest", "class")
    own = signed.join(of_class, (F.col("digest") == F.col("class")) & (F.col("n_shingles") > 0), "left")
    return own.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """The documents, with all their columns, without those that have a
    near-duplicate with a smaller ``doc_id`` in their group. Each row counts as
    a document of its own: of rows with the same ``doc_id`` one comes first, and
    those with a null ``doc_id`` come after all others."""
    rows = numbered(docs)
    groups = stored(group_near_duplicates(
        rows.select(F.col("row").alias("doc_id"), "document.text"), shingle_words=shingle_words, percent=percent)
        .select(F.col("doc_id").alias("row"), "component_id"))
    several = groups.where("component_id <> row").select("component_id").distinct()
    members = groups.join(several, "component_id").join(rows.select("row", "document.doc_id"), "row")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = members.groupBy("component_id").agg(F.min(place)["row"].alias("first"))
    dropped = members.join(first, "component_id").where("row <> first").select("row")
    return rows.join(dropped, "row", "left_anti").select("document.*")


def _shingles(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: their number, the distinct shingle hashes of each in
    order, and where those of each text begin."""
    for _, offsets, data in slices(texts, most=SKETCHED_TEXTS):
        n, low = len(offsets) - 1, LOWER[data]
        starts, ends, owner = words(low, offsets, ~SPACE)
        hashes = RunHashes(RunHashes(BYTE_VALUES[low])(starts, ends))
        first = np.searchsorted(owner, np.arange(n + 1))
        at = np.arange(len(starts))
        end = np.minimum(at + length, first[owner + 1])
        whole = (end - at == length) | (at == first[owner])
        found, of = hashes(at[whole], end[whole]), owner[whole]
        order = np.lexsort((found, of))
        found, of = found[order], of[order]
        new = np.ones(len(found), dtype=bool)
        new[1:] = (found[1:] != found[:-1]) | (of[1:] != of[:-1])
        yield n, found[new], np.searchsorted(of[new], np.arange(n + 1))


def _signatures(texts: pa.Array, length: int) -> list[pa.Array]:
    sizes, digests, bands, sketches = [], [], [], []
    for n, hashes, first in _shingles(texts, length):
        size = np.diff(first)
        some = np.flatnonzero(size)
        begin = first[some]
        sizes.append(size)
        digest, band = np.zeros(n, dtype=np.uint64), np.zeros((n, BANDS), dtype=np.uint64)
        sketch = np.zeros((n, SKETCH_WORDS * 64), dtype=np.uint8)
        if len(some):
            digest[some] = mix(np.add.reduceat(mix(hashes), begin) + size[some].astype(np.uint64))
            for i in range(BANDS):
                for factor in FACTORS[i * BAND_VALUES:(i + 1) * BAND_VALUES]:
                    band[some, i] = mix(band[some, i] + np.minimum.reduceat(hashes * factor, begin))
            owner = np.repeat(np.arange(n), size)
            cell = owner * BINS + (hashes & np.uint64(BINS - 1)).astype(np.int64)
            order = np.argsort(cell, kind="stable")  # hashes rise within a text
            cell = cell[order]
            least = order[np.concatenate(([True], cell[1:] != cell[:-1]))]
            bit = (mix(hashes[least]) % np.uint64(SKETCH_WORDS * 64)).astype(np.int64)
            flips = np.bincount(owner[least] * SKETCH_WORDS * 64 + bit, minlength=n * SKETCH_WORDS * 64)
            sketch = (flips & 1).astype(np.uint8).reshape(n, -1)
        digests.append(digest)
        bands.append(band)
        sketches.append(np.packbits(sketch, axis=1).view(np.uint64))
    join = lambda parts, width: np.concatenate([p.reshape(-1, width) for p in parts] or [np.zeros((0, width), np.uint64)]).view(np.int64)
    lists = lambda parts, width: pa.FixedSizeListArray.from_arrays(pa.array(join(parts, width).ravel()), width).cast(pa.list_(pa.int64()))
    return [pa.array(np.concatenate(sizes) if sizes else [], pa.int64()), pa.array(join(digests, 1).ravel(), pa.int64()),
            lists(bands, BANDS), lists(sketches, SKETCH_WORDS)]


def _members(classes: DataFrame) -> DataFrame:
    """A row for each document and band bucket that holds others too."""
    keyed = classes.select("id", F.posexplode("bands").alias("band", "key"))
    shared = keyed.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
    return keyed.join(shared, ["band", "key"])


def _with_hubs(members: DataFrame) -> DataFrame:
    """Pairs of each document with the one in its bucket that shares most buckets."""
    degree = members.groupBy("id").agg(F.sum("size").alias("degree"))
    ranked = members.drop("size").join(degree, "id")
    most = ranked.groupBy("band", "key").agg(F.max("degree").alias("degree"))
    hubs = ranked.join(most, ["band", "key", "degree"]).groupBy("band", "key").agg(F.min("id").alias("hub"))
    return members.drop("size").join(hubs, ["band", "key"]).where("id <> hub").select(
        F.col("id").alias("a"), F.col("hub").alias("b")).distinct()


def _across(members: DataFrame, firsts: DataFrame, found: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """Pairs in a bucket that are not joined yet and may still be linked: their
    odd sketches are near enough, and of their rarest shingles one is the same.
    A pair is listed for its first common bucket. The largest group of a bucket
    is compared with the others there, never with itself."""
    known = members.join(found, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    sizes = known.groupBy("band", "key", "component_id").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("band", "key").agg(
        F.max_by("component_id", F.struct("n", "component_id")).alias("largest"), F.count("*").alias("groups")).where("groups > 1")
    open_ = stored(known.join(mixed, ["band", "key"]).select(
        "id", "band", "key", "component_id", (F.col("component_id") == F.col("largest")).alias("in_largest")))
    rarest = _rarest_shingles(join_few(texts, stored(open_.select("id").distinct()), "id"), length, percent)
    sketched = firsts.join(rarest, "id").select(
        "id", "n_shingles", "rarest", "bands", *[F.col("sketch")[i].alias(f"s{i}") for i in range(SKETCH_WORDS)])
    pairable = open_.join(sketched, "id").select(
        "band", "key", F.struct("id", "component_id", "in_largest", *sketched.columns[1:]).alias("of"))
    x, y = pairable.where("not of.in_largest").withColumnRenamed("of", "x"), pairable.withColumnRenamed("of", "y")
    differ = sum((F.bit_count(F.col(f"x.s{i}").bitwiseXOR(F.col(f"y.s{i}"))) for i in range(1, SKETCH_WORDS)),
                 F.bit_count(F.col("x.s0").bitwiseXOR(F.col("y.s0"))))
    # Sets this similar share so many shingles that they meet before only fewer are left.
    common = F.ceil(percent * (F.col("x.n_shingles") + F.col("y.n_shingles")) / (100 + percent))
    head = lambda of: F.slice(of["rarest"], 1, F.greatest(of["n_shingles"] - common + 1, F.lit(0)).cast("int"))
    first = F.array_position(F.zip_with("x.bands", "y.bands", lambda p, q: p == q), F.lit(True)) - 1
    return x.join(y, ["band", "key"]).where(
        (F.col("y.in_largest") | (F.col("x.id") < F.col("y.id"))) & (F.col("x.component_id") != F.col("y.component_id"))
        & (differ <= _allowed(percent / 100)) & (first == F.col("band"))
        & F.arrays_overlap(head(F.col("x")), head(F.col("y")))).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def _rarest_shingles(texts: DataFrame, length: int, percent: int) -> DataFrame:
    """``id`` and ``rarest``, those shingles of each text that the fewest texts
    have, the rarest first: one more than a linked text may lack."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch):
                ids = part.column(0).to_numpy()
                for n, hashes, first in _shingles(part.column(1), length):
                    own, ids = ids[:n], ids[n:]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(own, np.diff(first))), pa.array(hashes.view(np.int64))], ["id", "shingle"])

    rows = texts.select("id", "text").mapInArrow(listed, "id long, shingle long")
    known = rows.groupBy("shingle").agg(F.count("*").alias("n"))
    ranked = rows.join(known, "shingle").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("all"))
    most = (F.floor(F.size("all") * (100 - percent) / 100) + 1).cast("int")
    return ranked.select("id", F.slice(F.col("all.shingle"), 1, most).alias("rarest"))


def _allowed(least: float) -> F.Column:
    """Most bits in which the odd sketches of two sets as similar as ``least`` differ.

    A set of n shingles has samples in ``BINS * (1 - exp(-n / BINS))`` bins, and
    two sets agree in a share ``least`` of the bins of their union. Each sample
    without a match flips a bit; so many flips of ``bits`` bits leave
    ``bits / 2 * (1 - exp(-2 * flips / bits))`` of them odd. That varies with
    the shingles that get sampled, none if all are, and with flips that meet."""
    bits = SKETCH_WORDS * 64
    samples = lambda n: BINS * (1 - F.exp(-n / BINS))
    x, y = F.col("x.n_shingles"), F.col("y.n_shingles")
    union = (x + y) / (1 + least)
    flips = samples(x) + samples(y) - 2 * least * samples(union)
    single = F.exp(-2 * flips / bits)
    sampling = 4 * least * (1 - least) * samples(union) * (1 - samples(union) / union)
    meeting = bits / 4 * (1 - single * single) - flips * single * single
    return bits / 2 * (1 - single) + DEVIATIONS * F.sqrt(single * single * sampling + meeting) + 2


def _confirmed(pairs: DataFrame, texts: DataFrame, length: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch):
                sets = [[hashes[i:j] for _, hashes, first in _shingles(part.column(c), length)
                         for i, j in zip(first, first[1:], strict=False)] for c in (2, 3)]
                keep = []
                for x, y in zip(*sets, strict=True):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * both >= percent * (len(x) + len(y) - both))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    x, y = texts.select(F.col("id").alias("a"), F.col("text").alias("x")), texts.select(F.col("id").alias("b"), F.col("text").alias("y"))
    return stored(pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long"))
