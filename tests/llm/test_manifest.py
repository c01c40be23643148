"""Merkle proofs against trees built row by row. All texts are made up."""

from __future__ import annotations

import hashlib

import pytest
from kassa.llm import manifest
from pyspark.sql import functions as F


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def grow(nodes: list[str], fan: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over the nodes, and the digests beside each node's path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at, strict=True):
            first = i // fan * fan
            path.append(("".join(nodes[first:i]), "".join(nodes[i + 1:first + fan])))
        nodes = [sha("".join(nodes[i:i + fan])) for i in range(0, len(nodes), fan)]
        at = [i // fan for i in at]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [1, 3])
def test_proofs_equal_trees_built_row_by_row(spark, levels):
    sizes = {None: 1, "": 2, "b": 40, "B": 4, "é": 3, "a": 10}
    rows = [(source, i * 7 % 41, f"{source} {i}") for source, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "source string, id long, text string").withColumn("leaf", F.sha2("text", 256))
    found = manifest.proofs(leaves, "source", ["id"], block_levels=levels)
    found = found.withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()

    names = sorted(sizes, key=lambda name: (name is not None, (name or "").encode()))
    own = {name: sorted((i, sha(text)) for source, i, text in rows if source == name) for name in names}
    trees = {name: grow([leaf for _, leaf in own[name]], 3) for name in names}
    root, above = grow([trees[name][0] for name in names], 3)
    want = {(name, i): (leaf, trees[name][0], root, path + up)
            for name, up in zip(names, above, strict=True)
            for (i, leaf), path in zip(own[name], trees[name][1], strict=True)}
    assert {(r.item.source, r.item.id): (r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in found} == want
    assert all(r.folded == root for r in found)


def test_nulls_repeated_rows_and_an_empty_table(spark):
    schema = "doc_id long, source string, tree string, digest string, text string"
    docs = spark.createDataFrame([(1, None, "x", None, "a"), (1, None, "x", None, "a"), (None, "s", None, "y", None)], schema)
    leaves = docs.withColumn("leaf", manifest.row_digest(F.col("doc_id"), F.col("text")))
    found = manifest.proofs(leaves, "source", ["doc_id"]).collect()
    assert sorted(r.leaf for r in found) == sorted([sha("1:11:a"), sha("1:11:a"), sha("--")])
    assert {r.root for r in found} == {sha(sha(sha("1:11:a") * 2) + sha("--"))}
    assert manifest.proofs(leaves.limit(0), "source", ["doc_id"]).collect() == []


def test_a_changed_row_leads_to_another_root(spark):
    leaves = spark.range(10).select(F.lit("s").alias("source"), "id", F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    found = manifest.proofs(leaves, "source", ["id"]).select("root", manifest.fold(F.sha2(F.lit("other"), 256), F.col("path")).alias("folded"))
    assert found.where("root = folded").isEmpty()
