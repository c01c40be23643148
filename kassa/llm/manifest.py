"""Manifest of a dataset as a Merkle tree, with a proof for each row.

Each row has a digest, its leaf. The leaves of a group (say, of a source) stand
in order; runs of ``fan`` become the digest of their concatenation, level by
level, until one is left: the group's subroot. The subroots, in the order of
their groups, are combined into the root in the same way. With the root alone
one can later tell whether a row is unchanged: its leaf and the digests beside
its path give the root again (``fold``).

The place of a row, written in base ``fan``, says which nodes it lies under. So
a block of ``fan ** block_levels`` rows is rolled up by grouping one digit after
the other away, which nests the nodes of each level in their parent. A block is
one row then, and its proofs come out of it without a join. The blocks are the
leaves of the next tree above. Only blocks are joined to the path above them.

A null group comes first and groups are ordered by their bytes. Rows that are
equal in the order columns are ordered by their digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.llm.stored import stored

FAN = 3
BLOCK_LEVELS = 5
PATH = "array<struct<before:string,after:string>>"


def row_digest(*values: F.Column) -> F.Column:
    """SHA-256 of the values as text, each with its length in bytes, ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: F.Column, path: F.Column) -> F.Column:
    """The root to which a leaf leads along the ``path`` of a proof."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def proofs(leaves: DataFrame, group: str, order: list[str], *, fan: int = FAN, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """For each row of ``leaves`` (with its digest in ``leaf``): ``item``, a
    struct of its other columns, ``leaf``, the ``subroot`` of its group, the
    ``root``, and ``path``, the digests before and after it at each level."""
    others = [c for c in leaves.columns if c != "leaf"]
    tree = F.coalesce(F.concat(F.lit(":"), F.col(group).cast("string")), F.lit(""))
    nodes = _placed(leaves.select(
        tree.alias("tree"), F.struct(*order, "leaf").alias("rank"), F.col("leaf").alias("digest"), F.struct(*others).alias("item")))
    groups = _trees(nodes, fan, block_levels)
    subroots = _placed(groups[-1].select(
        F.lit("").alias("tree"), F.struct("tree").alias("rank"), "node.digest", F.struct("tree", "block").alias("item")))
    whole = _trees(subroots, fan, block_levels)

    top = whole[-1].select("tree", "block", F.array().cast(PATH).alias("path"), F.col("node.digest").alias("root"))
    found = _descend(whole, top, fan, block_levels, ["root"])
    above = found.select("item.tree", "item.block", "path", "root", F.col("digest").alias("subroot"))
    found = _descend(groups, above, fan, block_levels, ["root", "subroot"])
    return found.select("item", F.col("digest").alias("leaf"), "subroot", "root", "path")


def _placed(nodes: DataFrame) -> DataFrame:
    """The nodes with their ``place`` in their tree, from 0, and its ``size``.

    Sorted ranges of all trees are numbered row by row; only the number of rows
    that each tree has in each range is summed up, so a tree may be of any size."""
    rows = stored(nodes.repartitionByRange("tree", "rank").sortWithinPartitions("tree", "rank").select(
        "tree", "digest", "item", F.monotonically_increasing_id().alias("at")).withColumn("part", F.shiftright("at", 33)))
    parts = rows.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    own = Window.partitionBy("tree")
    parts = parts.select(
        "tree", "part", F.sum("n").over(own).alias("size"),
        (F.sum("n").over(own.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return rows.join(parts, ["tree", "part"]).select("tree", "size", (F.col("at") + F.col("shift")).alias("place"), "digest", "item")


def _trees(nodes: DataFrame, fan: int, levels: int) -> list[DataFrame]:
    """Blocks of the nodes, blocks of those, and so on, until each tree is one."""
    found = []
    while True:
        blocks = stored(_blocks(nodes, fan, levels))
        found.append(blocks)
        if blocks.where(F.col("size") > fan ** levels).isEmpty():
            return found
        nodes = blocks.select(
            "tree", F.ceil(F.col("size") / fan ** levels).alias("size"), F.col("block").alias("place"), "node.digest",
            F.struct("tree", "block").alias("item"))


def _blocks(nodes: DataFrame, fan: int, levels: int) -> DataFrame:
    """One row per block of ``fan ** levels`` places, with the nodes of all its
    levels nested in ``node``."""
    digit = lambda level: F.expr(f"cast(place div {fan ** level} % {fan} as int)")
    digits = [f"digit{level}" for level in range(levels)]
    rows = nodes.select(
        "tree", "size", F.expr(f"place div {fan ** levels}").alias("block"), *[digit(i).alias(d) for i, d in enumerate(digits)],
        "digest", "item").repartition("tree", "block")
    rows = rows.select("tree", "size", "block", *digits[1:], F.struct(F.col(digits[0]).alias("at"), "digest", "item").alias("node"))
    for level in range(levels):
        left = digits[level + 1:]
        rows = rows.groupBy("tree", "size", "block", *left).agg(F.sort_array(F.collect_list("node")).alias("below"))
        digest = F.when(_grows(level, fan), F.sha2(F.array_join("below.digest", ""), 256)).otherwise(F.col("below")[0]["digest"])
        at = F.col(left[0]) if left else F.lit(0)
        rows = rows.select("tree", "size", "block", *left[1:], F.struct(at.alias("at"), digest.alias("digest"), "below").alias("node"))
    return rows


def _grows(level: int, fan: int) -> F.Column:
    """Whether a tree has several nodes at this level of its blocks, so that
    another level follows."""
    return F.col("size") > fan ** level


def _descend(trees: list[DataFrame], above: DataFrame, fan: int, levels: int, keep: list[str]) -> DataFrame:
    """The lowest nodes of the trees, each with its path, from the paths above
    the highest blocks."""
    for blocks in reversed(trees):
        nodes = F.explode(_lowest(F.col("node"), F.col("path"), levels, fan))
        found = blocks.join(above, ["tree", "block"]).select(nodes.alias("found"), *keep).select("found.*", *keep)
        if blocks is not trees[0]:
            above = found.select("item.tree", "item.block", "path", *keep)
    return found


def _lowest(node: F.Column, path: F.Column, level: int, fan: int) -> F.Column:
    """The nodes ``level`` levels below ``node``, each with its path."""
    if level == 0:
        return F.array(F.struct(node["digest"].alias("digest"), node["item"].alias("item"), path.alias("path")))
    digests = node["below"]["digest"]

    def beside(i: F.Column) -> F.Column:
        step = F.struct(F.array_join(F.slice(digests, 1, i), "").alias("before"),
                        F.array_join(F.slice(digests, i + 2, fan), "").alias("after"))
        return F.concat(F.when(_grows(level - 1, fan), F.array(step)).otherwise(F.array().cast(PATH)), path)

    return F.flatten(F.transform(node["below"], lambda child, i: _lowest(child, beside(i), level - 1, fan)))
