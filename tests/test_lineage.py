"""Origins of cloned products: long chains, missing sources and cycles."""

from __future__ import annotations

import random

from kassa.operators import lineage
from kassa.sources import schemas as S
from shop import CO, build, rows


def traced(spark, links):
    """Clones from (product, source, from branch, to branch)."""
    rows = [(clone, source, CO, start, end, None) for clone, source, start, end in links]
    found = lineage.transfer_clone_lineage(spark.createDataFrame(rows, S.CLONE_SOURCES), build(spark).products).collect()
    assert len(found) == len(links)
    return {r.product_id: (r.branch_id, r.traced, r.original_product_id, r.original_branch_id, r.original_name, r.hops) for r in found}


def test_every_link_of_a_long_chain_is_followed(spark):
    links = [("c1", "p1", "br1", "b1")] + [(f"c{i}", f"c{i - 1}", f"b{i - 1}", f"b{i}") for i in range(2, 151)]
    found = traced(spark, links)
    assert found == {f"c{i}": (f"b{i}", True, "p1", "br1", "Green Tea", i) for i in range(1, 151)}


def test_missing_sources_cycles_and_unknown_originals(spark):
    links = [("a", None, "x", "y"), ("b", "a", "y", "z"), ("m", "n", "x", "y"), ("n", "m", "y", "x"), ("o", "n", "x", "z"),
             ("s", "s", "x", "x"), ("g", "gone", "x", "y")]
    found = traced(spark, links)
    assert found.pop("g") == ("y", True, "gone", "x", None, 1)
    assert all(row[1:] == (False, None, None, None, None) for row in found.values())


def test_no_clones(spark):
    assert traced(spark, []) == {}


def test_linked_products_are_one_good(spark):
    """Chains, a hot source and cycles with tails, against joining groups one by one."""
    pick = random.Random(5)
    links = [("p2", "p1"), ("p3", "gone"), ("q0", "gone"), ("c1", "c2"), ("c2", "c3"), ("c3", "c1"), ("self", "self"), ("lone", None)]
    links += [(f"h{i}", "p4") for i in range(40)] + [("t0", "c2")] + [(f"t{i}", f"t{i - 1}") for i in range(1, 40)]
    links += [(f"r{i}", f"r{pick.randrange(60)}") for i in range(60)]
    group = {x: {x} for link in links for x in link if x}
    for a, b in links:
        if b and group[a] is not group[b]:
            joined = group[a] | group[b]
            group |= dict.fromkeys(joined, joined)
    clones = spark.createDataFrame([(a, b, CO, "x", "y", None) for a, b in links], S.CLONE_SOURCES)
    found = {r.product_id: r.good for r in lineage.linked_products(clones).collect()}
    assert set(found) == {a for a, b in links if b}
    good = {x: found.get(x, x) for x in group}
    assert all((good[a] == good[b]) == (b in group[a]) for a in group for b in group)


def test_stock_of_a_good_adds_up_over_branches(spark):
    links = [("p3", "gone", CO, "br1", "br1", None), ("p1", "gone", CO, "br1", "br1", None)]
    found = lineage.stock_across_branches(build(spark), spark.createDataFrame(links, S.CLONE_SOURCES))
    assert rows(found, *found.columns) == [("p1", CO, 2, 1, 10, 13), ("p2", CO, 1, 1, 4, 2), ("p4", "co2", 1, 1, 100, 0)]
