"""Copies of a product become one, with their stock and their document lines."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F

from kassa.operators import merging
from kassa.plans import changes
from kassa.sources.store import current_snapshot, open_snapshot, publish, read_snapshot_table
from shop import BR, CO, build, data_root, rows, t

LINES = ("sales_items", "purchase_items", "transfer_products")


def product(id, name, *, unit="uzs", cost="8000.00", price="10000.00", count=1, branch=BR, company=CO, at=t(9, 9)):
    return (id, "cat1", name, "no image", unit, D(cost), D(price), count, branch, company, "u1", at)


def shop(spark):
    """Made up for the test: p1, p2 and p3 are sold, bought or both in the small shop."""
    return build(spark, products=[
        product("p1", " Green  Tea\t", count=10), product("p3", "green  tea\r\n", unit="UZS ", count=None, at=t(1, 9)),
        product("a0", "GREEN  TEA", count=-4, at=None), product("p2", "Green Tea"),
        product("x1", "green  tea", cost="8000.01"), product("x2", "green  tea", branch="br2"),
        product("x3", "green  tea", company="co2"), product("x4", "green  tea", unit="usd"),
        product("h1", "Salt", count=2**31 - 1), product("h2", "salt", count=1),
    ])


def test_copies_become_the_oldest_of_them(spark):
    store = shop(spark)
    after, merged, groups = merging.merge_copies(store)
    assert rows(merged, "product_id", "kept_id") == [("a0", "p3"), ("p1", "p3")]
    assert rows(groups, "name", "bill_format", "kept_id", "copies", "total_count", "lines") == [
        ("green  tea", "uzs", "p3", 3, 6, 4)]
    left = {r.id: r for r in after.products.collect()}
    assert set(left) == {"p3", "p2", "x1", "x2", "x3", "x4", "h1", "h2"}
    assert (left["p3"].total_count, left["p3"].name, left["p2"].total_count) == (6, "green  tea\r\n", 1)
    assert rows(after.sales_items, "id", "product_id") == [("l1", "p3"), ("l2", "p3"), ("l3", "p2"), ("l4", "p3")]
    assert rows(after.purchase_items, "id", "product_id") == [("pl1", "p3"), ("pl2", "p2")]


def test_a_shop_without_copies_stays_as_it_is(spark):
    store = build(spark)
    after, merged, groups = merging.merge_copies(store)
    assert merged.isEmpty() and groups.isEmpty()
    for name, table in store.tables().items():
        assert Counter(getattr(after, name).collect()) == Counter(table.collect())


def test_a_later_merge_goes_on_from_the_first(spark, tmp_path):
    root = str(tmp_path)
    publish(spark, root, shop(spark).tables())
    changes.merge_products(spark, root)
    first = current_snapshot(spark, root)
    changes.merge_products(spark, root)
    assert current_snapshot(spark, root) == first

    older = spark.createDataFrame([product("old", "Green  Tea", count=5, at=t(1, 1))], shop(spark).products.schema)
    now = open_snapshot(spark, first)
    publish(spark, root, {**now.tables(), "products": now.products.unionByName(older),
                          changes.MERGED: read_snapshot_table(spark, first, changes.MERGED)})
    changes.merge_products(spark, root)
    last = current_snapshot(spark, root)
    assert rows(read_snapshot_table(spark, last, changes.MERGED), "product_id", "kept_id") == [
        ("a0", "old"), ("p1", "old"), ("p3", "old")]
    assert rows(open_snapshot(spark, last).products.where("id = 'old'"), "total_count") == [(11,)]


def test_the_job_equals_a_merge_in_plain_python(spark, tmp_path):
    folder, root, posted = os.path.join(data_root(), "sf0.001"), str(tmp_path / "merged"), str(tmp_path / "posted")
    found = changes.merge_cloned_products(spark, folder, root).collect()
    changes.post_transfers(spark, folder, posted)
    before, after = open_snapshot(spark, current_snapshot(spark, posted)), open_snapshot(spark, current_snapshot(spark, root))

    groups = defaultdict(list)
    for p in before.products.collect():
        text = tuple(x.strip(" \t\r\n").lower() for x in (p.name, p.bill_format))
        groups[p.company_id, p.branch_id, *text, p.incoming_price, p.standard_price].append(p)
    named = Counter(r.product_id for table in LINES for r in getattr(before, table).collect())
    assert found and {tuple(r) for r in found} == {
        (*key, len(ps), sum(p.total_count or 0 for p in ps), sum(named[p.id] for p in ps))
        for key, ps in groups.items() if len(ps) > 1}

    kept = dict(rows(read_snapshot_table(spark, current_snapshot(spark, root), changes.MERGED), "product_id", "kept_id"))
    for table in LINES:
        wanted = Counter(tuple({**r.asDict(), "product_id": kept.get(r.product_id, r.product_id)}.values())
                         for r in getattr(before, table).collect())
        assert Counter(map(tuple, getattr(after, table).collect())) == wanted
    value = lambda store: rows(store.products.groupBy("company_id", "branch_id").agg(
        F.sum("total_count").alias("units"), F.sum(F.col("total_count") * F.col("incoming_price")).alias("value")),
        "company_id", "branch_id", "units", "value")
    assert value(after) == value(before)
