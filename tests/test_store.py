"""Jobs on one store see each other's changes and write only those."""

from __future__ import annotations

import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from kassa.operators import constraints, purchases, reports, sales
from kassa.plans import changes
from kassa.sources import schemas as S
from kassa.sources.store import Change, current_snapshot, open_snapshot, publish, publish_store, snapshot_manifest
from shop import BR, CO, build, doc_request, rows, sale_request, t


def published(spark, root):
    """The small shop as a published store."""
    publish(spark, root, build(spark).tables())


def run(spark, root, job, requests, operate, columns=("request_id", "accepted")):
    return changes.run_batch(spark, "", job, requests, operate, columns, root=root)


def now(spark, root):
    return open_snapshot(spark, current_snapshot(spark, root))


def test_a_posted_sale_is_reported_and_voided_by_other_jobs(spark, tmp_path):
    root = str(tmp_path)
    published(spark, root)
    sale = run(spark, root, "post", sale_request(spark, "r1", 1, [("p1", 4, 100)]), sales.post_sales, ["sale_id"]).collect()[0].sale_id
    assert rows(now(spark, root).products.where("id = 'p1'"), "total_count") == [(6,)]
    earned = reports.total_income(now(spark, root), None, None, company_id="co1", branch_id="br1")
    before = reports.total_income(build(spark), None, None, company_id="co1", branch_id="br1")
    assert earned.exceptAll(before).count() == 1

    voided = run(spark, root, "void", doc_request(spark, "v1", 2, "void_sale", doc_id=sale), sales.void_sales)
    assert rows(voided, "request_id", "accepted") == [("v1", True)]
    after = now(spark, root)
    assert rows(after.products.where("id = 'p1'"), "total_count") == [(10,)]
    assert after.sales.where(F.col("id") == sale).isEmpty() and after.sales_items.where(F.col("sale_id") == sale).isEmpty()
    assert after.sales.count() == build(spark).sales.count() and after.sales_items.count() == build(spark).sales_items.count()


def test_both_additions_to_a_product_count_and_a_log_may_grow(spark, tmp_path):
    root = str(tmp_path)
    published(spark, root)
    first = doc_request(spark, "b1", 1, "purchase", items=[("p1", 5, 10)])
    grown = first.unionByName(doc_request(spark, "b2", 2, "purchase", items=[("p1", 7, 10)]))
    for log in (first, grown, grown):
        found = run(spark, root, "buy", log, purchases.post_purchases)
    assert rows(found, "request_id", "accepted") == [("b1", True), ("b2", True)]
    assert rows(now(spark, root).products.where("id = 'p1'"), "total_count") == [(22,)]


def test_a_batch_writes_only_what_it_changes(spark, tmp_path):
    root = str(tmp_path)
    published(spark, root)
    start = snapshot_manifest(spark, current_snapshot(spark, root))
    run(spark, root, "post", sale_request(spark, "r1", 1, [("p1", 4, 100)]), sales.post_sales)
    folder = current_snapshot(spark, root)
    entry = snapshot_manifest(spark, folder)["products"]
    assert entry["path"] == start["products"]["path"] and rows(spark.read.parquet(*entry["added"]), "id") == [("p1",)]
    assert not os.path.exists(os.path.join(folder, "products")) and not os.path.exists(os.path.join(folder, "transfers-added"))


def test_rows_may_be_removed_and_added_again(spark, tmp_path):
    root = str(tmp_path)
    published(spark, root)
    store = build(spark)
    one, gone = store.products.where("id = 'p1'"), spark.createDataFrame([("p1",)], "id string")
    for change in (Change(removed=gone), Change(one.withColumn("total_count", F.lit(1))), Change(one.withColumn("total_count", F.lit(2)), gone)):
        current = current_snapshot(spark, root)
        changed = open_snapshot(spark, current).change(products=change)
        wanted = rows(changed.products, "id", "total_count")
        publish_store(spark, root, changed, snapshot_manifest(spark, current), {})
        assert rows(now(spark, root).products, "id", "total_count") == wanted
    assert wanted[0] == ("p1", 2) and len(wanted) == 4


def test_changes_of_one_batch_build_on_each_other(spark, tmp_path):
    root = str(tmp_path)
    published(spark, root)
    current = current_snapshot(spark, root)
    one = build(spark).products.where("id = 'p1'").withColumn("id", F.lit("new"))
    made = open_snapshot(spark, current).change(products=Change(one))
    changed = made.change(products=Change(one.withColumn("total_count", F.lit(77)), one.select("id")))
    publish_store(spark, root, changed, snapshot_manifest(spark, current), {})
    assert rows(now(spark, root).products.where("id = 'new'"), "total_count") == [(77,)]


def test_rows_are_moved_once_to_check_their_keys(spark):
    store = build(spark)
    wrong = spark.createDataFrame([("l1", "s0", "p0", 1, D("1.00"), t(6, 10), BR, CO, D("1.00"))], S.SALES_ITEMS)
    checked = constraints.check_table(store.replace(sales_items=store.sales_items.unionByName(wrong)), "sales_items")
    plan = checked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    found = {(r.id, r.sale_id): sorted((v.rule, v.column_name) for v in r.broken_rules) for r in checked.collect() if r.broken_rules}
    repeated = ("primary_key", "id")
    assert found == {("l1", "s1"): [repeated],
                     ("l1", "s0"): [("foreign_key", "product_id"), ("foreign_key", "sale_id"), repeated]}
