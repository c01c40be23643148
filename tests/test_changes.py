"""Change operators over the hand-computed shop in ``shop.py``."""

from __future__ import annotations

from decimal import Decimal as D
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.prefix import running_total
from kassa.operators import purchases, replay, sales, stock, transfers
from kassa.sources import schemas as S
from shop import BR, CO, build, doc_request, rows, sale_request, t


@pytest.fixture(scope="module")
def store(spark):
    return build(spark)


def _count(products, pid):
    return products.where(F.col("id") == pid).collect()[0]["total_count"]


def test_price_sales_rounds_each_line_half_up(spark):
    priced = sales.price_sales(sale_request(spark, "r1", 1, [("p1", 1, "1.005"), ("p1", 1, "1.005")]))
    r = priced.collect()[0]
    assert (r["accepted"], r["line_count"], r["total_sale_price"], r["rounded_line_sum"]) == (
        True, 2, D("2.01"), D("2.02"))


def test_price_sales_drops_non_positive_quantities(spark):
    r = sales.price_sales(sale_request(spark, "r1", 1, [("p1", -1, 5), ("p1", 2, 3)])).collect()[0]
    assert (r["line_count"], r["total_sale_price"]) == (1, D("6.00"))


def test_price_purchases_keeps_returns(spark):
    req = doc_request(spark, "r1", 1, "purchase", items=[("p1", -1, 5), ("p1", 2, 3), ("p1", 0, 9)])
    r = purchases.price_purchases(req).collect()[0]
    assert (r["line_count"], r["total_cost"]) == (2, D("1.00"))


def test_post_sales_sums_repeated_products(spark, store):
    new, out = sales.post_sales(store, sale_request(spark, "r1", 1, [("p1", 2, 10000), ("p1", 3, 10000)]))
    r = out.collect()[0]
    assert (r["accepted"], r["stock_applied"], r["line_count"]) == (True, True, 2)
    assert _count(new.products, "p1") == 5
    assert new.sales.count() == 5 and new.sales_items.count() == 6
    income = new.cash_flow.where(F.col("description") == "Mahsulot Sotildi").count()
    assert income == 4


def test_oversold_sale_is_stored_without_taking_stock(spark, store):
    new, out = sales.post_sales(store, sale_request(spark, "r1", 1, [("p1", 1, 10000), ("p2", 5, 15.5)]))
    r = out.collect()[0]
    assert (r["accepted"], r["stock_applied"]) == (True, False)
    assert (_count(new.products, "p1"), _count(new.products, "p2")) == (10, 4)
    assert new.sales.count() == 5


def test_sale_with_foreign_product_is_rejected(spark, store):
    _, out = sales.post_sales(store, sale_request(spark, "r1", 1, [("p4", 1, 2)]))
    r = out.collect()[0]
    assert (r["accepted"], r["reason"]) == (False, "unknown product")


def test_void_sale_restores_stock_and_books_refund(spark, store):
    new, out = sales.void_sales(store, doc_request(spark, "v1", 1, "void_sale", doc_id="s1"))
    r = out.collect()[0]
    assert (r["accepted"], r["refund_amount"], r["units_restored"], r["line_count"]) == (
        True, D("30000.00"), 12, 2)
    assert (_count(new.products, "p1"), _count(new.products, "p3")) == (12, 10)
    refund = new.cash_flow.where(F.col("description") == "Refund for sale ID s1").collect()[0]
    assert (refund["transaction_type"], refund["amount"], refund["payment_method"]) == (
        "expense", D("30000.00"), "uzs")
    assert new.sales.where(F.col("id") == "s1").count() == 0


def test_second_void_of_a_sale_is_rejected(spark, store):
    reqs = doc_request(spark, "v1", 1, "void_sale", doc_id="s1").unionByName(
        doc_request(spark, "v2", 2, "void_sale", doc_id="s1"))
    _, out = sales.void_sales(store, reqs)
    assert sorted((r["request_id"], r["accepted"]) for r in out.collect()) == [("v1", True), ("v2", False)]


def test_void_purchase_needs_stock(spark, store):
    new, out = purchases.void_purchases(store, doc_request(spark, "v1", 1, "void_purchase", doc_id="b2"))
    r = out.collect()[0]
    assert (r["accepted"], r["reason"]) == (False, "short stock")
    assert new.cash_flow.count() == store.cash_flow.count()


def test_post_purchase_adds_stock_and_books_expense(spark, store):
    req = doc_request(spark, "b9", 1, "purchase", items=[("p3", 7, "499.995")])
    new, out = purchases.post_purchases(store, req)
    r = out.collect()[0]
    assert (r["accepted"], r["total_cost"], r["units_added"]) == (True, D("3499.97"), 7)
    assert _count(new.products, "p3") == 7
    line = new.purchase_items.where(F.col("purchase_id") == r["purchase_id"]).collect()[0]
    assert (line["purchase_price"], line["total_price"]) == (D("500.00"), D("3499.97"))


def test_return_that_would_go_negative_is_skipped(spark, store):
    reqs = doc_request(spark, "b1x", 1, "purchase", items=[("p2", -3, 10)]).unionByName(
        doc_request(spark, "b2x", 2, "purchase", items=[("p2", -3, 10)]))
    new, out = purchases.post_purchases(store, reqs)
    got = sorted((r["request_id"], r["accepted"], r["units_added"]) for r in out.collect())
    assert got == [("b1x", True, -3), ("b2x", True, 0)]
    assert _count(new.products, "p2") == 1


def test_transfer_clones_into_target_branch(spark, store):
    req = doc_request(spark, "m1", 1, "transfer", items=[("p1", 4, 0)], to_branch="br2")
    new, out = transfers.post_transfers(store, req)
    r = out.collect()[0]
    assert (r["accepted"], r["units_moved"], r["clones_created"]) == (True, 4, 1)
    assert _count(new.products, "p1") == 6
    clone = new.products.where(F.col("branch_id") == "br2").collect()[0]
    assert (clone["name"], clone["total_count"], clone["bill_format"]) == ("Green Tea", 4, "uzs")
    category = new.product_categories.where(F.col("id") == clone["category_id"]).collect()[0]
    assert (category["name"], category["branch_id"]) == ("transferred_from_branch", "br2")
    assert new.transfer_products.collect()[0]["product_id"] == "p1"


def test_short_transfer_creates_no_category(spark, store):
    req = doc_request(spark, "m1", 1, "transfer", items=[("p3", 5, 0)], to_branch="br2")
    new, out = transfers.post_transfers(store, req)
    assert out.collect()[0]["accepted"] is False
    assert new.product_categories.count() == store.product_categories.count()


def test_remove_stock_is_stricter_than_one_at_a_time(spark, store):
    docs = spark.createDataFrame(
        [("d1", t(20, 1), "p1", 8), ("d2", t(20, 2), "p1", 5), ("d3", t(20, 3), "p1", 2)],
        "doc_id string, created_at timestamp_ntz, product_id string, quantity int")
    new, out = stock.remove_stock(store, docs)
    assert sorted((r["sale_id"], r["covered"]) for r in out.collect()) == [
        ("d1", True), ("d2", False), ("d3", False)]
    assert _count(new, "p1") == 2


def test_add_stock_refuses_negative_results(spark, store):
    changes = spark.createDataFrame([("p1", -11), ("p2", 1), ("nope", 1)], "product_id string, quantity int")
    new, out = stock.add_stock(store, changes)
    assert sorted((r["product_id"], r["accepted"], r["total_count"]) for r in out.collect()) == [
        ("nope", False, None), ("p1", False, None), ("p2", True, 5)]
    assert (_count(new, "p1"), _count(new, "p2")) == (10, 5)


def test_check_stock_counts_short_lines(spark, store):
    baskets = sale_request(spark, "r1", 1, [("p1", 10, 1), ("p2", 5, 1), ("zz", 1, 1)])
    r = stock.check_stock(store, baskets).collect()[0]
    assert (r["lines"], r["short_lines"], r["passes"]) == (3, 2, False)


def test_running_total_splits_a_hot_key(spark):
    # One hot key spread over many buckets and a cold key in one bucket.
    rows = [("hot", i, 1) for i in range(1, 200)] + [("cold", i, 2) for i in range(1, 5)]
    df = spark.createDataFrame(rows, "k string, seq long, v long")
    out = running_total(df, ["k"], [F.col("seq")], "v", F.floor(F.col("seq") / 16))
    got = {(r["k"], r["seq"]): r["running"] for r in out.collect()}
    assert got[("hot", 199)] == 199 and got[("hot", 17)] == 17
    assert got[("cold", 4)] == 8


def test_request_prices_keep_sub_cent_digits():
    price = S.SALE_REQUESTS["items"].dataType.elementType["sale_price"].dataType
    assert (price.precision, price.scale) == (19, 6)


def test_stock_additions_match_one_by_one(spark):
    import random

    from kassa.operators.purchases import add_in_order

    rng = random.Random(7)
    start = {"a": 0, "b": 5, "c": -4, "d": 100}
    rows = []
    for seq in range(1, 400):
        product = rng.choice("abcd")
        rows.append((f"r{seq:04d}", seq, product, rng.randint(-8, 6)))
    changes = spark.createDataFrame(rows, "request_id string, seq long, product_id string, quantity int")
    stock = spark.createDataFrame(list(start.items()), "product_id string, available long")
    got = {(r["request_id"], r["product_id"]): r["applied"] for r in add_in_order(changes, stock).collect()}
    balance, want = dict(start), {}
    for rid, _, product, q in rows:
        ok = balance[product] + q >= 0
        if ok:
            balance[product] += q
        want[(rid, product)] = ok
    assert got == want


def test_derived_ids_never_look_like_random_ids(spark):
    from kassa.functions.ids import derived_id, may_be_derived

    df = spark.createDataFrame([("r1",), ("r2",)], "request_id string").select(
        derived_id("sale", "request_id").alias("id"))
    ids = [r["id"] for r in df.collect()]
    assert len(set(ids)) == 2 and all(len(i) == 36 and i[14] == "8" for i in ids)
    # A random (version 4) id is never taken for a derived one.
    random_id = spark.createDataFrame([("6b7e7c75-a582-4856-95a0-8e235ed4934b",)], "id string")
    assert random_id.where(may_be_derived(F.col("id"))).count() == 0


def test_stock_as_of_undoes_later_documents(store):
    got = {r["product_id"]: r["count_as_of"]
           for r in stock.stock_as_of(store, "2025-01-06 00:00:00").collect()}
    # Sales after the moment: p1 2 + 1, p3 10, p2 2; both purchases came before it.
    assert (got["p1"], got["p2"], got["p3"], got["p4"]) == (13, 6, 10, 100)
    before_purchases = {r["product_id"]: r["count_as_of"]
                        for r in stock.stock_as_of(store, "2025-01-05 00:00:00").collect()}
    assert (before_purchases["p1"], before_purchases["p2"]) == (8, 0)


def test_a_refused_purchase_void_may_be_asked_again(spark, store):
    # b1 bought 5 units of p1; a sale leaves 3, and a purchase brings the stock back to 9.
    void = lambda n: doc_request(spark, f"r{n}", n, "void_purchase", doc_id="b1")
    bought = doc_request(spark, "r2", 2, "purchase", items=[("p1", 6, 10)])
    sold = sale_request(spark, "r0", 0, [("p1", 7, 100)])
    outcomes, balances = replay.replay_sequential(spark, store, sold, reduce(DataFrame.unionByName, [void(1), bought, void(3), void(4)]))
    found = {r.request_id: r.accepted for r in outcomes.collect()}
    assert found == {"r0": True, "r1": False, "r2": True, "r3": True, "r4": False}
    assert rows(balances.where("id = 'p1'"), "total_count") == [(4,)]


def test_repeated_purchase_voids_in_one_batch(spark, store):
    # A return on the second purchase gives back what the first attempt lacked.
    lines = [("x1", "b1", "p1", 12, 1), ("x2", "b2", "p1", -5, 1)]
    held = spark.createDataFrame([(i, doc, p, q, D(1), D(q), BR, CO) for i, doc, p, q, _ in lines], S.PURCHASE_ITEMS)
    asked = [("v1", "b1"), ("v2", "b2"), ("v3", "b1"), ("v4", "b2")]
    requests = reduce(DataFrame.unionByName, [doc_request(spark, i, n, "void_purchase", doc_id=doc) for n, (i, doc) in enumerate(asked)])
    after, outcomes = purchases.void_purchases(store.replace(purchase_items=held), requests)
    # v1 needs 12 of 10; v2 lowers the demand to 7; v3 raises it to 19.
    assert rows(outcomes, "request_id", "accepted") == [("v1", False), ("v2", True), ("v3", False), ("v4", False)]
    assert rows(after.purchases, "id") == [("b1",)]


def test_one_purchase_out_of_range_does_not_stop_the_others(spark, store):
    huge = 9_000_000_000_000
    asked = [("r1", [("p1", 2000, huge), ("p1", -2000, huge)]), ("r2", [("p1", 2**31 - 1, 0)]), ("r3", [("p1", 5, 1)])]
    requests = reduce(DataFrame.unionByName, [doc_request(spark, i, n, "purchase", items=items) for n, (i, items) in enumerate(asked)])
    after, outcomes = purchases.post_purchases(store, requests)
    assert {r.request_id: (r.accepted, r.units_added) for r in outcomes.collect()} == {"r1": (False, None), "r2": (True, 0), "r3": (True, 5)}
    assert rows(after.products.where("id = 'p1'"), "total_count") == [(15,)]


def test_replay_settles_a_product_that_runs_short_in_one_round(spark, store):
    # 10 units of p1: 6 leave 4, 5 are too many, 4 leave nothing.
    sold = reduce(DataFrame.unionByName, [sale_request(spark, f"r{n}", n, [("p1", q, 1)]) for n, q in enumerate([6, 5, 4, 3, 2, 1])])
    nothing = doc_request(spark, "none", 9, "purchase").where("false")
    outcomes, balances = replay.replay_sequential(spark, store, sold, nothing)
    found = outcomes.orderBy("request_id").collect()
    assert [r.stock_applied for r in found] == [True, False, True, False, False, False]
    assert {r.rounds for r in found} == {1}
    assert rows(balances.where("id = 'p1'"), "total_count") == [(0,)]
