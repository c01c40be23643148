"""A mixed change log against a replay that applies one request at a time."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kassa.functions.ids import derived_id
from kassa.operators import change_log
from kassa.sources import schemas as S
from kassa.sources.store import open_store, read_raw
from shop import BR, CO, build, data_root, t

LONGEST = {"product_categories": {"name": 50}, "products": {"name": 150, "bill_format": 5}}
MADE = {"create_category": "product_categories", "create_product": "products"}
PARTY = {"sales": "client_id", "purchases": "supplier_id"}


def one_by_one(tables: dict[str, dict[str, dict]], used: set[str], requests: list[dict]) -> dict[str, tuple]:
    """Outcomes by request id. ``tables`` hold rows by id and are changed; a row
    that a request makes has the request's id here."""
    outcomes = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        r = {k: None if v == "" else v for k, v in r.items()}
        outcomes[r["request_id"]] = _apply(tables, used, r)
    return outcomes


def _apply(tables, used, r) -> tuple:
    refused, kind = (False, None, None), r["kind"]
    categories, products = tables["product_categories"], tables["products"]
    own = {"company_id": r["company_id"], "branch_id": r["branch_id"]}
    if kind in ("income", "expense"):
        known = r["payment_method"] in (None, "uzs", "usd", "card") and len(r["description"] or "") <= 255
        if known:
            tables["cash_flow"][r["request_id"]] = {**own, "amount": r["amount"] or 0, "transaction_type": kind}
        return known, None, None
    if kind in MADE:
        table = MADE[kind]
        row = {**own, "name": r["name"] or "", "total_count": None}
        if table == "products":
            row |= {"category_id": r["category_id"], "total_count": r["quantity"] or 0, "bill_format": r["bill_format"] or "",
                    "standard_price": r["standard_price"] or 0}
            if row["category_id"] not in categories or row["total_count"] < 0:
                return refused
        if any(len(row[c]) > most for c, most in LONGEST[table].items()):
            return refused
        tables[table][r["request_id"]] = row
        return True, row["name"], row["total_count"]
    what = {"category": "product_categories", "product": "products", "stock": "products", "sale": "sales", "purchase": "purchases"}
    table = what.get((kind or "").split("_")[-1])
    row = tables[table].get(r["target_id"]) if table else None
    scope = {"add_stock": (), "delete_product": ("company_id",)}.get(kind, ("company_id", "branch_id"))
    if row is None or any(row[c] != r[c] for c in scope):
        return refused
    if kind == "delete_category":
        free = all(p["category_id"] != r["target_id"] for p in products.values())
        if free:
            del categories[r["target_id"]]
        return free, None, None
    if kind == "delete_product":
        if r["target_id"] not in used:
            del products[r["target_id"]]
        return r["target_id"] not in used, None, None
    if kind == "add_stock":
        total = (row["total_count"] or 0) + (r["quantity"] or 0)
        if not 0 <= total < 2**31:
            return refused
        row["total_count"] = total
        return True, row["name"], total
    if table in PARTY:
        new = {PARTY[table]: r["party_id"], "payment_method": r["payment_method"]}
        new |= {"description": r["description"]} if table == "purchases" else {}
        if r["payment_method"] not in (None, "uzs", "usd", "card"):
            return refused
    else:
        new = {c: r[c] for c in ("name", "image_url")}
    if table == "products":
        new |= {c: r[c] for c in ("category_id", "bill_format")} | {c: r[c] or None for c in ("incoming_price", "standard_price")}
        new["total_count"] = r["quantity"] if r["quantity"] is not None and r["quantity"] >= 0 else None
        if new["category_id"] is not None and new["category_id"] not in categories:
            return refused
    new = {c: v for c, v in new.items() if v is not None}
    if not new or any(len(new.get(c, "")) > most for c, most in LONGEST.get(table, {}).items()):
        return refused
    row |= new
    return (True, row["name"], row.get("total_count")) if table in LONGEST else (True, None, None)


def replayed(store, requests):
    tables = {name: {r["id"]: r.asDict() for r in getattr(store, name).collect()}
              for name in ("product_categories", "products", "sales", "purchases", "cash_flow")}
    used = {r[0] for lines in (store.sales_items, store.purchase_items, store.transfer_products) for r in lines.select("product_id").distinct().collect()}
    return tables, one_by_one(tables, used, [r.asDict() for r in requests.dropDuplicates(["request_id"]).collect()])


def compare(store, requests):
    tables, want = replayed(store, requests)
    after, outcomes = change_log.apply_changes(store, requests)
    found = {r.request_id: (r.accepted, r.name, r.total_count) for r in outcomes.collect()}
    assert {i: (found.get(i), w) for i, w in want.items() if found.get(i) != w} == {}
    assert len(found) == len(want)
    for name, column in (("products", "total_count"), ("products", "name"), ("products", "standard_price"), ("product_categories", "name"),
                         ("sales", "client_id"), ("purchases", "description"), ("cash_flow", "amount")):
        values = sorted(str(r[0]) for r in getattr(after, name).select(column).collect())
        assert values == sorted(str(row[column]) for row in tables[name].values()), (name, column)
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_outcomes_and_tables_equal_a_replay(spark, scale):
    folder = os.path.join(data_root(), scale)
    requests = read_raw(spark, folder, "change_requests").where("kind <> 'void_receipt'")
    found = compare(open_store(spark, folder), requests)
    assert any(accepted for accepted, _, _ in found.values())


def log(spark, *rows):
    """Requests from (request_id, kind, fields), in this order."""
    names = S.CHANGE_REQUESTS.fieldNames()
    base = {"company_id": CO, "branch_id": BR, "actor_id": "u1", "at": t(20, 10)}
    full = [base | {"request_id": i, "kind": kind, "seq": n} | fields for n, (i, kind, fields) in enumerate(rows)]
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in full], S.CHANGE_REQUESTS)


def test_a_category_can_go_once_its_products_have(spark):
    requests = log(
        spark, ("c1", "create_category", {"name": "Toys"}), ("p9", "create_product", {"category_id": "c1", "name": "Kite", "quantity": 3}),
        ("d1", "delete_category", {"target_id": "c1"}), ("m1", "patch_product", {"target_id": "p9", "category_id": "cat1"}),
        ("d2", "delete_category", {"target_id": "c1"}), ("d3", "delete_category", {"target_id": "c1"}),
        ("p8", "create_product", {"category_id": "c1", "name": "Ball"}), ("a1", "add_stock", {"target_id": "p8", "quantity": 1}),
        ("a2", "add_stock", {"target_id": "p9", "quantity": -4}), ("a3", "add_stock", {"target_id": "p9", "quantity": -3}),
        ("e1", "patch_product", {"target_id": "p9", "name": "", "quantity": -1}),
        ("x1", "unheard", {}), ("a4", "add_stock", {"target_id": "p1", "quantity": 2**31 - 1}),
        ("r1", "delete_product", {"target_id": "p9"}), ("r2", "delete_product", {"target_id": "p9"}), ("r3", "delete_product", {"target_id": "p1"}))
    found = compare(build(spark), requests)
    assert {i for i, (accepted, _, _) in found.items() if accepted} == {"c1", "p9", "m1", "d2", "a3", "r1"}
    assert found["a3"] == (True, "Kite", 0)


def test_later_requests_may_name_rows_that_earlier_batches_made(spark):
    first, _ = change_log.apply_changes(build(spark), log(spark, ("c1", "create_category", {"name": "Toys"})))
    after, outcomes = change_log.apply_changes(first, log(spark, ("n1", "patch_category", {"target_id": "c1", "name": "Games"})))
    assert outcomes.collect()[0].name == "Games"
    made = after.product_categories.where(F.col("id") == derived_id("category", F.lit("c1"))).collect()
    assert [row.name for row in made] == ["Games"]
