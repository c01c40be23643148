"""A small hand-computed shop: company co1, branch br1 unless stated, January 2025.

Products p1 Green Tea (uzs), p2 Kettle (USD), p3 Green Tea (pcs) and, in
another company, p4 Sugar. Sales s1 to s4, purchases b1 and b2 and one
manual cash entry in branch br2. Every id and name here is made up for the
tests.
"""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal as D

from kassa.sources import schemas as S
from kassa.sources.store import Store

CO, BR = "co1", "br1"


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def t(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2025, 1, day, hour, minute)


def build(spark, *, products=None, extra_categories=()) -> Store:
    categories = [
        ("cat1", "Drinks", "no image", BR, CO, "u1", t(1, 8)),
        ("cat9", "Food", "no image", "br9", "co2", "u9", t(1, 8)),
        *extra_categories,
    ]
    products = products or [
        ("p1", "cat1", "Green Tea", "no image", "uzs", D("8000.00"), D("10000.00"), 10, BR, CO, "u1", t(1, 9)),
        ("p2", "cat1", "Kettle", "no image", "USD", D("10.00"), D("15.50"), 4, BR, CO, "u1", t(2, 9)),
        ("p3", "cat1", "Green Tea", "no image", "pcs", D("500.00"), D("1000.00"), 0, BR, CO, "u1", t(3, 9)),
        ("p4", "cat9", "Sugar", "no image", "uzs", D("1.00"), D("2.00"), 100, "br9", "co2", "u9", t(1, 9)),
    ]
    sales = [
        ("s1", "c1", "u1", D("30000.00"), False, D("30000.00"), "uzs", BR, CO, t(6, 10)),
        ("s2", "c1", "u1", D("31.00"), False, D("31.00"), "usd", BR, CO, t(7, 0)),
        ("s3", "c2", "u1", D("10000.00"), False, D("10000.00"), "uzs", BR, CO, t(7, 15)),
        ("s4", "c1", "u1", D("500.00"), False, D("500.00"), "card", BR, CO, t(10, 9)),
    ]
    lines = [
        ("l1", "s1", "p1", 2, D("10000.00"), t(6, 10), BR, CO, D("20000.00")),
        ("l2", "s1", "p3", 10, D("1000.00"), t(6, 10), BR, CO, D("10000.00")),
        ("l3", "s2", "p2", 2, D("15.50"), t(7, 0), BR, CO, D("31.00")),
        ("l4", "s3", "p1", 1, D("10000.00"), t(7, 15), BR, CO, D("10000.00")),
    ]
    purchases = [
        ("b1", "v1", "u1", D("40000.00"), "uzs", "", BR, CO, t(5, 8)),
        ("b2", "v2", "u1", D("60.00"), "usd", "", BR, CO, t(5, 9)),
    ]
    purchase_lines = [
        ("pl1", "b1", "p1", 5, D("8000.00"), D("40000.00"), BR, CO),
        ("pl2", "b2", "p2", 6, D("10.00"), D("60.00"), BR, CO),
    ]
    cash = [
        ("e1", "u1", t(6, 10), D("30000.00"), "income", "Mahsulot Sotildi", BR, CO, "uzs"),
        ("e2", "u1", t(7, 0), D("31.00"), "income", "Mahsulot Sotildi", BR, CO, "usd"),
        ("e3", "u1", t(7, 15), D("10000.00"), "income", "Mahsulot Sotildi", BR, CO, "uzs"),
        ("e4", "u1", t(5, 8), D("40000.00"), "expense", "Mahsulot Sotib olindi", BR, CO, "uzs"),
        ("e5", "u1", t(5, 9), D("60.00"), "expense", "Mahsulot Sotib olindi", BR, CO, "usd"),
        ("e6", "u2", t(8, 12), D("700.00"), "income", "manual", "br2", CO, "card"),
    ]
    return Store(
        product_categories=spark.createDataFrame(categories, S.PRODUCT_CATEGORIES),
        products=spark.createDataFrame(products, S.PRODUCTS),
        sales=spark.createDataFrame(sales, S.SALES),
        sales_items=spark.createDataFrame(lines, S.SALES_ITEMS),
        purchases=spark.createDataFrame(purchases, S.PURCHASES),
        purchase_items=spark.createDataFrame(purchase_lines, S.PURCHASE_ITEMS),
        transfers=spark.createDataFrame([], S.TRANSFERS),
        transfer_products=spark.createDataFrame([], S.TRANSFER_PRODUCTS),
        cash_flow=spark.createDataFrame(cash, S.CASH_FLOW),
    )


def sale_request(spark, rid, seq, items, *, method="uzs", branch=BR, company=CO, at=None):
    """A sale request; items are (product_id, quantity, price)."""
    row = (rid, seq, at or t(20, 10), company, branch, "c9", "u1", method, False, None,
           [(p, q, D(str(price))) for p, q, price in items])
    return spark.createDataFrame([row], S.SALE_REQUESTS)


def doc_request(spark, rid, seq, kind, *, items=None, doc_id=None, to_branch=None,
                method="uzs", branch=BR, company=CO, at=None):
    """A document request; items are (product_id, quantity, price)."""
    row = (rid, seq, at or t(20, 10), kind, company, branch, to_branch, "v9", "u1", method,
           "", doc_id, None if items is None else [(p, q, D(str(price))) for p, q, price in items])
    return spark.createDataFrame([row], S.DOC_REQUESTS)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
