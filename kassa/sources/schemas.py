"""Declared schemas of the shop tables and of the request logs.

Every table is read with these types, never with inferred ones. Money is
``decimal(15,2)``; prices in requests are ``decimal(19,6)`` so that sub-cent
input can be rounded as the shop rounds it. Times are ``timestamp_ntz``
(local shop time).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(15, 2)
REQUEST_PRICE = T.DecimalType(19, 6)
STR = T.StringType()
TS = T.TimestampNTZType()
INT = T.IntegerType()
LONG = T.LongType()
BOOL = T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCT_CATEGORIES = _schema(
    ("id", STR), ("name", STR), ("image_url", STR), ("branch_id", STR),
    ("company_id", STR), ("created_by", STR), ("created_at", TS),
)

PRODUCTS = _schema(
    ("id", STR), ("category_id", STR), ("name", STR), ("image_url", STR),
    ("bill_format", STR), ("incoming_price", MONEY), ("standard_price", MONEY),
    ("total_count", INT), ("branch_id", STR), ("company_id", STR),
    ("created_by", STR), ("created_at", TS),
)

SALES = _schema(
    ("id", STR), ("client_id", STR), ("sold_by", STR), ("total_sale_price", MONEY),
    ("is_for_debt", BOOL), ("paid_amount", MONEY), ("payment_method", STR),
    ("branch_id", STR), ("company_id", STR), ("created_at", TS),
)

SALES_ITEMS = _schema(
    ("id", STR), ("sale_id", STR), ("product_id", STR), ("quantity", INT),
    ("sale_price", MONEY), ("created_at", TS), ("branch_id", STR),
    ("company_id", STR), ("total_price", MONEY),
)

PURCHASES = _schema(
    ("id", STR), ("supplier_id", STR), ("purchased_by", STR), ("total_cost", MONEY),
    ("payment_method", STR), ("description", STR), ("branch_id", STR),
    ("company_id", STR), ("created_at", TS),
)

PURCHASE_ITEMS = _schema(
    ("id", STR), ("purchase_id", STR), ("product_id", STR), ("quantity", INT),
    ("purchase_price", MONEY), ("total_price", MONEY), ("branch_id", STR),
    ("company_id", STR),
)

TRANSFERS = _schema(
    ("id", STR), ("transferred_by", STR), ("from_branch_id", STR),
    ("to_branch_id", STR), ("description", STR), ("created_at", TS),
    ("company_id", STR),
)

TRANSFER_PRODUCTS = _schema(
    ("id", STR), ("product_transfers_id", STR), ("product_id", STR), ("quantity", INT),
)

CASH_FLOW = _schema(
    ("id", STR), ("user_id", STR), ("transaction_date", TS), ("amount", MONEY),
    ("transaction_type", STR), ("description", STR), ("branch_id", STR),
    ("company_id", STR), ("payment_method", STR),
)

RATE_FEEDS = _schema(("feed_date", T.DateType()), ("payload", STR))

SALE_REQUEST_ITEM = T.StructType([
    T.StructField("product_id", STR, True),
    T.StructField("quantity", INT, True),
    T.StructField("sale_price", REQUEST_PRICE, True),
])

SALE_REQUESTS = _schema(
    ("request_id", STR), ("seq", LONG), ("at", TS), ("company_id", STR),
    ("branch_id", STR), ("client_id", STR), ("sold_by", STR),
    ("payment_method", STR), ("is_for_debt", BOOL), ("paid_amount", MONEY),
    ("items", T.ArrayType(SALE_REQUEST_ITEM, True)),
)

DOC_REQUEST_ITEM = T.StructType([
    T.StructField("product_id", STR, True),
    T.StructField("quantity", INT, True),
    T.StructField("price", REQUEST_PRICE, True),
])

DOC_REQUESTS = _schema(
    ("request_id", STR), ("seq", LONG), ("at", TS), ("kind", STR),
    ("company_id", STR), ("branch_id", STR), ("to_branch_id", STR),
    ("party_id", STR), ("actor_id", STR), ("payment_method", STR),
    ("description", STR), ("doc_id", STR),
    ("items", T.ArrayType(DOC_REQUEST_ITEM, True)),
)

CHANGE_REQUESTS = _schema(
    ("request_id", STR), ("seq", LONG), ("at", TS), ("kind", STR), ("company_id", STR),
    ("branch_id", STR), ("actor_id", STR), ("target_id", STR), ("category_id", STR), ("name", STR),
    ("image_url", STR), ("bill_format", STR), ("incoming_price", MONEY), ("standard_price", MONEY),
    ("quantity", INT), ("party_id", STR), ("payment_method", STR), ("description", STR), ("amount", MONEY),
)

REPORT_REQUESTS = _schema(
    ("request_id", STR), ("report", STR), ("company_id", STR), ("branch_id", STR), ("start_at", TS), ("end_at", TS),
)

CLONE_SOURCES = _schema(
    ("product_id", STR), ("source_product_id", STR), ("company_id", STR), ("from_branch_id", STR),
    ("to_branch_id", STR), ("cloned_at", TS),
)

# The nine stored tables, by their store name.
STORE_SCHEMAS: dict[str, T.StructType] = {
    "product_categories": PRODUCT_CATEGORIES,
    "products": PRODUCTS,
    "sales": SALES,
    "sales_items": SALES_ITEMS,
    "purchases": PURCHASES,
    "purchase_items": PURCHASE_ITEMS,
    "transfers": TRANSFERS,
    "transfer_products": TRANSFER_PRODUCTS,
    "cash_flow": CASH_FLOW,
}

# Raw exports name the sales table ``sale_headers``.
RAW_FILE_NAMES: dict[str, str] = {name: name for name in STORE_SCHEMAS}
RAW_FILE_NAMES["sales"] = "sale_headers"

# Logs of requests, which grow while jobs work through them.
REQUEST_LOGS = ("sale_requests", "doc_requests", "change_requests", "report_requests")

# Line tables may hold repeated deliveries; they are kept once, shuffled on
# the document key so that later per-document work reuses the partitioning.
LINE_DOCUMENT_KEY: dict[str, str] = {
    "sales_items": "sale_id",
    "purchase_items": "purchase_id",
    "transfer_products": "product_transfers_id",
}

# Line tables whose rows with equal ids are copies of one delivery: keeping
# one row per (document, id) equals keeping identical rows once, and lets
# Spark read only the columns a query uses.
LINE_ROW_KEY: dict[str, str] = {
    "sales_items": "id",
    "purchase_items": "id",
}

PAYMENT_METHODS = ("uzs", "usd", "card")
TRANSACTION_TYPES = ("income", "expense")
