"""Document lookups and paged lists with their lines nested.

Lines are only gathered for the documents that are returned: lookups and
pages are resolved on headers first, and the line table is joined to that
small key set before products are attached. Nested lines come back sorted by
line id so that results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.columns import TENANT, contains, in_days, in_range, scope
from kassa.functions.paging import match_counts, page_rows, with_match_count
from kassa.sources.store import Store


def _nest(lines: DataFrame, doc_key: str, sort_fields: list[Column],
          out_fields: list[str], name: str = "items") -> DataFrame:
    """One row per document with its lines as a sorted array of structs.

    ``sort_fields`` lead the collected struct so ``sort_array`` orders by them;
    they are then dropped, keeping ``out_fields`` in that order.
    """
    keyed = [f.alias(f"_k{i}") for i, f in enumerate(sort_fields)]
    collected = lines.groupBy(doc_key).agg(
        F.sort_array(F.collect_list(F.struct(*keyed, *[F.col(c) for c in out_fields]))).alias("_items"))
    return collected.select(
        doc_key,
        F.transform("_items", lambda x: F.struct(*[x[c].alias(c) for c in out_fields])).alias(name),
    )


def _empty_if_null(col: str, element: T.DataType) -> Column:
    return F.coalesce(F.col(col), F.array().cast(T.ArrayType(element, True)))


def _line_products(store: Store) -> DataFrame:
    return store.products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), "image_url")


def _lines_with_products(lines: DataFrame, store: Store, how: str = "left") -> DataFrame:
    return lines.join(_line_products(store), "product_id", how)


# ------------------------------------------------------------------ lookups

def get_sales(store: Store, keys: DataFrame) -> DataFrame:
    """Sales by (id, company_id, branch_id), each with all of its lines."""
    headers = store.sales.join(keys.select("id", *TENANT).distinct(), ["id", *TENANT], "left_semi")
    lines = store.sales_items.join(
        headers.select(F.col("id").alias("sale_id")), "sale_id", "left_semi")
    fields = ["id", "product_id", "product_name", "image_url", "quantity", "sale_price", "total_price"]
    nested = _nest(_lines_with_products(lines, store), "sale_id",
                   [F.col("id"), F.col("product_id"), F.col("quantity"), F.col("total_price")], fields)
    out = headers.join(nested, headers["id"] == nested["sale_id"], "left")
    element = nested.schema["items"].dataType.elementType
    return out.select(
        headers["id"], *TENANT, "client_id", "sold_by", "total_sale_price", "payment_method",
        "created_at", _empty_if_null("items", element).alias("items"))


def get_purchases(store: Store, keys: DataFrame) -> DataFrame:
    """Purchases by (id, company_id, branch_id), each with all of its lines."""
    headers = store.purchases.join(keys.select("id", *TENANT).distinct(), ["id", *TENANT], "left_semi")
    lines = store.purchase_items.join(
        headers.select(F.col("id").alias("purchase_id")), "purchase_id", "left_semi")
    fields = ["id", "product_id", "product_name", "image_url", "quantity", "purchase_price",
              "total_price"]
    nested = _nest(_lines_with_products(lines, store), "purchase_id",
                   [F.col("id"), F.col("product_id"), F.col("quantity"), F.col("total_price")], fields)
    out = headers.join(nested, headers["id"] == nested["purchase_id"], "left")
    element = nested.schema["items"].dataType.elementType
    return out.select(
        headers["id"], *TENANT, "supplier_id", "purchased_by", "total_cost", "payment_method",
        "description", "created_at", _empty_if_null("items", element).alias("items"))


def _transfer_sort() -> list[Column]:
    # Line id with NULLs last, then source product and quantity.
    return [F.col("line_id").isNull(), F.col("line_id"), F.col("product_id"), F.col("quantity")]


def get_transfers(store: Store, keys: DataFrame) -> DataFrame:
    """Transfers by (id, company_id) with lines of known products nested."""
    headers = store.transfers.join(keys.select("id", "company_id").distinct(),
                                   ["id", "company_id"], "left_semi")
    lines = store.transfer_products.withColumnRenamed("id", "line_id").join(
        headers.select(F.col("id").alias("product_transfers_id")), "product_transfers_id", "left_semi")
    known = _lines_with_products(lines, store, "inner")
    nested = _nest(known, "product_transfers_id", _transfer_sort(),
                   ["product_id", "product_name", "image_url", "quantity"])
    out = headers.join(nested, headers["id"] == nested["product_transfers_id"], "left")
    element = nested.schema["items"].dataType.elementType
    return out.select(
        headers["id"], "company_id", "transferred_by", "from_branch_id", "to_branch_id",
        "description", "created_at", _empty_if_null("items", element).alias("items"))


# -------------------------------------------------------------------- lists

def list_sales(store: Store, *, start: str | None = None, end: str | None = None,
               product_name: str | None = None, client_id: str | None = None,
               sold_by: str | None = None, limit: int = 0, page: int = 0,
               company_id: str | None = None, branch_id: str | None = None,
               counts_only: bool = False) -> DataFrame:
    """Page through each tenant's sales in a whole-day range that have a line
    whose product name contains a text; only matching lines are nested.
    ``counts_only`` returns the number of matching sales per tenant instead."""
    headers = scope(store.sales, company_id, branch_id).where(in_days(F.col("created_at"), start, end))
    if client_id:
        headers = headers.where(contains(F.col("client_id"), client_id))
    if sold_by:
        headers = headers.where(contains(F.col("sold_by"), sold_by))
    in_scope = store.sales_items.join(headers.select(F.col("id").alias("sale_id")), "sale_id", "left_semi")
    products = _line_products(store)
    if product_name:
        products = products.where(contains(F.col("product_name"), product_name))
        matching = in_scope.join(products, "product_id", "inner")
        matched = headers.join(
            matching.select(F.col("sale_id").alias("id")).distinct(), "id", "left_semi")
    else:
        matching = in_scope.join(products, "product_id", "left")
        matched = headers
    if counts_only:
        return match_counts(matched, TENANT)
    order = [F.col("created_at").desc(), F.col("id")]
    paged = page_rows(matched, TENANT, order, limit, page)
    paged = with_match_count(paged, matched, TENANT)
    wanted = matching.join(paged.select(F.col("id").alias("sale_id")), "sale_id", "left_semi")
    nested = _nest(wanted, "sale_id", [F.col("id"), F.col("product_id")],
                   ["id", "product_name", "quantity", "total_price"])
    out = paged.join(nested, paged["id"] == nested["sale_id"], "left")
    element = nested.schema["items"].dataType.elementType
    return out.select(
        *TENANT, F.col("position").cast("bigint"), paged["id"], "client_id", "total_sale_price",
        "created_at", _empty_if_null("items", element).alias("items"), "total_matches")


def list_purchases(store: Store, *, description: str | None = None,
                   created_at_text: str | None = None, supplier_id: str | None = None,
                   purchased_by: str | None = None, total_cost=None, limit: int = 0,
                   page: int = 0, company_id: str | None = None,
                   branch_id: str | None = None, counts_only: bool = False) -> DataFrame:
    """Page through each tenant's purchases, then attach all of their lines.
    ``counts_only`` returns the number of matching purchases per tenant."""
    headers = scope(store.purchases, company_id, branch_id)
    if supplier_id:
        headers = headers.where(F.col("supplier_id") == supplier_id)
    if purchased_by:
        headers = headers.where(F.col("purchased_by") == purchased_by)
    if total_cost:
        headers = headers.where(F.col("total_cost") == F.lit(total_cost).cast("decimal(15,2)"))
    if description:
        headers = headers.where(contains(F.col("description"), description))
    if created_at_text:
        headers = headers.where(contains(F.col("created_at").cast("string"), created_at_text))
    if counts_only:
        return match_counts(headers, TENANT)
    order = [F.col("created_at").desc(), F.col("id")]
    paged = with_match_count(page_rows(headers, TENANT, order, limit, page), headers, TENANT)
    lines = store.purchase_items.join(
        paged.select(F.col("id").alias("purchase_id")), "purchase_id", "left_semi")
    nested = _nest(_lines_with_products(lines, store), "purchase_id",
                   [F.col("id"), F.col("product_id")], ["id", "product_name", "quantity", "total_price"])
    out = paged.join(nested, paged["id"] == nested["purchase_id"], "left")
    element = nested.schema["items"].dataType.elementType
    return out.select(
        *TENANT, F.col("position").cast("bigint"), paged["id"], "supplier_id", "total_cost",
        "description", "created_at", _empty_if_null("items", element).alias("items"),
        "total_matches")


def list_transfers(store: Store, *, product_name: str | None = None,
                   transferred_by: str | None = None, description: str | None = None,
                   limit: int = 0, page: int = 0, company_id: str | None = None,
                   from_branch_id: str | None = None, counts_only: bool = False) -> DataFrame:
    """Page through each branch's outbound transfers having a line whose
    product name contains a text (trimmed); only matching lines are nested.
    ``counts_only`` returns the number of matching transfers per branch."""
    tenant = ["company_id", "from_branch_id"]
    headers = scope(store.transfers, company_id, from_branch_id, branch_col="from_branch_id")
    if transferred_by:
        headers = headers.where(contains(F.col("transferred_by"), transferred_by))
    if description:
        headers = headers.where(contains(F.col("description"), description))
    lines = store.transfer_products.withColumnRenamed("id", "line_id").join(
        headers.select(F.col("id").alias("product_transfers_id")), "product_transfers_id", "left_semi")
    products = _line_products(store)
    name = (product_name or "").strip()
    if name:
        products = products.where(contains(F.col("product_name"), name))
        matching = lines.join(products, "product_id", "inner")
        matched = headers.join(
            matching.select(F.col("product_transfers_id").alias("id")).distinct(), "id", "left_semi")
    else:
        matching = lines.join(products, "product_id", "left")
        matched = headers
    if counts_only:
        return match_counts(matched, tenant)
    order = [F.col("created_at").desc(), F.col("id")]
    paged = with_match_count(page_rows(matched, tenant, order, limit, page), matched, tenant)
    wanted = matching.join(paged.select(F.col("id").alias("product_transfers_id")),
                           "product_transfers_id", "left_semi")
    nested = _nest(wanted, "product_transfers_id", _transfer_sort(),
                   ["product_id", "product_name", "quantity"])
    out = paged.join(nested, paged["id"] == nested["product_transfers_id"], "left")
    element = nested.schema["items"].dataType.elementType
    return out.select(
        *tenant, F.col("position").cast("bigint"), paged["id"], "to_branch_id", "description",
        "created_at", _empty_if_null("items", element).alias("items"), "total_matches")


def list_cash_flow(store: Store, *, start: str | None = None, end: str | None = None,
                   description: str | None = None, transaction_type: str | None = None,
                   payment_method: str | None = None, limit: int = 0, page: int = 0,
                   company_id: str | None = None, branch_id: str | None = None,
                   counts_only: bool = False) -> DataFrame:
    """Page through each tenant's ledger entries in a time range, newest first.
    ``counts_only`` returns the number of matching entries per tenant."""
    rows = scope(store.cash_flow, company_id, branch_id).where(
        in_range(F.col("transaction_date"), start, end))
    if description:
        rows = rows.where(contains(F.col("description"), description))
    if transaction_type:
        rows = rows.where(F.col("transaction_type") == transaction_type)
    if payment_method:
        rows = rows.where(F.col("payment_method") == payment_method)
    if counts_only:
        return match_counts(rows, TENANT)
    order = [F.col("transaction_date").desc(), F.col("id")]
    paged = with_match_count(page_rows(rows, TENANT, order, limit, page), rows, TENANT)
    return paged.select(
        *TENANT, F.col("position").cast("bigint"), "id", "user_id", "transaction_date", "amount",
        "description", "payment_method", "total_matches")


LIST_CASH_FLOW_SQL = """
WITH m AS (SELECT * FROM cash_flow
           WHERE transaction_date BETWEEN TIMESTAMP '2026-06-01 00:00:00' AND TIMESTAMP '2026-06-30 00:00:00'
             AND description ILIKE '%a%' AND transaction_type = 'expense'),
r AS (SELECT *, row_number() OVER (PARTITION BY company_id, branch_id
                                   ORDER BY transaction_date DESC, id) AS position,
             count(*) OVER (PARTITION BY company_id, branch_id) AS total_matches FROM m)
SELECT company_id, branch_id, CAST(position AS BIGINT) AS position, id, user_id, transaction_date,
       amount, description, payment_method, CAST(total_matches AS BIGINT) AS total_matches
FROM r WHERE position <= 25
"""

GET_SALES_SQL = """
WITH k AS (SELECT DISTINCT doc_id, company_id, branch_id FROM doc_requests WHERE kind = 'void_sale'),
h AS (SELECT s.* FROM sale_headers s
      WHERE EXISTS (SELECT 1 FROM k WHERE k.doc_id = s.id AND k.company_id = s.company_id
                                      AND k.branch_id = s.branch_id)),
l AS (SELECT DISTINCT * FROM sales_items WHERE sale_id IN (SELECT id FROM h)),
n AS (SELECT l.sale_id,
             list({'id': l.id, 'product_id': l.product_id, 'product_name': p.name,
                   'image_url': p.image_url, 'quantity': l.quantity, 'sale_price': l.sale_price,
                   'total_price': l.total_price}
                  ORDER BY l.id, l.product_id, l.quantity, l.total_price) AS items
      FROM l LEFT JOIN products p ON p.id = l.product_id GROUP BY 1)
SELECT h.id, h.company_id, h.branch_id, h.client_id, h.sold_by, h.total_sale_price,
       h.payment_method, h.created_at, coalesce(n.items, []) AS items
FROM h LEFT JOIN n ON n.sale_id = h.id
"""

GET_PURCHASES_SQL = """
WITH k AS (SELECT DISTINCT doc_id, company_id, branch_id FROM doc_requests WHERE kind = 'void_purchase'),
h AS (SELECT s.* FROM purchases s
      WHERE EXISTS (SELECT 1 FROM k WHERE k.doc_id = s.id AND k.company_id = s.company_id
                                      AND k.branch_id = s.branch_id)),
l AS (SELECT DISTINCT * FROM purchase_items WHERE purchase_id IN (SELECT id FROM h)),
n AS (SELECT l.purchase_id,
             list({'id': l.id, 'product_id': l.product_id, 'product_name': p.name,
                   'image_url': p.image_url, 'quantity': l.quantity,
                   'purchase_price': l.purchase_price, 'total_price': l.total_price}
                  ORDER BY l.id, l.product_id, l.quantity, l.total_price) AS items
      FROM l LEFT JOIN products p ON p.id = l.product_id GROUP BY 1)
SELECT h.id, h.company_id, h.branch_id, h.supplier_id, h.purchased_by, h.total_cost,
       h.payment_method, h.description, h.created_at, coalesce(n.items, []) AS items
FROM h LEFT JOIN n ON n.purchase_id = h.id
"""

LIST_SALES_SQL = """
WITH h AS (SELECT * FROM sale_headers
           WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-11-01' AND DATE '2026-11-30'),
l AS (SELECT DISTINCT * FROM sales_items WHERE sale_id IN (SELECT id FROM h)),
m AS (SELECT l.*, p.name AS product_name FROM l JOIN products p ON p.id = l.product_id
      WHERE p.name ILIKE '%non%'),
r AS (SELECT *, row_number() OVER (PARTITION BY company_id, branch_id ORDER BY created_at DESC, id)
                  AS position,
             count(*) OVER (PARTITION BY company_id, branch_id) AS total_matches
      FROM h WHERE id IN (SELECT sale_id FROM m)),
pg AS (SELECT * FROM r WHERE position <= 20),
n AS (SELECT sale_id, list({'id': id, 'product_name': product_name, 'quantity': quantity,
                            'total_price': total_price} ORDER BY id, product_id) AS items
      FROM m WHERE sale_id IN (SELECT id FROM pg) GROUP BY 1)
SELECT pg.company_id, pg.branch_id, CAST(pg.position AS BIGINT) AS position, pg.id, pg.client_id,
       pg.total_sale_price, pg.created_at, n.items, CAST(pg.total_matches AS BIGINT) AS total_matches
FROM pg LEFT JOIN n ON n.sale_id = pg.id
"""

LIST_PURCHASES_SQL = """
WITH h AS (SELECT * FROM purchases
           WHERE description ILIKE '%RESTOCK%' AND CAST(created_at AS VARCHAR) ILIKE '%2026-11%'),
r AS (SELECT *, row_number() OVER (PARTITION BY company_id, branch_id ORDER BY created_at DESC, id)
                  AS position,
             count(*) OVER (PARTITION BY company_id, branch_id) AS total_matches FROM h),
pg AS (SELECT * FROM r WHERE position <= 10),
l AS (SELECT DISTINCT * FROM purchase_items WHERE purchase_id IN (SELECT id FROM pg)),
n AS (SELECT l.purchase_id, list({'id': l.id, 'product_name': p.name, 'quantity': l.quantity,
                                  'total_price': l.total_price} ORDER BY l.id, l.product_id) AS items
      FROM l LEFT JOIN products p ON p.id = l.product_id GROUP BY 1)
SELECT pg.company_id, pg.branch_id, CAST(pg.position AS BIGINT) AS position, pg.id, pg.supplier_id,
       pg.total_cost, pg.description, pg.created_at, coalesce(n.items, []) AS items,
       CAST(pg.total_matches AS BIGINT) AS total_matches
FROM pg LEFT JOIN n ON n.purchase_id = pg.id
"""

LIST_TRANSFERS_SQL = """
WITH l AS (SELECT DISTINCT * FROM transfer_products),
m AS (SELECT l.*, p.name AS product_name FROM l JOIN products p ON p.id = l.product_id
      WHERE p.name ILIKE '%sh%'),
r AS (SELECT *, row_number() OVER (PARTITION BY company_id, from_branch_id
                                   ORDER BY created_at DESC, id) AS position,
             count(*) OVER (PARTITION BY company_id, from_branch_id) AS total_matches
      FROM transfers WHERE id IN (SELECT product_transfers_id FROM m)),
pg AS (SELECT * FROM r WHERE position <= 10),
n AS (SELECT product_transfers_id,
             list({'product_id': product_id, 'product_name': product_name, 'quantity': quantity}
                  ORDER BY id NULLS LAST, product_id, quantity) AS items
      FROM m WHERE product_transfers_id IN (SELECT id FROM pg) GROUP BY 1)
SELECT pg.company_id, pg.from_branch_id, CAST(pg.position AS BIGINT) AS position, pg.id,
       pg.to_branch_id, pg.description, pg.created_at, n.items,
       CAST(pg.total_matches AS BIGINT) AS total_matches
FROM pg LEFT JOIN n ON n.product_transfers_id = pg.id
"""
