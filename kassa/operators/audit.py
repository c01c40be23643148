"""Consistency checks between documents, their lines and the cash ledger.

The ledger has no key to the document behind an entry, and stored totals
are not guaranteed to match their lines; these jobs find where they differ.
Every check aggregates lines per document before joining its header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassa.functions.columns import TENANT, method_or_uzs, money_sum, strip_space
from kassa.sources.store import Store

SALE_INCOME_TEXT = "Mahsulot Sotildi"
REFUND_PREFIX = "Refund for sale ID "


def document_total_mismatch(store: Store) -> DataFrame:
    """Sales whose header total differs from the sum of quantity x price of its lines."""
    per_sale = store.sales_items.groupBy("sale_id").agg(
        money_sum(F.col("quantity") * F.col("sale_price")).alias("_sum"),
        F.count(F.lit(1)).alias("_n"))
    joined = store.sales.join(per_sale, store.sales["id"] == per_sale["sale_id"], "left")
    out = joined.select(
        store.sales["id"].alias("sale_id"), *TENANT, "total_sale_price",
        F.coalesce(F.col("_sum"), F.lit(0).cast("decimal(38,2)")).alias("line_sum"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("line_count"),
    )
    return out.where(F.col("total_sale_price") != F.col("line_sum"))


def purchase_total_mismatch(store: Store) -> DataFrame:
    """Purchases whose total cost differs from the sum of their lines."""
    per_doc = store.purchase_items.groupBy("purchase_id").agg(
        money_sum(F.col("quantity") * F.col("purchase_price")).alias("_sum"),
        F.count(F.lit(1)).alias("_n"))
    joined = store.purchases.join(per_doc, store.purchases["id"] == per_doc["purchase_id"], "left")
    out = joined.select(
        store.purchases["id"].alias("purchase_id"), *TENANT, "total_cost",
        F.coalesce(F.col("_sum"), F.lit(0).cast("decimal(38,2)")).alias("line_sum"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("line_count"),
    )
    return out.where(F.col("total_cost") != F.col("line_sum"))


def line_total_mismatch(store: Store) -> DataFrame:
    """Stored sale and purchase lines whose total is not quantity x unit price."""
    def check(lines: DataFrame, kind: str, doc: str, price: str) -> DataFrame:
        expected = F.round(F.col("quantity") * F.col(price), 2).cast("decimal(38,2)")
        return lines.select(
            F.lit(kind).alias("line_kind"), "id", F.col(doc).alias("doc_id"), "quantity",
            expected.alias("expected_total"), "total_price",
        ).where(F.col("total_price") != F.col("expected_total"))

    both = check(store.sales_items, "sale", "sale_id", "sale_price").unionByName(
        check(store.purchase_items, "purchase", "purchase_id", "purchase_price"))
    return both.withColumn(
        "difference", (F.col("total_price") - F.col("expected_total")).cast("decimal(38,2)"))


def refund_audit(store: Store) -> DataFrame:
    """Each refund booked in the ledger against the sale its text names."""
    refunds = store.cash_flow.where(F.col("description").startswith(REFUND_PREFIX)).select(
        F.col("id").alias("entry_id"), *TENANT,
        strip_space(F.substring(F.col("description"), len(REFUND_PREFIX) + 1, 1 << 30)).alias("sale_id"),
        "amount", (F.col("transaction_type") == "expense").alias("is_expense"),
    )
    sales = store.sales.select(
        F.col("id").alias("sale_id"), *TENANT, F.col("total_sale_price").alias("sale_total"),
        F.lit(True).alias("_found"))
    joined = refunds.join(sales, ["sale_id", *TENANT], "left")
    return joined.select(
        "entry_id", *TENANT, "sale_id", "amount",
        F.coalesce(F.col("is_expense"), F.lit(False)).alias("is_expense"),
        F.coalesce(F.col("_found"), F.lit(False)).alias("sale_found"),
        "sale_total",
        F.when(F.col("_found"), F.col("amount") == F.col("sale_total")).alias("amount_matches"),
    )


def reconcile_sales_ledger(store: Store) -> DataFrame:
    """Daily sale totals next to sale income booked in the ledger, per method."""
    key = [*TENANT, "day", "payment_method"]
    sales = store.sales.where(F.col("created_at").isNotNull()).groupBy(
        *TENANT, F.to_date("created_at").alias("day"), method_or_uzs().alias("payment_method"),
    ).agg(F.count(F.lit(1)).alias("sales_count"), money_sum("total_sale_price").alias("sales_total"))
    ledger = store.cash_flow.where(
        (F.col("transaction_type") == "income")
        & (F.col("description") == SALE_INCOME_TEXT)
        & F.col("transaction_date").isNotNull()
    ).groupBy(
        *TENANT, F.to_date("transaction_date").alias("day"), method_or_uzs().alias("payment_method"),
    ).agg(F.count(F.lit(1)).alias("ledger_count"), money_sum("amount").alias("ledger_income"))
    zero = F.lit(0).cast("decimal(38,2)")
    joined = sales.join(ledger, key, "full_outer")
    return joined.select(
        *key,
        F.coalesce("sales_count", F.lit(0)).cast("bigint").alias("sales_count"),
        F.coalesce("sales_total", zero).alias("sales_total"),
        F.coalesce("ledger_count", F.lit(0)).cast("bigint").alias("ledger_count"),
        F.coalesce("ledger_income", zero).alias("ledger_income"),
    ).withColumn("difference", (F.col("ledger_income") - F.col("sales_total")).cast("decimal(38,2)"))


DOCUMENT_TOTAL_MISMATCH_SQL = """
WITH l AS (SELECT sale_id, sum(quantity * sale_price) AS s, count(*) AS n
           FROM (SELECT DISTINCT * FROM sales_items) GROUP BY 1)
SELECT h.id AS sale_id, h.company_id, h.branch_id, h.total_sale_price,
       CAST(coalesce(l.s, 0) AS DECIMAL(38,2)) AS line_sum, CAST(coalesce(l.n, 0) AS BIGINT) AS line_count
FROM sale_headers h LEFT JOIN l ON l.sale_id = h.id
WHERE h.total_sale_price <> coalesce(l.s, 0)
"""

PURCHASE_TOTAL_MISMATCH_SQL = """
WITH l AS (SELECT purchase_id, sum(quantity * purchase_price) AS s, count(*) AS n
           FROM (SELECT DISTINCT * FROM purchase_items) GROUP BY 1)
SELECT h.id AS purchase_id, h.company_id, h.branch_id, h.total_cost,
       CAST(coalesce(l.s, 0) AS DECIMAL(38,2)) AS line_sum, CAST(coalesce(l.n, 0) AS BIGINT) AS line_count
FROM purchases h LEFT JOIN l ON l.purchase_id = h.id
WHERE h.total_cost <> coalesce(l.s, 0)
"""

LINE_TOTAL_MISMATCH_SQL = """
WITH s AS (SELECT 'sale' AS line_kind, id, sale_id AS doc_id, quantity,
                  CAST(round(quantity * sale_price, 2) AS DECIMAL(38,2)) AS expected_total, total_price
           FROM (SELECT DISTINCT * FROM sales_items)
           UNION ALL
           SELECT 'purchase', id, purchase_id, quantity,
                  CAST(round(quantity * purchase_price, 2) AS DECIMAL(38,2)), total_price
           FROM (SELECT DISTINCT * FROM purchase_items))
SELECT *, CAST(total_price - expected_total AS DECIMAL(38,2)) AS difference
FROM s WHERE total_price <> expected_total
"""

REFUND_AUDIT_SQL = """
WITH r AS (SELECT id AS entry_id, company_id, branch_id,
                  regexp_replace(substr(description, 20), '^\\s+|\\s+$', '', 'g') AS sale_id, amount,
                  transaction_type = 'expense' AS is_expense
           FROM cash_flow WHERE starts_with(description, 'Refund for sale ID '))
SELECT r.entry_id, r.company_id, r.branch_id, r.sale_id, r.amount, coalesce(r.is_expense, false) AS is_expense,
       h.id IS NOT NULL AS sale_found, h.total_sale_price AS sale_total,
       CASE WHEN h.id IS NOT NULL THEN r.amount = h.total_sale_price END AS amount_matches
FROM r LEFT JOIN sale_headers h
  ON h.id = r.sale_id AND h.company_id = r.company_id AND h.branch_id = r.branch_id
"""

RECONCILE_SALES_LEDGER_SQL = """
WITH s AS (SELECT company_id, branch_id, CAST(created_at AS DATE) AS day,
                  coalesce(payment_method, 'uzs') AS payment_method,
                  count(*) AS n, sum(total_sale_price) AS t
           FROM sale_headers WHERE created_at IS NOT NULL GROUP BY 1, 2, 3, 4),
c AS (SELECT company_id, branch_id, CAST(transaction_date AS DATE) AS day,
             coalesce(payment_method, 'uzs') AS payment_method, count(*) AS n, sum(amount) AS t
      FROM cash_flow
      WHERE transaction_type = 'income' AND description = 'Mahsulot Sotildi'
        AND transaction_date IS NOT NULL
      GROUP BY 1, 2, 3, 4)
SELECT coalesce(s.company_id, c.company_id) AS company_id,
       coalesce(s.branch_id, c.branch_id) AS branch_id,
       coalesce(s.day, c.day) AS day,
       coalesce(s.payment_method, c.payment_method) AS payment_method,
       CAST(coalesce(s.n, 0) AS BIGINT) AS sales_count,
       CAST(coalesce(s.t, 0) AS DECIMAL(38,2)) AS sales_total,
       CAST(coalesce(c.n, 0) AS BIGINT) AS ledger_count,
       CAST(coalesce(c.t, 0) AS DECIMAL(38,2)) AS ledger_income,
       CAST(coalesce(c.t, 0) - coalesce(s.t, 0) AS DECIMAL(38,2)) AS difference
FROM s FULL OUTER JOIN c
  ON s.company_id = c.company_id AND s.branch_id = c.branch_id AND s.day = c.day
 AND s.payment_method = c.payment_method
"""
