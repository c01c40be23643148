"""Read-only reports over the store, for one tenant or for all of them.

Each report aggregates before any window or join so that a large tenant or a
hot client only ever travels through the shuffle as partial sums. Grand
totals are windows over the already-aggregated rows, never over facts.

The ``*_SQL`` constants state what a report returns over the raw tables, in
DuckDB's dialect; the tests compare the Spark job with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.columns import (
    TENANT, in_range, method_or_uzs, money_sum, period_start, scope, weekday_name,
)
from kassa.functions.paging import number_rows, page_rows
from kassa.operators.cash import PURCHASE_EXPENSE, SALE_REFUND_PREFIX
from kassa.operators.fx import DAILY_USD_RATE_SQL, USD_RATE_SQL, daily_usd_rate
from kassa.sources.store import Store

DEFAULT_TOP_K = 10


def _named_or_zero(df: DataFrame, keys: dict[str, str | None], zeros: dict) -> DataFrame:
    """When every key is named, make sure a row exists: an empty result
    becomes one row of the named keys with ``zeros`` in the other columns."""
    if any(v is None for v in keys.values()):
        return df
    spark = df.sparkSession
    wanted = spark.createDataFrame([tuple(keys.values())], ", ".join(f"{k} string" for k in keys))
    joined = wanted.join(df, list(keys), "left")
    return joined.select(*[
        F.coalesce(F.col(c), F.lit(zeros[c]).cast(df.schema[c].dataType)).alias(c) if c in zeros
        else F.col(c) for c in df.columns])


def _cash_in_range(store: Store, start, end, company_id, branch_id) -> DataFrame:
    cash = scope(store.cash_flow, company_id, branch_id)
    return cash.where(in_range(F.col("transaction_date"), start, end))


def total_income(store: Store, start: str | None = None, end: str | None = None, *,
                 company_id: str | None = None, branch_id: str | None = None,
                 limit: int = 0, page: int = 0) -> DataFrame:
    """Income per payment method of each tenant, largest first when paged."""
    rows = _cash_in_range(store, start, end, company_id, branch_id).where(
        F.col("transaction_type") == "income")
    out = rows.groupBy(*TENANT, method_or_uzs().alias("payment_method")).agg(
        money_sum("amount").alias("total_price"))
    if limit > 0 and page > 0:
        out = page_rows(out, TENANT, [F.col("total_price").desc(), F.col("payment_method")],
                        limit, page).drop("position")
    return out


def total_expense(store: Store, start: str | None = None, end: str | None = None, *,
                  company_id: str | None = None, branch_id: str | None = None) -> DataFrame:
    """Expense per payment method of each tenant; amounts as stored."""
    rows = _cash_in_range(store, start, end, company_id, branch_id).where(
        F.col("transaction_type") == "expense")
    return rows.groupBy(*TENANT, method_or_uzs().alias("payment_method")).agg(
        money_sum("amount").alias("total_price"))


def net_profit(store: Store, start: str | None = None, end: str | None = None, *,
               company_id: str | None = None, branch_id: str | None = None) -> DataFrame:
    """Net cash (income minus expense) per payment method; not a margin."""
    rows = _cash_in_range(store, start, end, company_id, branch_id).where(
        F.col("transaction_type").isin("income", "expense"))
    signed = F.when(F.col("transaction_type") == "income", F.col("amount")).otherwise(-F.col("amount"))
    return rows.groupBy(*TENANT, method_or_uzs().alias("payment_method")).agg(
        money_sum(signed).alias("total_price"))


def branch_income(store: Store, start: str | None = None, end: str | None = None, *,
                  company_id: str | None = None) -> DataFrame:
    """Income per branch and method of each company, with the company total."""
    per_branch = (
        _cash_in_range(store, start, end, company_id, None)
        .where(F.col("transaction_type") == "income")
        .groupBy(*TENANT, method_or_uzs().alias("payment_method"))
        .agg(money_sum("amount").alias("total_price"))
    )
    company = Window.partitionBy("company_id")
    return per_branch.withColumn(
        "grand_total", F.sum("total_price").over(company).cast("decimal(38,2)"))


def inventory_value(store: Store, start: str | None = None, end: str | None = None, *,
                    company_id: str | None = None, branch_id: str | None = None) -> DataFrame:
    """List-price value of today's stock of products created in the range."""
    products = scope(store.products, company_id, branch_id)
    value = F.when(in_range(F.col("created_at"), start, end),
                   F.col("standard_price") * F.col("total_count"))
    out = products.groupBy(*TENANT).agg(
        F.lit("N/A").alias("payment_method"),
        F.coalesce(money_sum(value), F.lit(0).cast("decimal(38,2)")).alias("total_price"),
    )
    return _named_or_zero(out, {"company_id": company_id, "branch_id": branch_id},
                          {"payment_method": "N/A", "total_price": 0})


def _headers_in_range(headers: DataFrame, start, end, company_id, branch_id) -> DataFrame:
    return scope(headers, company_id, branch_id).where(in_range(F.col("created_at"), start, end))


def _line_totals_by_document(lines: DataFrame, doc_key: str) -> DataFrame:
    # Lines are already partitioned on the document key, so this aggregate
    # and the join that follows add no shuffle of the line table.
    return lines.groupBy(doc_key).agg(F.sum("total_price").alias("lines_total"))


def sold_value(store: Store, start: str | None = None, end: str | None = None, *,
               company_id: str | None = None, branch_id: str | None = None) -> DataFrame:
    """Sum of sale line totals per payment method of the sale."""
    headers = _headers_in_range(store.sales, start, end, company_id, branch_id).select(
        F.col("id").alias("sale_id"), *TENANT, method_or_uzs().alias("payment_method"))
    per_sale = _line_totals_by_document(store.sales_items, "sale_id")
    return (
        per_sale.join(headers, "sale_id", "inner")
        .groupBy(*TENANT, "payment_method")
        .agg(money_sum("lines_total").alias("total_price"))
    )


def purchased_value(store: Store, start: str | None = None, end: str | None = None, *,
                    company_id: str | None = None, branch_id: str | None = None) -> DataFrame:
    """Sum of purchase line totals per payment method of the purchase."""
    headers = _headers_in_range(store.purchases, start, end, company_id, branch_id).select(
        F.col("id").alias("purchase_id"), *TENANT, method_or_uzs().alias("payment_method"))
    per_purchase = _line_totals_by_document(store.purchase_items, "purchase_id")
    return (
        per_purchase.join(headers, "purchase_id", "inner")
        .groupBy(*TENANT, "payment_method")
        .agg(money_sum("lines_total").alias("total_price"))
    )


def sales_by_weekday(store: Store, start: str | None = None, end: str | None = None, *,
                     company_id: str | None = None, branch_id: str | None = None) -> DataFrame:
    """Units per weekday name and product name of each tenant, no top-k cut.

    Units are summed per (tenant, weekday, product id) before the product
    names are joined, so a hot product reaches that join as a handful of rows.
    """
    headers = _headers_in_range(store.sales, start, end, company_id, branch_id).select(
        F.col("id").alias("sale_id"), *TENANT, weekday_name(F.col("created_at")).alias("day"))
    per_product = (
        store.sales_items.select("sale_id", "product_id", "quantity")
        .join(headers, "sale_id", "inner")
        .groupBy(*TENANT, "day", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    names = store.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    per_name = (
        per_product.join(names, "product_id", "inner")
        .groupBy(*TENANT, "day", "product_name")
        .agg(F.sum("units").cast("bigint").alias("total_quantity"))
    )
    ranked = number_rows(per_name, TENANT, [
        F.col("day"), F.col("total_quantity").desc(), F.col("product_name")])
    return ranked.select(*TENANT, F.col("position").cast("bigint"), "day", "product_name",
                         "total_quantity")


def _top_parties(docs: DataFrame, party: str, amount: str, limit: int) -> DataFrame:
    k = limit if limit > 0 else DEFAULT_TOP_K
    totals = (
        docs.where(F.col(party).isNotNull())
        .groupBy("company_id", party)
        .agg(money_sum(amount).alias("total_value"))
    )
    ranked = number_rows(totals, ["company_id"],
                         [F.col("total_value").desc(), F.col(party)], upto=k)
    return ranked.select("company_id", F.col("position").cast("int"), party, "total_value")


def top_clients(store: Store, limit: int = 0, *, company_id: str | None = None) -> DataFrame:
    """Each company's top clients by summed sale totals, all time and branches."""
    return _top_parties(scope(store.sales, company_id), "client_id", "total_sale_price", limit)


def top_suppliers(store: Store, limit: int = 0, *, company_id: str | None = None) -> DataFrame:
    """Each company's top suppliers by summed purchase costs."""
    return _top_parties(scope(store.purchases, company_id), "supplier_id", "total_cost", limit)


def sale_statistics(store: Store, period: str = "month", start: str | None = None,
                    end: str | None = None, *, company_id: str | None = None,
                    branch_id: str | None = None) -> DataFrame:
    """Sale header totals per calendar bucket and method, with the tenant total."""
    headers = _headers_in_range(store.sales, start, end, company_id, branch_id)
    buckets = headers.groupBy(
        *TENANT,
        period_start(F.col("created_at"), period).alias("bucket_date"),
        method_or_uzs().alias("payment_method"),
    ).agg(money_sum("total_sale_price").alias("total_price"))
    tenant = Window.partitionBy(*TENANT)
    return buckets.withColumn(
        "grand_total", F.sum("total_price").over(tenant).cast("decimal(38,2)"))


def client_dashboard(store: Store, *, company_id: str | None = None,
                     branch_id: str | None = None, client_id: str | None = None) -> DataFrame:
    """All-time figures per client of each tenant.

    Line units are summed per sale first (one row per sale), then joined to
    the headers, so a sale's total is never counted once per line.
    """
    headers = scope(store.sales, company_id, branch_id).where(F.col("client_id").isNotNull())
    if client_id is not None:
        headers = headers.where(F.col("client_id") == F.lit(client_id))
    units = store.sales_items.groupBy("sale_id").agg(F.sum("quantity").alias("units"))
    joined = headers.join(units, headers["id"] == units["sale_id"], "left")
    out = joined.groupBy(*TENANT, "client_id").agg(
        F.count(F.lit(1)).alias("visit_count"),
        money_sum("total_sale_price").alias("total_purchase_sum"),
        F.max("total_sale_price").alias("top_transaction"),
        F.avg(F.col("units").cast("double")).alias("_avg_units"),
    )
    out = out.select(
        *TENANT, "client_id", "visit_count", "total_purchase_sum",
        (F.col("total_purchase_sum").cast("double") / F.col("visit_count")).alias("average_receipt"),
        "top_transaction",
        F.coalesce(F.col("_avg_units"), F.lit(0.0)).alias("average_product_count"),
        F.lit(0.0).alias("average_discount"),
    )
    return _named_or_zero(
        out, {"company_id": company_id, "branch_id": branch_id, "client_id": client_id},
        {"visit_count": 0, "total_purchase_sum": 0, "average_receipt": 0.0, "top_transaction": 0,
         "average_product_count": 0.0, "average_discount": 0.0})


def _stock_groups(products: DataFrame, group: F.Column, name: str) -> DataFrame:
    """One aggregate per (tenant, group) plus tenant-wide counts by window."""
    count = F.col("total_count")
    per_group = products.groupBy(*TENANT, group.alias(name)).agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum(F.coalesce(count, F.lit(0))).alias("_units"),
        F.sum(F.col("incoming_price") * count).alias("_delivery"),
        F.sum(F.col("standard_price") * count).alias("_sale"),
    )
    tenant = Window.partitionBy(*TENANT)
    return (
        per_group
        .withColumn("product_items", F.sum("_items").over(tenant).cast("bigint"))
        .withColumn("product_units", F.sum("_units").over(tenant).cast("bigint"))
    )


def stock_by_currency(store: Store, *, company_id: str | None = None,
                      branch_id: str | None = None) -> DataFrame:
    """Stock value at cost and list price per raw bill format of each tenant."""
    groups = _stock_groups(scope(store.products, company_id, branch_id),
                           F.col("bill_format"), "currency")
    zero = F.lit(0).cast("decimal(38,2)")
    return groups.select(
        *TENANT, "currency", "product_items", "product_units",
        F.coalesce(F.col("_delivery").cast("decimal(38,2)"), zero).alias("delivery_price"),
        F.coalesce(F.col("_sale").cast("decimal(38,2)"), zero).alias("sale_price"),
    )


def _convert(usd_part: F.Column, uzs_part: F.Column, rate: F.Column, target: str) -> F.Column:
    """Convert exact decimal sums to the target currency and round once."""
    # Narrowing the sums keeps at least 15 decimal places in the division.
    usd = F.coalesce(usd_part, F.lit(0)).cast("decimal(24,2)")
    uzs = F.coalesce(uzs_part, F.lit(0)).cast("decimal(24,2)")
    rate = rate.cast("decimal(12,0)")
    if target == "USD":
        exact = usd + uzs / rate
    else:
        exact = uzs + usd * rate
    return F.round(exact, 2).cast("decimal(38,2)")


def _dashboard(products: DataFrame, rate: F.Column, targets: list[str],
               rate_row: DataFrame | None = None) -> DataFrame:
    is_usd = F.upper(F.col("bill_format")) == F.lit("USD")
    groups = _stock_groups(products, F.coalesce(is_usd, F.lit(False)), "_is_usd")
    per_tenant = groups.groupBy(*TENANT, "product_items", "product_units").agg(
        F.sum(F.when(F.col("_is_usd"), F.col("_delivery"))).alias("usd_delivery"),
        F.sum(F.when(~F.col("_is_usd"), F.col("_delivery"))).alias("uzs_delivery"),
        F.sum(F.when(F.col("_is_usd"), F.col("_sale"))).alias("usd_sale"),
        F.sum(F.when(~F.col("_is_usd"), F.col("_sale"))).alias("uzs_sale"),
    )
    if rate_row is not None:
        # The rate side is a global aggregate: exactly one row, safe to broadcast.
        per_tenant = per_tenant.crossJoin(F.broadcast(rate_row.select("rate")))
    outs = []
    for target in targets:
        outs.append(per_tenant.select(
            *TENANT, F.lit(target).alias("target"), rate.cast("bigint").alias("rate"),
            "product_items", "product_units",
            _convert(F.col("usd_delivery"), F.col("uzs_delivery"), rate, target)
            .alias("amount_delivery_price"),
            _convert(F.col("usd_sale"), F.col("uzs_sale"), rate, target).alias("amount_sale_price"),
        ))
    out = outs[0]
    for more in outs[1:]:
        out = out.unionByName(more)
    return out


def _targets(targets) -> list[str]:
    if isinstance(targets, str):
        targets = [targets]
    out = []
    for target in targets:
        upper = target.upper()
        if upper not in ("USD", "UZS"):
            raise ValueError(f"unknown target currency {target!r}; expected USD or UZS")
        out.append(upper)
    return out


def product_dashboard(store: Store, rate: int, targets=("USD", "UZS"), *,
                      company_id: str | None = None, branch_id: str | None = None) -> DataFrame:
    """Stock value of each tenant converted to USD or UZS with a given rate.

    Any ``bill_format`` that is not ``USD`` in upper case counts as UZS. USD
    and UZS values are summed separately, converted once and rounded once.
    """
    products = scope(store.products, company_id, branch_id)
    out = _dashboard(products, F.lit(int(rate)), _targets(targets)).drop("rate")
    if company_id is None or branch_id is None:
        return out
    parts = [_named_or_zero(out.where(F.col("target") == t),
                            {"company_id": company_id, "branch_id": branch_id, "target": t},
                            {"product_items": 0, "product_units": 0, "amount_delivery_price": 0,
                             "amount_sale_price": 0})
             for t in _targets(targets)]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def product_dashboard_with_rate(store: Store, rate_row: DataFrame, targets=("UZS", "USD")) -> DataFrame:
    """As ``product_dashboard``, with the rate taken from a one-row DataFrame
    (column ``rate``), such as the latest valid saved feed."""
    return _dashboard(store.products, F.col("rate"), _targets(targets), rate_row)


def monthly_cash_summary(store: Store, *, company_id: str | None = None,
                         branch_id: str | None = None) -> DataFrame:
    """Monthly income, expense and net cash per method of each tenant."""
    cash = scope(store.cash_flow, company_id, branch_id).where(
        F.col("transaction_date").isNotNull())
    amount = F.col("amount")
    typ = F.col("transaction_type")
    zero = F.lit(0).cast("decimal(38,2)")
    out = cash.groupBy(
        *TENANT, F.trunc(F.to_date("transaction_date"), "month").alias("month"),
        method_or_uzs().alias("payment_method"),
    ).agg(
        F.count(F.lit(1)).alias("entries"),
        F.coalesce(money_sum(F.when(typ == "income", amount)), zero).alias("income"),
        F.coalesce(money_sum(F.when(typ == "expense", amount)), zero).alias("expense"),
    )
    return out.withColumn("net", (F.col("income") - F.col("expense")).cast("decimal(38,2)"))


def transfer_flows(store: Store, *, company_id: str | None = None) -> DataFrame:
    """Monthly transfers and moved units between each pair of branches."""
    transfers = scope(store.transfers, company_id).where(F.col("created_at").isNotNull())
    lines = store.transfer_products.groupBy("product_transfers_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("quantity").alias("_units"))
    joined = transfers.join(lines, transfers["id"] == lines["product_transfers_id"], "left")
    return joined.groupBy(
        "company_id", "from_branch_id", "to_branch_id",
        F.trunc(F.to_date("created_at"), "month").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("units"),
    )


def approx_client_count(store: Store, *, sketch_bits: int = 12) -> DataFrame:
    """Approximate distinct clients per tenant and month.

    The sketch counts small groups exactly; with 12 bits the error of large
    ones is about 1.6 %."""
    headers = store.sales.where(F.col("created_at").isNotNull() & F.col("client_id").isNotNull())
    return headers.groupBy(
        *TENANT, F.trunc(F.to_date("created_at"), "month").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("sales"),
        F.hll_sketch_estimate(F.hll_sketch_agg("client_id", sketch_bits)).cast("double").alias("approx_clients"),
    )


def approx_receipt_quantiles(store: Store, *, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile receipt of each tenant."""
    q = F.percentile_approx("total_sale_price", [0.5, 0.9], accuracy)
    out = store.sales.groupBy(*TENANT).agg(F.count(F.lit(1)).alias("sales"), q.alias("_q"))
    return out.select(
        *TENANT, "sales",
        F.col("_q")[0].cast("double").alias("median_receipt"),
        F.col("_q")[1].cast("double").alias("p90_receipt"),
    )


# ------------------------------------------------------------ reference SQL
# Parameters are inlined as in the default jobs of kassa.plans.reports.

_RANGE = "BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '2025-12-31 00:00:00'"

TOTAL_INCOME_SQL = f"""
SELECT company_id, branch_id, coalesce(payment_method, 'uzs') AS payment_method,
       CAST(sum(amount) AS DECIMAL(38,2)) AS total_price
FROM cash_flow
WHERE transaction_type = 'income' AND transaction_date {_RANGE}
GROUP BY 1, 2, 3
"""

TOTAL_EXPENSE_SQL = TOTAL_INCOME_SQL.replace("'income'", "'expense'")

NET_PROFIT_SQL = f"""
SELECT company_id, branch_id, coalesce(payment_method, 'uzs') AS payment_method,
       CAST(sum(CASE WHEN transaction_type = 'income' THEN amount ELSE -amount END)
            AS DECIMAL(38,2)) AS total_price
FROM cash_flow
WHERE transaction_type IN ('income', 'expense') AND transaction_date {_RANGE}
GROUP BY 1, 2, 3
"""

BRANCH_INCOME_SQL = f"""
WITH g AS (
  SELECT company_id, branch_id, coalesce(payment_method, 'uzs') AS payment_method,
         CAST(sum(amount) AS DECIMAL(38,2)) AS total_price
  FROM cash_flow
  WHERE transaction_type = 'income' AND transaction_date {_RANGE}
  GROUP BY 1, 2, 3)
SELECT *, CAST(sum(total_price) OVER (PARTITION BY company_id) AS DECIMAL(38,2)) AS grand_total
FROM g
"""

INVENTORY_VALUE_SQL = f"""
SELECT company_id, branch_id, 'N/A' AS payment_method,
       CAST(coalesce(sum(CASE WHEN created_at {_RANGE}
                              THEN standard_price * total_count END), 0) AS DECIMAL(38,2))
         AS total_price
FROM products GROUP BY 1, 2
"""

SOLD_VALUE_SQL = f"""
SELECT h.company_id, h.branch_id, coalesce(h.payment_method, 'uzs') AS payment_method,
       CAST(sum(l.total_price) AS DECIMAL(38,2)) AS total_price
FROM (SELECT DISTINCT * FROM sales_items) l JOIN sale_headers h ON l.sale_id = h.id
WHERE h.created_at {_RANGE}
GROUP BY 1, 2, 3
"""

PURCHASED_VALUE_SQL = f"""
SELECT h.company_id, h.branch_id, coalesce(h.payment_method, 'uzs') AS payment_method,
       CAST(sum(l.total_price) AS DECIMAL(38,2)) AS total_price
FROM (SELECT DISTINCT * FROM purchase_items) l JOIN purchases h ON l.purchase_id = h.id
WHERE h.created_at {_RANGE}
GROUP BY 1, 2, 3
"""

SALES_BY_WEEKDAY_SQL = f"""
WITH g AS (
  SELECT h.company_id, h.branch_id, rpad(dayname(h.created_at), 9, ' ') AS day,
         p.name AS product_name, CAST(sum(l.quantity) AS BIGINT) AS total_quantity
  FROM (SELECT DISTINCT * FROM sales_items) l
  JOIN sale_headers h ON l.sale_id = h.id
  JOIN products p ON l.product_id = p.id
  WHERE h.created_at {_RANGE}
  GROUP BY 1, 2, 3, 4)
SELECT company_id, branch_id,
       CAST(row_number() OVER (PARTITION BY company_id, branch_id
            ORDER BY day, total_quantity DESC, product_name) AS BIGINT) AS position,
       day, product_name, total_quantity
FROM g
"""

TOP_CLIENTS_SQL = """
WITH g AS (
  SELECT company_id, client_id, CAST(sum(total_sale_price) AS DECIMAL(38,2)) AS total_value
  FROM sale_headers WHERE client_id IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT company_id, CAST(row_number() OVER (PARTITION BY company_id
           ORDER BY total_value DESC, client_id) AS INTEGER) AS position, client_id, total_value
  FROM g)
SELECT * FROM r WHERE position <= 10
"""

TOP_SUPPLIERS_SQL = """
WITH g AS (
  SELECT company_id, supplier_id, CAST(sum(total_cost) AS DECIMAL(38,2)) AS total_value
  FROM purchases WHERE supplier_id IS NOT NULL GROUP BY 1, 2),
r AS (
  SELECT company_id, CAST(row_number() OVER (PARTITION BY company_id
           ORDER BY total_value DESC, supplier_id) AS INTEGER) AS position, supplier_id, total_value
  FROM g)
SELECT * FROM r WHERE position <= 10
"""

SALE_STATISTICS_SQL = """
WITH g AS (
  SELECT company_id, branch_id, CAST(date_trunc('month', created_at) AS DATE) AS bucket_date,
         coalesce(payment_method, 'uzs') AS payment_method,
         CAST(sum(total_sale_price) AS DECIMAL(38,2)) AS total_price
  FROM sale_headers
  WHERE created_at BETWEEN TIMESTAMP '2024-07-01 00:00:00' AND TIMESTAMP '2026-12-31 00:00:00'
  GROUP BY 1, 2, 3, 4)
SELECT *, CAST(sum(total_price) OVER (PARTITION BY company_id, branch_id) AS DECIMAL(38,2))
         AS grand_total
FROM g
"""

CLIENT_DASHBOARD_SQL = """
WITH u AS (SELECT sale_id, sum(quantity) AS units
           FROM (SELECT DISTINCT * FROM sales_items) GROUP BY sale_id)
SELECT h.company_id, h.branch_id, h.client_id,
       CAST(count(*) AS BIGINT) AS visit_count,
       CAST(sum(h.total_sale_price) AS DECIMAL(38,2)) AS total_purchase_sum,
       CAST(sum(h.total_sale_price) AS DOUBLE) / count(*) AS average_receipt,
       max(h.total_sale_price) AS top_transaction,
       coalesce(avg(CAST(u.units AS DOUBLE)), 0.0) AS average_product_count,
       0.0::DOUBLE AS average_discount
FROM sale_headers h LEFT JOIN u ON u.sale_id = h.id
WHERE h.client_id IS NOT NULL
GROUP BY 1, 2, 3
"""

STOCK_BY_CURRENCY_SQL = """
WITH g AS (
  SELECT company_id, branch_id, bill_format AS currency, count(*) AS items,
         sum(coalesce(total_count, 0)) AS units,
         coalesce(sum(incoming_price * total_count), 0) AS delivery,
         coalesce(sum(standard_price * total_count), 0) AS sale
  FROM products GROUP BY 1, 2, 3)
SELECT company_id, branch_id, currency,
       CAST(sum(items) OVER t AS BIGINT) AS product_items,
       CAST(sum(units) OVER t AS BIGINT) AS product_units,
       CAST(delivery AS DECIMAL(38,2)) AS delivery_price,
       CAST(sale AS DECIMAL(38,2)) AS sale_price
FROM g WINDOW t AS (PARTITION BY company_id, branch_id)
"""

# Money in integer cents keeps the conversion exact in DuckDB as well.
PRODUCT_DASHBOARD_SQL = """
WITH g AS (
  SELECT company_id, branch_id, count(*) AS product_items,
         sum(coalesce(total_count, 0)) AS product_units,
         coalesce(sum(CASE WHEN upper(bill_format) = 'USD'
                   THEN CAST(incoming_price * 100 AS HUGEINT) * total_count END), 0) AS usd_d,
         coalesce(sum(CASE WHEN upper(bill_format) <> 'USD'
                   THEN CAST(incoming_price * 100 AS HUGEINT) * total_count END), 0) AS uzs_d,
         coalesce(sum(CASE WHEN upper(bill_format) = 'USD'
                   THEN CAST(standard_price * 100 AS HUGEINT) * total_count END), 0) AS usd_s,
         coalesce(sum(CASE WHEN upper(bill_format) <> 'USD'
                   THEN CAST(standard_price * 100 AS HUGEINT) * total_count END), 0) AS uzs_s
  FROM products GROUP BY 1, 2),
c AS (
  SELECT company_id, branch_id, 'USD' AS target, product_items, product_units,
         usd_d * 12850 + uzs_d AS d_num, usd_s * 12850 + uzs_s AS s_num, 12850 AS den FROM g
  UNION ALL
  SELECT company_id, branch_id, 'UZS', product_items, product_units,
         uzs_d + usd_d * 12850, uzs_s + usd_s * 12850, 1 FROM g)
SELECT company_id, branch_id, target, CAST(product_items AS BIGINT) AS product_items,
       CAST(product_units AS BIGINT) AS product_units,
       CAST(CAST(sign(d_num) * ((2 * abs(d_num) + den) // (2 * den)) AS DECIMAL(38,0)) / 100
            AS DECIMAL(38,2)) AS amount_delivery_price,
       CAST(CAST(sign(s_num) * ((2 * abs(s_num) + den) // (2 * den)) AS DECIMAL(38,0)) / 100
            AS DECIMAL(38,2)) AS amount_sale_price
FROM c
"""

MONTHLY_CASH_SUMMARY_SQL = """
SELECT company_id, branch_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       coalesce(payment_method, 'uzs') AS payment_method,
       CAST(count(*) AS BIGINT) AS entries,
       CAST(coalesce(sum(CASE WHEN transaction_type = 'income' THEN amount END), 0) AS DECIMAL(38,2)) AS income,
       CAST(coalesce(sum(CASE WHEN transaction_type = 'expense' THEN amount END), 0) AS DECIMAL(38,2)) AS expense,
       CAST(coalesce(sum(CASE WHEN transaction_type = 'income' THEN amount END), 0)
          - coalesce(sum(CASE WHEN transaction_type = 'expense' THEN amount END), 0) AS DECIMAL(38,2)) AS net
FROM cash_flow WHERE transaction_date IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

TRANSFER_FLOWS_SQL = """
WITH l AS (SELECT product_transfers_id, count(*) AS n, sum(quantity) AS units
           FROM (SELECT DISTINCT * FROM transfer_products) GROUP BY 1)
SELECT t.company_id, t.from_branch_id, t.to_branch_id,
       CAST(date_trunc('month', t.created_at) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS transfers,
       CAST(coalesce(sum(l.n), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(l.units), 0) AS BIGINT) AS units
FROM transfers t LEFT JOIN l ON l.product_transfers_id = t.id
WHERE t.created_at IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

# The same with the latest valid saved rate (see kassa.operators.fx).
PRODUCT_DASHBOARD_FROM_FEED_SQL = """
WITH feeds AS (""" + USD_RATE_SQL + """),
best AS (SELECT max(usd_rate) AS rate FROM feeds
         WHERE ok AND feed_date = (SELECT max(feed_date) FROM feeds
                                   WHERE ok AND feed_date <= DATE '2026-12-31')),
g AS (
  SELECT company_id, branch_id, count(*) AS product_items,
         sum(coalesce(total_count, 0)) AS product_units,
         coalesce(sum(CASE WHEN upper(bill_format) = 'USD'
                   THEN CAST(incoming_price * 100 AS HUGEINT) * total_count END), 0) AS usd_d,
         coalesce(sum(CASE WHEN upper(bill_format) <> 'USD'
                   THEN CAST(incoming_price * 100 AS HUGEINT) * total_count END), 0) AS uzs_d,
         coalesce(sum(CASE WHEN upper(bill_format) = 'USD'
                   THEN CAST(standard_price * 100 AS HUGEINT) * total_count END), 0) AS usd_s,
         coalesce(sum(CASE WHEN upper(bill_format) <> 'USD'
                   THEN CAST(standard_price * 100 AS HUGEINT) * total_count END), 0) AS uzs_s
  FROM products GROUP BY 1, 2),
c AS (
  SELECT company_id, branch_id, 'UZS' AS target, rate, product_items, product_units,
         uzs_d + usd_d * rate AS d_num, uzs_s + usd_s * rate AS s_num, 1 AS den FROM g, best
  UNION ALL
  SELECT company_id, branch_id, 'USD', rate, product_items, product_units,
         usd_d * rate + uzs_d, usd_s * rate + uzs_s, rate FROM g, best)
SELECT company_id, branch_id, target, CAST(rate AS BIGINT) AS rate,
       CAST(product_items AS BIGINT) AS product_items, CAST(product_units AS BIGINT) AS product_units,
       CAST(CAST(sign(d_num) * ((2 * abs(d_num) + den) // (2 * den)) AS DECIMAL(38,0)) / 100
            AS DECIMAL(38,2)) AS amount_delivery_price,
       CAST(CAST(sign(s_num) * ((2 * abs(s_num) + den) // (2 * den)) AS DECIMAL(38,0)) / 100
            AS DECIMAL(38,2)) AS amount_sale_price
FROM c
"""



def client_debts(store: Store, *, company_id: str | None = None,
                 branch_id: str | None = None) -> DataFrame:
    """What each client still owes a branch on sales made on credit.

    Debt sales carry the part paid at the till in ``paid_amount``; the rest
    is owed. One row per (tenant, client) with at least one debt sale.
    """
    debts = scope(store.sales, company_id, branch_id).where(
        F.col("is_for_debt") & F.col("client_id").isNotNull())
    owed = F.col("total_sale_price") - F.col("paid_amount")
    return debts.groupBy(*TENANT, "client_id").agg(
        F.count(F.lit(1)).alias("debt_sales"),
        money_sum("total_sale_price").alias("debt_total"),
        money_sum("paid_amount").alias("paid"),
        money_sum(owed).alias("outstanding"),
        F.min(F.when(owed > 0, F.col("created_at"))).alias("oldest_unpaid_at"),
    )


def dead_stock(store: Store, since: str, *, company_id: str | None = None,
               branch_id: str | None = None) -> DataFrame:
    """Products with stock on hand and no sale since a moment.

    The last sale time per product is aggregated from the lines (partial
    aggregation, so a best-selling product costs nothing extra) before it
    meets the product table. Stock is valued at cost.
    """
    sold = (
        store.sales_items.select("sale_id", "product_id")
        .join(store.sales.where(F.col("created_at").isNotNull())
              .select(F.col("id").alias("sale_id"), "created_at"), "sale_id", "inner")
        .groupBy("product_id").agg(F.max("created_at").alias("last_sold_at"))
    )
    products = scope(store.products, company_id, branch_id).where(F.col("total_count") > 0)
    joined = products.join(sold, products["id"] == sold["product_id"], "left")
    still = joined.where(F.col("last_sold_at").isNull()
                         | (F.col("last_sold_at") < F.lit(since).cast("timestamp_ntz")))
    return still.select(
        F.col("id").alias("product_id"), *TENANT, "name", "bill_format", "total_count",
        "last_sold_at",
        (F.col("incoming_price") * F.col("total_count")).cast("decimal(38,2)").alias("stock_cost"))


CLIENT_DEBTS_SQL = """
SELECT company_id, branch_id, client_id, CAST(count(*) AS BIGINT) AS debt_sales,
       CAST(sum(total_sale_price) AS DECIMAL(38,2)) AS debt_total,
       CAST(sum(paid_amount) AS DECIMAL(38,2)) AS paid,
       CAST(sum(total_sale_price - paid_amount) AS DECIMAL(38,2)) AS outstanding,
       min(CASE WHEN total_sale_price - paid_amount > 0 THEN created_at END) AS oldest_unpaid_at
FROM sale_headers WHERE is_for_debt AND client_id IS NOT NULL
GROUP BY 1, 2, 3
"""

DEAD_STOCK_SQL = """
WITH s AS (SELECT l.product_id, max(h.created_at) AS last_sold_at
           FROM (SELECT DISTINCT * FROM sales_items) l JOIN sale_headers h ON h.id = l.sale_id
           WHERE h.created_at IS NOT NULL GROUP BY 1)
SELECT p.id AS product_id, p.company_id, p.branch_id, p.name, p.bill_format, p.total_count,
       s.last_sold_at, CAST(p.incoming_price * p.total_count AS DECIMAL(38,2)) AS stock_cost
FROM products p LEFT JOIN s ON s.product_id = p.id
WHERE p.total_count > 0 AND (s.last_sold_at IS NULL OR s.last_sold_at < TIMESTAMP '2026-07-01 00:00:00')
"""


def bought_together(store: Store) -> DataFrame:
    """How often each pair of products is in one sale, per company.

    ``lift`` compares that with chance: 1 when the products are bought
    independently of each other. Each sale counts once for a product, however
    many lines or units it has. Pairs come from a join on the sale, so only the
    products of one sale ever meet.
    """
    baskets = (
        store.sales_items.where(F.col("quantity") > 0).select("sale_id", "product_id").distinct()
        .join(store.sales.select(F.col("id").alias("sale_id"), "company_id"), "sale_id"))
    other = baskets.select("sale_id", F.col("product_id").alias("product_b"))
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a").join(other, "sale_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("company_id", "product_a", "product_b").agg(F.count(F.lit(1)).alias("sales_together")))
    sold = baskets.groupBy("company_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    a, b = (sold.select("company_id", F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"sales_{x}"))
            for x in "ab")
    sales = baskets.select("company_id", "sale_id").distinct().groupBy("company_id").agg(
        F.count(F.lit(1)).alias("_sales"))
    chance = F.col("sales_a").cast("double") * F.col("sales_b")
    return (
        pairs.join(a, ["company_id", "product_a"]).join(b, ["company_id", "product_b"]).join(sales, "company_id")
        .select("company_id", "product_a", "product_b", "sales_together", "sales_a", "sales_b",
                (F.col("sales_together").cast("double") * F.col("_sales") / chance).alias("lift")))


BOUGHT_TOGETHER_SQL = """
WITH k AS (SELECT DISTINCT h.company_id, i.sale_id, i.product_id
           FROM sales_items i JOIN sale_headers h ON h.id = i.sale_id WHERE i.quantity > 0),
p AS (SELECT company_id, product_id, count(*) AS n FROM k GROUP BY ALL),
c AS (SELECT company_id, count(DISTINCT sale_id) AS n FROM k GROUP BY ALL),
t AS (SELECT x.company_id, x.product_id AS product_a, y.product_id AS product_b, count(*) AS n
      FROM k x JOIN k y ON x.sale_id = y.sale_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT t.company_id, product_a, product_b, t.n AS sales_together, a.n AS sales_a, b.n AS sales_b,
       CAST(t.n AS DOUBLE) * c.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM t JOIN p a ON a.company_id = t.company_id AND a.product_id = product_a
       JOIN p b ON b.company_id = t.company_id AND b.product_id = product_b
       JOIN c ON c.company_id = t.company_id
"""


def _costed_sales(store: Store) -> DataFrame:
    """``units`` and ``revenue`` of each product and moment, with its ``day`` and the
    ``unit_cost``: what the product's latest purchase at or before that moment paid
    (the highest price of that purchase's moment), NULL if there is none.

    Sales meet purchases within one day of one product, which starts with the
    price left by earlier days, so that no task gets all sales of a product.
    Sales without a time are left out.
    """
    def timed(headers: DataFrame, key: str) -> DataFrame:
        return headers.where(F.col("created_at").isNotNull()).select(F.col("id").alias(key), F.col("created_at").alias("at"))

    bought = (
        store.purchase_items.where(F.col("quantity") > 0).select("purchase_id", "product_id", "purchase_price")
        .join(timed(store.purchases, "purchase_id"), "purchase_id")
        .groupBy("product_id", "at").agg(F.max("purchase_price").alias("price")))
    sold = (
        store.sales_items.select("sale_id", "product_id", "quantity", "total_price")
        .join(timed(store.sales, "sale_id"), "sale_id")
        .groupBy("product_id", "at").agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue")))
    events = bought.unionByName(sold, allowMissingColumns=True).withColumn("day", F.to_date("at"))

    priced = F.when(F.col("price").isNotNull(), F.struct("at", "price"))
    days = events.groupBy("product_id", "day").agg(F.max(priced)["price"].alias("last_price"))
    earlier = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = days.select("product_id", "day", F.last("last_price", ignorenulls=True).over(earlier).alias("price"))

    # The opening price has no time and so comes first; at one moment purchases come before sales.
    so_far = Window.partitionBy("product_id", "day").orderBy(
        F.col("at").asc_nulls_first(), F.col("units").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (
        events.unionByName(opening, allowMissingColumns=True)
        .withColumn("unit_cost", F.last("price", ignorenulls=True).over(so_far)).where(F.col("units").isNotNull()))


def _earned(store: Store, period: Column) -> DataFrame:
    """Units, revenue and cost of the goods that each known product sold in each
    ``period`` of days. Goods without an earlier purchase cost the product's ``incoming_price``."""
    sums = _costed_sales(store).groupBy("product_id", period).agg(
        F.sum("units").alias("units"), money_sum("revenue").alias("revenue"),
        money_sum(F.col("units") * F.col("unit_cost")).alias("known_cost"),
        F.sum(F.when(F.col("unit_cost").isNull(), F.col("units"))).alias("other_units"))
    zero = F.lit(0)
    cost = F.coalesce("known_cost", zero) + F.coalesce(F.col("other_units") * F.col("incoming_price"), zero)
    products = store.products.select(F.col("id").alias("product_id"), *TENANT, "incoming_price", "bill_format")
    return sums.join(products, "product_id").withColumn("cost", cost.cast("decimal(38,2)"))


def product_margin(store: Store) -> DataFrame:
    """Gross margin of each product per month: revenue minus cost of the goods at
    the time of their sale. Sales without a time and of unknown products are left out."""
    return _earned(store, F.trunc("day", "month").alias("month")).select(
        *TENANT, "product_id", "month", "units", "revenue", "cost",
        (F.col("revenue") - F.col("cost")).cast("decimal(38,2)").alias("margin"))


PRODUCT_MARGIN_SQL = """
WITH b AS (SELECT i.product_id, p.created_at AS at, max(i.purchase_price) AS price
           FROM purchase_items i JOIN purchases p ON p.id = i.purchase_id
           WHERE i.quantity > 0 AND p.created_at IS NOT NULL GROUP BY ALL),
s AS (SELECT d.company_id, d.branch_id, l.product_id, h.created_at AS at, l.quantity, l.total_price, d.incoming_price
      FROM (SELECT DISTINCT * FROM sales_items) l JOIN sale_headers h ON h.id = l.sale_id
      JOIN products d ON d.id = l.product_id WHERE h.created_at IS NOT NULL),
m AS (SELECT s.company_id, s.branch_id, s.product_id, CAST(date_trunc('month', s.at) AS DATE) AS month,
             CAST(sum(s.quantity) AS BIGINT) AS units, CAST(sum(s.total_price) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(s.quantity * coalesce(b.price, s.incoming_price)) AS DECIMAL(38,2)) AS cost
      FROM s ASOF LEFT JOIN b ON s.product_id = b.product_id AND s.at >= b.at GROUP BY 1, 2, 3, 4)
SELECT *, CAST(revenue - cost AS DECIMAL(38,2)) AS margin FROM m
"""


def profit_and_loss(store: Store, feeds: DataFrame) -> DataFrame:
    """Monthly profit of each branch in UZS: sales minus the cost of the goods sold
    and the running costs.

    Goods priced in dollars (bill format ``USD`` in any case) count at the rate of
    the day of their sale; days outside the rates take the nearest one, and without
    any rate the job fails. Running costs are the dated expenses of the ledger, which
    is kept in UZS, but for goods bought and refunds."""
    rates = daily_usd_rate(feeds).select("day", "usd_rate")
    first, last = rates.agg(F.min("day")).scalar(), rates.agg(F.max("day")).scalar()
    sold = _earned(store, F.col("day")).withColumn("dollars", F.upper("bill_format") == "USD")
    # There is one rate for each calendar day.
    priced = sold.withColumns({"month": F.trunc("day", "month"), "day": F.greatest(first, F.least(last, "day"))}).join(
        F.broadcast(rates), "day", "left")
    rate = F.when(F.col("dollars"), F.coalesce("usd_rate", F.raise_error(F.lit("no exchange rate is known")))).otherwise(F.lit(1))
    earned = priced.groupBy(*TENANT, "month").agg(
        money_sum(F.col("revenue") * rate).alias("revenue"), money_sum(F.col("cost") * rate).alias("goods_cost"))

    about = F.coalesce("description", F.lit(""))
    spent = store.cash_flow.where(
        (F.col("transaction_type") == "expense") & F.col("transaction_date").isNotNull()
        & (about != PURCHASE_EXPENSE) & ~about.startswith(SALE_REFUND_PREFIX))
    spent = spent.groupBy(*TENANT, F.trunc("transaction_date", "month").alias("month")).agg(money_sum("amount").alias("running_costs"))
    sides = ("revenue", "goods_cost", "running_costs")
    return earned.unionByName(spent, allowMissingColumns=True).groupBy(*TENANT, "month").agg(
        *[F.coalesce(money_sum(c), F.lit(0)).cast("decimal(38,2)").alias(c) for c in sides]).withColumn(
            "profit", (F.col("revenue") - F.col("goods_cost") - F.col("running_costs")).cast("decimal(38,2)"))


PROFIT_AND_LOSS_SQL = f"""
WITH rate AS ({DAILY_USD_RATE_SQL}),
b AS (SELECT i.product_id, p.created_at AS at, max(i.purchase_price) AS price
      FROM purchase_items i JOIN purchases p ON p.id = i.purchase_id
      WHERE i.quantity > 0 AND p.created_at IS NOT NULL GROUP BY ALL),
s AS (SELECT d.company_id, d.branch_id, l.product_id, h.created_at AS at, l.quantity, l.total_price, d.incoming_price,
             upper(d.bill_format) = 'USD' AS dollars,
             greatest((SELECT min(day) FROM rate), least((SELECT max(day) FROM rate), CAST(h.created_at AS DATE))) AS day
      FROM (SELECT DISTINCT * FROM sales_items) l JOIN sale_headers h ON h.id = l.sale_id
      JOIN products d ON d.id = l.product_id WHERE h.created_at IS NOT NULL),
c AS (SELECT s.*, coalesce(b.price, s.incoming_price) AS unit_cost FROM s ASOF LEFT JOIN b ON s.product_id = b.product_id AND s.at >= b.at),
sides AS (
    SELECT company_id, branch_id, CAST(date_trunc('month', c.at) AS DATE) AS month,
           total_price * CASE WHEN dollars THEN usd_rate ELSE 1 END AS revenue,
           quantity * unit_cost * CASE WHEN dollars THEN usd_rate ELSE 1 END AS goods_cost, 0 AS running_costs
    FROM c JOIN rate USING (day)
    UNION ALL
    SELECT company_id, branch_id, CAST(date_trunc('month', transaction_date) AS DATE), 0, 0, amount
    FROM cash_flow WHERE transaction_type = 'expense' AND transaction_date IS NOT NULL
      AND coalesce(description, '') <> 'Mahsulot Sotib olindi' AND NOT starts_with(coalesce(description, ''), 'Refund for sale ID ')),
m AS (SELECT company_id, branch_id, month, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
             CAST(sum(goods_cost) AS DECIMAL(38,2)) AS goods_cost, CAST(sum(running_costs) AS DECIMAL(38,2)) AS running_costs
      FROM sides GROUP BY ALL)
SELECT *, CAST(revenue - goods_cost - running_costs AS DECIMAL(38,2)) AS profit FROM m
"""
