"""Answer many report calls at once, each for one branch and its own time range.

Every report is a sum of dated amounts, so a range is the difference of two
running totals: the one at its end and the one before its start. Amounts and
range bounds are put in one time order and totalled together, day by day, so
that a request never meets the single rows of its branch, however many there
are, and no day of a busy branch waits for the ones before it.

Both bounds are inclusive and a NULL one is open. Undated amounts count only
where both are open. A range that ends before it starts has nothing in it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.columns import TENANT, method_or_uzs
from kassa.sources.store import Store

INVENTORY = "inventory_value"
NO_METHOD = "N/A"
SERIES = ("report", *TENANT, "payment_method")
TOTAL = "decimal(38,2)"


def dated_amounts(store: Store) -> DataFrame:
    """All amounts that reports add up: ``report``, company, branch, method,
    ``at`` and ``amount``. A ledger entry counts for two reports."""
    entries = store.cash_flow.select(
        *TENANT, method_or_uzs().alias("payment_method"), F.col("transaction_date").alias("at"), "amount", "transaction_type")
    income = F.col("transaction_type") == "income"
    signed = F.struct(F.lit("net_profit").alias("report"), F.when(income, F.col("amount")).otherwise(-F.col("amount")).alias("amount"))
    plain = F.struct(F.when(income, "total_income").otherwise("total_expense").alias("report"), "amount")
    cash = entries.where(F.col("transaction_type").isin("income", "expense")).withColumn(
        "of", F.explode(F.array(plain, signed))).select("of.report", *TENANT, "payment_method", "at", "of.amount")

    def lines(report: str, headers: DataFrame, items: DataFrame, key: str) -> DataFrame:
        worth = items.groupBy(F.col(key).alias("id")).agg(F.sum("total_price").alias("amount"))
        return headers.join(worth, "id").select(
            F.lit(report).alias("report"), *TENANT, method_or_uzs().alias("payment_method"), F.col("created_at").alias("at"), "amount")

    stock = store.products.select(
        F.lit(INVENTORY).alias("report"), *TENANT, F.lit(NO_METHOD).alias("payment_method"), F.col("created_at").alias("at"),
        (F.col("standard_price") * F.coalesce("total_count", F.lit(0))).alias("amount"))
    parts = [cash, lines("sold_value", store.sales, store.sales_items, "sale_id"),
             lines("purchased_value", store.purchases, store.purchase_items, "purchase_id"), stock]
    return reduce(DataFrame.unionByName, [part.withColumn("amount", F.col("amount").cast(TOTAL)) for part in parts])


def answer_report_requests(store: Store, requests: DataFrame) -> DataFrame:
    """One row per request and payment method with amounts in its range;
    ``inventory_value`` always has one, 0 when nothing matches.

    Requests: request_id, report, company_id, branch_id, start_at, end_at."""
    requests = requests.dropDuplicates(["request_id"])
    asked = requests.select("report", *TENANT).distinct()
    amounts = dated_amounts(store).join(asked, ["report", *TENANT], "left_semi")
    # A day of a branch is the most that one task has to put in order.
    days = amounts.groupBy(*SERIES, F.to_date("at").alias("day")).agg(F.sum("amount").alias("sum"), F.count("*").alias("n"))
    earlier = Window.partitionBy(*SERIES).orderBy(F.asc_nulls_last("day")).rowsBetween(Window.unboundedPreceding, -1)
    series = days.groupBy(*SERIES).agg(*_sums(F.col("day").isNotNull(), "dated"), *_sums(F.lit(True), "all"))

    both_open = F.col("start_at").isNull() & F.col("end_at").isNull()
    ranges = requests.where(F.coalesce(F.col("start_at") <= F.col("end_at"), F.lit(True))).join(series, ["report", *TENANT])
    # A range begins before the amounts of its first moment, and ends after those of its last one.
    bound = lambda at, side: F.struct(F.col(at).alias("at"), F.lit(side).alias("side"))
    bounds = ranges.select("request_id", *SERIES, F.explode(F.array(bound("start_at", -1), bound("end_at", 1))).alias("bound")).select(
        "request_id", *SERIES, "bound.at", "bound.side").where("at is not null")
    events = amounts.where("at is not null").select(F.lit(None).cast("string").alias("request_id"), *SERIES, "at", F.lit(0).alias("side"), "amount")
    touched = bounds.select(*SERIES, F.to_date("at").alias("day")).distinct()
    events = events.withColumn("day", F.to_date("at")).join(touched, [*SERIES, "day"], "left_semi").drop("day")
    events = events.unionByName(bounds.withColumn("amount", F.lit(None).cast(TOTAL))).withColumn("day", F.to_date("at"))
    within = Window.partitionBy(*SERIES, "day").orderBy("at", "side").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = events.select("request_id", *SERIES, "day", "side", F.sum("amount").over(within).alias("sum"),
                           F.count("amount").over(within).alias("n")).where("request_id is not null")
    # Days with a bound but without amounts take the totals of the days before them, too.
    known = days.where("day is not null").unionByName(touched.select(*SERIES, "day", F.lit(0).cast(TOTAL).alias("sum"), F.lit(0).alias("n")))
    offsets = known.groupBy(*SERIES, "day").agg(F.sum("sum").alias("sum"), F.sum("n").alias("n")).select(
        *SERIES, "day", F.sum("sum").over(earlier).alias("before"), F.sum("n").over(earlier).alias("n_before"))
    reached = inside.join(offsets, [*SERIES, "day"]).groupBy("request_id", "payment_method").agg(*[
        F.sum(F.when(F.col("side") == side, _zero(value) + _zero(before))).alias(f"{value}_{name}")
        for side, name in ((-1, "start"), (1, "end")) for value, before in (("sum", "before"), ("n", "n_before"))])

    found = ranges.join(reached, ["request_id", "payment_method"], "left")
    total = lambda value: F.when(both_open, F.col(f"{value}_all")).otherwise(
        F.when(F.col("end_at").isNull(), F.col(f"{value}_dated")).otherwise(F.col(f"{value}_end")) - _zero(f"{value}_start"))
    answers = found.where(total("n") > 0).select("request_id", "payment_method", total("sum").cast(TOTAL).alias("total_price"))
    always = requests.withColumn("_none", F.when(F.col("report") == INVENTORY, NO_METHOD))
    return always.join(answers, "request_id", "left").select(
        "request_id", "report", *TENANT, F.coalesce("payment_method", "_none").alias("payment_method"),
        _zero("total_price").cast(TOTAL).alias("total_price")).where("payment_method is not null")


def _sums(kept: Column, name: str) -> list[Column]:
    return [F.sum(F.when(kept, F.col(value))).alias(f"{value}_{name}") for value in ("sum", "n")]


def _zero(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


ANSWER_REPORT_REQUESTS_SQL = """
WITH amounts AS (
    SELECT CASE transaction_type WHEN 'income' THEN 'total_income' ELSE 'total_expense' END AS report, company_id, branch_id,
           coalesce(payment_method, 'uzs') AS payment_method, transaction_date AS at, amount
    FROM cash_flow WHERE transaction_type IN ('income', 'expense')
    UNION ALL
    SELECT 'net_profit', company_id, branch_id, coalesce(payment_method, 'uzs'), transaction_date,
           CASE transaction_type WHEN 'income' THEN amount ELSE -amount END
    FROM cash_flow WHERE transaction_type IN ('income', 'expense')
    UNION ALL
    SELECT 'sold_value', h.company_id, h.branch_id, coalesce(h.payment_method, 'uzs'), h.created_at, l.total_price
    FROM sale_headers h JOIN (SELECT DISTINCT * FROM sales_items) l ON l.sale_id = h.id
    UNION ALL
    SELECT 'purchased_value', h.company_id, h.branch_id, coalesce(h.payment_method, 'uzs'), h.created_at, l.total_price
    FROM purchases h JOIN (SELECT DISTINCT * FROM purchase_items) l ON l.purchase_id = h.id
    UNION ALL
    SELECT 'inventory_value', company_id, branch_id, 'N/A', created_at, standard_price * coalesce(total_count, 0) FROM products),
asked AS (SELECT DISTINCT * FROM report_requests),
found AS (
    SELECT r.request_id, r.report, r.company_id, r.branch_id, a.payment_method, sum(a.amount) AS total_price
    FROM asked r JOIN amounts a ON a.report = r.report AND a.company_id = r.company_id AND a.branch_id = r.branch_id
        AND ((r.start_at IS NULL AND r.end_at IS NULL)
             OR (a.at IS NOT NULL AND (r.start_at IS NULL OR a.at >= r.start_at) AND (r.end_at IS NULL OR a.at <= r.end_at)))
    GROUP BY ALL)
SELECT * REPLACE (CAST(total_price AS DECIMAL(38,2)) AS total_price) FROM found
UNION ALL
SELECT request_id, report, company_id, branch_id, 'N/A', 0 FROM asked
WHERE report = 'inventory_value' AND request_id NOT IN (SELECT request_id FROM found)
"""
