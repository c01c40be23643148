"""Runnable report jobs: read a raw export folder, run one report.

Each job takes ``(spark, data_dir)`` plus the report's parameters, whose
defaults are the ones a back-office dashboard asks for: calendar year 2025
for cash and sales value reports, July 2024 to December 2026 for sale
statistics. Every tenant is reported in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import audit, fx, lineage, report_requests, reports
from kassa.sources.store import open_store, read_raw

YEAR_START = "2025-01-01 00:00:00"
YEAR_END = "2025-12-31 00:00:00"


def total_income(spark: SparkSession, data_dir: str, start: str = YEAR_START,
                 end: str = YEAR_END) -> DataFrame:
    return reports.total_income(open_store(spark, data_dir), start, end)


def total_expense(spark: SparkSession, data_dir: str, start: str = YEAR_START,
                  end: str = YEAR_END) -> DataFrame:
    return reports.total_expense(open_store(spark, data_dir), start, end)


def net_profit(spark: SparkSession, data_dir: str, start: str = YEAR_START,
               end: str = YEAR_END) -> DataFrame:
    return reports.net_profit(open_store(spark, data_dir), start, end)


def answer_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of report calls, each for one branch and its own time range."""
    return report_requests.answer_report_requests(open_store(spark, data_dir), read_raw(spark, data_dir, "report_requests"))


def branch_income(spark: SparkSession, data_dir: str, start: str = YEAR_START,
                  end: str = YEAR_END) -> DataFrame:
    return reports.branch_income(open_store(spark, data_dir), start, end)


def inventory_value(spark: SparkSession, data_dir: str, start: str = YEAR_START,
                    end: str = YEAR_END) -> DataFrame:
    return reports.inventory_value(open_store(spark, data_dir), start, end)


def sold_value(spark: SparkSession, data_dir: str, start: str = YEAR_START,
               end: str = YEAR_END) -> DataFrame:
    return reports.sold_value(open_store(spark, data_dir), start, end)


def purchased_value(spark: SparkSession, data_dir: str, start: str = YEAR_START,
                    end: str = YEAR_END) -> DataFrame:
    return reports.purchased_value(open_store(spark, data_dir), start, end)


def sales_by_weekday(spark: SparkSession, data_dir: str, start: str = YEAR_START,
                     end: str = YEAR_END) -> DataFrame:
    return reports.sales_by_weekday(open_store(spark, data_dir), start, end)


def top_clients(spark: SparkSession, data_dir: str, limit: int = 0) -> DataFrame:
    return reports.top_clients(open_store(spark, data_dir), limit)


def top_suppliers(spark: SparkSession, data_dir: str, limit: int = 0) -> DataFrame:
    return reports.top_suppliers(open_store(spark, data_dir), limit)


def sale_statistics(spark: SparkSession, data_dir: str, period: str = "month",
                    start: str = "2024-07-01 00:00:00",
                    end: str = "2026-12-31 00:00:00") -> DataFrame:
    return reports.sale_statistics(open_store(spark, data_dir), period, start, end)


def client_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.client_dashboard(open_store(spark, data_dir))


def stock_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stock_by_currency(open_store(spark, data_dir))


def product_dashboard(spark: SparkSession, data_dir: str, rate: int = 12850,
                      targets=("usd", "UZS")) -> DataFrame:
    return reports.product_dashboard(open_store(spark, data_dir), rate, targets)


def product_dashboard_from_feed(spark: SparkSession, data_dir: str,
                                as_of: str = "2026-12-31") -> DataFrame:
    rate = fx.latest_rate(read_raw(spark, data_dir, "rate_feeds"), as_of)
    return reports.product_dashboard_with_rate(open_store(spark, data_dir), rate)


def monthly_cash_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_cash_summary(open_store(spark, data_dir))


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transfer_flows(open_store(spark, data_dir))


def approx_client_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_client_count(open_store(spark, data_dir))


def approx_receipt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_receipt_quantiles(open_store(spark, data_dir))


def usd_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.usd_rate(read_raw(spark, data_dir, "rate_feeds"))


def daily_usd_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.daily_usd_rate(read_raw(spark, data_dir, "rate_feeds"))


def document_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.document_total_mismatch(open_store(spark, data_dir))


def purchase_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.purchase_total_mismatch(open_store(spark, data_dir))


def line_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.line_total_mismatch(open_store(spark, data_dir))


def refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.refund_audit(open_store(spark, data_dir))


def reconcile_sales_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.reconcile_sales_ledger(open_store(spark, data_dir))


def scan_tenant(spark: SparkSession, data_dir: str, table: str = "sales_items",
                company_id: str | None = None, branch_id: str | None = None) -> DataFrame:
    """Typed read of one tenant's rows of a raw table, repeated rows kept.

    Without an explicit tenant, the branch with the most sales is taken
    (ties to the smaller company id, then branch id).
    """
    rows = read_raw(spark, data_dir, table)
    if company_id is None or branch_id is None:
        busiest = (
            read_raw(spark, data_dir, "sales").groupBy("company_id", "branch_id")
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), "company_id", "branch_id").limit(1)
        )
        # One row by construction.
        tenant = F.broadcast(busiest.drop("n"))
        return rows.join(tenant, ["company_id", "branch_id"], "left_semi").select(*rows.columns)
    return rows.where((F.col("company_id") == company_id) & (F.col("branch_id") == branch_id))


SCAN_TENANT_SQL = """
WITH t AS (SELECT company_id, branch_id FROM sale_headers GROUP BY 1, 2
           ORDER BY count(*) DESC, company_id, branch_id LIMIT 1)
SELECT s.* FROM sales_items s, t WHERE s.company_id = t.company_id AND s.branch_id = t.branch_id
"""


def client_debts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each client owes each branch on credit sales."""
    return reports.client_debts(open_store(spark, data_dir))


def dead_stock(spark: SparkSession, data_dir: str, since: str = "2026-07-01 00:00:00") -> DataFrame:
    """Products with stock and no sale since the start of July 2026."""
    return reports.dead_stock(open_store(spark, data_dir), since)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that customers buy in one sale, for shelves and offers."""
    return reports.bought_together(open_store(spark, data_dir))


def product_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each product earned per month over what its goods cost."""
    return reports.product_margin(open_store(spark, data_dir))


def profit_and_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each branch earned per month after the cost of its goods and its running costs."""
    return reports.profit_and_loss(open_store(spark, data_dir), read_raw(spark, data_dir, "rate_feeds"))


def stock_across_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock and sales of each good over all branches that transfers took it to."""
    return lineage.stock_across_branches(open_store(spark, data_dir), read_raw(spark, data_dir, "clone_sources"))
