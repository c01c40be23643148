"""Cash ledger: append-only income and expense entries.

Entries are never updated or deleted; a void books an opposite entry. The
sign of an amount is not checked and expenses are stored as positive
amounts, as the shops book them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kassa.functions.columns import method_or_uzs
from kassa.functions.ids import derived_id
from kassa.sources import schemas as S
from kassa.sources.store import Store

SALE_INCOME = "Mahsulot Sotildi"
PURCHASE_EXPENSE = "Mahsulot Sotib olindi"
PURCHASE_VOID_INCOME = "Product kirimi ochirildi"
SALE_REFUND_PREFIX = "Refund for sale ID "


def valid_method(col: Column | str = "payment_method") -> Column:
    """NULL or one of uzs, usd, card (case counts)."""
    col = F.col(col) if isinstance(col, str) else col
    return col.isNull() | col.isin(*S.PAYMENT_METHODS)


def ledger_rows(entries: DataFrame, transaction_type: str, kind: str) -> DataFrame:
    """Ledger rows from entries (request_id, user_id, amount, description,
    payment_method, company_id, branch_id, at); NULL method stored as uzs."""
    return entries.select(
        derived_id(kind, "request_id").alias("id"), "user_id",
        F.col("at").alias("transaction_date"), F.col("amount").cast(S.MONEY).alias("amount"),
        F.lit(transaction_type).alias("transaction_type"), "description", "branch_id",
        "company_id", method_or_uzs().alias("payment_method"))


def _record(store: Store, entries: DataFrame, transaction_type: str) -> tuple[DataFrame, DataFrame]:
    ok = valid_method()
    decided = entries.withColumn("accepted", ok)
    rows = ledger_rows(decided.where("accepted"), transaction_type, "cash-" + transaction_type)
    table = store.cash_flow.unionByName(rows)
    outcomes = decided.select(
        "request_id", "accepted",
        F.when(ok, F.lit(transaction_type)).alias("transaction_type"),
        F.when(ok, F.col("amount").cast(S.MONEY)).alias("amount"),
        F.when(ok, method_or_uzs()).alias("payment_method"),
        F.when(ok, F.col("at")).alias("transaction_date"))
    return table, outcomes


def record_income(store: Store, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append income entries; rejected when the method is not a known one."""
    return _record(store, entries, "income")


def record_expense(store: Store, entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append expense entries; amounts are stored as given, never negated."""
    return _record(store, entries, "expense")
