"""Schema rules of the shop tables, checked over whole tables.

Row-local rules (not null, text length, enum, non-negative stock) are
evaluated as one array column per row, so they cost no shuffle. The primary
key rule counts the rows of each id. For foreign keys only the keys are compared
with the referenced ids; the rows are then joined to those that have none, which
are few in a sound store, so that the rows stay where they are. Every row ends up with the list of rules it breaks:
rows with none form the validated store, the others go to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.materialize import stored, together
from kassa.sources import schemas as S
from kassa.sources.store import Store

# Columns that may hold NULL; every other column is declared NOT NULL.
NULLABLE = {
    "product_categories": {"created_at"},
    "products": {"created_at", "total_count"},
    "sales": {"created_at", "payment_method"},
    "sales_items": {"created_at"},
    "purchases": {"created_at"},
    "purchase_items": set(),
    "transfers": {"created_at"},
    "transfer_products": {"id"},
    "cash_flow": {"transaction_date", "description", "payment_method"},
}

# Maximum text length in characters.
MAX_LENGTH = {
    ("product_categories", "name"): 50,
    ("products", "name"): 150,
    ("products", "bill_format"): 5,
    ("cash_flow", "description"): 255,
}

# Foreign keys: (table, column) -> referenced table (by its id).
FOREIGN_KEYS = {
    ("products", "category_id"): "product_categories",
    ("sales_items", "sale_id"): "sales",
    ("sales_items", "product_id"): "products",
    ("purchase_items", "purchase_id"): "purchases",
    ("purchase_items", "product_id"): "products",
    ("transfer_products", "product_transfers_id"): "transfers",
    ("transfer_products", "product_id"): "products",
}

# Tables whose rows have an id of their own.
KEYED = set(S.STORE_SCHEMAS) - {"transfer_products"}

BROKEN = "broken_rules"


def _violation(rule: str, column: str, broken: Column) -> Column:
    return F.when(broken, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column_name")))


def _local_rules(table: str) -> list[Column]:
    schema = S.STORE_SCHEMAS[table]
    checks = []
    for field in schema.fieldNames():
        if field not in NULLABLE[table]:
            checks.append(_violation("not_null", field, F.col(field).isNull()))
    for (t, column), limit in MAX_LENGTH.items():
        if t == table:
            checks.append(_violation("length", column, F.length(column) > limit))
    if "payment_method" in schema.fieldNames():
        method = F.col("payment_method")
        checks.append(_violation("enum", "payment_method",
                                 method.isNotNull() & ~method.isin(*S.PAYMENT_METHODS)))
    if table == "cash_flow":
        kind = F.col("transaction_type")
        checks.append(_violation("enum", "transaction_type",
                                 kind.isNotNull() & ~kind.isin(*S.TRANSACTION_TYPES)))
    if table == "products":
        checks.append(_violation("check", "total_count", F.col("total_count") < 0))
    return checks


def check_table(store: Store, table: str, source: Store | None = None) -> DataFrame:
    """The table's rows with ``broken_rules``: array<struct<rule, column_name>>.

    ``source`` may name tables with the same keys that are cheaper to read, such as
    those from before repeated rows were dropped."""
    df, source = getattr(store, table), source or store
    checks = _local_rules(table)
    if table in KEYED:
        df = df.withColumn("_id_rows", F.count(F.lit(1)).over(Window.partitionBy("id")))
        checks.append(_violation("primary_key", "id", F.col("id").isNotNull() & (F.col("_id_rows") > 1)))
    for (t, column), target in FOREIGN_KEYS.items():
        if t != table:
            continue
        flag = "_fk_" + column
        keys = getattr(source, table).select(column).where(F.col(column).isNotNull()).distinct()
        ids = getattr(source, target).select(F.col("id").alias(column))
        unknown = stored(keys.join(ids, column, "left_anti"))
        df = df.join(unknown.withColumn(flag, F.lit(True)), column, "left")
        checks.append(_violation("foreign_key", column, F.col(flag).isNotNull()))
    broken = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return df.withColumn(BROKEN, broken).select(*S.STORE_SCHEMAS[table].fieldNames(), BROKEN)


def validate_constraints(store: Store, source: Store | None = None) -> dict[str, DataFrame]:
    """Every table checked and stored: {table: rows with broken_rules}."""
    tables = together(store.products.sparkSession, *[
        lambda table=table: stored(check_table(store, table, source)) for table in S.STORE_SCHEMAS])
    return dict(zip(S.STORE_SCHEMAS, tables, strict=True))


def violations(checked: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row, rule, column) broken."""
    parts = []
    for table, df in checked.items():
        row_id = F.col("id")
        parts.append(df.where(F.size(BROKEN) > 0).select(
            F.lit(table).alias("table_name"), row_id.alias("row_id"),
            F.explode(BROKEN).alias("v")).select(
            "table_name", "row_id", F.col("v.rule").alias("rule"),
            F.col("v.column_name").alias("column_name")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _reference_sql() -> str:
    """The rules above as one DuckDB query over the raw tables (kept once)."""
    raw = {"sales": "sale_headers"}

    def kept(table: str) -> str:
        return f"(SELECT DISTINCT * FROM {raw.get(table, table)})"

    def broken(table: str, rule: str, column: str, where: str) -> str:
        row_id = "id"
        return (f"SELECT '{table}' AS table_name, {row_id} AS row_id, '{rule}' AS rule, "
                f"'{column}' AS column_name FROM {kept(table)} WHERE {where}")

    parts = []
    methods = ", ".join(f"'{m}'" for m in S.PAYMENT_METHODS)
    kinds = ", ".join(f"'{k}'" for k in S.TRANSACTION_TYPES)
    for table, schema in S.STORE_SCHEMAS.items():
        for column in schema.fieldNames():
            if column not in NULLABLE[table]:
                parts.append(broken(table, "not_null", column, f"{column} IS NULL"))
        for (t, column), limit in MAX_LENGTH.items():
            if t == table:
                parts.append(broken(table, "length", column, f"length({column}) > {limit}"))
        if "payment_method" in schema.fieldNames():
            parts.append(broken(table, "enum", "payment_method",
                                f"payment_method IS NOT NULL AND payment_method NOT IN ({methods})"))
        if table == "cash_flow":
            parts.append(broken(table, "enum", "transaction_type",
                                f"transaction_type IS NOT NULL AND transaction_type NOT IN ({kinds})"))
        if table == "products":
            parts.append(broken(table, "check", "total_count", "total_count < 0"))
        if table != "transfer_products":
            parts.append(broken(table, "primary_key", "id",
                                f"id IN (SELECT id FROM {kept(table)} WHERE id IS NOT NULL "
                                "GROUP BY id HAVING count(*) > 1)"))
        for (t, column), target in FOREIGN_KEYS.items():
            if t == table:
                parts.append(broken(table, "foreign_key", column,
                                    f"{column} IS NOT NULL AND {column} NOT IN "
                                    f"(SELECT id FROM {kept(target)} WHERE id IS NOT NULL)"))
    return "\nUNION ALL\n".join(parts)


VALIDATE_CONSTRAINTS_SQL = _reference_sql()
