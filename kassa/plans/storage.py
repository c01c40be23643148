"""Store-level jobs: load, persist and validate the nine shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators import constraints
from kassa.sources import schemas as S
from kassa.sources.store import (
    STORE_TABLES, Store, keep_once, publish, raw_path, read_table, snapshot_counts,
    snapshot_manifest,
)
from kassa.sources.workspace import job_folder


def kept_store(spark: SparkSession, data_dir: str, *, by_id: bool = False) -> tuple[Store, dict[str, DataFrame]]:
    """All nine raw tables read with their declared schemas (a missing or
    retyped column fails the read), each identical repeated row kept once.
    With ``by_id``, rows of one id are brought together on the way, except in
    tables without a key. Returns the kept store and the raw tables."""
    raw = {name: read_table(spark, raw_path(data_dir, name), schema)
           for name, schema in S.STORE_SCHEMAS.items()}
    kept = {name: keep_once(df, "id" if by_id and name in constraints.KEYED else None) for name, df in raw.items()}
    return Store(**kept), raw


def load_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the raw export into a new published store folder.

    One row per table: rows read from the export and rows kept.
    """
    store, raw = kept_store(spark, data_dir)
    folder = publish(spark, root or job_folder(spark, "load_store", data_dir), store.tables())
    kept = snapshot_counts(spark, folder).withColumnRenamed("rows", "rows_kept")
    read = None
    for name in STORE_TABLES:
        part = raw[name].agg(F.count(F.lit(1)).cast("bigint").alias("rows_read")).select(
            F.lit(name).alias("table_name"), "rows_read")
        read = part if read is None else read.unionByName(part)
    return read.join(kept, "table_name", "inner").select("table_name", "rows_read", "rows_kept")


def write_snapshot(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Persist the kept store as one new snapshot and count it back."""
    store, _ = kept_store(spark, data_dir)
    folder = publish(spark, root or job_folder(spark, "write_snapshot", data_dir), store.tables())
    return snapshot_counts(spark, folder)


def validate_constraints(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Check every kept row; publish quarantine and validated tables.

    The snapshot holds, per table, the rows that break no rule (the
    validated store) and a ``quarantine`` table of broken rows with their
    rules. Returns one row per (table, row, rule, column) broken.
    """
    store, raw = kept_store(spark, data_dir, by_id=True)
    checked = constraints.validate_constraints(store, Store(**raw))
    valid = {name: df.where(F.size(constraints.BROKEN) == 0).drop(constraints.BROKEN)
             for name, df in checked.items()}
    quarantine = None
    for name, df in checked.items():
        bad = df.where(F.size(constraints.BROKEN) > 0).select(
            F.lit(name).alias("table_name"), F.col("id").alias("row_id"),
            F.to_json(F.struct(*S.STORE_SCHEMAS[name].fieldNames())).alias("row"),
            constraints.BROKEN)
        quarantine = bad if quarantine is None else quarantine.unionByName(bad)
    folder = publish(spark, root or job_folder(spark, "validate_constraints", data_dir),
                     {**valid, "quarantine": quarantine})
    stored = spark.read.parquet(snapshot_manifest(spark, folder)["quarantine"]["path"])
    return stored.select(
        "table_name", "row_id", F.explode(constraints.BROKEN).alias("v")
    ).select("table_name", "row_id", F.col("v.rule").alias("rule"),
             F.col("v.column_name").alias("column_name"))


def _counts_sql(read: bool) -> str:
    raw = {"sales": "sale_headers"}
    parts = []
    for name in STORE_TABLES:
        source = raw.get(name, name)
        kept = f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {source}))"
        if read:
            parts.append(f"SELECT '{name}' AS table_name, CAST((SELECT count(*) FROM {source}) AS BIGINT)"
                         f" AS rows_read, CAST({kept} AS BIGINT) AS rows_kept")
        else:
            parts.append(f"SELECT '{name}' AS table_name, CAST({kept} AS BIGINT) AS rows")
    return "\nUNION ALL\n".join(parts)


LOAD_STORE_SQL = _counts_sql(read=True)
WRITE_SNAPSHOT_SQL = _counts_sql(read=False)
