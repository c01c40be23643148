"""Typed reads of the shop tables, the in-memory ``Store`` and snapshots.

A *store* is the nine shop tables as DataFrames. Jobs never update a table
in place: a change produces a new ``Store``, and only what it adds and removes is
written, into a fresh snapshot folder. That is published after every write has
succeeded (see ``publish``). A folder that is being read is therefore never
overwritten, and a stopped write leaves the previous snapshot current.

A published table is the files it started from and, for each batch since, the
rows added and the keys removed. A removed key hides the rows of earlier batches
only, so a changed row is its key removed and its new values added.
"""

from __future__ import annotations

import json
import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kassa.functions.materialize import together
from kassa.sources import schemas as S

STORE_TABLES = tuple(S.STORE_SCHEMAS)


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def _same_type(declared: T.DataType, found: T.DataType) -> bool:
    if isinstance(declared, T.StructType) and isinstance(found, T.StructType):
        found_fields = {f.name: f.dataType for f in found.fields}
        return all(
            f.name in found_fields and _same_type(f.dataType, found_fields[f.name])
            for f in declared.fields
        )
    if isinstance(declared, T.ArrayType) and isinstance(found, T.ArrayType):
        return _same_type(declared.elementType, found.elementType)
    return declared == found


def read_published(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table that ``publish`` wrote. Its partition column is part of the
    declared schema, so that ids made of digits stay strings."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table with its declared schema.

    The files' own schema (from a Parquet footer) is checked against the
    declared one, so a missing column or a column of another type fails the
    read instead of silently turning into NULLs. The folder is listed once;
    the declared columns are then selected in their declared order.
    """
    df = spark.read.parquet(path)
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _same_type(field.dataType, found[field.name]):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def raw_path(folder: str, table: str) -> str:
    """Path of a store table inside a raw export folder."""
    return os.path.join(folder, S.RAW_FILE_NAMES.get(table, table) + ".parquet")


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Typed read of one raw table (or request log) from an export folder."""
    schema = S.STORE_SCHEMAS.get(table) or {
        "rate_feeds": S.RATE_FEEDS,
        "sale_requests": S.SALE_REQUESTS,
        "doc_requests": S.DOC_REQUESTS,
        "change_requests": S.CHANGE_REQUESTS,
        "report_requests": S.REPORT_REQUESTS,
        "clone_sources": S.CLONE_SOURCES,
    }[table]
    return read_table(spark, raw_path(folder, table), schema)


def keep_once(df: DataFrame, key: str | None = None, row_key: str | None = None) -> DataFrame:
    """Keep each identical repeated row once.

    When ``key`` is given the rows are first hash-partitioned on it, so the
    de-duplication and any later aggregate or join on ``key`` share a single
    shuffle (a partitioning on a subset of the row satisfies the clustering
    that the de-duplication needs). When rows with equal ``row_key`` are
    known to be copies, de-duplicating on (key, row_key) gives the same rows
    and lets Spark prune the columns a query does not use.
    """
    if key is not None:
        df = df.repartition(key)
    if row_key is not None:
        return df.dropDuplicates([key, row_key] if key else [row_key])
    return df.distinct()


@dataclass(frozen=True)
class Change:
    """What a batch adds to a table, and the keys (see ``removal_key``) whose
    earlier rows it removes."""

    added: DataFrame | None = None
    removed: DataFrame | None = None


def removal_key(table: str) -> str:
    """Lines go with their document, other rows by their own id."""
    return S.LINE_DOCUMENT_KEY.get(table, "id")


class _Opened:
    """Opens each table once, on first use, for every store derived from it."""

    def __init__(self, load):
        self._load = load
        self._cache: dict[str, DataFrame] = {}

    def holds(self, name: str, df: DataFrame) -> bool:
        return self._cache.get(name) is df

    def __call__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self._load(name)
        return self._cache[name]


class Store:
    """The nine shop tables.

    Built either from DataFrames (``Store(products=..., ...)``) or lazily
    from a loader, in which case a table is read (and its schema checked)
    only when a job first uses it.
    """

    def __init__(self, _opened: _Opened | None = None, _changes: dict[str, Change | None] | None = None, **tables: DataFrame):
        unknown = set(tables) - set(STORE_TABLES)
        if unknown:
            raise TypeError(f"not store tables: {sorted(unknown)}")
        if _opened is None and set(tables) != set(STORE_TABLES):
            raise TypeError(f"missing store tables: {sorted(set(STORE_TABLES) - set(tables))}")
        self._opened = _opened
        self._changes = _changes or {}
        self._tables = tables

    def __getattr__(self, name: str) -> DataFrame:
        if name in STORE_TABLES:
            tables = self.__dict__.get("_tables", {})
            if name in tables:
                return tables[name]
            return self.__dict__["_opened"](name)
        raise AttributeError(name)

    def replace(self, **tables: DataFrame) -> "Store":
        """The store with other tables in place of these, whatever they hold."""
        changes = {name: change for name, change in self._changes.items() if name not in tables}
        changes |= {name: None for name, df in tables.items() if not (self._opened and self._opened.holds(name, df))}
        return Store(self._opened, changes, **{**self._tables, **tables})

    def change(self, **changes: Change) -> "Store":
        """The store with rows added and removed. A changed row is both."""
        tables, known = dict(self._tables), dict(self._changes)
        for name, new in changes.items():
            key, df, earlier = removal_key(name), getattr(self, name), known.get(name, Change())
            added, removed = new.added, new.removed
            if removed is not None:
                removed = removed.toDF(key)
                df = df.join(removed, key, "left_anti").select(*df.columns)
            if added is not None:
                added = added.select(*[F.col(f.name).cast(f.dataType) for f in S.STORE_SCHEMAS[name].fields])
                df = df.unionByName(added)
            tables[name] = df
            if earlier is not None:
                before = earlier.added
                if before is not None and removed is not None:
                    before = before.join(removed, key, "left_anti").select(*before.columns)
                known[name] = Change(_both(before, added), _both(earlier.removed, removed))
        return Store(self._opened, known, **tables)

    def changes(self) -> dict[str, Change | None]:
        """The changed tables, with what changed; None for a replaced one."""
        return dict(self._changes)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STORE_TABLES}


def _both(first: DataFrame | None, second: DataFrame | None) -> DataFrame | None:
    return second if first is None else first if second is None else first.unionByName(second)


def open_store(spark: SparkSession, folder: str) -> Store:
    """Open the store of a raw export lazily.

    Sales are stored as ``sale_headers``. Repeated deliveries of line rows are
    kept once, partitioned on the document key; header and ledger tables carry
    unique ids, so they are read as they are.
    """
    def load(name: str) -> DataFrame:
        df = read_table(spark, raw_path(folder, name), S.STORE_SCHEMAS[name])
        if name in S.LINE_DOCUMENT_KEY:
            df = keep_once(df, S.LINE_DOCUMENT_KEY[name], S.LINE_ROW_KEY.get(name))
        return df

    return Store(_Opened(load))


# ---------------------------------------------------------------- snapshots

PUBLISHED = "_published"
MANIFEST = "_MANIFEST.json"
BATCH = "_batch"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small text file; an existing file is never replaced."""
    fs, hpath, _ = _fs(spark, path)
    stream = fs.create(hpath, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath, jvm = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(str(line))
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def current_snapshot(spark: SparkSession, root: str) -> str | None:
    """Folder of the snapshot published last under ``root``, if any.

    Every publication adds a marker named by its time; the latest marker
    names the current snapshot. Markers are only ever added.
    """
    fs, hpath, _ = _fs(spark, os.path.join(root, PUBLISHED))
    if not fs.exists(hpath):
        return None
    names = sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))
    if not names:
        return None
    return os.path.join(root, names[-1].split("_", 1)[1])


def snapshot_manifest(spark: SparkSession, folder: str) -> dict[str, dict]:
    """Table locations of a published snapshot: {table: {path, raw}}."""
    text = _read_text(spark, os.path.join(folder, MANIFEST))
    if text is None:
        raise FileNotFoundError(f"{folder} is not a published snapshot")
    return json.loads(text)


def open_snapshot(spark: SparkSession, folder: str) -> Store:
    """Open the store of a published snapshot (lazily, like ``open_store``)."""
    manifest = snapshot_manifest(spark, folder)

    def load(name: str) -> DataFrame:
        entry = manifest[name]
        read = read_table if entry.get("raw") else read_published
        df = read(spark, entry["path"], S.STORE_SCHEMAS[name])
        if entry.get("raw") and name in S.LINE_DOCUMENT_KEY:
            df = keep_once(df, S.LINE_DOCUMENT_KEY[name], S.LINE_ROW_KEY.get(name))
        return _with_batches(spark, name, df, entry)

    return Store(_Opened(load))


def _with_batches(spark: SparkSession, name: str, df: DataFrame, entry: dict) -> DataFrame:
    """A table with the rows that batches added and without those they removed."""
    def read(paths: list[str], fields: list[T.StructField]) -> DataFrame:
        return spark.read.schema(T.StructType([*fields, T.StructField(BATCH, T.IntegerType())])).parquet(*paths)

    schema, key = S.STORE_SCHEMAS[name], removal_key(name)
    df = df.withColumn(BATCH, F.lit(0))
    if entry.get("added"):
        df = df.unionByName(read(entry["added"], schema.fields))
    if entry.get("removed"):
        gone = read(entry["removed"], [schema[key]]).groupBy(key).agg(F.max(BATCH).alias("_gone"))
        df = df.join(gone, key, "left").where(F.col("_gone").isNull() | (F.col(BATCH) >= F.col("_gone")))
    return df.select(*schema.fieldNames())


def read_snapshot_table(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """An extra table (such as outcomes) written with a snapshot and the ones
    before it; None if there is none."""
    entry = snapshot_manifest(spark, folder).get(table)
    return entry and spark.read.parquet(*(entry.get("parts") or [entry["path"]]))


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], *,
            keep: dict[str, dict] | None = None, changes: dict[str, Change] | None = None,
            append: dict[str, DataFrame] | None = None) -> str:
    """Write tables into a new snapshot folder, then publish it.

    ``tables`` are written whole to ``root/<snapshot>/<table>`` (store tables
    partitioned by ``company_id``). ``keep`` lists the tables of the snapshot
    before by their locations, so they are not rewritten; of those in
    ``changes`` only what changed is written, and ``append`` adds rows to extra
    tables. Only after every write has succeeded is the manifest written and a
    publication marker added, so a failed or stopped run leaves the previous
    snapshot current and a rerun writes a complete new one. Nothing is ever
    overwritten or deleted.
    """
    name = "snapshot-" + uuid.uuid4().hex
    folder = os.path.join(root, name)
    manifest = dict(keep or {})
    writes = []

    def write(df: DataFrame, path: str, *partitions: str) -> None:
        writes.append(lambda: df.write.mode("errorifexists").parquet(path, partitionBy=list(partitions) or None))

    for table, df in tables.items():
        path = os.path.join(folder, table)
        if table in S.STORE_SCHEMAS and "company_id" in df.columns:
            # Tenant-scoped reads of the snapshot then skip other companies' files.
            # Each company's rows are brought together first, a large one in several files.
            write(df.hint("rebalance", "company_id"), path, "company_id")
        else:
            write(df, path)
        manifest[table] = {"path": path, "raw": False}
    for table, change in (changes or {}).items():
        entry = dict(manifest[table])
        entry["batches"] = entry.get("batches", 0) + 1
        for kind, df in (("added", change.added), ("removed", change.removed)):
            if df is not None:
                path = os.path.join(folder, f"{table}-{kind}")
                write(df.withColumn(BATCH, F.lit(entry["batches"])).hint("rebalance"), path)
                entry[kind] = [*entry.get(kind, []), path]
        manifest[table] = entry
    for table, df in (append or {}).items():
        path = os.path.join(folder, table)
        write(df, path)
        manifest[table] = {"parts": [*manifest.get(table, {}).get("parts", []), path]}
    together(spark, *writes)
    _write_text(spark, os.path.join(folder, MANIFEST), json.dumps(manifest, indent=1, sort_keys=True))
    marker = f"{time.time_ns():020d}_{name}"
    _write_text(spark, os.path.join(root, PUBLISHED, marker), name)
    return folder


def publish_store(spark: SparkSession, root: str, store: Store, manifest: dict[str, dict], append: dict[str, DataFrame],
                  tables: dict[str, DataFrame] | None = None) -> str:
    """Publish what changed in ``store`` since the snapshot of ``manifest``. Extra
    tables either ``append`` rows, such as the outcomes of the requests behind
    the change, or are written anew (``tables``)."""
    changes = store.changes()
    whole = {name: getattr(store, name) for name, change in changes.items() if change is None}
    return publish(spark, root, {**whole, **(tables or {})}, keep=manifest, append=append,
                   changes={name: change for name, change in changes.items() if change is not None})


def raw_manifest(folder: str) -> dict[str, dict]:
    """Manifest entries that point at the tables of a raw export."""
    return {name: {"path": raw_path(folder, name), "raw": True} for name in STORE_TABLES}


def write_snapshot(spark: SparkSession, store: Store, root: str, **extra: DataFrame) -> str:
    """Persist every table of ``store`` (plus ``extra`` tables) as one snapshot."""
    tables = dict(store.tables())
    tables.update(extra)
    return publish(spark, root, tables)


def snapshot_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of every store table read back from a published snapshot."""
    store = open_snapshot(spark, folder)
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows").cast("bigint").alias("rows"))
        for name, df in store.tables().items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
