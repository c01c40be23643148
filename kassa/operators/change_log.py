"""Apply a log of mixed back-office changes, one request after the other.

Requests create, patch and delete categories and products, add stock, patch
sales and purchases and book ledger entries. Each sees the changes of all
requests before it (by ``seq``), and may name a row that an earlier one made by
that request's id.

Most decisions follow from the stored row and the order of the requests that
name it. One does not: a category may only be deleted while no product is in it,
and whether a product is in it can depend on whether it was deleted before. That
is solved in rounds. Each takes the deletions found so far as given, counts the
products of every category that someone wants to delete, in request order, and
finds the deletions anew. The earliest deletion that is still wrong is put right
in the next round, so the rounds end with the result of going one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.columns import TENANT, given
from kassa.functions.ids import derived_id
from kassa.functions.materialize import materialize
from kassa.functions.prefix import running_total, seq_bucket
from kassa.operators.cash import ledger_rows, valid_method
from kassa.operators.constraints import MAX_LENGTH
from kassa.operators.sales import once_per_request
from kassa.sources import schemas as S
from kassa.sources.store import Change, Store

TARGETS = {
    "patch_category": "category", "delete_category": "category", "patch_product": "product",
    "delete_product": "product", "add_stock": "product", "patch_sale": "sale", "patch_purchase": "purchase",
}
KINDS = ("create_category", "create_product", "income", "expense", *TARGETS)
CATEGORY_FIELDS = ("name", "image_url")
PRODUCT_FIELDS = ("category_id", "name", "image_url", "bill_format", "incoming_price", "standard_price")
PATCHED = {
    "patch_category": CATEGORY_FIELDS, "patch_product": (*PRODUCT_FIELDS, "quantity"),
    "patch_sale": ("party_id", "payment_method"), "patch_purchase": ("party_id", "payment_method", "description"),
}
NO_IMAGE = "no image"
MOST_STOCK = 2**31 - 1
FROM_START = -(1 << 62)


def apply_changes(store: Store, requests: DataFrame) -> tuple[Store, DataFrame]:
    """The store after all requests, and one outcome for each: request_id, kind,
    accepted, reason (of a rejection), and ``name`` and ``total_count`` of the
    category or product after an accepted change."""
    log = materialize(_screened(store, once_per_request(requests)))
    log = materialize(_without_used_products(store, log))
    deleted = _deleted_categories(store, log)
    decided = _decided(log, deleted)
    open_rows = decided.where(F.col("reason").isNull() & F.col("row_id").isNotNull())
    values = materialize(_row_values(store, open_rows))
    outcomes = materialize(decided.join(values, "request_id", "left").withColumn(
        "reason", F.when(F.col("short"), "stock out of range").otherwise(F.col("reason"))))
    return _changed(store, outcomes.where("reason is null")), outcomes.select(
        "request_id", "kind", F.col("reason").isNull().alias("accepted"), "reason", F.col("name_after").alias("name"),
        F.col("count_after").alias("total_count"))


# ------------------------------------------------------------- what a request names

def _screened(store: Store, requests: DataFrame) -> DataFrame:
    """Requests with the fields that are given, the ``row_id`` that they name or
    make, the one of their ``category``, and the ``reason`` if they are rejected
    whatever happens before them. ``born`` and ``category_born`` tell since when
    those rows exist."""
    kind = F.col("kind")
    texts = ("target_id", "category_id", "name", "image_url", "bill_format", "party_id", "payment_method", "description")
    log = requests.withColumns({c: F.when(given(F.col(c)), F.col(c)) for c in texts} | {
        c: F.when(F.col(c) != 0, F.col(c)) for c in ("incoming_price", "standard_price")} | {
        "quantity": F.when((kind != "patch_product") | (F.col("quantity") >= 0), F.col("quantity"))})
    log = log.withColumn("broken", _broken_rule(kind))

    def rows(table: DataFrame, what: str, create: str | None = None) -> DataFrame:
        found = table.select("id", *TENANT, F.lit(FROM_START).alias("born"))
        if create:
            made = log.where((kind == create) & F.col("broken").isNull())
            found = found.unionByName(made.select(derived_id(what, "request_id").alias("id"), *TENANT, F.col("seq").alias("born")))
        return found.withColumn("what", F.lit(what))

    categories = rows(store.product_categories, "category", "create_category")
    known = (categories.unionByName(rows(store.products, "product", "create_product"))
             .unionByName(rows(store.sales, "sale")).unionByName(rows(store.purchases, "purchase")))
    what = F.create_map(*[F.lit(x) for pair in TARGETS.items() for x in pair])[kind]
    log = log.withColumn("what", F.when(kind.isin(*TARGETS), what))
    named = _named(log.select("what", F.col("target_id").alias("given_id")).distinct(), known)
    held = _named(log.select(F.lit("category").alias("what"), F.col("category_id").alias("given_id")).distinct(), categories)
    target = named.select("what", F.col("given_id").alias("target_id"), F.col("id").alias("found_id"), "born",
                          *[F.col(c).alias("_" + c) for c in TENANT])
    category = held.select(F.col("given_id").alias("category_id"), F.col("id").alias("category"), F.col("born").alias("category_born"))
    log = log.join(target, ["what", "target_id"], "left").join(category, "category_id", "left")

    made = F.when(kind == "create_category", derived_id("category", "request_id")).when(
        kind == "create_product", derived_id("product", "request_id"))
    own = (F.col("_company_id") == F.col("company_id")) & ((kind == "delete_product") | (F.col("_branch_id") == F.col("branch_id")))
    empty = F.lit(False)
    for patch, fields in PATCHED.items():
        empty = empty | ((kind == patch) & F.coalesce(*[F.col(f).cast("string") for f in fields]).isNull())
    exists = F.col("born") < F.col("seq")
    reason = (F.when(~F.coalesce(kind.isin(*KINDS), F.lit(False)), "unknown kind")
              .when(empty, "nothing to change")
              .when(F.col("broken").isNotNull(), F.col("broken"))
              .when(kind.isin(*TARGETS) & ~F.coalesce(exists & (own | (kind == "add_stock")), F.lit(False)), "unknown target"))
    return log.withColumn("reason", reason).withColumn("row_id", F.coalesce(made, "found_id")).drop(
        "broken", "found_id", "what", "_company_id", "_branch_id")


def _broken_rule(kind: Column) -> Column:
    """The schema rule that a value to be stored breaks, of those that need no other row."""
    def long(what: str, table: str, *columns: str) -> Column:
        broken = F.lit(False)
        for c in columns:
            broken = broken | F.coalesce(F.length(c) > MAX_LENGTH[table, c], F.lit(False))
        return F.col("kind").endswith("_" + what) & ~F.col("kind").startswith("delete") & broken

    stored_method = kind.isin("income", "expense", "patch_sale", "patch_purchase")
    description = F.coalesce(F.length("description") > MAX_LENGTH["cash_flow", "description"], F.lit(False))
    return (F.when(long("category", "product_categories", "name") | long("product", "products", "name", "bill_format")
                   | (kind.isin("income", "expense") & description), "text too long")
            .when(stored_method & ~valid_method(), "invalid payment method")
            .when((kind == "create_product") & (F.col("quantity") < 0), "stock below zero"))


def _named(names: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows that ids name: their own, or that of the request that made them."""
    ids = F.array("given_id", *[F.when(F.col("what") == what, derived_id(what, "given_id")) for what in ("category", "product")])
    return names.where("given_id is not null").select("what", "given_id", F.explode(ids).alias("id")).join(rows, ["what", "id"])


def _without_used_products(store: Store, log: DataFrame) -> DataFrame:
    """Reject deleting products that a document line names."""
    wanted = log.where("kind = 'delete_product' and reason is null").select(F.col("row_id").alias("product_id")).distinct()
    used = None
    for lines in (store.sales_items, store.purchase_items, store.transfer_products):
        found = lines.select("product_id").join(wanted, "product_id", "left_semi")
        used = found if used is None else used.unionByName(found)
    used = used.distinct().select(F.col("product_id").alias("row_id"), F.lit("delete_product").alias("kind"), F.lit(True).alias("used"))
    return log.join(used, ["row_id", "kind"], "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("used"), "product in use"))).drop("used")


# ------------------------------------------------------------- decisions

def _decided(log: DataFrame, deleted: DataFrame) -> DataFrame:
    """The log with all reasons but those of stock, if categories are ``deleted``
    (category, ended) at those requests."""
    gone = log.join(deleted, "category", "left").withColumnRenamed("ended", "category_ended")
    still = F.coalesce(F.col("category_born") < F.col("seq"), F.lit(False)) & F.coalesce(F.col("seq") < F.col("category_ended"), F.lit(True))
    needs = (F.col("kind") == "create_product") | ((F.col("kind") == "patch_product") & F.col("category_id").isNotNull())
    screened = gone.withColumn("reason", F.coalesce("reason", F.when(needs & ~still, "unknown category")))

    # A row ends with the first deletion that may go ahead, or never began.
    products = screened.where("kind in ('create_product', 'delete_product')").groupBy("row_id").agg(
        F.min(F.when((F.col("kind") == "delete_product") & F.col("reason").isNull(), F.col("seq"))).alias("ended"),
        F.bool_or((F.col("kind") == "create_product") & F.col("reason").isNotNull()).alias("never"))
    ends = products.unionByName(deleted.select(F.col("category").alias("row_id"), "ended", F.lit(False).alias("never")))
    kind, seq, ended = F.col("kind"), F.col("seq"), F.col("ended")
    late = (F.when(~kind.isin(*TARGETS), None)
            .when(F.col("never") | (seq > ended), "unknown target")
            .when((kind == "delete_category") & (ended.isNull() | (seq < ended)), "category in use"))
    return screened.join(ends, "row_id", "left").withColumn("reason", F.coalesce("reason", late)).drop("ended", "never", "category_ended")


def _deleted_categories(store: Store, log: DataFrame) -> DataFrame:
    """``category`` and ``ended``, the ``seq`` of the request that deletes it."""
    attempts = log.where("kind = 'delete_category' and reason is null").select(F.col("row_id").alias("category"), "seq")
    wanted = materialize(attempts.select("category").distinct())
    stored = store.products.select(F.col("id").alias("row_id"), F.col("category_id").alias("category"))
    at_first = materialize(stored.join(wanted, "category", "left_semi").groupBy("category").agg(F.count("*").alias("members")))
    touched = log.where("kind in ('patch_product', 'delete_product')").select("row_id").distinct()
    before = materialize(stored.join(touched, "row_id", "left_semi").withColumn("seq", F.lit(FROM_START)))
    deleted = wanted.limit(0).withColumn("ended", F.lit(0).cast("bigint"))
    while True:
        moves = _decided(log, deleted).where(
            "reason is null and (kind in ('create_product', 'delete_product') or kind = 'patch_product' and category is not null)")
        moves = before.unionByName(moves.select("row_id", F.when(F.col("kind") != "delete_product", F.col("category")).alias("category"), "seq"))
        left = moves.select("seq", "category", F.lead("seq").over(Window.partitionBy("row_id").orderBy("seq")).alias("until"))
        entered = left.where(F.col("seq") > FROM_START).select("category", "seq", F.lit(1).alias("change"))
        events = entered.unionByName(left.where("until is not null").select("category", F.col("until").alias("seq"), F.lit(-1).alias("change")))
        events = events.join(wanted, "category", "left_semi").withColumn("attempt", F.lit(False))
        events = events.unionByName(attempts.select("category", "seq", F.lit(0).alias("change"), F.lit(True).alias("attempt")))
        counted = running_total(events, ["category"], [F.col("seq"), F.col("change")], "change", seq_bucket("seq"), out="moved")
        free = counted.where("attempt").join(at_first, "category", "left").where(F.coalesce("members", F.lit(0)) + F.col("moved") == 0)
        found = materialize(free.groupBy("category").agg(F.min("seq").alias("ended")))
        if found.exceptAll(deleted).isEmpty() and deleted.exceptAll(found).isEmpty():
            return found
        deleted = found


# ------------------------------------------------------------- values and tables

def _row_values(store: Store, changes: DataFrame) -> DataFrame:
    """``name_after`` and ``count_after`` of a category or product after each change, and
    ``short``, whether adding stock is refused because it would leave the range.

    The changes of a row are read one by one, in order; only its last values are
    held, however many there are."""
    names = store.product_categories.select(F.col("id").alias("row_id"), F.col("name").alias("old_name"), F.lit(None).cast("int").alias("old_count"))
    names = names.unionByName(store.products.select(F.col("id").alias("row_id"), F.col("name").alias("old_name"), F.col("total_count").alias("old_count")))
    shown = changes.where("kind rlike '^(create|patch)_(category|product)$' or kind = 'add_stock'")
    names = names.join(shown.select("row_id").distinct(), "row_id", "left_semi")
    new = F.col("kind").startswith("create")
    rows = shown.join(names, "row_id", "left").select(
        "row_id", "seq", "request_id", (F.col("kind") == "add_stock").alias("adds"),
        F.when(new, F.coalesce("name", F.lit(""))).when(F.col("kind") != "add_stock", F.col("name")).alias("name"),
        F.when(F.col("kind") == "create_product", F.coalesce("quantity", F.lit(0))).when(~F.col("kind").endswith("category"), F.col("quantity")).alias("quantity"),
        "old_name", "old_count")

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = name = count = None
        for batch in batches:
            out = []
            for row_id, _, request, adds, given_name, quantity, old_name, old_count in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row_id != row:
                    row, name, count = row_id, old_name, old_count
                total = (count or 0) + (quantity or 0)
                if adds and not 0 <= total <= MOST_STOCK:
                    out.append((request, None, None, True))
                    continue
                name = name if given_name is None else given_name
                count = total if adds else count if quantity is None else quantity
                out.append((request, name, count, False))
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.bool_()), strict=True)],
                ["request_id", "name_after", "count_after", "short"])

    return rows.repartition("row_id").sortWithinPartitions("row_id", "seq").mapInArrow(
        follow, "request_id string, name_after string, count_after int, short boolean")


def _changed(store: Store, accepted: DataFrame) -> Store:
    of = lambda kind: accepted.where(F.col("kind") == kind)
    made = [F.col("actor_id").alias("created_by"), F.col("at").alias("created_at")]
    text = lambda c, default="": F.coalesce(c, F.lit(default)).alias(c)
    categories = of("create_category").select(F.col("row_id").alias("id"), text("name"), text("image_url", NO_IMAGE), *TENANT, *made)
    products = of("create_product").select(
        F.col("row_id").alias("id"), F.col("category").alias("category_id"), text("name"), text("image_url", NO_IMAGE), text("bill_format"),
        *[F.coalesce(c, F.lit(0)).cast(S.MONEY).alias(c) for c in ("incoming_price", "standard_price")],
        F.coalesce("quantity", F.lit(0)).alias("total_count"), *TENANT, *made)
    counted = accepted.where("kind in ('patch_product', 'add_stock')").withColumns(
        {c: F.when(F.col("kind") == "patch_product", F.col("category" if c == "category_id" else c)) for c in PRODUCT_FIELDS}
        | {"total_count": F.col("count_after")})
    entries = accepted.where("kind in ('income', 'expense')").select(
        "request_id", "kind", F.col("actor_id").alias("user_id"), F.coalesce("amount", F.lit(0)).alias("amount"), text("description"),
        "payment_method", *TENANT, "at")
    entered = [ledger_rows(entries.where(F.col("kind") == kind), kind, "cash-" + kind) for kind in ("income", "expense")]
    new = store.change(product_categories=Change(categories), products=Change(products), cash_flow=Change(entered[0].unionByName(entered[1])))
    return new.change(
        product_categories=_patched(new.product_categories, of("patch_category"), CATEGORY_FIELDS, of("delete_category")),
        products=_patched(new.products, counted, (*PRODUCT_FIELDS, "total_count"), of("delete_product")),
        sales=_patched(store.sales, of("patch_sale").withColumnRenamed("party_id", "client_id"), ("client_id", "payment_method")),
        purchases=_patched(store.purchases, of("patch_purchase").withColumnRenamed("party_id", "supplier_id"),
                           ("supplier_id", "payment_method", "description")))


def _patched(table: DataFrame, patches: DataFrame, fields: tuple[str, ...], deleted: DataFrame | None = None) -> Change:
    """Rows in which each field takes the last value that a patch gives it."""
    last = patches.groupBy(F.col("row_id").alias("id")).agg(*[
        F.max_by(f, F.when(F.col(f).isNotNull(), F.col("seq"))).alias("_" + f) for f in fields])
    removed = patches.select(F.col("row_id").alias("id"))
    if deleted is not None:
        gone = deleted.select(F.col("row_id").alias("id"))
        last, removed = last.join(gone, "id", "left_anti"), removed.unionByName(gone)
    return Change(table.join(last, "id").select(*[
        F.coalesce("_" + c, c).alias(c) if c in fields else F.col(c) for c in table.columns]), removed.distinct())
