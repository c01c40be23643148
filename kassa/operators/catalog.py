"""Catalogue: categories and products.

Lookups are semi joins on (id, tenant). Changes take a DataFrame of requests
and return ``(new_table, outcomes)``; nothing is updated in place, the new
table is published with the rest of the store by a snapshot write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kassa.functions.columns import TENANT, contains, given, scope, strip_space
from kassa.functions.ids import derived_id
from kassa.functions.paging import match_counts, page_rows, with_match_count
from kassa.sources import schemas as S
from kassa.sources.store import Store

DEFAULT_IMAGE = "no image"
TRANSFER_CATEGORY = "transferred_from_branch"


def _image(col: str = "image_url"):
    return F.when(given(F.col(col)), F.col(col)).otherwise(F.lit(DEFAULT_IMAGE))


def _conform(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ------------------------------------------------------------------ lookups

def get_categories(store: Store, keys: DataFrame) -> DataFrame:
    """Categories matching (id, company_id, branch_id) keys."""
    return store.product_categories.join(
        keys.select("id", *TENANT).distinct(), ["id", *TENANT], "left_semi"
    ).select(*S.PRODUCT_CATEGORIES.fieldNames())


def get_products(store: Store, keys: DataFrame) -> DataFrame:
    """Products matching (id, company_id, branch_id) keys."""
    return store.products.join(
        keys.select("id", *TENANT).distinct(), ["id", *TENANT], "left_semi"
    ).select("id", *TENANT, "category_id", "name", "image_url", "bill_format", "incoming_price",
             "standard_price", "total_count", "created_by", "created_at")


def list_categories(store: Store, *, name: str | None = None, created_by: str | None = None,
                    limit: int = 0, page: int = 0, company_id: str | None = None,
                    branch_id: str | None = None, counts_only: bool = False) -> DataFrame:
    """Page through each tenant's categories whose name contains a text.
    ``counts_only`` returns the number of matches per tenant instead."""
    rows = scope(store.product_categories, company_id, branch_id)
    if name:
        rows = rows.where(contains(F.col("name"), name))
    if created_by:
        rows = rows.where(F.col("created_by") == created_by)
    if counts_only:
        return match_counts(rows, TENANT)
    order = [F.col("created_at").desc_nulls_first(), F.col("id")]
    paged = with_match_count(page_rows(rows, TENANT, order, limit, page), rows, TENANT)
    return paged.select(*TENANT, F.col("position").cast("bigint"), "id", "name", "image_url",
                        "created_by", "created_at", "total_matches")


def list_products(store: Store, *, low_stock: int = 0, category_id: str | None = None,
                  name: str | None = None, created_by: str | None = None,
                  created_at: str | None = None, limit: int = 0, page: int = 0,
                  company_id: str | None = None, branch_id: str | None = None,
                  counts_only: bool = False) -> DataFrame:
    """Page through each tenant's products; ``low_stock`` n > 0 keeps
    ``total_count <= n``. A filter of 0 or empty text is not applied."""
    rows = scope(store.products, company_id, branch_id)
    if category_id:
        rows = rows.where(F.col("category_id") == category_id)
    if name:
        rows = rows.where(contains(F.col("name"), name))
    if created_by:
        rows = rows.where(F.col("created_by") == created_by)
    if created_at:
        rows = rows.where(F.col("created_at") == F.lit(created_at).cast("timestamp_ntz"))
    if low_stock and low_stock > 0:
        rows = rows.where(F.col("total_count") <= F.lit(low_stock))
    if counts_only:
        return match_counts(rows, TENANT)
    order = [F.col("created_at").desc_nulls_first(), F.col("id")]
    paged = with_match_count(page_rows(rows, TENANT, order, limit, page), rows, TENANT)
    return paged.select(*TENANT, F.col("position").cast("bigint"), "id", "name", "total_count",
                        "standard_price", "created_at", "total_matches")


# ------------------------------------------------------------------ changes

def create_categories(store: Store, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append categories. Requests: request_id, at, company_id, branch_id,
    name, image_url, created_by. Names need not be unique."""
    new = requests.select(
        "request_id",
        derived_id("category", "request_id").alias("id"), "name", _image().alias("image_url"),
        "branch_id", "company_id", "created_by", F.col("at").alias("created_at"),
    )
    table = store.product_categories.unionByName(_conform(new, S.PRODUCT_CATEGORIES))
    outcomes = new.select("request_id", F.col("id").alias("category_id"), "name", "image_url",
                          "branch_id", "company_id", "created_by", "created_at")
    return table, outcomes


def _last_given(patches: DataFrame, key: list[str], fields: list[str]) -> DataFrame:
    """Fold several patches of one key into one: the last given value per field."""
    order = F.col("seq") if "seq" in patches.columns else F.lit(0)
    aggs = [F.max_by(F.col(f), F.when(given(F.col(f).cast("string")), order)).alias(f) for f in fields]
    return patches.groupBy(*key).agg(*aggs)


def patch_categories(store: Store, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sparse patches (id, company_id, branch_id, name, image_url).

    A NULL or empty field is not given. A patch is rejected when nothing is
    given or no category has that id in that tenant.
    """
    key = ["id", *TENANT]
    folded = _last_given(patches, key, ["name", "image_url"])
    cats = store.product_categories
    found = cats.select(*key, F.col("name").alias("_name"), F.col("image_url").alias("_image"),
                        F.lit(True).alias("_found"))
    joined = folded.join(found, key, "left")
    any_given = given(F.col("name")) | given(F.col("image_url"))
    ok = F.coalesce(F.col("_found"), F.lit(False)) & any_given
    decided = joined.select(
        *key, ok.alias("accepted"),
        F.when(ok, F.when(given(F.col("name")), F.col("name")).otherwise(F.col("_name"))).alias("name"),
        F.when(ok, F.when(given(F.col("image_url")), F.col("image_url")).otherwise(F.col("_image")))
        .alias("image_url"),
    )
    changes = decided.where("accepted").select(*key, F.col("name").alias("_new_name"),
                                               F.col("image_url").alias("_new_image"))
    table = cats.join(changes, key, "left").select(
        "id", F.coalesce("_new_name", "name").alias("name"),
        F.coalesce("_new_image", "image_url").alias("image_url"),
        "branch_id", "company_id", "created_by", "created_at")
    return table, decided


def delete_categories(store: Store, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete categories by (id, company_id, branch_id) unless a product uses them."""
    key = ["id", *TENANT]
    reqs = requests.select(*key).distinct()
    usage = store.products.groupBy(F.col("category_id").alias("id")).agg(
        F.count(F.lit(1)).alias("blocking_products"))
    known = store.product_categories.select(*key).distinct().withColumn("_known", F.lit(True))
    decided = (
        reqs.join(known, key, "left").join(usage, "id", "left")
        .select(*key, F.coalesce("_known", F.lit(False)).alias("_known"),
                F.coalesce("blocking_products", F.lit(0)).cast("bigint").alias("blocking_products"))
        .withColumn("accepted", F.col("_known") & (F.col("blocking_products") == 0))
    )
    deleted = decided.where("accepted").select(*key)
    table = store.product_categories.join(deleted, key, "left_anti")
    outcomes = decided.groupBy("id").agg(
        F.bool_or("accepted").alias("accepted"), F.max("blocking_products").alias("blocking_products"))
    return table, outcomes


def ensure_categories(store: Store, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find each requested (name, tenant) category or create it.

    Requests: request_id, at, company_id, branch_id, name, created_by. The
    smallest id wins when a name repeats; one new category is made per
    (tenant, name) however many requests ask for it.
    """
    key = [*TENANT, "name"]
    existing = store.product_categories.groupBy(*key).agg(F.min("id").alias("_existing"))
    first = Window.partitionBy(*key).orderBy(F.col("at"), F.col("request_id"))
    ranked = requests.withColumn("_rank", F.row_number().over(first))
    creator = ranked.where("_rank = 1").select(
        *key, F.col("request_id").alias("_creator_request"), F.col("created_by").alias("_creator"),
        F.col("at").alias("_creator_at"))
    joined = requests.join(existing, key, "left").join(creator, key, "left")
    new_id = derived_id("category", F.col("_creator_request"), F.col("name"))
    decided = joined.select(
        "request_id", *key,
        F.coalesce("_existing", new_id).alias("category_id"),
        F.col("_existing").isNull().alias("created"),
        F.col("_creator"), F.col("_creator_at"),
    )
    fresh = decided.where("created").select(
        F.col("category_id").alias("id"), "name", F.lit(DEFAULT_IMAGE).alias("image_url"),
        "branch_id", "company_id", F.col("_creator").alias("created_by"),
        F.col("_creator_at").alias("created_at"),
    ).distinct()
    table = store.product_categories.unionByName(_conform(fresh, S.PRODUCT_CATEGORIES))
    return table, decided.drop("_creator", "_creator_at")


def create_products(store: Store, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append products whose category exists; opening stock defaults to 0."""
    cats = store.product_categories.select(F.col("id").alias("category_id")).distinct() \
        .withColumn("_cat", F.lit(True))
    joined = requests.join(cats, "category_id", "left")
    ok = F.coalesce(F.col("_cat"), F.lit(False))
    decided = joined.select(
        "*", ok.alias("accepted"),
        F.when(ok, derived_id("product", "request_id")).alias("product_id"),
        F.when(ok, _image()).alias("_image"),
        F.when(ok, F.coalesce(F.col("total_count"), F.lit(0))).alias("_count"),
    )
    new = decided.where("accepted").select(
        F.col("product_id").alias("id"), "category_id", "name", F.col("_image").alias("image_url"),
        "bill_format", "incoming_price", "standard_price", F.col("_count").alias("total_count"),
        "branch_id", "company_id", "created_by", F.col("at").alias("created_at"))
    table = store.products.unionByName(_conform(new, S.PRODUCTS))
    outcomes = decided.select(
        "request_id", "accepted", "product_id", F.when(F.col("accepted"), F.col("name")).alias("name"),
        F.col("_image").alias("image_url"), F.col("_count").cast("int").alias("total_count"))
    return table, outcomes


def patch_products(store: Store, patches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sparse product patches.

    Patch columns: id, company_id, branch_id, category_id, name, bill_format,
    incoming_price, standard_price, image_url, quantity. NULL or empty text
    and a price of 0 are not given; a NULL or negative quantity leaves stock
    alone. Rejected when nothing is given, the product is not in that tenant,
    or a given category does not exist.
    """
    key = ["id", *TENANT]
    p = patches.select(
        *key,
        F.when(given(F.col("category_id")), F.col("category_id")).alias("category_id"),
        F.when(given(F.col("name")), F.col("name")).alias("name"),
        F.when(given(F.col("bill_format")), F.col("bill_format")).alias("bill_format"),
        F.when(F.col("incoming_price") != 0, F.col("incoming_price")).alias("incoming_price"),
        F.when(F.col("standard_price") != 0, F.col("standard_price")).alias("standard_price"),
        F.when(given(F.col("image_url")), F.col("image_url")).alias("image_url"),
        F.when(F.col("quantity") >= 0, F.col("quantity")).alias("quantity"),
    )
    fields = ["category_id", "name", "bill_format", "incoming_price", "standard_price",
              "image_url", "quantity"]
    current = store.products.select(*key, *[F.col(c).alias("_old_" + c) for c in [
        "category_id", "name", "bill_format", "incoming_price", "standard_price", "image_url",
        "total_count"]], F.lit(True).alias("_found"))
    cats = store.product_categories.select(F.col("id").alias("category_id")).distinct() \
        .withColumn("_cat_ok", F.lit(True))
    joined = p.join(current, key, "left").join(cats, "category_id", "left")
    any_given = F.lit(False)
    for f in fields:
        any_given = any_given | F.col(f).isNotNull()
    cat_ok = F.col("category_id").isNull() | F.coalesce(F.col("_cat_ok"), F.lit(False))
    ok = F.coalesce(F.col("_found"), F.lit(False)) & any_given & cat_ok
    new_vals = {
        "category_id": F.coalesce("category_id", "_old_category_id"),
        "name": F.coalesce("name", "_old_name"),
        "bill_format": F.coalesce("bill_format", "_old_bill_format"),
        "incoming_price": F.coalesce("incoming_price", "_old_incoming_price"),
        "standard_price": F.coalesce("standard_price", "_old_standard_price"),
        "image_url": F.coalesce("image_url", "_old_image_url"),
        "total_count": F.when(F.col("quantity").isNotNull(), F.col("quantity"))
        .otherwise(F.col("_old_total_count")),
    }
    decided = joined.select(*key, ok.alias("accepted"),
                            *[F.when(ok, v).alias(k) for k, v in new_vals.items()])
    changes = decided.where("accepted").select(*key, *[F.col(k).alias("_new_" + k) for k in new_vals])
    out_cols = []
    for f in S.PRODUCTS.fieldNames():
        if f in new_vals:
            out_cols.append(F.when(F.col("_hit"), F.col("_new_" + f)).otherwise(F.col(f)).alias(f))
        else:
            out_cols.append(F.col(f))
    table = store.products.join(changes.withColumn("_hit", F.lit(True)), key, "left") \
        .withColumn("_hit", F.coalesce("_hit", F.lit(False))).select(*out_cols)
    outcomes = decided.select("id", "accepted", "name", "bill_format", "standard_price",
                              F.col("total_count").cast("int"))
    return table, outcomes


def delete_products(store: Store, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete products by (id, company_id) unless a line of any kind uses them."""
    reqs = requests.select("id", "company_id").distinct()
    used = (
        store.sales_items.select("product_id")
        .unionByName(store.purchase_items.select("product_id"))
        .unionByName(store.transfer_products.select("product_id"))
        .groupBy(F.col("product_id").alias("id")).agg(F.count(F.lit(1)).alias("used_lines"))
    )
    known = store.products.select("id", "company_id").distinct().withColumn("_known", F.lit(True))
    decided = (
        reqs.join(known, ["id", "company_id"], "left").join(used, "id", "left")
        .select("id", "company_id",
                F.coalesce("used_lines", F.lit(0)).cast("bigint").alias("used_lines"),
                F.coalesce("_known", F.lit(False)).alias("_known"))
        .withColumn("accepted", F.col("_known") & (F.col("used_lines") == 0))
    )
    table = store.products.join(decided.where("accepted").select("id", "company_id"),
                                ["id", "company_id"], "left_anti")
    outcomes = decided.groupBy("id").agg(
        F.bool_or("accepted").alias("accepted"), F.max("used_lines").alias("used_lines"))
    return table, outcomes


def bulk_import_products(store: Store, requests: DataFrame, *,
                         image_url: str = DEFAULT_IMAGE) -> tuple[DataFrame, DataFrame]:
    """Import nested batches of products, all or nothing per request.

    Requests: request_id, at, category_id, company_id, branch_id, created_by,
    items array<struct<name, bill_format, incoming_price, standard_price,
    total_count>>. Items take category, tenant and creator from the header.
    """
    cats = store.product_categories.select(
        F.col("id").alias("category_id"), *TENANT).distinct().withColumn("_cat", F.lit(True))
    items = requests.select(
        "request_id", "at", "category_id", *TENANT, "created_by",
        F.posexplode_outer("items").alias("pos", "item"))
    name_len = F.length(strip_space(F.col("item.name")))
    fmt_len = F.length(F.col("item.bill_format"))
    item_ok = (
        F.col("item").isNotNull()
        & name_len.between(1, 150) & fmt_len.between(1, 5)
        & (F.col("item.incoming_price") >= 0) & (F.col("item.standard_price") >= 0)
        & (F.col("item.total_count").isNull() | (F.col("item.total_count") >= 0))
    )
    checked = items.withColumn("_item_ok", F.coalesce(item_ok, F.lit(False)))
    per_request = checked.groupBy("request_id", "category_id", *TENANT).agg(
        F.bool_and("_item_ok").alias("_all_ok"),
        F.count("item").alias("_items"))
    decided = per_request.join(cats, ["category_id", *TENANT], "left").select(
        "request_id",
        (F.coalesce("_cat", F.lit(False)) & F.col("_all_ok") & (F.col("_items") > 0)).alias("accepted"),
        F.col("_items"),
    )
    accepted = decided.where("accepted").select("request_id")
    new = checked.join(accepted, "request_id", "left_semi").where(F.col("item").isNotNull()).select(
        derived_id("product", "request_id", "pos").alias("id"), "category_id",
        F.col("item.name").alias("name"), F.lit(image_url).alias("image_url"),
        F.col("item.bill_format").alias("bill_format"),
        F.col("item.incoming_price").alias("incoming_price"),
        F.col("item.standard_price").alias("standard_price"),
        F.coalesce(F.col("item.total_count"), F.lit(0)).alias("total_count"),
        "branch_id", "company_id", "created_by", F.col("at").alias("created_at"))
    table = store.products.unionByName(_conform(new, S.PRODUCTS))
    outcomes = decided.select(
        "request_id", "accepted",
        F.when(F.col("accepted"), F.col("_items")).otherwise(0).cast("int").alias("created"))
    return table, outcomes


LIST_CATEGORIES_SQL = """
WITH m AS (SELECT * FROM product_categories WHERE name ILIKE '%i%'),
r AS (SELECT *, row_number() OVER (PARTITION BY company_id, branch_id
                                   ORDER BY created_at DESC NULLS FIRST, id) AS position,
             count(*) OVER (PARTITION BY company_id, branch_id) AS total_matches FROM m)
SELECT company_id, branch_id, CAST(position AS BIGINT) AS position, id, name, image_url, created_by,
       created_at, CAST(total_matches AS BIGINT) AS total_matches
FROM r WHERE position > 3 AND position <= 6
"""

LIST_PRODUCTS_SQL = """
WITH m AS (SELECT * FROM products WHERE total_count <= 5),
r AS (SELECT *, row_number() OVER (PARTITION BY company_id, branch_id
                                   ORDER BY created_at DESC NULLS FIRST, id) AS position,
             count(*) OVER (PARTITION BY company_id, branch_id) AS total_matches FROM m)
SELECT company_id, branch_id, CAST(position AS BIGINT) AS position, id, name, total_count,
       standard_price, created_at, CAST(total_matches AS BIGINT) AS total_matches
FROM r WHERE position <= 50
"""
