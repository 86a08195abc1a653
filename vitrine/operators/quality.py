"""Data-quality audits: admin form rules and table constraints."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import is_blank
from vitrine.operators.ordering import spread
from vitrine.sources.shop import Shop, load_shop

META_TITLE_MAX = 60
META_DESCRIPTION_MAX = 160


def _breaches(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    checks = F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]))
    return df.select(F.lit(table).alias("table_name"), F.col("id"), F.explode(checks).alias("rule"))


def audit_catalog(products: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per breach of the admin form rules by products and categories.

    Nulls break only the 'required' rules; white space counts as content.
    """
    p = [("name_required", is_blank("name")), ("slug_required", is_blank("slug")),
         ("price_required", F.col("price").isNull()), ("stock_required", F.col("stock").isNull()),
         ("price_negative", F.col("price") < 0), ("compare_price_negative", F.col("compare_price") < 0),
         ("stock_negative", F.col("stock") < 0), ("weight_negative", F.col("weight") < 0),
         ("meta_title_too_long", F.length("meta_title") > META_TITLE_MAX),
         ("meta_description_too_long", F.length("meta_description") > META_DESCRIPTION_MAX)]
    c = [("name_required", is_blank("name")), ("slug_required", is_blank("slug"))]
    return _breaches(products, "shop_products", p).unionByName(_breaches(categories, "shop_categories", c))


# Declared constraints of the shop tables.
PRIMARY_KEYS = {
    "shop_users": ["id"], "shop_categories": ["id"], "shop_products": ["id"],
    "shop_product_categories": ["product_id", "category_id"], "shop_product_variants": ["id"],
    "shop_product_images": ["id"], "shop_orders": ["id"], "shop_order_items": ["id"],
}
NOT_NULL = {
    "shop_users": ["id", "name", "email"],
    "shop_categories": ["id", "name", "slug"],
    "shop_products": ["id", "name", "slug", "price"],
    "shop_product_variants": ["id", "product_id", "name", "value"],
    "shop_product_images": ["id", "product_id", "filename"],
    "shop_orders": ["id", "total"],
    "shop_order_items": ["id", "order_id", "product_id", "quantity", "price"],
}
UNIQUE = {
    "shop_users": ["email"], "shop_categories": ["slug"], "shop_products": ["slug"],
    "shop_orders": ["order_number"],
}
# (table, column) -> referenced table (always its ``id``).
FOREIGN_KEYS = {
    ("shop_categories", "parent_id"): "shop_categories",
    ("shop_product_categories", "product_id"): "shop_products",
    ("shop_product_categories", "category_id"): "shop_categories",
    ("shop_product_variants", "product_id"): "shop_products",
    ("shop_product_images", "product_id"): "shop_products",
    ("shop_orders", "user_id"): "shop_users",
    ("shop_order_items", "order_id"): "shop_orders",
    ("shop_order_items", "product_id"): "shop_products",
    ("shop_order_items", "variant_id"): "shop_product_variants",
}


def _row_key(table: str) -> Column:
    cols = PRIMARY_KEYS[table]
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols]) if len(cols) > 1 \
        else F.col(cols[0]).cast("string")


def _own_rules(table: str, df: DataFrame, unique: list[str]) -> DataFrame:
    """What a table's own rules have to look at, as (rule, row_key, breach) rows from one scan.

    Each key and unique value makes a row, to be counted; each null in a
    required column makes one with a number of its own in ``breach``.
    """
    def check(when: Column, rule: str, key: Column, breach: Column) -> Column:
        return F.when(when, F.struct(F.lit(rule).alias("rule"), key.alias("row_key"), breach.cast("long").alias("breach")))

    whole = reduce(and_, (F.col(c).isNotNull() for c in PRIMARY_KEYS[table]))
    checks = [check(whole, "primary_key", _row_key(table), F.lit(None))]
    checks += [check(F.col(c).isNotNull(), f"unique:{c}", F.col(c).cast("string"), F.lit(None)) for c in unique]
    checks += [check(F.col(c).isNull(), f"not_null:{c}", _row_key(table), F.col("_number")) for c in NOT_NULL.get(table, [])]
    numbered = df.withColumn("_number", F.monotonically_increasing_id())
    return numbered.select(F.explode(F.array(*checks)).alias("x")).filter("x is not null").select(F.lit(table).alias("table_name"), "x.*")


def constraint_violations(shop: Shop, extra_unique: dict[str, list[str]] | None = None) -> DataFrame:
    """One (table_name, rule, row_key) row per primary-key, not-null, unique
    or foreign-key breach.  Nulls are exempt from unique and foreign-key
    rules.  ``extra_unique`` adds opt-in unique rules (e.g. products.sku).

    Each table is scanned once for its own rules, and one aggregate settles
    those of all tables.  Nearly all keys differ, so counts before the shuffle
    would save nothing and hold every key of a task's input in memory.
    References of all tables take one join with the ids that they may name.
    """
    tables = shop.tables()
    uniques = {name: UNIQUE.get(name, []) + (extra_unique or {}).get(name, []) for name in tables}
    own = reduce(DataFrame.unionByName, (_own_rules(name, df, uniques[name]) for name, df in tables.items()))
    rows = {name: df.count() for name, df in tables.items()}
    keys = ("table_name", "rule", "row_key", "breach")
    own = spread(own, sum(n * (1 + len(uniques[name])) for name, n in rows.items()), *keys)
    own = own.groupBy(*keys).count().filter("count > 1 or breach is not null")
    references = []
    for table in dict.fromkeys(table for table, _ in FOREIGN_KEYS):
        columns = {col: ref for (name, col), ref in FOREIGN_KEYS.items() if name == table}
        named = F.array(*(F.struct(F.lit(f"foreign_key:{c}").alias("rule"), F.lit(ref).alias("ref"), F.col(c).alias("id")) for c, ref in columns.items()))
        references.append(tables[table].select(F.lit(table).alias("table_name"), _row_key(table).alias("row_key"), F.explode(named).alias("x"))
                          .select("table_name", "x.*", "row_key").filter("id is not null"))
    referring = spread(reduce(DataFrame.unionByName, references), sum(rows[table] for table, _ in FOREIGN_KEYS), "ref", "id")
    ids = [tables[ref].select(F.lit(ref).alias("ref"), "id", F.lit(True).alias("known")) for ref in dict.fromkeys(FOREIGN_KEYS.values())]
    # Spark would move an anti-join to before the shuffle, into one join for each table.
    broken = referring.join(reduce(DataFrame.unionByName, ids), ["ref", "id"], "left").filter("known is null")
    return own.select("table_name", "rule", "row_key").unionByName(broken.select("table_name", "rule", "row_key"))


def run_audit_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return audit_catalog(shop.products, shop.categories)


def run_constraint_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return constraint_violations(load_shop(spark, base_dir))
