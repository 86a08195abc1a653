"""Load the nested catalogs of suppliers into the running shop.

All documents together form one list of categories and one of products: by
document, then by place in its list.  Of entries with one slug the first is
inserted, unless the shop has the slug already.  Rows that are there never
change, so loading the same documents again inserts nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.ordering import global_position, id_base
from vitrine.operators.seeding import keyword_category
from vitrine.session import cut_lineage
from vitrine.sources.schemas import SCHEMAS
from vitrine.sources.shop import Shop, load_shop, read_table, write_tables

_ORDER = ("doc_id", "place")


@dataclass(frozen=True)
class MergedCatalog:
    """The shop's tables with what the documents add, and one row per inserted product."""

    categories: DataFrame
    products: DataFrame
    variants: DataFrame
    links: DataFrame
    inserted: DataFrame


def _first_of_each_slug(documents: DataFrame, entries: str, needed: list[str], stored: DataFrame) -> DataFrame:
    """New entries of a nested list that have all ``needed`` fields, numbered in order (``number``)."""
    rows = documents.select("doc_id", F.posexplode(entries).alias("place", "entry")).select(*_ORDER, "entry.*").dropna(subset=needed)
    rows = rows.join(stored.select("slug"), "slug", "left_anti")
    rest = F.struct(*(c for c in rows.columns if c != "slug"))
    first = rows.groupBy("slug").agg(F.min_by(rest, F.struct(*_ORDER)).alias("first")).select("slug", "first.*")
    return global_position(first, [F.col(c) for c in _ORDER], "number")


def _like(table: str, rows: DataFrame) -> DataFrame:
    """``rows`` with all columns of a shop table; those they lack are null."""
    return rows.select(*(F.col(f.name).cast(f.dataType).alias(f.name) if f.name in rows.columns
                         else F.lit(None).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields))


def _merge_categories(documents: DataFrame, stored: DataFrame) -> DataFrame:
    """New categories; the parent of each is a stored one or one that comes earlier in the documents."""
    new = _first_of_each_slug(documents, "categories", ["name", "slug"], stored)
    new = new.withColumn("id", F.lit(id_base(stored)) + F.col("number"))
    parents = (stored.select(F.col("slug").alias("parent_slug"), F.col("id").alias("parent_id"), F.lit(0).alias("since"))
               .unionByName(new.select(F.col("slug").alias("parent_slug"), F.col("id").alias("parent_id"), F.col("number").alias("since")))
               .groupBy("parent_slug").agg(F.min("parent_id").alias("parent_id"), F.min("since").alias("since")))
    found = new.join(parents, "parent_slug", "left")
    return found.withColumn("parent_id", F.when(F.col("since") < F.col("number"), F.col("parent_id")))


def merge_documents(documents: DataFrame, shop: Shop) -> MergedCatalog:
    """Insert the categories, products and variants of all ``documents`` that the shop lacks.

    A category needs a name and a slug, a product also a price, a variant a
    name and a value.  A product's stock is split evenly over its list of
    variants, and the rest is lost.  Its category is the one that the keyword
    rules choose by its name, if the shop has it by then.
    """
    now = F.current_timestamp()
    new = _merge_categories(documents, shop.categories)
    new = new.select("*", F.lit(True).alias("active"), F.lit(0).alias("sort_order"), now.alias("created_at"), now.alias("updated_at"))
    categories = cut_lineage(shop.categories.unionByName(_like("shop_categories", new)))

    products = _first_of_each_slug(documents, "products", ["name", "slug", "price"], shop.products)
    sound = F.filter(F.coalesce("variants", F.array().cast(products.schema["variants"].dataType)),
                     lambda v: v["name"].isNotNull() & v["value"].isNotNull())
    share = F.when(F.size(sound) > 0, F.floor(F.col("stock") / F.size("variants")).cast("int"))
    known = categories.groupBy(F.col("slug").alias("category_slug")).agg(F.min("id").alias("category_id"))
    products = products.select(
        (F.lit(id_base(shop.products)) + F.col("number")).alias("id"), "doc_id", "name", "slug", "description", "price", "compare_price",
        "stock", F.coalesce("featured", F.lit(False)).alias("featured"), sound.alias("sound"), share.alias("variant_stock"),
        keyword_category("name").alias("category_slug"))
    products = cut_lineage(products.join(known, "category_slug", "left"))

    full = products.select("*", F.lit(True).alias("active"), F.lit(True).alias("track_inventory"), F.lit(False).alias("allow_backorder"),
                           now.alias("created_at"), now.alias("updated_at"))
    variants = products.select(F.col("id").alias("product_id"), F.col("variant_stock").alias("stock"), F.posexplode("sound").alias("place", "variant"))
    variants = global_position(variants, [F.col("product_id"), F.col("place")], "number").select(
        (F.lit(id_base(shop.variants)) + F.col("number")).alias("id"), "product_id", "variant.*", "stock", F.lit(True).alias("active"))
    links = products.filter("category_id is not null").select(F.col("id").alias("product_id"), "category_id")
    inserted = products.select("slug", "doc_id", "name", "price", "stock", F.size("sound").alias("variant_count"), "variant_stock",
                               F.when(F.col("category_id").isNotNull(), F.col("category_slug")).alias("category_slug"))
    return MergedCatalog(categories=categories, products=shop.products.unionByName(_like("shop_products", full)),
                         variants=shop.variants.unionByName(_like("shop_product_variants", variants)),
                         links=shop.product_categories.unionByName(links), inserted=inserted)


def run_merge_documents(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the four tables with the suppliers' catalogs merged in, and return the new products."""
    merged = merge_documents(read_table(spark, base_dir, "catalog_documents"), load_shop(spark, base_dir))
    return write_tables({"shop_categories": merged.categories, "shop_products": merged.products, "shop_product_variants": merged.variants,
                         "shop_product_categories": merged.links, "inserted_products": merged.inserted},
                        target_dir, (base_dir,))["inserted_products"]
