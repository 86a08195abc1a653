"""Seeding a shop from nested catalog documents: variant expansion, keyword
categories and the full seed."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.categories import load_subcategories
from vitrine.operators.ordering import bounded_broadcast, global_position
from vitrine.operators.products import insert_if_absent
from vitrine.sources.shop import read_table

# Keyword rules on the lower-cased product name, in priority order:
# (substring, category slug).  Products matching none go to DEFAULT_CATEGORY.
KEYWORD_RULES = [
    ("chaveiro", "chaveiros"),
    ("porta", "chaveiros"),
    ("receita", "receitas"),
    ("ghibli", "ghibli"),
    ("totoro", "ghibli"),
    ("sanrio", "sanrio"),
    ("hello kitty", "sanrio"),
    ("pokemon", "pokemon"),
    ("pikachu", "pokemon"),
]
DEFAULT_CATEGORY = "pelúcias"


def expand_variants(nested: DataFrame) -> DataFrame:
    """One row per element of ``variants`` (array of name/value structs),
    with the product's stock split evenly, rounding toward minus infinity:
    the remainder is lost and null stock stays null."""
    rows = nested.select("product_id", "stock", F.size("variants").alias("_n"),
                         F.posexplode("variants").alias("_pos", "_v"))
    return rows.select("product_id", (F.col("_pos") + 1).cast("int").alias("position"),
                       F.col("_v.name").alias("name"), F.col("_v.value").alias("value"),
                       F.floor(F.col("stock") / F.col("_n")).cast("int").alias("stock"))


def keyword_category(name_col: str = "name", rules=KEYWORD_RULES, default: str = DEFAULT_CATEGORY):
    """Slug chosen by the first keyword rule found in the lower-cased name."""
    lowered = F.lower(F.col(name_col))
    expr = None
    for needle, slug in rules:
        cond = lowered.contains(needle)
        expr = F.when(cond, F.lit(slug)) if expr is None else expr.when(cond, F.lit(slug))
    return expr.otherwise(F.lit(default))


def auto_categorize(products: DataFrame, categories: DataFrame, rules=KEYWORD_RULES,
                    default: str = DEFAULT_CATEGORY) -> DataFrame:
    """Link every product to the category its name's keywords choose, where a
    category with exactly that slug exists."""
    chosen = products.select(F.col("id").alias("product_id"),
                             keyword_category("name", rules, default).alias("category_slug"))
    cats = bounded_broadcast(categories.select(F.col("slug").alias("category_slug"),
                                               F.col("id").alias("category_id")))
    return chosen.join(cats, "category_slug").select("product_id", "category_slug", "category_id")


@dataclass(frozen=True)
class SeededShop:
    categories: DataFrame
    products: DataFrame
    variants: DataFrame
    links: DataFrame

    def summary(self) -> DataFrame:
        parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"),
                                                                    "row_count")
                 for name, df in (("shop_categories", self.categories), ("shop_products", self.products),
                                  ("shop_product_variants", self.variants),
                                  ("shop_product_categories", self.links))]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def seed_catalog(categories: DataFrame, top_level: DataFrame, children: DataFrame,
                 nested_products: DataFrame) -> SeededShop:
    """Seed a shop from nested catalog documents.

    ``top_level`` (seq, name, slug, description) and ``children`` (seq, name,
    slug, parent_slug) are inserted if absent by slug; ``nested_products``
    (seq, name, slug, price, compare_price, stock, featured, variants) are
    inserted if absent by slug, expanded into variants with their stock split
    evenly, and linked to a category by keyword rules.  Variants are numbered
    from 1 by product and place in its list.
    """
    tops = insert_if_absent(categories.select("id", "name", "slug", "parent_id"),
                            top_level.select("seq", "name", "slug"))
    cats = load_subcategories(tops.select("id", "name", "slug", "parent_id"), children)
    cats = cats.select("id", "name", "slug", "parent_id")
    empty = nested_products.sparkSession.createDataFrame([], "id bigint, slug string")
    prods = insert_if_absent(empty, nested_products.drop("variants").withColumn("active", F.lit(True))).filter("inserted").drop("inserted")
    # In an empty shop a product's id is its seq, so entries whose slug came earlier match nothing.
    entered = nested_products.join(prods.select(F.col("id").alias("seq")), "seq", "left_semi")
    variants = expand_variants(entered.select(F.col("seq").alias("product_id"), "stock", "variants"))
    variants = global_position(variants, [F.col("product_id"), F.col("position")], "id")
    links = auto_categorize(prods, cats).select("product_id", "category_id")
    return SeededShop(categories=cats, products=prods, variants=variants, links=links)


def run_auto_categorize(spark: SparkSession, base_dir: str) -> DataFrame:
    return auto_categorize(read_table(spark, base_dir, "shop_products"),
                           read_table(spark, base_dir, "shop_categories"))
