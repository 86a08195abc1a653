"""Bulk product changes built from the admin request log.

Parquet tables are not updated in place: every job returns the new version
of the table it changes, plus a report, and callers write it to a new
folder.  Inserts keep the first valid row per key and updates keep the last;
new ids are ``max(id) + seq``, which is unique, above every existing id and
increasing with seq without any global window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.parsing import (parse_checkbox, parse_money, parse_stock, parse_weight)
from vitrine.functions.text import empty_to_null, is_blank, slugify
from vitrine.operators.catalog import categories_side
from vitrine.operators.ordering import id_base
from vitrine.sources.shop import read_table, write_tables

AS_OF_DEFAULT = "2026-07-01 00:00:00"

# The twelve product fields an admin form carries.
FORM_FIELDS = ("name", "slug", "description", "price", "compare_price", "sku", "stock", "weight",
               "active", "featured", "meta_title", "meta_description")


def typed_form(requests: DataFrame) -> DataFrame:
    """Type the raw form text of product requests.

    Money and weight read the numeric prefix (rounded half up), stock the
    integer prefix (else 0), checkboxes are true only for 'on', and empty
    sku and meta fields become null.
    """
    return requests.select(
        "*",
        parse_money("price").alias("t_price"), parse_money("compare_price").alias("t_compare_price"),
        parse_stock("stock").alias("t_stock"), parse_weight("weight").alias("t_weight"),
        parse_checkbox("active").alias("t_active"), parse_checkbox("featured").alias("t_featured"),
        empty_to_null("sku").alias("t_sku"), empty_to_null("meta_title").alias("t_meta_title"),
        empty_to_null("meta_description").alias("t_meta_description"))


def _typed_fields() -> list[Column]:
    plain = {"name": "name", "slug": "slug", "description": "description"}
    cols = []
    for field in FORM_FIELDS:
        src = plain.get(field, f"t_{field}")
        cols.append(F.col(src).alias(field))
    return cols


@dataclass(frozen=True)
class ProductImport:
    report: DataFrame
    products: DataFrame
    links: DataFrame
    rejected: DataFrame


def import_products(requests: DataFrame, products: DataFrame, categories: DataFrame,
                    links: DataFrame | None = None) -> ProductImport:
    """Type, validate and insert product creation forms with their links.

    Reasons, first failing wins: missing_name, missing_slug, duplicate_slug
    (taken in the table or by an accepted lower seq), unknown_category,
    bad_price.  Among otherwise valid forms sharing a slug the lowest seq is
    accepted.
    """
    batch = typed_form(requests.filter(F.col("op") == "create"))
    taken = products.select(F.col("slug").alias("_s")).distinct().withColumn("_in_table", F.lit(True))
    batch = batch.join(taken, batch["slug"] == taken["_s"], "left").drop("_s") \
        .withColumn("_in_table", F.coalesce("_in_table", F.lit(False)))
    cat_ids = categories_side(categories.select(F.col("id").alias("_cid")))
    unknown = (batch.select("seq", F.explode("category_ids").alias("_cid"))
               .join(cat_ids, "_cid", "left_anti").select("seq").distinct()
               .withColumn("_unknown", F.lit(True)))
    batch = batch.join(unknown, "seq", "left").withColumn("_unknown", F.coalesce("_unknown", F.lit(False)))
    standalone = (~is_blank("name") & ~is_blank("slug") & ~F.col("_in_table") & ~F.col("_unknown")
                  & F.col("t_price").isNotNull())
    winners = batch.filter(standalone).groupBy("slug").agg(F.min("seq").alias("_winner"))
    batch = batch.join(winners, "slug", "left")
    duplicate = F.col("_in_table") | F.coalesce(F.col("_winner") < F.col("seq"), F.lit(False))
    reason = (F.when(is_blank("name"), "missing_name").when(is_blank("slug"), "missing_slug")
              .when(duplicate, "duplicate_slug").when(F.col("_unknown"), "unknown_category")
              .when(F.col("t_price").isNull(), "bad_price"))
    batch = batch.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
    batch = batch.withColumn(
        "product_id", F.when(F.col("accepted"), F.lit(id_base(products)) + F.col("seq")))
    report = batch.select(
        "seq", "accepted", "reason", F.col("t_price").alias("price"),
        F.col("t_compare_price").alias("compare_price"), F.col("t_stock").alias("stock"),
        F.col("t_weight").alias("weight"), F.col("t_active").alias("active"),
        F.col("t_featured").alias("featured"), "product_id")
    accepted = batch.filter("accepted")
    new_rows = accepted.select(F.col("product_id").alias("id"), *_typed_fields(),
                               F.col("submitted_at").alias("created_at"),
                               F.col("submitted_at").alias("updated_at"))
    new_products = products.unionByName(new_rows, allowMissingColumns=True)
    new_links = (accepted.select(F.col("product_id"), F.explode("category_ids").alias("category_id"))
                 .distinct())
    all_links = new_links if links is None else links.select("product_id", "category_id").unionByName(new_links)
    rejected = batch.filter(~F.col("accepted")).select("seq", "reason")
    return ProductImport(report=report, products=new_products, links=all_links, rejected=rejected)


@dataclass(frozen=True)
class ProductUpdate:
    products: DataFrame
    rejected: DataFrame


def update_products(requests: DataFrame, products: DataFrame, as_of: str = AS_OF_DEFAULT) -> ProductUpdate:
    """Apply edit forms by id: the latest valid form per product overwrites the
    twelve form fields and stamps ``updated_at = as_of`` (UTC).

    A form is invalid when its name is blank, its slug is blank or belongs to
    another product, or its price has no number.  A matched flag, not
    ``coalesce``, decides the overwrite, so a form can set a field to null.
    """
    ids = products.select(F.col("id").alias("product_id"))
    edits = requests.filter(F.col("op") == "update")
    known = typed_form(edits.join(ids, "product_id", "left_semi"))
    owners = products.select(F.col("slug").alias("slug"), F.col("id").alias("_owner"))
    clash = (known.join(owners, "slug").filter(F.col("_owner") != F.col("product_id"))
             .select("seq").distinct().withColumn("_clash", F.lit(True)))
    known = known.join(clash, "seq", "left")
    invalid = (is_blank("name") | is_blank("slug") | F.coalesce(F.col("_clash"), F.lit(False))
               | F.col("t_price").isNull())
    known = known.withColumn("_invalid", invalid)
    latest = (known.filter(~F.col("_invalid")).groupBy("product_id")
              .agg(F.max_by(F.struct(*_typed_fields()), F.col("seq")).alias("f")))
    out = products.join(latest, products["id"] == latest["product_id"], "left")
    matched = F.col("f").isNotNull()
    cols = []
    for c in products.columns:
        if c in FORM_FIELDS:
            cols.append(F.when(matched, F.col(f"f.{c}")).otherwise(products[c]).alias(c))
        elif c == "updated_at":
            cols.append(F.when(matched, F.lit(f"{as_of}+00:00").cast("timestamp")).otherwise(products[c]).alias(c))
        else:
            cols.append(products[c])
    unknown = edits.join(ids, "product_id", "left_anti").select("seq", F.lit("unknown_product").alias("reason"))
    bad = known.filter("_invalid").select("seq", F.lit("invalid_form").alias("reason"))
    return ProductUpdate(products=out.select(*cols), rejected=unknown.unionByName(bad))


def replace_product_categories(requests: DataFrame, links: DataFrame, categories: DataFrame,
                               products: DataFrame) -> DataFrame:
    """Each edited product's latest update form replaces its whole category
    set with the existing categories it names; a null or empty list clears."""
    ids = products.select(F.col("id").alias("product_id"))
    latest = (requests.filter(F.col("op") == "update").join(ids, "product_id", "left_semi")
              .groupBy("product_id").agg(F.max_by(F.col("category_ids"), F.col("seq")).alias("ids")))
    cat_ids = categories_side(categories.select(F.col("id").alias("category_id")))
    new_links = (latest.select("product_id", F.explode("ids").alias("category_id"))
                 .join(cat_ids, "category_id", "left_semi"))
    kept = links.select("product_id", "category_id").join(latest.select("product_id"), "product_id",
                                                          "left_anti")
    return kept.unionByName(new_links.select("product_id", "category_id")).distinct()


def deactivate_products(requests: DataFrame, products: DataFrame) -> DataFrame:
    """Soft delete: named products get ``active = false``; nothing else changes."""
    ids = (requests.filter((F.col("op") == "deactivate") & F.col("product_id").isNotNull())
           .select(F.col("product_id").alias("_id")).distinct().withColumn("_hit", F.lit(True)))
    out = products.join(ids, products["id"] == ids["_id"], "left")
    return out.select(*[F.when(F.col("_hit"), F.lit(False)).otherwise(products["active"]).alias("active")
                        if c == "active" else products[c] for c in products.columns])


def update_image_alts(requests: DataFrame, images: DataFrame) -> DataFrame:
    """Alt texts by image id, the latest request per image winning, stored as
    sent (empty and null included); the owning product is not checked."""
    latest = (requests.filter((F.col("op") == "set_alt") & F.col("image_id").isNotNull())
              .groupBy("image_id").agg(F.max_by(F.struct("alt_text"), F.col("seq")).alias("a")))
    out = images.join(latest, images["id"] == latest["image_id"], "left")
    return out.select(*[F.when(F.col("a").isNotNull(), F.col("a.alt_text")).otherwise(images["alt_text"])
                        .alias("alt_text") if c == "alt_text" else images[c] for c in images.columns])


def insert_if_absent(target: DataFrame, batch: DataFrame, key: str = "slug",
                     order: str = "seq") -> DataFrame:
    """``INSERT OR IGNORE`` by ``key``: the existing row wins, then the first
    batch row in ``order``.  New rows get ids ``max(id) + order`` and
    ``inserted = true``; running it again with the same batch inserts nothing."""
    fresh = batch.join(target.select(key), key, "left_anti")
    firsts = fresh.groupBy(key).agg(F.min(order).alias(order))
    fresh = fresh.join(firsts, [key, order], "left_semi")
    new_rows = fresh.withColumn("id", F.lit(id_base(target)) + F.col(order)).drop(order)
    old = target.withColumn("inserted", F.lit(False))
    new = new_rows.withColumn("inserted", F.lit(True))
    return old.unionByName(new, allowMissingColumns=True)


def backfill_slugs(requests: DataFrame, products: DataFrame, collapse: bool = False) -> DataFrame:
    """Derive missing slugs of create and update forms from their names and
    flag slugs already used by a product or by another derived slug."""
    rows = (requests.filter(F.col("op").isin("create", "update") & is_blank("slug")
                            & F.col("name").isNotNull())
            .select("seq", slugify("name", collapse).alias("slug")))
    in_table = products.select("slug").distinct().withColumn("_in_table", F.lit(True))
    counts = rows.groupBy("slug").agg(F.count(F.lit(1)).alias("_n"))
    out = rows.join(in_table, "slug", "left").join(counts, "slug")
    return out.select("seq", "slug", (F.coalesce("_in_table", F.lit(False)) | (F.col("_n") > 1))
                      .alias("collides"))


# --------------------------------------------------------------------------- jobs over a folder


def _req(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "product_requests")


def run_import_products(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    result = import_products(_req(spark, base_dir), read_table(spark, base_dir, "shop_products"),
                             read_table(spark, base_dir, "shop_categories"),
                             read_table(spark, base_dir, "shop_product_categories"))
    return write_tables({"shop_products": result.products, "shop_product_categories": result.links, "rejected_product_requests": result.rejected,
                         "import_products_report": result.report}, target_dir, (base_dir,))["import_products_report"]


def run_update_products(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    result = update_products(_req(spark, base_dir), read_table(spark, base_dir, "shop_products"))
    return write_tables({"shop_products": result.products, "rejected_product_requests": result.rejected,
                         "update_products_report": result.products.select("id", *FORM_FIELDS, "updated_at")}, target_dir, (base_dir,))["update_products_report"]


def run_replace_product_categories(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    links = replace_product_categories(_req(spark, base_dir),
                                       read_table(spark, base_dir, "shop_product_categories"),
                                       read_table(spark, base_dir, "shop_categories"),
                                       read_table(spark, base_dir, "shop_products"))
    return write_tables({"shop_product_categories": links,
                         "replace_product_categories_report": links}, target_dir, (base_dir,))["replace_product_categories_report"]


def run_deactivate_products(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    out = deactivate_products(_req(spark, base_dir), read_table(spark, base_dir, "shop_products"))
    return write_tables({"shop_products": out,
                         "deactivate_products_report": out.select("id", "active", "updated_at")}, target_dir, (base_dir,))["deactivate_products_report"]


def run_update_image_alts(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    out = update_image_alts(_req(spark, base_dir), read_table(spark, base_dir, "shop_product_images"))
    return write_tables({"shop_product_images": out,
                         "update_image_alts_report": out.select(F.col("id").alias("image_id"), "product_id", "alt_text")}, target_dir, (base_dir,))["update_image_alts_report"]


def run_insert_if_absent(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    forms = _req(spark, base_dir).filter((F.col("op") == "create") & F.col("name").isNotNull() & F.col("slug").isNotNull())
    # A product needs a price; forms without a readable one are inserted as free.
    batch = (typed_form(forms).select("seq", *_typed_fields(), F.col("submitted_at").alias("created_at"),
                                      F.col("submitted_at").alias("updated_at"))
             .withColumn("price", F.coalesce("price", F.lit(0).cast("decimal(10,2)"))))
    out = insert_if_absent(read_table(spark, base_dir, "shop_products"), batch)
    report = out.select("id", "slug", "name", "inserted")
    return write_tables({"shop_products": out.drop("inserted"), "insert_if_absent_report": report}, target_dir, (base_dir,))["insert_if_absent_report"]


def run_backfill_slugs(spark: SparkSession, base_dir: str) -> DataFrame:
    return backfill_slugs(_req(spark, base_dir), read_table(spark, base_dir, "shop_products"))
