"""Apply the whole admin product request log to a shop snapshot."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.parsing import parse_money
from vitrine.functions.text import is_blank
from vitrine.operators.image_log import apply_image_log
from vitrine.operators.images import image_manifest
from vitrine.operators.products import (deactivate_products, import_products, replace_product_categories,
                                        update_products)
from vitrine.operators.slugs import slug_clashes
from vitrine.session import cut_lineage
from vitrine.sources.shop import Shop, load_shop, read_table, write_tables


@dataclass(frozen=True)
class ProductLogResult:
    products: DataFrame
    links: DataFrame
    images: DataFrame
    gallery: DataFrame
    rejected: DataFrame
    created: DataFrame


def refused_product_requests(requests: DataFrame, shop: Shop) -> DataFrame:
    """Every request that can't be applied (seq, op, reason), with the first reason found.

    Forms: bad_upload (one of their files is refused), unknown_product,
    missing_name, missing_slug, duplicate_slug, unknown_category, bad_price.
    Uploads: the reason of their file check, form_refused, unknown_product.
    Others: unknown_product, unknown_image, unknown_op.  Apart from slugs that
    earlier requests give away, checks use the shop as it was before the log.
    """
    op = F.col("op")
    files = image_manifest(requests).report.filter(~F.col("accepted"))
    bad_files = files.select(F.col("submission_id").alias("seq"), F.lit(True).alias("_bad_files")).filter("seq is not null").distinct()
    products = shop.products.select(F.col("id").alias("product_id"), F.lit(True).alias("_product"))
    forms = requests.filter(op.isin("create", "update"))
    unknown = (forms.filter(op == "create").select("seq", F.explode("category_ids").alias("id")).filter("id is not null")
               .join(shop.categories, "id", "left_anti").select("seq", F.lit(True).alias("_unknown")).distinct())
    forms = forms.join(products, "product_id", "left").join(bad_files, "seq", "left").join(unknown, "seq", "left").select(
        "seq", "op", "slug",
        F.when(op == "create", F.concat(F.lit("request:"), "seq")).otherwise(F.concat(F.lit("product:"), "product_id")).alias("ref"),
        F.when(F.col("_bad_files"), "bad_upload").when((op == "update") & F.col("_product").isNull(), "unknown_product")
        .when(is_blank("name"), "missing_name").when(is_blank("slug"), "missing_slug").alias("_early"),
        F.when(F.col("_unknown"), "unknown_category").when(parse_money("price").isNull(), "bad_price").alias("_late"))
    stored = shop.products.select("slug", F.concat(F.lit("product:"), "id").alias("ref"))
    forms = slug_clashes(forms, stored, F.coalesce("_early", "_late").isNull())
    forms = cut_lineage(forms.select("seq", "op", F.coalesce("_early", F.when(F.col("clash"), "duplicate_slug"), "_late").alias("reason")))

    images = shop.images.select(F.col("id").alias("image_id"), F.lit(True).alias("_image"))
    sent_with = forms.select(F.col("seq").alias("submission_id"), F.col("reason").alias("_form_reason"),
                             ((F.col("op") == "create") & F.col("reason").isNull()).alias("_created"))
    others = (requests.filter(~op.isin("create", "update")).select("seq", "op", "product_id", "image_id", "submission_id")
              .join(products, "product_id", "left").join(images, "image_id", "left").join(sent_with, "submission_id", "left")
              .join(files.select("seq", F.col("reason").alias("_file_reason")), "seq", "left"))
    to_new = F.col("product_id").isNull() & F.coalesce("_created", F.lit(False))
    no_product = F.when(F.col("_product").isNull(), "unknown_product")
    reason = (F.when(op == "upload_image", F.coalesce("_file_reason", F.when(F.col("_form_reason").isNotNull(), "form_refused"),
                                                      F.when(~to_new, no_product)))
              .when(op == "deactivate", no_product)
              .when(op.isin("set_alt", "delete_image", "set_primary"), F.when(F.col("_image").isNull(), "unknown_image"))
              .otherwise("unknown_op"))
    return forms.unionByName(others.select("seq", "op", reason.alias("reason"))).filter("reason is not null")


def apply_product_requests(requests: DataFrame, shop: Shop, as_of: str = "2026-07-01 00:00:00") -> ProductLogResult:
    """Apply all requests that are not refused, in order: creates, edits,
    category sets, deactivations, uploads, alt texts, deletions and primary
    choices.  Each table takes set-based steps whose result equals that of
    going through the log.  Of a product's edits and deactivations the last one
    decides whether it is active.  Uploads to a product created in the same log
    (no product id, submission id = the create's seq) attach to the new product.

    Each step's tables are checkpointed before the next step reads them,
    which keeps the plans short however many steps are chained.
    """
    rejected = cut_lineage(refused_product_requests(requests, shop))
    requests = cut_lineage(requests.join(rejected, "seq", "left_anti").withColumn("category_ids", F.array_compact("category_ids")))
    created = import_products(requests, shop.products, shop.categories, shop.product_categories)
    new_ids = cut_lineage(created.report.select("seq", "product_id"))
    named = cut_lineage(created.products)
    products = cut_lineage(update_products(requests, named, as_of).products)
    links = cut_lineage(replace_product_categories(requests, created.links, shop.categories, products))
    edited = requests.filter(F.col("op") == "update").groupBy("product_id").agg(F.max("seq").alias("_edited"))
    last = requests.filter(F.col("op") == "deactivate").join(edited, "product_id", "left").filter("_edited is null or seq > _edited")
    products = cut_lineage(deactivate_products(last, products))
    new = new_ids.select(F.col("seq").alias("submission_id"), F.col("product_id").alias("_new_id"))
    # An upload that was sent before its product's create is there right after that.
    uploads = cut_lineage(image_manifest(requests).accepted.join(new, "submission_id", "left").select(
        "seq", F.coalesce("product_id", "_new_id").alias("product_id"), "stored_name",
        F.when(F.col("product_id").isNull(), F.greatest("seq", "submission_id")).otherwise(F.col("seq")).alias("at")))
    renames = requests.filter(F.col("op") == "update").select("product_id", F.col("seq").alias("at"), "name")
    # Names of stored and new products as they were before any edit.
    given = products.drop("name").join(named.select("id", "name"), "id").select(*products.columns)
    changed = apply_image_log(requests, uploads, renames, shop.images, given)
    products = products.drop("image").join(changed.products.select("id", "image"), "id").select(*products.columns)
    return ProductLogResult(products=cut_lineage(products), links=links, images=changed.images, gallery=changed.report,
                            rejected=rejected, created=new_ids)


def _product_ref(result: ProductLogResult, rows: DataFrame, key: str) -> DataFrame:
    """Add ``product_ref``, which names a stored product by its id and a new one by the request that created it."""
    new = result.created.select(F.col("product_id").alias(key), F.concat(F.lit("request:"), "seq").alias("_new"))
    return rows.join(new, key, "left").withColumn("product_ref", F.coalesce("_new", F.concat(F.lit("product:"), key))).drop("_new")


def images_after_requests(result: ProductLogResult) -> DataFrame:
    """Every image after the log; ``ref`` names a stored one by its id and a new one by its upload."""
    return _product_ref(result, result.gallery, "product_id").select("ref", "product_ref", "sort_order", "alt_text", "is_primary")


def catalog_after_requests(result: ProductLogResult) -> DataFrame:
    """Every product after the log, with its categories and the number of its images."""
    categories = result.links.groupBy(F.col("product_id").alias("id")).agg(F.sort_array(F.collect_set("category_id")).alias("category_ids"))
    images = result.images.groupBy(F.col("product_id").alias("id")).agg(F.count("*").alias("image_count"))
    return _product_ref(result, result.products, "id").join(categories, "id", "left").join(images, "id", "left").select(
        F.col("product_ref").alias("ref"), "name", "slug", "price", "stock", "active",
        F.coalesce("category_ids", F.array().cast("array<bigint>")).alias("category_ids"),
        F.coalesce("image_count", F.lit(0).cast("long")).alias("image_count"))


def product_log_summary(result: ProductLogResult) -> DataFrame:
    """One row per product after the log: id, slug, name, active, image,
    category and image counts."""
    cats = result.links.groupBy("product_id").agg(F.count(F.lit(1)).alias("category_count"))
    imgs = result.images.groupBy("product_id").agg(F.count(F.lit(1)).alias("image_count"))
    p = result.products.select("id", "slug", "name", "price", "active", "image", "updated_at")
    return (p.join(cats, p["id"] == cats["product_id"], "left").drop("product_id")
            .join(imgs, p["id"] == imgs["product_id"], "left").drop("product_id")
            .withColumn("category_count", F.coalesce("category_count", F.lit(0)))
            .withColumn("image_count", F.coalesce("image_count", F.lit(0))))


def _apply_and_write(spark: SparkSession, base_dir: str, target_dir: str | None, name: str,
                     report: Callable[[ProductLogResult], DataFrame]) -> DataFrame:
    result = apply_product_requests(read_table(spark, base_dir, "product_requests"), load_shop(spark, base_dir))
    return write_tables({"shop_products": result.products, "shop_product_categories": result.links, "shop_product_images": result.images,
                         "rejected_product_requests": result.rejected, name: report(result)}, target_dir, (base_dir,))[name]


def run_apply_product_requests(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    return _apply_and_write(spark, base_dir, target_dir, "product_log_summary", product_log_summary)


def run_catalog_after_requests(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    return _apply_and_write(spark, base_dir, target_dir, "catalog_after_requests", catalog_after_requests)


def run_images_after_requests(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    return _apply_and_write(spark, base_dir, target_dir, "images_after_requests", images_after_requests)


def run_refused_product_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return refused_product_requests(read_table(spark, base_dir, "product_requests"), load_shop(spark, base_dir))
