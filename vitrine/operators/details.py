"""Product page jobs: related products, galleries, admin details, nested
detail records and the schema.org feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.pricing import discount_percent, installment_price, pix_price
from vitrine.operators.catalog import active, product_category_list, variant_groups
from vitrine.session import cut_lineage, scratch_path
from vitrine.sources.shop import Shop, load_shop

PLACEHOLDER_FILE = "placeholder.svg"
IMAGE_BASE = "/images/products/"
SHOP_NAME = "Loja Exemplo"


def related_products(shop: Shop, k: int = 4) -> DataFrame:
    """For each active product, up to ``k`` other active products sharing a
    category: featured first, then newest, then id.

    A self-join on category is quadratic in a big category.  Under a total
    order, anything in a product's top ``k`` is within the top ``k + 1`` of
    every category they share (the extra slot is the product itself), so
    each category is first cut to its top ``k + 1`` members.  That cut is a
    per-category top-k, which Spark runs as a partial top-k before the
    shuffle, so even a category holding most links stays cheap; the join
    after it is linear in the number of links.
    """
    prods = active(shop.products).select(
        F.col("id").alias("product_id"), "featured", "created_at",
        discount_percent().alias("discount_percent"))
    links = shop.product_categories.select("product_id", "category_id").distinct() \
        .join(prods.select("product_id"), "product_id", "left_semi")
    ranked_links = links.join(prods, "product_id")
    rank_order = [F.col("featured").desc_nulls_last(), F.col("created_at").desc_nulls_last(),
                  F.col("product_id").asc()]
    w = Window.partitionBy("category_id").orderBy(*rank_order)
    top = (ranked_links.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k + 1)
           .select("category_id", F.col("product_id").alias("related_id"),
                   F.col("featured").alias("_f"), F.col("created_at").alias("_c"),
                   F.col("discount_percent")))
    pairs = links.join(top, "category_id").filter(F.col("product_id") != F.col("related_id")) \
        .select("product_id", "related_id", "_f", "_c", "discount_percent").distinct()
    w2 = Window.partitionBy("product_id").orderBy(F.col("_f").desc_nulls_last(), F.col("_c").desc_nulls_last(),
                                                  F.col("related_id").asc())
    return (pairs.withColumn("rank", F.row_number().over(w2)).filter(F.col("rank") <= k)
            .select("product_id", "rank", "related_id", "discount_percent"))


def product_gallery(shop: Shop) -> DataFrame:
    """Each active product's images (primary first, then sort_order with nulls
    first, then id); a product without images gets one fallback image."""
    prods = active(shop.products).select(F.col("id").alias("product_id"), "name", "image")
    imgs = shop.images.join(prods.select("product_id"), "product_id", "left_semi")
    w = Window.partitionBy("product_id").orderBy(F.col("is_primary").desc_nulls_last(),
                                                 F.col("sort_order").asc_nulls_first(), F.col("id").asc())
    real = imgs.select("product_id", F.row_number().over(w).alias("position"),
                       F.col("id").alias("image_id"), "filename", "alt_text", "is_primary")
    fallback = prods.join(imgs.select("product_id"), "product_id", "left_anti").select(
        "product_id", F.lit(1).alias("position"), F.lit(None).cast("long").alias("image_id"),
        F.when(F.col("image").isNotNull() & (F.col("image") != ""), F.col("image"))
        .otherwise(F.lit(PLACEHOLDER_FILE)).alias("filename"),
        F.col("name").alias("alt_text"), F.lit(True).alias("is_primary"))
    return real.unionByName(fallback)


def product_admin_details(shop: Shop) -> DataFrame:
    """Every product with its category ids (ascending) and image ids in admin
    order (sort_order with nulls first, primary first, then id); no fallback."""
    cats = shop.product_categories.groupBy("product_id").agg(
        F.sort_array(F.collect_list("category_id")).alias("category_ids"))
    imgs = shop.images.groupBy("product_id").agg(F.transform(F.sort_array(F.collect_list(F.struct(
        F.col("sort_order").isNotNull().alias("a"), F.col("sort_order").alias("b"),
        F.when(F.col("is_primary") == F.lit(True), 0).when(F.col("is_primary") == F.lit(False), 1)
        .otherwise(2).alias("c"), F.col("id").alias("d")))), lambda s: s["d"]).alias("image_ids"))
    empty = F.array().cast("array<bigint>")
    return (shop.products.select(F.col("id").alias("product_id"))
            .join(cats, "product_id", "left").join(imgs, "product_id", "left")
            .select("product_id", F.coalesce("category_ids", empty).alias("category_ids"),
                    F.coalesce("image_ids", empty).alias("image_ids")))


def product_details(shop: Shop, shop_name: str = SHOP_NAME) -> DataFrame:
    """One nested record per active product: prices, gallery, variant groups,
    categories, related products, meta image and meta description.

    Images, variants, categories and related products are each reduced to
    product grain before the joins, so no join fans out.
    """
    prods = active(shop.products).select(
        F.col("id").alias("product_id"), "name", "slug", "description", "price", "compare_price",
        "stock", discount_percent().alias("discount_percent"),
        installment_price().alias("installment_price"), pix_price().alias("pix_price"))
    gallery = product_gallery(shop).groupBy("product_id").agg(F.transform(F.sort_array(F.collect_list(
        F.struct("position", "image_id", "filename", "alt_text", "is_primary"))), lambda s: s).alias("gallery"))
    groups = variant_groups(shop.variants).groupBy("product_id").agg(F.map_from_entries(F.collect_list(
        F.struct("option_name", F.struct("variant_ids", "default_variant_id")))).alias("variant_groups"))
    cats = product_category_list(shop).groupBy("product_id").agg(F.sort_array(F.collect_list(
        F.struct("category_id", "name", "slug", "is_breadcrumb"))).alias("categories"))
    related = related_products(shop).groupBy("product_id").agg(F.transform(F.sort_array(F.collect_list(
        F.struct("rank", "related_id", "discount_percent"))), lambda s: s).alias("related"))
    out = (prods.join(gallery, "product_id", "left").join(groups, "product_id", "left")
           .join(cats, "product_id", "left").join(related, "product_id", "left"))
    meta_desc = F.when(F.col("description").isNotNull() & (F.col("description") != ""), F.col("description")) \
        .otherwise(F.concat(F.col("name"), F.lit(" - "), F.lit(shop_name)))
    return out.select("product_id", "name", "slug", "price", "compare_price", "discount_percent",
                      "installment_price", "pix_price", "stock", "gallery", "variant_groups", "categories",
                      "related", F.col("gallery")[0]["filename"].alias("meta_image"),
                      meta_desc.alias("meta_description"))


def product_feed(shop: Shop, base_url: str = "https://loja.example", seller: str = SHOP_NAME) -> DataFrame:
    """schema.org Product JSON per active product (null fields kept as JSON null)."""
    gallery = product_gallery(shop).groupBy("product_id").agg(F.transform(
        F.sort_array(F.collect_list(F.struct("position", "filename"))),
        lambda s: F.concat(F.lit(IMAGE_BASE), s["filename"])).alias("image"))
    prods = active(shop.products).select(F.col("id").alias("product_id"), "name", "description", "sku",
                                         "slug", "price", "stock")
    rows = prods.join(gallery, "product_id", "left")
    doc = F.struct(
        F.lit("https://schema.org/").alias("@context"), F.lit("Product").alias("@type"),
        "name", "description", "sku", F.coalesce("image", F.array().cast("array<string>")).alias("image"),
        F.struct(F.lit("Offer").alias("@type"),
                 F.concat(F.lit(base_url.rstrip("/") + "/produtos/"), F.col("slug")).alias("url"),
                 F.lit("BRL").alias("priceCurrency"), F.col("price").alias("price"),
                 F.when(F.col("stock") > 0, F.lit("https://schema.org/InStock"))
                 .otherwise(F.lit("https://schema.org/OutOfStock")).alias("availability"),
                 F.struct(F.lit("Organization").alias("@type"), F.lit(seller).alias("name")).alias("seller"))
        .alias("offers"))
    return rows.select("product_id", F.to_json(doc, {"ignoreNullFields": "false"}).alias("doc"))


def write_feed(feed: DataFrame, target_dir: str) -> None:
    """Write the documents as JSON-lines text files into a new folder."""
    feed.select("doc").write.mode("errorifexists").text(target_dir)


# --------------------------------------------------------------------------- jobs over a folder


def run_related_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return related_products(load_shop(spark, base_dir))


def run_product_gallery(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_gallery(load_shop(spark, base_dir))


def run_product_admin_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_admin_details(load_shop(spark, base_dir))


def run_product_details(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_details(load_shop(spark, base_dir))


def run_product_feed(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the feed as text files into the new folder ``target_dir``, and return its documents by product."""
    # The text files hold documents only, so the rows with their product ids are kept aside.
    feed = cut_lineage(product_feed(load_shop(spark, base_dir)))
    write_feed(feed, target_dir or scratch_path(spark, "product-feed"))
    return feed
