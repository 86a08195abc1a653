"""Product image jobs: upload manifests, appends, deletions and primaries.

``products.image`` mirrors each product's primary image, so every job that
changes primaries returns the new images table and the new products table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.ordering import id_base, keyed_position

from vitrine.sources.shop import read_table, write_tables

MAX_FILE_BYTES = 5 * 1024 * 1024
MAX_FILES_PER_SUBMISSION = 10
SEQ_CHUNK = 1_000_000


@dataclass(frozen=True)
class ImageManifest:
    report: DataFrame
    accepted: DataFrame
    rejected_submissions: DataFrame


def _file_name(path_col: str = "file_path"):
    return F.regexp_extract(F.coalesce(F.col(path_col), F.lit("")), r"([^/]*)\z", 1)


def image_manifest(requests: DataFrame, max_bytes: int = MAX_FILE_BYTES,
                   max_files: int = MAX_FILES_PER_SUBMISSION) -> ImageManifest:
    """Validate uploads per submission and derive stored file names.

    A file passes with a MIME type starting 'image/' and at most
    ``max_bytes``; a submission passes only if all its files pass and it
    has at most ``max_files``.  A null submission id is a group of one.
    The stored name is base name, '-', a hash of seq and path, extension.
    """
    up = requests.filter(F.col("op") == "upload_image").withColumn(
        "_group", F.coalesce(F.col("submission_id"), -F.col("seq") - F.lit(2 ** 62)))
    name = _file_name()
    dot = F.length(name) - F.locate(".", F.reverse(name)) + 1
    has_ext = (F.locate(".", F.reverse(name)) > 0) & (dot > 1)
    base = F.when(has_ext, F.substring(name, F.lit(1), dot - 1)).otherwise(name)
    ext = F.when(has_ext, F.substring(name, dot, F.length(name))).otherwise(F.lit(""))
    up = up.withColumn("base_name", F.regexp_replace(base, "[^A-Za-z0-9]", "-")).withColumn("_ext", ext)
    not_image = ~F.coalesce(F.col("file_mime").startswith("image/"), F.lit(False))
    too_large = ~F.coalesce(F.col("file_size") <= max_bytes, F.lit(False))
    up = up.withColumn("_fail", F.when(not_image, "not_image").when(too_large, "too_large"))
    groups = up.groupBy("_group").agg(F.count(F.lit(1)).alias("_n"),
                                      F.count_if(F.col("_fail").isNotNull()).alias("_bad"))
    up = up.join(groups, "_group")
    accepted = (F.col("_bad") == 0) & (F.col("_n") <= max_files)
    reason = (F.when(accepted, F.lit(None).cast("string")).when(F.col("_fail").isNotNull(), F.col("_fail"))
              .when(F.col("_n") > max_files, "too_many_files").otherwise("submission_rejected"))
    up = up.withColumn("accepted", accepted).withColumn("reason", reason)
    suffix = F.substring(F.sha2(F.concat_ws("|", F.col("seq").cast("string"), F.col("file_path")), 256), 1, 16)
    up = up.withColumn("stored_name", F.concat(F.col("base_name"), F.lit("-"), suffix, F.col("_ext")))
    report = up.select("seq", "submission_id", "accepted", "reason", "base_name")
    acc = up.filter("accepted").select("seq", "submission_id", "product_id", "stored_name",
                                       "file_mime", "file_size")
    rejected = (up.filter(~F.col("accepted")).groupBy("_group")
                .agg(F.min(F.struct("seq", "reason")).alias("r"), F.first("submission_id").alias("submission_id"))
                .select("submission_id", F.col("r.seq").alias("first_seq"), F.col("r.reason").alias("reason")))
    return ImageManifest(report=report, accepted=acc, rejected_submissions=rejected)


@dataclass(frozen=True)
class ImageChange:
    images: DataFrame
    products: DataFrame
    report: DataFrame


def set_product_image(products: DataFrame, chosen: DataFrame) -> DataFrame:
    """Set ``products.image`` from ``chosen`` (product_id, filename); a null
    filename clears it."""
    c = chosen.select(F.col("product_id").alias("_pid"), F.col("filename").alias("_file"),
                      F.lit(True).alias("_hit"))
    out = products.join(c, products["id"] == c["_pid"], "left")
    return out.select(*[F.when(F.col("_hit"), F.col("_file")).otherwise(products["image"]).alias("image")
                        if col == "image" else products[col] for col in products.columns])


def append_images(manifest: DataFrame, images: DataFrame, products: DataFrame) -> ImageChange:
    """Append accepted uploads (seq, product_id, stored_name) to existing products.

    New images number from the product's highest sort_order + 1 (0 when none
    is set) in seq order, with the product name as alt text.  A product with
    no primary image afterwards promotes its lowest sort_order image (nulls
    first, old before new, then lowest id or seq).
    """
    names = products.select(F.col("id").alias("product_id"), F.col("name").alias("_pname"))
    ups = manifest.filter(F.col("product_id").isNotNull()).join(names, "product_id")
    touched = ups.select("product_id").distinct()
    old = images.join(touched, "product_id", "left_semi")
    top = old.groupBy("product_id").agg(F.max("sort_order").alias("_top"))
    # Uploads are numbered per product in seq order; slices of seq keep a
    # product with very many uploads from landing in one task.
    ups = keyed_position(ups, ["product_id"], F.floor(F.col("seq") / F.lit(SEQ_CHUNK)),
                         [F.col("seq").asc()], name="_n")
    new = (ups.join(top, "product_id", "left")
           .select("product_id", F.concat(F.lit("upload:"), F.col("seq").cast("string")).alias("ref"),
                   F.lit(None).cast("long").alias("id"), F.col("stored_name").alias("filename"),
                   F.col("_pname").alias("alt_text"),
                   (F.coalesce(F.col("_top") + 1, F.lit(0)) + F.col("_n") - 1).cast("int")
                   .alias("sort_order"),
                   F.lit(False).alias("is_primary"), F.lit(1).alias("_new"), F.col("seq").alias("_tie")))
    old_rows = old.select("product_id", F.concat(F.lit("image:"), F.col("id").cast("string")).alias("ref"),
                          "id", "filename", "alt_text", "sort_order", "is_primary",
                          F.lit(0).alias("_new"), F.col("id").alias("_tie"))
    both = old_rows.unionByName(new)
    pick = both.groupBy("product_id").agg(
        F.bool_or(F.coalesce(F.col("is_primary"), F.lit(False))).alias("_has"),
        F.min(F.struct(F.col("sort_order").isNotNull().alias("_nn"), "sort_order", "_new", "_tie",
                       "ref", "filename")).alias("_first"))
    promote = pick.filter(~F.col("_has")).select("product_id", F.col("_first.ref").alias("_promote"),
                                                 F.col("_first.filename").alias("filename"))
    both = both.join(promote.select("product_id", "_promote"), "product_id", "left")
    both = both.withColumn("is_primary", F.when(F.col("ref") == F.col("_promote"), F.lit(True))
                           .otherwise(F.col("is_primary")))
    report = both.select("product_id", "ref", "sort_order", "alt_text", "is_primary")
    untouched = images.join(touched, "product_id", "left_anti").select(
        "id", "product_id", "filename", "alt_text", "sort_order", "is_primary", F.lit(None).cast("long").alias("seq"))
    appended = both.select("id", "product_id", "filename", "alt_text", "sort_order", "is_primary",
                           F.when(F.col("_new") == 1, F.regexp_extract("ref", r"(\d+)$", 1).cast("long"))
                           .alias("seq"))
    table = (untouched.unionByName(appended)
             .withColumn("id", F.coalesce(F.col("id"), F.lit(id_base(images)) + F.col("seq")))
             .drop("seq"))
    return ImageChange(images=table, products=set_product_image(products, promote), report=report)


def delete_images(requests: DataFrame, images: DataFrame, products: DataFrame) -> ImageChange:
    """Delete requested images; where a primary went, promote the remaining
    image with the lowest sort_order (nulls first, then id) or clear the
    product's image when none remains."""
    ids = (requests.filter((F.col("op") == "delete_image") & F.col("image_id").isNotNull())
           .select(F.col("image_id").alias("id")).distinct())
    gone = images.join(ids, "id", "left_semi")
    lost_primary = gone.filter(F.col("is_primary") == F.lit(True)).select("product_id").distinct()
    kept = images.join(ids, "id", "left_anti")
    first = (kept.join(lost_primary, "product_id", "left_semi").groupBy("product_id")
             .agg(F.min(F.struct(F.col("sort_order").isNotNull().alias("_nn"), "sort_order", "id", "filename"))
                  .alias("_f")))
    chosen = lost_primary.join(first, "product_id", "left").select(
        "product_id", F.col("_f.id").alias("_pick"), F.col("_f.filename").alias("filename"))
    kept = kept.join(chosen.select("product_id", "_pick"), "product_id", "left")
    kept = kept.withColumn("is_primary", F.when(F.col("id") == F.col("_pick"), F.lit(True))
                           .otherwise(F.col("is_primary"))).drop("_pick")
    return ImageChange(images=kept, products=set_product_image(products, chosen),
                       report=kept.select(F.col("id").alias("image_id"), "product_id", "is_primary"))


def set_primary_images(requests: DataFrame, images: DataFrame, products: DataFrame) -> ImageChange:
    """Make each product's latest requested image its only primary; requests
    naming unknown images are reported as rejected."""
    req = requests.filter(F.col("op") == "set_primary").select("seq", "image_id")
    owners = images.select(F.col("id").alias("image_id"), "product_id", "filename")
    known = req.join(owners, "image_id")
    latest = known.groupBy("product_id").agg(F.max_by(F.struct("image_id", "filename"), F.col("seq")).alias("w"))
    out = images.join(latest, "product_id", "left")
    out = out.withColumn("is_primary", F.when(F.col("w").isNotNull(), F.col("id") == F.col("w.image_id"))
                         .otherwise(F.col("is_primary"))).drop("w")
    chosen = latest.select("product_id", F.col("w.filename").alias("filename"))
    rejected = req.join(owners, "image_id", "left_anti").select("seq", "image_id")
    return ImageChange(images=out.select(*images.columns), products=set_product_image(products, chosen),
                       report=rejected)


# --------------------------------------------------------------------------- jobs over a folder


def _inputs(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "product_requests"),
            read_table(spark, base_dir, "shop_product_images"),
            read_table(spark, base_dir, "shop_products"))


def run_image_manifest(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    result = image_manifest(read_table(spark, base_dir, "product_requests"))
    return write_tables({"image_manifest": result.accepted, "rejected_submissions": result.rejected_submissions,
                         "image_manifest_report": result.report}, target_dir, (base_dir,))["image_manifest_report"]


def _write_change(change: ImageChange, report: str, base_dir: str, target_dir: str | None) -> dict[str, DataFrame]:
    frames = {"shop_product_images": change.images, "shop_products": change.products, report: change.report}
    return write_tables(frames, target_dir, (base_dir,))


def run_append_images(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    requests, images, products = _inputs(spark, base_dir)
    change = append_images(image_manifest(requests).accepted, images, products)
    return _write_change(change, "append_images_report", base_dir, target_dir)["append_images_report"]


def run_delete_images(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    change = delete_images(*_inputs(spark, base_dir))
    return _write_change(change, "delete_images_report", base_dir, target_dir)["delete_images_report"]


def run_set_primary_images(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    change = set_primary_images(*_inputs(spark, base_dir))
    written = _write_change(change, "rejected_primary_requests", base_dir, target_dir)
    return written["shop_product_images"].select(F.col("id").alias("image_id"), "product_id", "is_primary")
