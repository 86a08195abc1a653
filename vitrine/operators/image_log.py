"""Product galleries after a log of uploads, alt texts, deletions and primary choices, in order.

No gallery is played through request by request.  Its end follows from a few
figures, each an aggregate, so a product with very many requests fills no task:

* Uploads are never deleted, and stored images only ever go.  So an upload's
  ``sort_order`` is the highest one among the images there at the product's
  first upload, plus its number among the product's uploads.
* A primary choice makes all before it irrelevant.  When a primary image goes,
  the first one left takes its place, and so on: in the end that is the first
  of all images left.  Uploads come last in that order, as their numbers are highest.
* Without a choice, stored flags stay as they are, and the first image left
  becomes primary too if a primary one was deleted, or if there was none and
  something was uploaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.images import SEQ_CHUNK, ImageChange, set_product_image
from vitrine.operators.ordering import id_base, keyed_position
from vitrine.session import cut_lineage


def name_at(moments: DataFrame, renames: DataFrame) -> DataFrame:
    """Add ``new_name``: the name that ``product_id`` was last given before ``at``, or null.

    ``renames`` has ``product_id``, ``at`` and ``name``.  Slices of time keep
    a product with very many rows from landing in one task.
    """
    rows = moments.withColumn("_rename", F.lit(None).cast("struct<at:long,name:string>")).unionByName(
        renames.select("product_id", "at", F.struct("at", "name").alias("_rename")), allowMissingColumns=True)
    rows = rows.withColumn("_slice", F.floor(F.col("at") / F.lit(SEQ_CHUNK)))
    within = Window.partitionBy("product_id", "_slice").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = rows.groupBy("product_id", "_slice").agg(F.max("_rename").alias("_last"))
    before = Window.partitionBy("product_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("product_id", "_slice", F.max("_last").over(before).alias("_earlier"))
    rows = rows.withColumn("_seen", F.max("_rename").over(within)).filter("_rename is null").join(slices, ["product_id", "_slice"])
    return rows.select(*moments.columns, F.coalesce("_seen", "_earlier")["name"].alias("new_name"))


def apply_image_log(requests: DataFrame, uploads: DataFrame, renames: DataFrame, images: DataFrame, products: DataFrame) -> ImageChange:
    """Apply accepted image requests to the stored ``images`` in seq order.

    ``requests`` has ``seq``, ``op``, ``image_id`` and ``alt_text``; requests
    for images deleted earlier do nothing.  ``uploads`` has ``seq``,
    ``product_id``, ``stored_name`` and ``at``, the seq after which the image
    is there.  An upload's alt text is the product's name at that moment: the
    one in ``products``, or the last of ``renames`` (``product_id``, ``at``,
    ``name``) before.  The report names stored images by id and uploads by seq.
    """
    by_image = requests.groupBy("image_id").agg(
        F.min(F.when(F.col("op") == "delete_image", F.col("seq"))).alias("gone_at"),
        F.max_by(F.struct("alt_text"), F.when(F.col("op") == "set_alt", F.col("seq"))).alias("alt"))
    stored = cut_lineage(images.join(by_image, F.col("id") == F.col("image_id"), "left").drop("image_id"))
    chosen = (requests.filter("op = 'set_primary'").select("seq", F.col("image_id").alias("id")).join(stored, "id")
              .filter("gone_at is null or seq < gone_at").groupBy("product_id")
              .agg(F.max_by(F.struct("id", "filename", "gone_at"), F.col("seq")).alias("choice")))

    # Uploads: numbered by the moment from which they are there.
    moments = uploads.select("seq", "product_id", "stored_name", "at")
    moments = keyed_position(moments, ["product_id"], F.floor(F.col("at") / F.lit(SEQ_CHUNK)), [F.col("at"), F.col("seq")], "number")
    first = uploads.groupBy("product_id").agg(F.min("at").alias("first_at"))
    top = (stored.join(first, "product_id").filter("gone_at is null or gone_at > first_at")
           .groupBy("product_id").agg(F.max("sort_order").alias("top")))
    names = products.select(F.col("id").alias("product_id"), "name")
    base = id_base(images)
    added = name_at(moments, renames).join(names, "product_id").join(top, "product_id", "left").select(
        (F.lit(base) + F.col("seq")).alias("id"), "product_id", F.col("stored_name").alias("filename"),
        F.coalesce("new_name", "name").alias("alt_text"), (F.coalesce(F.col("top") + 1, F.lit(0)) + F.col("number") - 1).cast("int").alias("sort_order"),
        F.lit(False).alias("is_primary"), F.concat(F.lit("upload:"), "seq").alias("ref"), F.lit(1).alias("later"))
    left = stored.filter("gone_at is null").select(
        "id", "product_id", "filename", F.when(F.col("alt").isNotNull(), F.col("alt.alt_text")).otherwise(F.col("alt_text")).alias("alt_text"),
        "sort_order", "is_primary", F.concat(F.lit("image:"), "id").alias("ref"), F.lit(0).alias("later"))
    rows = cut_lineage(left.unionByName(added))

    # Which image has become primary, for products where that can have changed.
    flags = stored.groupBy("product_id").agg(
        F.coalesce(F.bool_or("is_primary"), F.lit(False)).alias("had"),
        F.coalesce(F.bool_or(F.col("is_primary") & F.col("gone_at").isNotNull()), F.lit(False)).alias("lost"))
    foremost = rows.groupBy("product_id").agg(
        F.min(F.struct(F.col("sort_order").isNotNull().alias("numbered"), "sort_order", "later", "id", "filename")).alias("first"))
    # A choice that is there at the end stays; in all other cases the first image left takes over.
    lasting = F.col("choice").isNotNull() & F.col("choice.gone_at").isNull()
    pick = lambda field: F.when(lasting, F.col("choice")[field]).otherwise(F.col("first")[field]).alias(field)
    changed = (flags.join(first, "product_id", "full").join(chosen, "product_id", "left").join(foremost, "product_id", "left")
               .filter("choice is not null or lost or first_at is not null and not coalesce(had, false)")
               .select("product_id", F.col("choice").isNotNull().alias("reset"), pick("id"), pick("filename")))
    changed = cut_lineage(changed)
    marks = changed.select("product_id", "reset", F.col("id").alias("primary_id"))
    rows = rows.join(marks, "product_id", "left").withColumn(
        "is_primary", F.when(F.col("id") == F.col("primary_id"), True).when(F.col("reset"), False).otherwise(F.col("is_primary")))
    return ImageChange(images=rows.select(*images.columns), products=set_product_image(products, changed),
                       report=rows.select("ref", "product_id", "sort_order", "alt_text", "is_primary"))
