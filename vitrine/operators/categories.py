"""Category jobs: creation forms, edits, deletions and subcategory loads."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.text import empty_to_null, is_blank, slugify
from vitrine.operators.ordering import bounded_broadcast, id_base
from vitrine.operators.slugs import slug_clashes
from vitrine.session import cut_lineage
from vitrine.sources.shop import read_table, write_tables


@dataclass(frozen=True)
class CategoryImport:
    report: DataFrame
    categories: DataFrame


def import_categories(categories: DataFrame, batch: DataFrame) -> CategoryImport:
    """Create categories from forms (seq, name, slug, description).

    An empty slug is derived from the name by the slug rule (no dash
    collapsing); an empty description becomes null.  A form is rejected when
    its slug is taken in the table or by an accepted lower seq.  Accepted
    rows are inserted as active with ids ``max(id) + seq``.
    """
    forms = batch.withColumn("slug", F.when(is_blank("slug"), slugify("name")).otherwise(F.col("slug"))) \
        .withColumn("description", empty_to_null("description"))
    taken = bounded_broadcast(categories.select(F.col("slug").alias("_s")).distinct()
                              .withColumn("_taken", F.lit(True)))
    forms = forms.join(taken, forms["slug"] == taken["_s"], "left") \
        .withColumn("_free", F.col("_taken").isNull()).drop("_s", "_taken")
    winners = forms.filter("_free").groupBy("slug").agg(F.min("seq").alias("_winner"))
    forms = forms.join(winners, "slug", "left")
    accepted = F.col("_free") & (F.col("_winner") == F.col("seq"))
    forms = forms.withColumn("accepted", F.coalesce(accepted, F.lit(False)))
    base = id_base(categories)
    new_rows = (forms.filter("accepted")
                .select((F.lit(base) + F.col("seq")).alias("id"), "name", "slug", "description",
                        F.lit(True).alias("active")))
    table = categories.unionByName(new_rows, allowMissingColumns=True)
    return CategoryImport(report=forms.select("seq", "slug", "accepted"), categories=table)


def update_categories(categories: DataFrame, batch: DataFrame) -> DataFrame:
    """Overwrite name, slug, description and active (true for any non-empty
    string) by id from edit forms (seq, id, name, slug, description, active);
    the latest form per id wins, unknown ids change nothing, slugs are not
    derived, and an empty description becomes null."""
    latest = batch.groupBy(F.col("id").alias("_id")).agg(
        F.max_by(F.struct("name", "slug", empty_to_null("description").alias("description"),
                          F.coalesce(F.col("active") != "", F.lit(False)).alias("active")),
                 F.col("seq")).alias("f"))
    out = categories.join(latest, categories["id"] == latest["_id"], "left")
    hit = F.col("f").isNotNull()
    cols = [F.when(hit, F.col(f"f.{c}")).otherwise(categories[c]).alias(c)
            if c in ("name", "slug", "description", "active") else categories[c]
            for c in categories.columns]
    return out.select(*cols, hit.alias("changed"))


@dataclass(frozen=True)
class CategoryDeletion:
    report: DataFrame
    categories: DataFrame


def delete_unused_categories(categories: DataFrame, links: DataFrame, ids: DataFrame) -> CategoryDeletion:
    """Decide deletions of the categories in ``ids`` (column ``category_id``).

    Refused with 'has_products' when any link names the category (even for an
    inactive or missing product), else 'has_children' when another category
    (not the category itself) names it as parent.  Returns the report and the table without the
    deleted rows.
    """
    used = links.select("category_id").distinct().withColumn("_used", F.lit(True))
    parents = (categories.filter(F.col("parent_id").isNotNull() & (F.col("parent_id") != F.col("id")))
               .select(F.col("parent_id").alias("category_id")).distinct()
               .withColumn("_parent", F.lit(True)))
    asked = categories.select(F.col("id").alias("category_id")).join(ids.select("category_id"),
                                                                     "category_id", "left_semi")
    rows = asked.join(used, "category_id", "left").join(parents, "category_id", "left")
    reason = F.when(F.col("_used"), "has_products").when(F.col("_parent"), "has_children")
    report = rows.select("category_id", reason.isNull().alias("deletable"), reason.alias("reason"))
    gone = report.filter("deletable").select(F.col("category_id").alias("id"))
    return CategoryDeletion(report=report, categories=categories.join(gone, "id", "left_anti"))


def load_subcategories(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert child categories (seq, name, slug, parent_slug).

    In seq order a row is inserted when its slug is absent from the target
    and from rows inserted before it; its parent is the target row with
    slug ``parent_slug`` (null when none).  Returns every category after the
    insert: id, slug, name, parent_id, parent_slug, inserted.
    """
    fresh = batch.join(target.select("slug"), "slug", "left_anti")
    firsts = fresh.groupBy("slug").agg(F.min("seq").alias("seq"))
    fresh = fresh.join(firsts, ["slug", "seq"], "left_semi")
    parents = bounded_broadcast(target.select(F.col("id").alias("parent_id"),
                                              F.col("slug").alias("_pslug")))
    fresh = fresh.join(parents, fresh["parent_slug"] == parents["_pslug"], "left")
    base = id_base(target)
    new = fresh.select(
        (F.lit(base) + F.col("seq")).alias("id"), "slug", "name", "parent_id",
        F.col("_pslug").alias("parent_slug"), F.lit(True).alias("inserted"))
    by_id = bounded_broadcast(target.select(F.col("id").alias("_tid"), F.col("slug").alias("_tslug")))
    old = target.join(by_id, target["parent_id"] == by_id["_tid"], "left").select(
        "id", "slug", "name", "parent_id", F.col("_tslug").alias("parent_slug"),
        F.lit(False).alias("inserted"))
    return old.unionByName(new)


@dataclass(frozen=True)
class CategoryLog:
    categories: DataFrame
    rejected: DataFrame
    report: DataFrame


def apply_category_requests(requests: DataFrame, categories: DataFrame, links: DataFrame) -> CategoryLog:
    """Apply a log of category creations, edits and deletions in seq order.

    Refused requests get the first reason that applies: unknown_category,
    missing_name, missing_slug (creations derive an empty slug from the name),
    duplicate_slug, has_products or has_children for deletions, unknown_op.
    Apart from slugs given by earlier requests, checks use the tables as they
    were before the log.  A deletion is final, whatever edits follow.  The
    report has one row for each remaining category, whose ``ref`` names its id
    or the request that created it.
    """
    op = F.col("op")
    is_form = op.isin("create", "update")
    known = categories.select(F.col("id").alias("category_id"), F.lit(True).alias("_known"))
    kept_for = delete_unused_categories(categories, links, requests.filter(op == "delete")).report.select(
        "category_id", F.col("reason").alias("_kept_for"))
    rows = requests.join(known, "category_id", "left").join(kept_for, "category_id", "left").withColumns({
        "slug": F.when((op == "create") & is_blank("slug"), slugify("name")).otherwise(F.col("slug")),
        "ref": F.when(op == "create", F.concat(F.lit("request:"), "seq")).otherwise(F.concat(F.lit("category:"), "category_id"))})
    rows = rows.withColumn("_early", F.when(op.isin("update", "delete") & F.col("_known").isNull(), "unknown_category")
                           .when(is_form & is_blank("name"), "missing_name").when(is_form & is_blank("slug"), "missing_slug"))
    stored = categories.select("slug", F.concat(F.lit("category:"), "id").alias("ref"))
    rows = slug_clashes(rows, stored, is_form & F.col("_early").isNull())
    reason = F.coalesce("_early", F.when(is_form & F.col("clash"), "duplicate_slug"), F.when(op == "delete", F.col("_kept_for")),
                        F.when(~op.isin("create", "update", "delete"), "unknown_op"))
    rows = cut_lineage(rows.select("seq", "op", "category_id", "name", "slug", "description", "active", reason.alias("reason")))

    accepted = rows.filter("reason is null")
    edited = update_categories(categories, accepted.filter(op == "update").withColumnRenamed("category_id", "id")).drop("changed")
    gone = accepted.filter(op == "delete").select(F.col("category_id").alias("id"))
    base = id_base(categories)
    created = accepted.filter(op == "create").select((F.lit(base) + F.col("seq")).alias("id"), "name", "slug",
                                                     empty_to_null("description").alias("description"), F.lit(True).alias("active"))
    table = edited.join(gone, "id", "left_anti").unionByName(created, allowMissingColumns=True)
    ref = F.when(F.col("id") > base, F.concat(F.lit("request:"), F.col("id") - base)).otherwise(F.concat(F.lit("category:"), "id"))
    return CategoryLog(categories=table, rejected=rows.filter("reason is not null").select("seq", "op", "reason"),
                       report=table.select(ref.alias("ref"), "name", "slug", "description", "active"))


def run_apply_category_requests(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    result = apply_category_requests(*(read_table(spark, base_dir, name) for name in (
        "category_requests", "shop_categories", "shop_product_categories")))
    return write_tables({"shop_categories": result.categories, "rejected_category_requests": result.rejected,
                         "apply_category_requests_report": result.report}, target_dir, (base_dir,))["apply_category_requests_report"]
