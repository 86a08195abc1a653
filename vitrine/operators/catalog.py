"""Catalog jobs: prices, cards, stock tiers, search, listings, facets and shelves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.pricing import discount_percent, installment_price, pix_price
from vitrine.functions.text import ASCII_LOWER, ASCII_UPPER, cut_text, like_contains_regex
from vitrine.operators.ordering import bounded_broadcast, global_position
from vitrine.sources.shop import Shop, load_shop, read_table

def newest() -> list[Column]:
    """Newest first, undated last, then id."""
    return [F.col("created_at").desc_nulls_last(), F.col("id").asc()]


def active(products: DataFrame) -> DataFrame:
    """Products whose ``active`` flag is true (null is not active)."""
    return products.filter(F.col("active") == F.lit(True))


def categories_side(categories: DataFrame) -> DataFrame:
    """The category table as a join side; broadcast when provably small."""
    return bounded_broadcast(categories)


# --------------------------------------------------------------------------- prices


def price_list(products: DataFrame, integer_division: bool = False) -> DataFrame:
    """Discount, six-instalment and instant-payment prices of every product."""
    return products.select(
        F.col("id").alias("product_id"), "price", "compare_price",
        discount_percent(integer_division=integer_division).alias("discount_percent"),
        installment_price().alias("installment_price"),
        pix_price().alias("pix_price"))


def product_cards(products: DataFrame, description_limit: int = 100) -> DataFrame:
    """One badge per product by priority, and a description cut for cards."""
    stock = F.col("stock")
    badge = (F.when(stock.isNull() | (stock <= 0), F.lit("sold_out"))
             .when(discount_percent() > 0, F.lit("discount"))
             .when(F.col("price") == 0, F.lit("free")))
    return products.select(F.col("id").alias("product_id"), badge.alias("badge"),
                           cut_text("description", description_limit).alias("short_description"))


def stock_report(products: DataFrame) -> DataFrame:
    """The four stock tierings used by storefront, cart, admin list and dashboard.

    Null stock counts as below every threshold but never equals zero.
    """
    s = F.col("stock")
    storefront = (F.when(s.isNull() | (s <= 0), "out").when(s == 1, "last")
                  .when(s <= 3, "few").otherwise("ok"))
    cart = F.when(s.isNull() | (s <= 1), "last").when(s <= 5, "few").otherwise("ok")
    admin = F.when(s == 0, "out").when(s.isNull() | (s <= 5), "low").otherwise("ok")
    dashboard = F.when(s == 0, "danger").when(s.isNull() | (s <= 2), "warning").otherwise("ok")
    return products.select(F.col("id").alias("product_id"), "stock",
                           storefront.alias("storefront_tier"), cart.alias("cart_tier"),
                           admin.alias("admin_tier"), dashboard.alias("dashboard_tier"))


# --------------------------------------------------------------------------- search

SEARCH_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)), T.StructField("discount_percent", T.IntegerType()),
    T.StructField("position", T.LongType())])


def search_products(products: DataFrame, q: str) -> DataFrame:
    """Active products whose name, description or slug is LIKE '%q%'.

    '%' and '_' in ``q`` are wildcards and backslash is literal; only ASCII
    letters compare without case.  Fewer than two characters find nothing.
    Ranked by name, then id.
    """
    if q is None or len(q) < 2:
        return products.sparkSession.createDataFrame([], SEARCH_SCHEMA)
    pattern = like_contains_regex(q.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER)))

    def hit(col: str) -> Column:
        return F.coalesce(F.translate(F.col(col), ASCII_UPPER, ASCII_LOWER).rlike(pattern),
                          F.lit(False))

    found = (active(products).filter(hit("name") | hit("description") | hit("slug"))
             .select("id", "name", "price", discount_percent().alias("discount_percent")))
    ranked = global_position(found, [F.col("name").asc(), F.col("id").asc()])
    return ranked.select(F.col("id").alias("product_id"), "name", "price", "discount_percent",
                         "position")


def search_articles(articles: DataFrame, term: str = "data", cols=("text",),
                    key: str = "doc_id") -> DataFrame:
    """Help-article filter: rows whose lower-cased, space-joined text columns
    contain the lower-cased term as a literal substring.  An empty term keeps
    every row; null text never matches a non-empty term."""
    if term == "":
        return articles.select(key)
    text = F.lower(F.concat_ws(" ", *[F.col(c) for c in cols])) if len(cols) > 1 else F.lower(F.col(cols[0]))
    # Both sides are lower-cased by Spark, so they follow the same Unicode rules.
    return articles.filter(F.coalesce(text.contains(F.lower(F.lit(term))), F.lit(False))).select(key)


# --------------------------------------------------------------------------- listing


def _first_category(links: DataFrame, categories: DataFrame) -> DataFrame:
    """Per product, its linked existing category with the lowest id."""
    cats = categories_side(categories.select(F.col("id").alias("category_id"),
                                             F.col("name").alias("category_name"),
                                             F.col("slug").alias("category_slug")))
    return (links.join(cats, "category_id")
            .groupBy("product_id")
            .agg(F.min(F.struct("category_id", "category_name", "category_slug")).alias("c"))
            .select("product_id", "c.category_id", "c.category_name", "c.category_slug"))


def catalog_listing(shop: Shop, category: str | None = None) -> DataFrame:
    """Active products with discount and one representative category.

    Without ``category`` every active product appears with its lowest-id
    linked category (or none).  With a slug, only products linked to a
    category of that slug appear, shown with that category.
    """
    links = shop.product_categories.select("product_id", "category_id")
    cats = shop.categories
    if category is not None:
        cats = cats.filter(F.col("slug") == F.lit(category))
    chosen = _first_category(links, cats)
    how = "left" if category is None else "inner"
    prods = active(shop.products).select(
        F.col("id").alias("product_id"), "name", "slug", "price", "compare_price",
        discount_percent().alias("discount_percent"), "created_at", "featured")
    return prods.join(chosen, "product_id", how)


LISTING_COLUMNS = ("product_id", "name", "slug", "price", "compare_price", "discount_percent",
                   "created_at", "category_id", "category_name", "category_slug")


def catalog_sort_order(sort: str) -> list[Column]:
    """Sort keys of the catalog page; nulls sort as the smallest value."""
    newest = [F.col("created_at").desc_nulls_last()]
    keys = {
        "price_asc": [F.col("price").asc_nulls_first()],
        "price_desc": [F.col("price").desc_nulls_last()],
        "name_asc": [F.col("name").asc_nulls_first()],
        "featured": [F.col("featured").desc_nulls_last(), *newest],
    }.get(sort, newest)
    return [*keys, F.col("product_id").asc()]


def catalog_page(shop: Shop, category: str | None = "promocoes", sort: str = "price_asc",
                 page: int = 1, size: int = 12) -> DataFrame:
    """One page of the listing.  A page below 1 counts as 1.

    Only the first ``page * size`` rows are ever sorted: Spark keeps a
    per-partition top-k and merges them, with no full sort of the listing.
    """
    page = max(int(page or 1), 1)
    order = catalog_sort_order(sort)
    skip = (page - 1) * size
    rows = catalog_listing(shop, category).orderBy(*order).offset(skip).limit(size)
    w = Window.orderBy(*order)
    return rows.select((F.row_number().over(w) + F.lit(skip)).cast("long").alias("position"),
                       "product_id", "name", "price", "discount_percent", "category_slug")


def listing_totals(listing: DataFrame, page: int = 1, size: int = 12,
                   key: str = "product_id") -> DataFrame:
    """Total distinct items, page count and neighbouring pages of a listing."""
    page = max(int(page or 1), 1)
    total = F.count_distinct(F.col(key))
    out = listing.agg(total.alias("total"))
    pages = F.ceil(F.col("total") / F.lit(size)).cast("long")
    out = out.withColumn("pages", pages)
    has_next = F.lit(page) < F.col("pages")
    has_prev = F.lit(page > 1)
    return out.select(
        "total", "pages", has_next.alias("has_next"), has_prev.alias("has_prev"),
        F.when(has_next, F.lit(page + 1)).cast("int").alias("next_page"),
        F.when(has_prev, F.lit(page - 1)).cast("int").alias("prev_page"))


# --------------------------------------------------------------------------- categories


def _by_name(id_col: str) -> Column:
    """Position by name in binary order, then id.  Used on the category
    table only, whose size is bounded; the window needs no partition key."""
    return F.row_number().over(Window.orderBy(F.col("name").asc(), F.col(id_col).asc())).cast("long")


def _active_links(shop: Shop) -> DataFrame:
    act = active(shop.products).select(F.col("id").alias("product_id"))
    return shop.product_categories.select("product_id", "category_id").join(act, "product_id",
                                                                            "left_semi")


def category_facets(shop: Shop) -> DataFrame:
    """Distinct active products per active category, zeros kept, by name.

    The count is aggregated at category grain before meeting the category
    table; the distinct step dedups (category, product) pairs map-side, so a
    category holding most links is not gathered in one task.
    """
    counts = (_active_links(shop).groupBy("category_id")
              .agg(F.count_distinct("product_id").alias("product_count")))
    cats = shop.categories.filter(F.col("active") == F.lit(True)).select(
        F.col("id").alias("category_id"), "name", "slug")
    out = cats.join(counts, "category_id", "left").withColumn(
        "product_count", F.coalesce("product_count", F.lit(0)).cast("long"))
    return out.select("category_id", "name", "slug", "product_count",
                      _by_name("category_id").alias("position"))


def approx_category_facets(shop: Shop, relative_sd: float = 0.01) -> DataFrame:
    """As :func:`category_facets` with a HyperLogLog++ count.

    With ``relative_sd = 0.01`` the count is mergeable from partial sketches
    and stays well within 5% of the exact value; categories with no active
    product get exactly 0.
    """
    counts = (_active_links(shop).groupBy("category_id")
              .agg(F.approx_count_distinct("product_id", relative_sd).alias("n")))
    cats = shop.categories.filter(F.col("active") == F.lit(True)).select(
        F.col("id").alias("category_id"))
    return cats.join(counts, "category_id", "left").select(
        "category_id", F.coalesce(F.col("n"), F.lit(0)).cast("double").alias("approx_product_count"))


def category_usage(shop: Shop, description_limit: int = 50) -> DataFrame:
    """Links per category (any product state, even missing products),
    deletability and a shortened description, by name."""
    counts = shop.product_categories.groupBy("category_id").agg(F.count(F.lit(1)).alias("link_count"))
    cats = shop.categories.select(F.col("id").alias("category_id"), "name", "description")
    out = cats.join(counts, "category_id", "left").withColumn(
        "link_count", F.coalesce("link_count", F.lit(0)).cast("long"))
    return out.select("category_id", "name", "link_count",
                      (F.col("link_count") == 0).alias("deletable"),
                      cut_text("description", description_limit).alias("short_description"),
                      _by_name("category_id").alias("position"))


def category_directory(categories: DataFrame) -> DataFrame:
    """All categories, inactive included, by name then id."""
    return categories.select(_by_name("id").alias("position"),
                             F.col("id").alias("category_id"), "name", "slug", "active",
                             "parent_id")


ADMIN_PAGE_SIZE = 20


def page_filter(ranked: DataFrame, page: int | None, size: int = ADMIN_PAGE_SIZE) -> DataFrame:
    """Rows of page ``page`` (positions size*(page-1)+1 .. size*page); all
    rows when ``page`` is None.  A page below 1 counts as 1."""
    if page is None:
        return ranked
    page = max(int(page), 1)
    return ranked.filter(F.col("position").between((page - 1) * size + 1, page * size))


def admin_product_list(shop: Shop, page: int | None = None) -> DataFrame:
    """Every product with its category names joined by ',' (binary name
    order, then id; null when none), newest first.  ``page`` keeps one admin
    page of 20 rows."""
    cats = categories_side(shop.categories.select(F.col("id").alias("category_id"), "name"))
    names = (shop.product_categories.join(cats, "category_id")
             .groupBy("product_id")
             .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("name", "category_id"))),
                                           lambda s: s["name"]), ",").alias("category_names")))
    prods = shop.products.select("id", "name", "created_at")
    ranked = page_filter(global_position(prods, newest()), page)
    return ranked.join(names, ranked["id"] == names["product_id"], "left").select(
        ranked["id"].alias("product_id"), "name", "category_names", "position")


def product_category_list(shop: Shop) -> DataFrame:
    """Every existing category of every product; the lowest id is the breadcrumb."""
    cats = categories_side(shop.categories.select(F.col("id").alias("category_id"), "name", "slug"))
    rows = shop.product_categories.select("product_id", "category_id").join(cats, "category_id")
    first = F.min("category_id").over(Window.partitionBy("product_id"))
    return rows.select("product_id", "category_id", "name", "slug",
                       (F.col("category_id") == first).alias("is_breadcrumb"))


# --------------------------------------------------------------------------- variants


def variant_groups(variants: DataFrame) -> DataFrame:
    """Active variants grouped by product and exact option name, ordered by
    value then id; the first is the default choice."""
    act = variants.filter(F.col("active") == F.lit(True))
    grouped = act.groupBy("product_id", F.col("name").alias("option_name")).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("value", "id"))), lambda s: s["id"])
        .alias("variant_ids"))
    return grouped.select("product_id", "option_name", "variant_ids",
                          F.col("variant_ids")[0].alias("default_variant_id"))


def variant_list(shop: Shop) -> DataFrame:
    """Active variants of existing products, addressed by product slug."""
    act = shop.variants.filter(F.col("active") == F.lit(True))
    prods = shop.products.select(F.col("id").alias("product_id"), F.col("slug").alias("product_slug"))
    rows = act.join(prods, "product_id")
    w = Window.partitionBy("product_id").orderBy("name", "value", "id")
    return rows.select("product_slug", F.row_number().over(w).alias("position"),
                       F.col("id").alias("variant_id"), "name", "value", "price_adjustment", "stock")


# --------------------------------------------------------------------------- lookups


def lookup_keys(table: DataFrame, keys: DataFrame, on: str, key: str | None = None,
                active_only: bool = False) -> DataFrame:
    """Resolve a table of keys against ``table`` by column ``on`` (an id, a
    slug or an e-mail) and flag the misses.

    Every row of ``keys`` (column ``key``, default ``on``) is kept once per
    match, with the matched row's columns prefixed ``row_`` and ``found``.
    With ``active_only`` an inactive row counts as a miss.
    """
    key = key or on
    rows = table.filter(F.col("active") == F.lit(True)) if active_only else table
    rows = rows.select(*[F.col(c).alias(f"row_{c}") for c in rows.columns])
    out = keys.join(rows, keys[key] == rows[f"row_{on}"], "left")
    return out.withColumn("found", rows[f"row_{on}"].isNotNull())



def lookup_rows(products: DataFrame, references: Sequence[DataFrame], key: str = "product_id") -> DataFrame:
    """Resolve every distinct referenced id against the catalog and flag misses."""
    keys = None
    for ref in references:
        part = ref.select(F.col(key)).filter(F.col(key).isNotNull())
        keys = part if keys is None else keys.unionByName(part)
    keys = keys.distinct()
    prods = products.select(F.col("id").alias(key), F.col("active").alias("_active"),
                            F.col("slug").alias("_slug"), F.lit(True).alias("_found"))
    out = keys.join(prods, key, "left")
    return out.select(key, F.coalesce("_found", F.lit(False)).alias("found"),
                      F.col("_active").alias("active"), F.col("_slug").alias("slug"))


# --------------------------------------------------------------------------- shelves


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based int ``position``.

    ``orderBy().limit()`` plans as a per-partition top-k merged once, so the
    window that numbers the rows sees at most ``k`` rows.
    """
    rows = df.orderBy(*order).limit(k)
    return rows.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def _shelf_products(products: DataFrame) -> DataFrame:
    return active(products).select("id", "name", "price", "stock", "featured", "created_at",
                                   discount_percent().alias("discount_percent"))


def featured_products(products: DataFrame, k: int = 12) -> DataFrame:
    rows = _shelf_products(products).filter((F.col("featured") == F.lit(True)) & (F.col("stock") > 0))
    return top_k(rows, newest(), k).select("position", F.col("id").alias("product_id"), "name",
                                         "price", "discount_percent")


def new_arrivals(products: DataFrame, k: int = 8) -> DataFrame:
    rows = _shelf_products(products).filter(F.col("stock") > 0)
    return top_k(rows, newest(), k).select("position", F.col("id").alias("product_id"), "name",
                                         "price", "discount_percent")


def best_sellers_by_stock(products: DataFrame, k: int = 8) -> DataFrame:
    """In-stock active products with the least stock left; sales are not read."""
    rows = _shelf_products(products).filter(F.col("stock") > 0)
    order = [F.col("stock").asc(), *newest()]
    return top_k(rows, order, k).select("position", F.col("id").alias("product_id"), "name",
                                        "stock", "discount_percent")


def _category_ids(shop: Shop, slugs: Sequence[str]) -> DataFrame:
    return categories_side(shop.categories.filter(F.col("slug").isin(*slugs))
                           .select(F.col("id").alias("category_id"), F.col("slug").alias("category_slug")))


def category_shelf(shop: Shop, slug: str = "ghibli", k: int = 6) -> DataFrame:
    """Newest active products of one category (stock and category state ignored)."""
    linked = shop.product_categories.join(_category_ids(shop, [slug]), "category_id") \
        .select(F.col("product_id").alias("id"))
    rows = _shelf_products(shop.products).join(linked, "id", "left_semi")
    return top_k(rows, newest(), k).select("position", F.col("id").alias("product_id"), "name",
                                         "price", "discount_percent")


def multi_category_shelf(shop: Shop, slugs: Sequence[str] = ("ghibli", "sanrio", "pokemon"),
                         k: int = 4) -> DataFrame:
    """Newest (product, category) pairs over several categories; a product
    linked to two of them can take two positions."""
    pairs = shop.product_categories.join(_category_ids(shop, slugs), "category_id")
    rows = _shelf_products(shop.products).join(pairs, F.col("id") == F.col("product_id"))
    order = [F.col("created_at").desc_nulls_last(), F.col("id").asc(), F.col("category_id").asc()]
    return top_k(rows, order, k).select("position", F.col("id").alias("product_id"),
                                        "category_slug", "discount_percent")


def low_stock(products: DataFrame, threshold: int = 5, k: int = 10) -> DataFrame:
    rows = active(products).filter(F.col("stock") <= threshold)
    return top_k(rows, [F.col("stock").asc(), F.col("id").asc()], k).select(
        "position", F.col("id").alias("product_id"), "name", "stock")


def storefront_home(shop: Shop) -> DataFrame:
    """The five home-page shelves over one snapshot, one row per entry."""
    shelves = {
        "featured": featured_products(shop.products),
        "new": new_arrivals(shop.products),
        "best": best_sellers_by_stock(shop.products),
        "category": category_shelf(shop),
        "multi": multi_category_shelf(shop),
    }
    out = None
    for name, df in shelves.items():
        part = df.select(F.lit(name).alias("shelf"), "position", "product_id", "discount_percent")
        out = part if out is None else out.unionByName(part)
    return out


# --------------------------------------------------------------------------- jobs over a folder


def run_price_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_list(read_table(spark, base_dir, "shop_products"))


def run_product_cards(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_cards(read_table(spark, base_dir, "shop_products"))


def run_stock_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return stock_report(read_table(spark, base_dir, "shop_products"))


def run_search_products(spark: SparkSession, base_dir: str, q: str = "totoro") -> DataFrame:
    return search_products(read_table(spark, base_dir, "shop_products"), q)


def run_search_articles(spark: SparkSession, base_dir: str, term: str = "data") -> DataFrame:
    return search_articles(read_table(spark, base_dir, "documents"), term)


def run_catalog_listing(spark: SparkSession, base_dir: str, category: str | None = None) -> DataFrame:
    return catalog_listing(load_shop(spark, base_dir), category).select(*LISTING_COLUMNS)


def run_catalog_page(spark: SparkSession, base_dir: str) -> DataFrame:
    return catalog_page(load_shop(spark, base_dir))


def run_listing_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return listing_totals(catalog_listing(load_shop(spark, base_dir)))


def run_category_facets(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_facets(load_shop(spark, base_dir))


def run_approx_category_facets(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_category_facets(load_shop(spark, base_dir))


def run_category_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_usage(load_shop(spark, base_dir))


def run_category_directory(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_directory(read_table(spark, base_dir, "shop_categories"))


def run_admin_product_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return admin_product_list(load_shop(spark, base_dir))


def run_product_category_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return product_category_list(load_shop(spark, base_dir))


def run_variant_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return variant_groups(read_table(spark, base_dir, "shop_product_variants"))


def run_variant_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return variant_list(load_shop(spark, base_dir))


def run_lookup_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return lookup_rows(read_table(spark, base_dir, "shop_products"),
                       [read_table(spark, base_dir, "shop_order_items"),
                        read_table(spark, base_dir, "cart_events")])


def run_featured_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return featured_products(read_table(spark, base_dir, "shop_products"))


def run_new_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return new_arrivals(read_table(spark, base_dir, "shop_products"))


def run_best_sellers_by_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_sellers_by_stock(read_table(spark, base_dir, "shop_products"))


def run_category_shelf(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_shelf(load_shop(spark, base_dir))


def run_multi_category_shelf(spark: SparkSession, base_dir: str) -> DataFrame:
    return multi_category_shelf(load_shop(spark, base_dir))


def run_low_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return low_stock(read_table(spark, base_dir, "shop_products"))


def run_storefront_home(spark: SparkSession, base_dir: str) -> DataFrame:
    return storefront_home(load_shop(spark, base_dir))
