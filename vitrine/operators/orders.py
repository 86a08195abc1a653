"""Order jobs: headers, lines, labelled exports, milestones, lists and KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import utc
from vitrine.functions.labels import (GUEST_NAME, ORDER_STATUS_LABELS, PAYMENT_STATUS_LABELS,
                                      label, money_text)
from vitrine.functions.text import empty_to_null
from vitrine.operators.catalog import low_stock, newest, page_filter, top_k
from vitrine.operators.ordering import global_position, keyed_position, left_join_nullable, time_chunk
from vitrine.sources.shop import Shop, load_shop

# Orders of one customer are ranked in 30-day slices, so a heavy buyer is
# ranked by many tasks.
HISTORY_CHUNK_SECONDS = 30 * 24 * 3600


def _users(shop: Shop) -> DataFrame:
    return shop.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"),
                             F.col("email").alias("user_email"), F.col("phone").alias("user_phone"))


def items_per_order(order_items: DataFrame) -> DataFrame:
    """Item rows (lines, not units) per order, aggregated before any join."""
    return order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("items_count"))


def _join_users(orders: DataFrame, users: DataFrame, order_id: str) -> DataFrame:
    """Add the ordering users' columns.  Guest orders have no user id, and spread over all tasks."""
    named = users.withColumnRenamed("user_id", "_user_id")
    return left_join_nullable(orders, named, "user_id", "_user_id", salt=order_id).drop("_user_id")


def order_headers(shop: Shop) -> DataFrame:
    """Orders with the ordering user's name, e-mail and phone; guests kept."""
    orders = shop.orders.select(F.col("id").alias("order_id"), "user_id", "order_number", "status",
                                "total", "created_at")
    return _join_users(orders, _users(shop), "order_id").select(
        "order_id", "user_id", "order_number", "status", "total", "created_at",
        "user_name", "user_email", "user_phone")


def order_lines(shop: Shop) -> DataFrame:
    """Every item row with the product's current slug and price * quantity."""
    prods = shop.products.select(F.col("id").alias("product_id"), F.col("slug").alias("product_slug"))
    items = shop.order_items.select(F.col("id").alias("item_id"), "order_id", "product_id",
                                    "quantity", "price")
    return items.join(prods, "product_id", "left").select(
        "item_id", "order_id", "product_id", "product_slug", "quantity", "price",
        (F.col("price") * F.col("quantity")).alias("line_total"))


def monthly_product_sales(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Orders, units and revenue of each product in each UTC month.

    Counts the items of paid orders at their stored prices.  Items are summed
    by order and product first, so an order counts once for each product.
    """
    paid = orders.filter(F.col("payment_status") == "paid").select(
        F.col("id").alias("order_id"), F.date_format(utc("created_at"), "yyyy-MM").alias("month"))
    per_order = order_items.groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("units"), F.sum(F.col("price") * F.col("quantity")).alias("revenue"))
    return per_order.join(paid, "order_id").groupBy("month", "product_id").agg(
        F.count("*").alias("orders"), F.sum("units").alias("units"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))


def run_monthly_product_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return monthly_product_sales(shop.orders, shop.order_items)


def bought_together(order_items: DataFrame, products: DataFrame, k: int = 4) -> DataFrame:
    """For each active product the ``k`` other active ones that most orders have along with it.

    An order counts once for a pair, whatever its quantities; ties go to the
    lower id.  Each pair is counted once and then read from both sides.
    """
    active = products.filter(F.col("active") == F.lit(True)).select(F.col("id").alias("product_id"))
    bought = order_items.select("order_id", "product_id").join(active, "product_id", "left_semi").distinct()
    pairs = (bought.join(bought.select("order_id", F.col("product_id").alias("other_id")), "order_id")
             .filter("product_id < other_id").groupBy("product_id", "other_id").agg(F.count("*").alias("orders")))
    sides = F.array(F.struct("product_id", "other_id"), F.struct(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id")))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders"), "other_id")
    return (pairs.select("orders", F.inline(sides)).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("product_id", "rank", "other_id", "orders"))


def run_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    shop = load_shop(spark, base_dir)
    return bought_together(shop.order_items, shop.products)


def order_report(shop: Shop) -> DataFrame:
    """Labelled order export: Portuguese labels, guest fallback name,
    dd/MM/yyyy and HH:mm in UTC, and 'R$ 1234,50' totals."""
    users = shop.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    rows = _join_users(shop.orders, users, "id")
    return rows.select(
        F.col("id").alias("order_id"),
        label("status", ORDER_STATUS_LABELS).alias("status_label"),
        label("payment_status", PAYMENT_STATUS_LABELS).alias("payment_label"),
        F.coalesce(empty_to_null("user_name"), F.lit(GUEST_NAME)).alias("customer"),
        F.upper(empty_to_null("payment_method")).alias("payment_method_label"),
        F.date_format(utc("created_at"), "dd/MM/yyyy").alias("created_date"),
        F.date_format(utc("created_at"), "HH:mm").alias("created_time"),
        money_text("total").alias("total_text"))


def order_milestones(orders: DataFrame) -> DataFrame:
    """Timeline milestones implied by each order's current status.

    'processing' is implied by anything but an exact 'pending', so null,
    unknown and cancelled orders include it.  Only 'created' has a time.
    """
    s = F.col("status")
    no_time = F.lit(None).cast("timestamp")
    steps = F.array(
        F.struct(F.lit("created").alias("milestone"), F.col("created_at").alias("at")),
        F.when(~s.eqNullSafe("pending"), F.struct(F.lit("processing").alias("milestone"), no_time.alias("at"))),
        F.when(s.isin("shipped", "delivered"), F.struct(F.lit("shipped").alias("milestone"), no_time.alias("at"))),
        F.when(s == "delivered", F.struct(F.lit("delivered").alias("milestone"), no_time.alias("at"))),
        F.when(s == "cancelled", F.struct(F.lit("cancelled").alias("milestone"), no_time.alias("at"))),
    )
    return (orders.select(F.col("id").alias("order_id"), F.explode(F.array_compact(steps)).alias("m"))
            .select("order_id", "m.milestone", "m.at"))


def dashboard_kpis(shop: Shop) -> DataFrame:
    """Active products, non-admin users, all orders and paid revenue (cancelled
    but paid orders count).  Each table is aggregated on its own; the three
    one-row results are stacked and folded into one row."""
    none_l, none_d = F.lit(None).cast("long"), F.lit(None).cast("decimal(20,2)")
    prods = shop.products.agg(F.count_if(F.col("active") == F.lit(True)).alias("active_products")) \
        .select("active_products", none_l.alias("customers"), none_l.alias("orders"), none_d.alias("revenue"))
    users = shop.users.agg(F.count_if(F.col("is_admin") == F.lit(False)).alias("customers")) \
        .select(none_l.alias("active_products"), "customers", none_l.alias("orders"), none_d.alias("revenue"))
    orders = shop.orders.agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum(F.when(F.col("payment_status") == "paid", F.col("total"))),
                   F.lit(0).cast("decimal(20,2)")).alias("revenue")) \
        .select(none_l.alias("active_products"), none_l.alias("customers"), "orders", "revenue")
    stacked = prods.unionByName(users).unionByName(orders)
    return stacked.agg(F.max("active_products").cast("long").alias("active_products"),
                       F.max("customers").cast("long").alias("customers"),
                       F.max("orders").cast("long").alias("orders"),
                       F.max("revenue").cast("decimal(20,2)").alias("revenue"))


def admin_order_list(shop: Shop, status: str = "all", page: int | None = None) -> DataFrame:
    """Orders (optionally of one exact status) with user name, e-mail and
    item count, newest first; every row carries its global position, and
    ``page`` keeps one admin page of 20 rows."""
    orders = shop.orders
    if status != "all":
        orders = orders.filter(F.col("status") == F.lit(status))
    rows = _join_users(orders.select("id", "user_id", "status", "total", "created_at")
                       .join(items_per_order(shop.order_items).withColumnRenamed("order_id", "id"), "id", "left"), _users(shop), "id")
    ranked = page_filter(global_position(rows, newest()), page)
    return ranked.select(F.col("id").alias("order_id"), "user_name", "user_email",
                         F.coalesce("items_count", F.lit(0)).cast("long").alias("items_count"),
                         "status", "total", "created_at", "position")


def customer_order_history(shop: Shop) -> DataFrame:
    """Each registered customer's orders with item counts, newest first."""
    users = shop.users.select(F.col("id").alias("user_id"))
    orders = (shop.orders.select(F.col("id").alias("order_id"), "user_id", "status", "total", "created_at")
              .join(users, "user_id", "left_semi")
              .join(items_per_order(shop.order_items), "order_id", "left"))
    # Newest first: a slice index that never decreases along the ranking,
    # with undated orders in a last slice of their own.
    chunk = F.coalesce(-time_chunk(F.col("created_at"), HISTORY_CHUNK_SECONDS),
                       F.lit(2 ** 62).cast("long"))
    ranked = keyed_position(orders, ["user_id"], chunk,
                            [F.col("created_at").desc_nulls_last(), F.col("order_id").asc()])
    return ranked.select("user_id", "order_id",
                         F.coalesce("items_count", F.lit(0)).cast("long").alias("items_count"),
                         "status", "total", "created_at", "position")


def recent_orders(shop: Shop, k: int = 10) -> DataFrame:
    """The newest ``k`` orders with the customer's name (null for guests)."""
    top = top_k(shop.orders.select("id", "user_id", "status", "total", "created_at"), newest(), k)
    users = shop.users.select(F.col("id").alias("user_id"), F.col("name").alias("user_name"))
    return top.join(users, "user_id", "left").select(
        "position", F.col("id").alias("order_id"), "user_name", "status", "total", "created_at")


def admin_dashboard(shop: Shop, threshold: int = 5, k_low: int = 10, k_recent: int = 10) -> DataFrame:
    """The dashboard over one snapshot, as one long table.

    Sections: 'kpi' (one row per figure), 'low_stock' (with the dashboard
    stock tier) and 'recent_orders' (with labels).  Columns: section,
    position, item_id, title, value, tag.
    """
    kpis = dashboard_kpis(shop)
    figures = kpis.select(F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("title"),
                 F.col(name).cast("string").alias("value"))
        for i, name in enumerate(["active_products", "customers", "orders", "revenue"])])).alias("k"))
    kpi_rows = figures.select(F.lit("kpi").alias("section"), "k.position",
                              F.lit(None).cast("long").alias("item_id"), "k.title", "k.value",
                              F.lit(None).cast("string").alias("tag"))
    s = F.col("stock")
    tier = F.when(s == 0, "danger").when(s.isNull() | (s <= 2), "warning").otherwise("ok")
    low = low_stock(shop.products, threshold, k_low).select(
        F.lit("low_stock").alias("section"), "position", F.col("product_id").alias("item_id"),
        F.col("name").alias("title"), s.cast("string").alias("value"), tier.alias("tag"))
    recent = recent_orders(shop, k_recent).select(
        F.lit("recent_orders").alias("section"), "position", F.col("order_id").alias("item_id"),
        F.coalesce(empty_to_null("user_name"), F.lit("Cliente")).alias("title"),
        money_text("total").alias("value"),
        label("status", ORDER_STATUS_LABELS).alias("tag"))
    return kpi_rows.unionByName(low).unionByName(recent)


# --------------------------------------------------------------------------- jobs over a folder


def run_order_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_headers(load_shop(spark, base_dir))


def run_order_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_lines(load_shop(spark, base_dir))


def run_order_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_report(load_shop(spark, base_dir))


def run_order_milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    return order_milestones(load_shop(spark, base_dir).orders)


def run_dashboard_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard_kpis(load_shop(spark, base_dir))


def run_admin_order_list(spark: SparkSession, base_dir: str) -> DataFrame:
    return admin_order_list(load_shop(spark, base_dir))


def run_customer_order_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_order_history(load_shop(spark, base_dir))


def run_recent_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return recent_orders(load_shop(spark, base_dir))


def run_admin_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return admin_dashboard(load_shop(spark, base_dir))
