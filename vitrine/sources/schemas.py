"""Declared schemas of the shop tables and the request and event logs.

Each table is read with its declared schema, so a file that lacks a column or
stores it with another type fails at read time instead of yielding wrong data.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
WEIGHT = T.DecimalType(8, 3)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, S, I, B, TS = T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType(), T.TimestampType()

SCHEMAS: dict[str, T.StructType] = {
    "shop_categories": _schema(
        ("id", L), ("name", S), ("slug", S), ("parent_id", L), ("description", S), ("image", S),
        ("active", B), ("sort_order", I), ("created_at", TS), ("updated_at", TS)),
    "shop_products": _schema(
        ("id", L), ("name", S), ("slug", S), ("description", S), ("price", MONEY),
        ("compare_price", MONEY), ("cost", MONEY), ("sku", S), ("stock", I),
        ("track_inventory", B), ("allow_backorder", B), ("weight", WEIGHT), ("image", S),
        ("active", B), ("featured", B), ("meta_title", S), ("meta_description", S),
        ("created_at", TS), ("updated_at", TS)),
    "shop_product_categories": _schema(("product_id", L), ("category_id", L)),
    "shop_product_variants": _schema(
        ("id", L), ("product_id", L), ("name", S), ("value", S), ("price_adjustment", MONEY),
        ("stock", I), ("sku", S), ("active", B)),
    "shop_product_images": _schema(
        ("id", L), ("product_id", L), ("filename", S), ("alt_text", S), ("sort_order", I),
        ("is_primary", B)),
    "shop_users": _schema(
        ("id", L), ("name", S), ("email", S), ("phone", S), ("is_admin", B),
        ("created_at", TS), ("updated_at", TS)),
    "shop_orders": _schema(
        ("id", L), ("user_id", L), ("order_number", S), ("status", S), ("subtotal", MONEY),
        ("shipping_cost", MONEY), ("total", MONEY), ("payment_method", S), ("payment_status", S),
        ("customer_name", S), ("customer_email", S), ("customer_phone", S),
        ("shipping_address", S), ("billing_address", S), ("notes", S),
        ("created_at", TS), ("updated_at", TS)),
    "shop_order_items": _schema(
        ("id", L), ("order_id", L), ("product_id", L), ("variant_id", L), ("quantity", I),
        ("price", MONEY), ("product_name", S), ("variant_name", S)),
    "cart_events": _schema(
        ("event_id", L), ("session_id", S), ("ts", TS), ("action", S), ("product_id", L),
        ("variant_id", L), ("quantity", I), ("ship_name", S), ("ship_price", MONEY),
        ("ship_days", S), ("cep", S)),
    "cart_event_files": _schema(
        ("event_id", L), ("arrived_at", TS), ("session_id", S), ("ts", TS), ("action", S),
        ("product_id", L), ("variant_id", L), ("quantity", I), ("ship_name", S),
        ("ship_price", MONEY), ("ship_days", S), ("cep", S)),
    "product_requests": _schema(
        ("seq", L), ("submitted_at", TS), ("op", S), ("product_id", L), ("submission_id", L),
        ("image_id", L), ("name", S), ("slug", S), ("description", S), ("price", S),
        ("compare_price", S), ("sku", S), ("stock", S), ("weight", S), ("active", S),
        ("featured", S), ("meta_title", S), ("meta_description", S),
        ("category_ids", T.ArrayType(L)), ("file_path", S), ("file_mime", S),
        ("file_size", L), ("alt_text", S)),
    "category_requests": _schema(
        ("seq", L), ("submitted_at", TS), ("op", S), ("category_id", L), ("name", S), ("slug", S),
        ("description", S), ("active", S)),
    "status_changes": _schema(("seq", L), ("changed_at", TS), ("order_id", L), ("status", S)),
    "account_requests": _schema(
        ("seq", L), ("submitted_at", TS), ("op", S), ("user_id", L), ("name", S),
        ("email", S), ("phone", S)),
    "catalog_documents": _schema(
        ("doc_id", L), ("supplier", S),
        ("categories", T.ArrayType(_schema(("name", S), ("slug", S), ("parent_slug", S)))),
        ("products", T.ArrayType(_schema(
            ("name", S), ("slug", S), ("description", S), ("price", MONEY), ("compare_price", MONEY),
            ("stock", I), ("featured", B), ("variants", T.ArrayType(_schema(("name", S), ("value", S)))))))),
    "documents": _schema(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
}

# The eight tables that make up one shop snapshot, in load order.
SHOP_TABLES = (
    "shop_users", "shop_categories", "shop_products", "shop_product_categories",
    "shop_product_variants", "shop_product_images", "shop_orders", "shop_order_items",
)

# Schema defaults used when an export shape lacks a column (all others are null).
COLUMN_DEFAULTS = {
    "shop_products": {"stock": 0, "track_inventory": True, "allow_backorder": False,
                      "active": True, "featured": False},
    "shop_categories": {"active": True, "sort_order": 0},
    "shop_users": {"is_admin": False},
    "shop_product_variants": {"stock": 0, "active": True},
    "shop_product_images": {"sort_order": 0, "is_primary": False},
    "shop_orders": {"status": "pending", "payment_status": "pending"},
}
