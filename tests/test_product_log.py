"""The product request log in order, on a few made-up requests."""

from pyspark.sql import functions as F

from vitrine.plans.product_log import apply_product_requests, catalog_after_requests
from vitrine.sources.schemas import SCHEMAS
from vitrine.sources.shop import SHOP_TABLES, Shop


def _table(spark, name, rows):
    return spark.createDataFrame([tuple(row.get(c) for c in SCHEMAS[name].names) for row in rows], SCHEMAS[name])


def test_requests_apply_in_order(spark):
    # All rows are made up for the test.
    rows = {"shop_products": [{"id": i, "name": f"p{i}", "slug": f"p{i}", "price": None, "active": True} for i in (1, 2)],
            "shop_categories": [{"id": 7, "name": "c", "slug": "c"}],
            "shop_product_categories": [{"product_id": 1, "category_id": 7}]}
    shop = Shop(*(_table(spark, name, rows.get(name, [])) for name in SHOP_TABLES))
    form = {"name": "n", "price": "5", "active": "on"}
    requests = _table(spark, "product_requests", [{"submitted_at": None, **r} for r in (
        {"seq": 1, "op": "deactivate", "product_id": 1},
        {"seq": 2, "op": "update", "product_id": 1, "slug": "a", **form},
        {"seq": 3, "op": "create", "slug": "a", **form},
        {"seq": 4, "op": "create", "slug": "b", "category_ids": [None, 7], **form},
        {"seq": 5, "op": "deactivate", "product_id": 6},
        {"seq": 6, "op": "upload_image", "submission_id": 4, "file_path": "x.png", "file_mime": "image/png", "file_size": 9},
        {"seq": 7, "op": "update", "product_id": 2, "slug": "p2", **form},
        {"seq": 8, "op": "deactivate", "product_id": 2},
        {"seq": 9, "op": "paint"})])
    result = apply_product_requests(requests, shop)
    assert {tuple(r) for r in result.rejected.collect()} == {
        (3, "create", "duplicate_slug"), (5, "deactivate", "unknown_product"), (9, "paint", "unknown_op")}
    found = catalog_after_requests(result).select("ref", "slug", "active", F.to_json("category_ids"), "image_count").collect()
    assert {tuple(r) for r in found} == {
        ("product:1", "a", True, "[]", 0), ("product:2", "p2", False, "[]", 0), ("request:4", "b", True, "[7]", 1)}
