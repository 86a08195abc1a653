"""Stock allocation against a plain loop, and demand forecasts against what was really sold."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import duck_rows
from vitrine.operators.accounts import merge_accounts
from vitrine.operators.allocation import allocate_stock
from vitrine.operators.analytics import demand_forecast
from vitrine.sources.shop import load_shop

OPEN_ITEMS = """SELECT i.id, i.order_id, i.quantity, i.variant_id IS NOT NULL AND i.variant_id <> 0 AS by_variant, i.product_id, i.variant_id,
    CASE WHEN i.variant_id IS NOT NULL AND i.variant_id <> 0 THEN v.stock ELSE p.stock END AS stock
  FROM shop_order_items i JOIN shop_orders o ON o.id = i.order_id LEFT JOIN shop_products p ON p.id = i.product_id
  LEFT JOIN shop_product_variants v ON v.id = i.variant_id AND v.product_id = i.product_id
  WHERE o.status IN ('pending', 'processing') ORDER BY o.created_at NULLS LAST, o.id, i.id"""


def one_by_one(items):
    left, out, ready = {}, {}, {}
    for item, order, quantity, by_variant, product, variant, stock in items:
        pool = (variant, product) if by_variant else product
        before = left.setdefault(pool, max(stock or 0, 0))
        reserved = quantity <= before
        left[pool] -= max(quantity, 0) if reserved else 0
        out[item] = (order, before, reserved)
        ready[order] = ready.get(order, True) and reserved
    return {item: (*row, ready[row[0]]) for item, row in out.items()}


@pytest.mark.parametrize("scale", [1, 40])
def test_stock_goes_to_the_oldest_orders_first(spark, sf_dir, odd_dir, scale):
    for folder in (sf_dir, odd_dir):
        shop = load_shop(spark, folder)
        # With more units in each item, many are refused and smaller ones come through later.
        items = shop.order_items.withColumn("quantity", (F.col("quantity") * (1 + F.col("id") % scale)).cast("int"))
        given = [(i, o, q * (1 + i % scale), *rest) for i, o, q, *rest in duck_rows(OPEN_ITEMS, folder)[1]]
        got = allocate_stock(type(shop)(**{**shop.__dict__, "order_items": items})).collect()
        assert {r.item_id: tuple(r)[1:] for r in got} == one_by_one(given)
        assert len(got) == len(given)


def test_forecast_beats_the_last_four_weeks(spark, data_root):
    shop = load_shop(spark, os.path.join(data_root, "sf0.1"))
    paid = shop.orders.filter("payment_status = 'paid'").select(F.col("id").alias("order_id"), "created_at")
    for as_of in (dt.datetime(2026, 6, 2, tzinfo=dt.timezone.utc), dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc)):
        rows = demand_forecast(shop.orders, shop.order_items, shop.products, as_of)
        sold = (shop.order_items.join(paid.filter((F.col("created_at") >= F.lit(as_of)) & (F.col("created_at") < F.lit(as_of + dt.timedelta(28)))), "order_id")
                .groupBy("product_id").agg(F.sum("quantity").alias("units")))
        both = rows.join(sold, "product_id", "left").fillna(0, ["units"])
        error = both.agg(F.avg(F.abs(F.col("forecast") - F.col("units"))), F.avg(F.abs(F.col("recent_units") - F.col("units"))),
                         F.sum("forecast") / F.sum("units"), F.min("forecast"), F.count("forecast")).first()
        assert error[0] < 0.9 * error[1]
        assert 0.6 < error[2] < 1.6
        assert error[3] >= 0 and error[4] == shop.products.filter("active").count()


def test_forecast_does_not_see_later_orders(spark, sf_dir):
    shop, as_of = load_shop(spark, sf_dir), dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    known = shop.orders.filter(F.col("created_at") < F.lit(as_of))
    one, other = (demand_forecast(o, shop.order_items, shop.products, as_of) for o in (shop.orders, known))
    assert one.exceptAll(other).count() == 0


def test_merging_accounts_again_changes_nothing(spark, sf_dir):
    shop = load_shop(spark, sf_dir)
    first = merge_accounts(shop.users, shop.orders)
    again = merge_accounts(first.users, first.orders)
    assert first.users.count() < shop.users.count()
    assert first.orders.count() == shop.orders.count()
    assert again.users.exceptAll(first.users).count() == again.orders.exceptAll(first.orders).count() == 0
    assert again.report.filter("size(merged_ids) > 0").count() == 0
