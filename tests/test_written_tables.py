"""Jobs write the tables that they change, with ids, dates and required fields intact."""

import datetime as dt
import os

from vitrine.operators import orders, products
from vitrine.sources.shop import load_shop, read_table

LARGE = 2**53 + 1


def test_inserted_products_have_a_price_and_a_flag(spark, sf_dir, tmp_path):
    report = products.run_insert_if_absent(spark, sf_dir, str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/shop_products")
    new = written.join(report.filter("inserted").select("id"), "id")
    assert new.count() > 0
    assert new.filter("price is null or active is null or created_at is null").count() == 0
    assert written.count() == report.count()


def test_jobs_write_to_a_fresh_folder_by_default(spark, sf_dir):
    report = products.run_update_products(spark, sf_dir)
    folder = os.path.dirname(os.path.dirname(report.inputFiles()[0].removeprefix("file://")))
    assert {"shop_products", "rejected_product_requests"} <= set(os.listdir(folder))


def test_dates_are_utc_in_any_session_time_zone(spark, sf_dir):
    shop = load_shop(spark, sf_dir)
    jobs = [lambda: orders.order_report(shop), lambda: orders.monthly_product_sales(shop.orders, shop.order_items)]
    before = [sorted(map(str, job().collect())) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert [sorted(map(str, job().collect())) for job in jobs] == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert read_table(spark, sf_dir, "shop_orders").count() > 0
