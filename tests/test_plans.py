"""Plan checks: batch jobs stay in the JVM and never form Cartesian products."""

import contextlib
import io
import re

import pytest

from vitrine.operators import accounts, catalog, details, images, orders, ordering, products, quality, seeding
from vitrine.streaming import statuses

BATCH_JOBS = {
    "price_list": catalog.run_price_list, "catalog_page": catalog.run_catalog_page,
    "search_products": catalog.run_search_products, "admin_product_list": catalog.run_admin_product_list,
    "storefront_home": catalog.run_storefront_home, "category_facets": catalog.run_category_facets,
    "related_products": details.run_related_products, "product_details": details.run_product_details,
    "product_feed": details.run_product_feed, "admin_order_list": orders.run_admin_order_list,
    "customer_order_history": orders.run_customer_order_history, "dashboard_kpis": orders.run_dashboard_kpis,
    "import_customers": accounts.run_import_customers, "duplicate_accounts": accounts.run_duplicate_accounts,
    "import_products": products.run_import_products, "update_products": products.run_update_products,
    "append_images": images.run_append_images, "constraint_violations": quality.run_constraint_violations,
    "auto_categorize": seeding.run_auto_categorize, "apply_order_statuses": statuses.run_apply_order_statuses,
}


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_batch_plan_has_no_python_or_cartesian(spark, sf_dir, name):
    plan = plan_text(BATCH_JOBS[name](spark, sf_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "CartesianProduct"):
        assert bad not in plan, f"{name}: {bad}"


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = plan_text(catalog.run_low_stock(spark, sf_dir))
    schema = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "description" not in schema and "meta_title" not in schema
    assert "PushedFilters" in plan and "EqualTo(active,true)" in plan


def test_keys_and_references_of_large_tables_are_dealt_out_by_rows(spark, sf_dir, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_AT_ONCE", 1000)
    plan = quality.run_constraint_violations(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") >= 2 and "LeftAnti" not in plan
