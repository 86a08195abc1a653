"""Helpers that compare a Spark result with DuckDB SQL over the same tables."""

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("shop_categories", "shop_products", "shop_product_categories", "shop_product_variants",
          "shop_product_images", "shop_users", "shop_orders", "shop_order_items", "cart_events",
          "product_requests", "status_changes", "category_requests", "account_requests", "cart_event_files",
          "catalog_documents", "documents")


def duck_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def canon(rows, cols):
    out = [tuple(norm(r[c]) if isinstance(r, dict) else norm(r[i]) for i, c in enumerate(cols)) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, sql: str, base_dir: str):
    cols, expected = duck_rows(sql, base_dir)
    got_rows = spark_df.collect()
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = canon([tuple(r) for r in got_rows], cols)
    exp = canon(expected, cols)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    diffs = [(a, b) for a, b in zip(got, exp) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, e.g. {diffs[:3]}"
