"""Supplier catalogs merged into a made-up shop."""

import dataclasses

from vitrine.operators.documents import merge_documents
from vitrine.sources.schemas import SCHEMAS
from vitrine.sources.shop import SHOP_TABLES, Shop, load_shop, read_table


def _table(spark, name, rows):
    return spark.createDataFrame([tuple(row.get(c) for c in SCHEMAS[name].names) for row in rows], SCHEMAS[name])


def test_parents_come_earlier_and_stock_is_split(spark):
    shop = {name: _table(spark, name, []) for name in SHOP_TABLES}
    shop["shop_categories"] = _table(spark, "shop_categories", [{"id": 4, "name": "Old", "slug": "old"}])
    category = lambda slug, parent=None, name="c": (name, slug, parent)
    documents = spark.createDataFrame([
        (2, "b", [category("late", "top"), category("child", "next"), category("next", "old"), category("top", name="again")],
         [("Chaveiro", "key", None, None, None, 9, None, None)]),
        (1, "a", [category("orphan", "top"), category("top"), category(None), None],
         [("Urso", "bear", None, None, None, 7, None, None), ("Gato", "cat", None, None, None, -3, None, [("Cor", "azul"), (None, "x"), None])]),
        (3, "c", None, None)], SCHEMAS["catalog_documents"])
    from pyspark.sql import functions as F
    documents = documents.withColumn("products", F.transform("products", lambda p: p.withField("price", F.lit(5).cast("decimal(10,2)"))))
    merged = merge_documents(documents, Shop(*(shop[name] for name in SHOP_TABLES)))
    rows = {r.slug: (r.id, r.parent_id) for r in merged.categories.collect()}
    assert rows == {"old": (4, None), "orphan": (5, None), "top": (6, None), "late": (7, 6), "child": (8, None), "next": (9, 4)}
    assert {(r.slug, r.variant_count, r.variant_stock) for r in merged.inserted.collect()} == {("bear", 0, None), ("cat", 1, -1), ("key", 0, None)}
    assert [(r.name, r.value, r.stock) for r in merged.variants.collect()] == [("Cor", "azul", -1)]


def test_loading_again_inserts_nothing(spark, sf_dir):
    shop = load_shop(spark, sf_dir)
    documents = read_table(spark, sf_dir, "catalog_documents")
    merged = merge_documents(documents, shop)
    assert merged.inserted.count() > 0
    assert merged.products.select("id").distinct().count() == merged.products.count()
    assert merged.variants.select("id").distinct().count() == merged.variants.count()
    again = merge_documents(documents, dataclasses.replace(shop, categories=merged.categories, products=merged.products,
                                                           variants=merged.variants, product_categories=merged.links))
    assert again.inserted.count() == 0
    assert again.categories.count() == merged.categories.count() and again.variants.count() == merged.variants.count()
