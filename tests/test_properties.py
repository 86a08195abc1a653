"""Properties of the table-change jobs and the search rules."""

import json

import pytest
import os
import tempfile

from pyspark.sql import functions as F

from vitrine.operators import catalog, details, products
from vitrine.sources.shop import load_shop, read_snapshot, write_snapshot, SHOP_TABLES
from vitrine.sources.schemas import SCHEMAS


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_insert_if_absent_is_idempotent(spark, sf_dir):
    req = spark.read.parquet(os.path.join(sf_dir, "product_requests.parquet"))
    batch = req.filter((F.col("op") == "create") & F.col("name").isNotNull() & F.col("slug").isNotNull()) \
        .select("seq", "slug", "name")
    target = spark.read.parquet(os.path.join(sf_dir, "shop_products.parquet")).select("id", "slug", "name")
    once = products.insert_if_absent(target, batch)
    twice = products.insert_if_absent(once.select("id", "slug", "name"), batch)
    assert twice.filter("inserted").count() == 0
    assert rows(twice.select("id", "slug", "name")) == rows(once.select("id", "slug", "name"))
    assert once.filter("inserted").select("slug").distinct().count() == once.filter("inserted").count()


def test_deactivation_and_category_replacement_are_idempotent(spark, sf_dir):
    shop = load_shop(spark, sf_dir)
    req = spark.read.parquet(os.path.join(sf_dir, "product_requests.parquet"))
    once = products.deactivate_products(req, shop.products)
    assert rows(products.deactivate_products(req, once)) == rows(once)
    links = products.replace_product_categories(req, shop.product_categories, shop.categories, shop.products)
    again = products.replace_product_categories(req, links, shop.categories, shop.products)
    assert rows(again) == rows(links)


def test_snapshot_round_trip(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    shop = load_shop(spark, src)
    target = tempfile.mkdtemp(prefix="vitrine-snapshot-test-")
    write_snapshot(shop, target, source_dirs=(src,))
    write_snapshot(shop, target, source_dirs=(src,))
    back = read_snapshot(spark, target)
    for name in SHOP_TABLES:
        a, b = shop.tables()[name], back.tables()[name]
        assert b.schema == SCHEMAS[name]
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    orders_dirs = os.listdir(os.path.join(target, "shop_orders"))
    assert any(d.startswith("order_month=") for d in orders_dirs)


def test_search_like_semantics(spark):
    # Product names made up for the test.
    df = spark.createDataFrame(
        [(1, "Pelúcia Azul", "x", "a", True, "10.00", None), (2, "PELÚCIA", None, "b", True, "10.00", None),
         (3, "50% off", None, "c", True, "5.00", None), (4, "a\\b", None, "d", True, "5.00", None),
         (5, "pelúcia", None, "e", False, "1.00", None)],
        "id bigint, name string, description string, slug string, active boolean, p string, c string"
    ).select("*", F.col("p").cast("decimal(10,2)").alias("price"), F.col("c").cast("decimal(10,2)").alias("compare_price"))
    found = lambda q: [r.product_id for r in catalog.search_products(df, q).orderBy("position").collect()]
    assert found("PELúCIA") == [1]
    assert found("P_L") == [2, 1]
    assert found("50%") == [3]
    assert found("a\\b") == [4]
    assert found("%") == []
    assert found("%%") == [3, 2, 1, 4]
    assert found("z") == []


def test_feed_documents_parse(spark, sf_dir):
    shop = load_shop(spark, sf_dir)
    docs = details.product_feed(shop).limit(50).collect()
    for r in docs:
        doc = json.loads(r.doc)
        assert doc["@type"] == "Product" and doc["offers"]["priceCurrency"] == "BRL"
        assert "sku" in doc and isinstance(doc["image"], list) and doc["image"]
        assert doc["offers"]["availability"].startswith("https://schema.org/")


def test_admin_pages_are_slices_of_the_full_list(spark, sf_dir):
    from vitrine.operators import orders
    shop = load_shop(spark, sf_dir)
    full = {r.position: tuple(r) for r in orders.admin_order_list(shop).collect()}
    last = (len(full) + 19) // 20
    for p in (1, 2, last):
        got = {r.position: tuple(r) for r in orders.admin_order_list(shop, page=p).collect()}
        assert got == {k: v for k, v in full.items() if 20 * (p - 1) < k <= 20 * p}
    assert rows(catalog.admin_product_list(shop, page=0)) == rows(catalog.admin_product_list(shop, page=1))


def test_lookup_keys_by_slug(spark, sf_dir):
    shop = load_shop(spark, sf_dir)
    keys = spark.createDataFrame([("missing-slug",)], "slug string").unionByName(
        shop.products.select("slug").limit(3))
    out = catalog.lookup_keys(shop.products, keys, "slug").collect()
    assert sum(1 for r in out if not r.found) == 1 and sum(1 for r in out if r.found) == 3


def test_change_jobs_write_their_tables(spark, data_root):
    from vitrine.operators import accounts, images
    src = os.path.join(data_root, "sf0.001")
    target = tempfile.mkdtemp(prefix="vitrine-writes-test-")
    report = products.run_import_products(spark, src, target)
    accepted = report.filter("accepted").count()
    new = spark.read.parquet(os.path.join(target, "shop_products"))
    assert new.count() == spark.read.parquet(os.path.join(src, "shop_products.parquet")).count() + accepted
    assert spark.read.parquet(os.path.join(target, "rejected_product_requests")).count() == report.count() - accepted
    accounts.run_import_customers(spark, src, target)
    assert spark.read.parquet(os.path.join(target, "shop_users")).filter("is_admin").count() >= 0
    second = tempfile.mkdtemp(prefix="vitrine-writes-test-")
    images.run_set_primary_images(spark, src, second)
    assert os.path.isdir(os.path.join(second, "shop_product_images"))
    try:
        images.run_set_primary_images(spark, src, second)
        raise AssertionError("an existing table must not be replaced")
    except AssertionError:
        raise
    except Exception:
        pass
    try:
        products.run_deactivate_products(spark, src, src)
        raise AssertionError("writing into the source folder must be refused")
    except ValueError:
        pass


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_facets_within_five_percent(spark, data_root, folder):
    shop = load_shop(spark, os.path.join(data_root, folder))
    exact = {r.category_id: r.product_count for r in catalog.category_facets(shop).collect()}
    approx = {r.category_id: r.approx_product_count for r in catalog.approx_category_facets(shop).collect()}
    assert set(exact) == set(approx)
    for cid, n in exact.items():
        assert (approx[cid] == 0) if n == 0 else abs(approx[cid] - n) <= 0.05 * n


def test_primary_image_properties(spark, sf_dir):
    from vitrine.operators import images
    shop = load_shop(spark, sf_dir)
    req = spark.read.parquet(os.path.join(sf_dir, "product_requests.parquet"))
    chosen = images.set_primary_images(req, shop.images, shop.products)
    asked = (req.filter(F.col("op") == "set_primary").select("image_id")
             .join(shop.images.select(F.col("id").alias("image_id"), "product_id"), "image_id")
             .select("product_id").distinct())
    counts = (chosen.images.join(asked, "product_id", "left_semi").groupBy("product_id")
              .agg(F.count_if(F.col("is_primary") == F.lit(True)).alias("n")))
    assert counts.filter(F.col("n") != 1).count() == 0
    appended = images.append_images(images.image_manifest(req).accepted, shop.images, shop.products)
    has = appended.report.groupBy("product_id").agg(F.bool_or(F.coalesce("is_primary", F.lit(False))).alias("p"))
    assert has.filter(~F.col("p")).count() == 0
    # The products table mirrors the chosen primary's file.
    files = {r.product_id: r.filename for r in chosen.images.filter("is_primary").join(asked, "product_id", "left_semi")
             .select("product_id", "filename").collect()}
    mirrored = {r.id: r.image for r in chosen.products.join(asked, F.col("id") == F.col("product_id"), "left_semi")
                .select("id", "image").collect()}
    assert mirrored == files


def test_feed_is_written_as_json_lines(spark, data_root):
    src = os.path.join(data_root, "sf0.001")
    target = os.path.join(tempfile.mkdtemp(prefix="vitrine-feed-test-"), "feed")
    feed = details.run_product_feed(spark, src, target)
    lines = spark.read.text(target).collect()
    assert len(lines) == feed.count() == load_shop(spark, src).products.filter("active").count()
    assert all(json.loads(r.value)["@context"] == "https://schema.org/" for r in lines)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_account_log_keeps_emails_unique(spark, data_root, folder):
    from vitrine.operators import accounts
    out = accounts.run_apply_account_requests(spark, os.path.join(data_root, folder))
    assert out.count() == out.select("email").distinct().count()
    users = spark.read.parquet(os.path.join(data_root, folder, "shop_users.parquet"))
    assert out.filter(~F.col("is_new")).count() == users.count()


def test_planted_constraint_breaches_are_found(spark):
    from vitrine.operators import quality
    from vitrine.sources.shop import Shop

    def table(name, rows):
        schema = SCHEMAS[name]
        cols = [f.name for f in schema.fields]
        return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)

    # A tiny made-up shop with one breach of each kind.
    shop = Shop(
        users=table("shop_users", [{"id": 1, "name": "Ana", "email": "a@x.example"},
                                   {"id": 1, "name": "Bia", "email": "a@x.example"}]),
        categories=table("shop_categories", [{"id": 10, "name": "C", "slug": "c", "parent_id": 99}]),
        products=table("shop_products", [{"id": 5, "name": "P", "slug": "p", "price": None}]),
        product_categories=table("shop_product_categories", [{"product_id": 5, "category_id": 11},
                                                             {"product_id": 5, "category_id": 11}]),
        variants=table("shop_product_variants", [{"id": 7, "product_id": 6, "name": "Cor", "value": "azul"}]),
        images=table("shop_product_images", [{"id": 3, "product_id": 5, "filename": None}]),
        orders=table("shop_orders", [{"id": 20, "user_id": 2, "total": None}]),
        order_items=table("shop_order_items", [{"id": 30, "order_id": 21, "product_id": 5, "variant_id": 8,
                                                "quantity": 1}]),
    )
    got = {(r.table_name, r.rule, r.row_key) for r in quality.constraint_violations(shop).collect()}
    want = {
        ("shop_users", "primary_key", "1"), ("shop_users", "unique:email", "a@x.example"),
        ("shop_categories", "foreign_key:parent_id", "10"),
        ("shop_products", "not_null:price", "5"),
        ("shop_product_categories", "primary_key", "5,11"),
        ("shop_product_categories", "foreign_key:category_id", "5,11"),
        ("shop_product_variants", "foreign_key:product_id", "7"),
        ("shop_product_images", "not_null:filename", "3"),
        ("shop_orders", "not_null:total", "20"), ("shop_orders", "foreign_key:user_id", "20"),
        ("shop_order_items", "not_null:price", "30"), ("shop_order_items", "foreign_key:order_id", "30"),
        ("shop_order_items", "foreign_key:variant_id", "30"),
    }
    assert want <= got
    assert got - want == set()


def test_category_edit_forms(spark):
    from vitrine.operators.categories import update_categories
    # Made-up categories and edit forms.
    cats = spark.createDataFrame([(1, "A", "a", "d1", True), (2, "B", "b", "d2", True), (3, "C", "c", None, False)],
                                 "id bigint, name string, slug string, description string, active boolean")
    forms = spark.createDataFrame(
        [(1, 1, "A1", "a1", "x", "on"), (5, 1, "A2", "", None, ""), (2, 2, "B2", "b2", "y", "off"),
         (3, 99, "Z", "z", None, "on")],
        "seq bigint, id bigint, name string, slug string, description string, active string")
    got = {r.id: (r.name, r.slug, r.description, r.active, r.changed)
           for r in update_categories(cats, forms).collect()}
    assert got == {1: ("A2", "", None, False, True), 2: ("B2", "b2", "y", True, True),
                   3: ("C", "c", None, False, False)}


def test_expand_variants_rounds_toward_minus_infinity(spark):
    from vitrine.operators.seeding import expand_variants
    # Made-up nested products.
    nested = spark.createDataFrame(
        [(1, -3, [("Cor", "azul"), ("Cor", "rosa")]), (2, 7, [("Tamanho", "P"), ("Tamanho", "M"), ("Tamanho", "G")]),
         (3, None, [("Cor", "verde")])],
        "product_id bigint, stock int, variants array<struct<name:string,value:string>>")
    got = sorted(tuple(r) for r in expand_variants(nested).collect())
    assert got == [(1, 1, "Cor", "azul", -2), (1, 2, "Cor", "rosa", -2),
                   (2, 1, "Tamanho", "P", 2), (2, 2, "Tamanho", "M", 2), (2, 3, "Tamanho", "G", 2),
                   (3, 1, "Cor", "verde", None)]


def test_seeded_variants_have_ids_and_belong_to_the_first_entry_of_a_slug(spark):
    from vitrine.operators.seeding import seed_catalog
    # A made-up catalog; the third product repeats the first one's slug.
    shop = spark.createDataFrame([], "id bigint, name string, slug string, parent_id bigint")
    top = spark.createDataFrame([(1, "Chaveiros", "chaveiros")], "seq bigint, name string, slug string")
    children = spark.createDataFrame([(2, "Mini", "mini", "chaveiros")], "seq bigint, name string, slug string, parent_slug string")
    nested = spark.createDataFrame(
        [(1, "Chaveiro Urso", "urso", 7, [("cor", "azul"), ("cor", "rosa")]), (2, "Gato", "gato", 4, []),
         (3, "Urso Novo", "urso", 9, [("cor", "verde")]), (4, "Porta Copo", "copo", 3, [("cor", "preto")])],
        "seq bigint, name string, slug string, stock int, variants array<struct<name: string, value: string>>")
    seeded = seed_catalog(shop, top, children, nested)
    variants = sorted((r.id, r.product_id, r.value, r.stock) for r in seeded.variants.collect())
    assert variants == [(1, 1, "azul", 3), (2, 1, "rosa", 3), (3, 4, "preto", 3)]
    assert {r.id for r in seeded.products.collect()} == {1, 2, 4}
    assert {r.product_id for r in seeded.links.collect()} == {1, 4}


def test_category_forms_and_subcategories(spark):
    from vitrine.operators.categories import import_categories, load_subcategories
    # Made-up categories and forms.
    cats = spark.createDataFrame([(1, "Pelúcias", "pelúcias", None), (2, "Chaveiros", "chaveiros", None)],
                                 "id bigint, name string, slug string, parent_id bigint")
    forms = spark.createDataFrame([(10, "Pelúcias Pequenas", "", ""), (11, "Chaveiros", "", "d"),
                                   (12, "Pelúcias  Pequenas", "pelucias-pequenas", None)],
                                  "seq bigint, name string, slug string, description string")
    report = {r.seq: (r.slug, r.accepted) for r in import_categories(cats, forms).report.collect()}
    assert report == {10: ("pelucias-pequenas", True), 11: ("chaveiros", False), 12: ("pelucias-pequenas", False)}
    batch = spark.createDataFrame([(20, "Mini", "mini", "pelúcias"), (21, "Mini 2", "mini", "pelúcias"),
                                   (22, "Solta", "solta", "nada")],
                                  "seq bigint, name string, slug string, parent_slug string")
    out = {r.slug: (r.parent_slug, r.inserted, r.name) for r in load_subcategories(cats, batch).collect()}
    assert out == {"pelúcias": (None, False, "Pelúcias"), "chaveiros": (None, False, "Chaveiros"),
                   "mini": ("pelúcias", True, "Mini"), "solta": (None, True, "Solta")}


def test_image_appends_and_deletions_keep_products_in_step(spark):
    from vitrine.operators.images import append_images, delete_images
    # Made-up products, images and requests.
    products = spark.createDataFrame([(1, "Urso", "old.jpg"), (2, "Gato", "g.jpg")],
                                     "id bigint, name string, image string")
    images = spark.createDataFrame([(100, 2, "g.jpg", "Gato", 0, True)],
                                   "id bigint, product_id bigint, filename string, alt_text string, "
                                   "sort_order int, is_primary boolean")
    manifest = spark.createDataFrame([(7, 1, "a-x.jpg"), (9, 1, "b-y.jpg"), (8, 5, "c.jpg")],
                                     "seq bigint, product_id bigint, stored_name string")
    change = append_images(manifest, images, products)
    rows = {r.ref: (r.sort_order, r.alt_text, r.is_primary) for r in change.report.collect()}
    assert rows == {"upload:7": (0, "Urso", True), "upload:9": (1, "Urso", False)}
    assert {r.id: r.image for r in change.products.collect()} == {1: "a-x.jpg", 2: "g.jpg"}
    requests = spark.createDataFrame([(1, "delete_image", 100)], "seq bigint, op string, image_id bigint")
    gone = delete_images(requests, images, products)
    assert gone.images.count() == 0
    assert {r.id: r.image for r in gone.products.collect()} == {1: "old.jpg", 2: None}


def test_order_milestones_for_odd_statuses(spark):
    from vitrine.operators.orders import order_milestones
    # Made-up orders with exact, wrongly cased, null and cancelled statuses.
    orders = spark.createDataFrame([(1, "pending"), (2, "delivered"), (3, "Shipped"), (4, None), (5, "cancelled")],
                                   "id bigint, status string").withColumn("created_at", F.current_timestamp())
    got = {}
    for r in order_milestones(orders).collect():
        got.setdefault(r.order_id, set()).add(r.milestone)
    assert got == {1: {"created"}, 2: {"created", "processing", "shipped", "delivered"},
                   3: {"created", "processing"}, 4: {"created", "processing"},
                   5: {"created", "processing", "cancelled"}}


def test_broken_off_snapshots_leave_the_old_one_readable(spark, data_root):
    import dataclasses
    shop = load_shop(spark, os.path.join(data_root, "sf0.001"))
    target = os.path.join(tempfile.mkdtemp(prefix="vitrine-snapshot-test-"), "shop")
    write_snapshot(shop, target)
    fails = F.raise_error(F.lit("disk full")).cast("string")
    with pytest.raises(Exception, match="disk full"):
        write_snapshot(dataclasses.replace(shop, users=shop.users.limit(1), orders=shop.orders.withColumn("notes", fails)), target)
    assert read_snapshot(spark, target).users.count() == shop.users.count() > 1
    write_snapshot(dataclasses.replace(shop, users=shop.users.limit(1)), target)
    assert read_snapshot(spark, target).users.count() == 1
