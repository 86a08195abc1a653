"""Galleries after random request logs equal those of a plain model that goes through them one by one."""

import random

import pytest

from vitrine.plans.product_log import apply_product_requests, images_after_requests, refused_product_requests
from vitrine.sources.schemas import SCHEMAS
from vitrine.sources.shop import SHOP_TABLES, Shop, load_shop, read_table


def play(requests: list[dict], products: list[dict], images: list[dict]) -> tuple[set, dict]:
    """All images and each product's image file, request by request."""
    names = {f"product:{p['id']}": p["name"] for p in products}
    files = {f"product:{p['id']}": p["image"] for p in products}
    galleries: dict[str, list[dict]] = {}
    for i in sorted(images, key=lambda i: i["id"]):
        galleries.setdefault(f"product:{i['product_id']}", []).append({**i, "ref": f"image:{i['id']}", "tie": (0, i["id"])})

    def promote(product):
        gallery = galleries[product]
        if gallery:
            first = min(gallery, key=lambda i: (i["sort_order"] is not None, i["sort_order"] or 0, i["tie"]))
            first["is_primary"] = True
        files[product] = first["filename"] if gallery else None

    creates = {r["seq"] for r in requests if r["op"] == "create"}
    moment = lambda r: (max(r["seq"], r["submission_id"]), 1, r["seq"]) if r["op"] == "upload_image" and r["product_id"] is None \
        and r["submission_id"] in creates else (r["seq"], 0, 0)
    for r in sorted(requests, key=moment):
        op = r["op"]
        if op == "create":
            names[f"request:{r['seq']}"], files[f"request:{r['seq']}"] = r["name"], None
        elif op == "update":
            names[f"product:{r['product_id']}"] = r["name"]
        elif op == "upload_image":
            product = f"request:{r['submission_id']}" if r["product_id"] is None else f"product:{r['product_id']}"
            gallery = galleries.setdefault(product, [])
            top = max((i["sort_order"] for i in gallery if i["sort_order"] is not None), default=-1)
            gallery.append({"ref": f"upload:{r['seq']}", "alt_text": names[product], "sort_order": top + 1, "is_primary": False,
                            "tie": (1, r["seq"]), "filename": f"new-{r['seq']}", "id": None})
            if not any(i["is_primary"] for i in gallery):
                promote(product)
        else:
            for product, gallery in galleries.items():
                for image in [i for i in gallery if i["id"] == r["image_id"] and i["id"] is not None]:
                    if op == "set_alt":
                        image["alt_text"] = r["alt_text"]
                    elif op == "set_primary":
                        for other in gallery:
                            other["is_primary"] = other is image
                        files[product] = image["filename"]
                    elif op == "delete_image":
                        gallery.remove(image)
                        if image["is_primary"]:
                            promote(product)
    return {(i["ref"], product, i["sort_order"], i["alt_text"], i["is_primary"]) for product, g in galleries.items() for i in g}, files


def compare(spark, requests, shop):
    rejected = {r.seq for r in refused_product_requests(requests, shop).collect()}
    accepted = [r.asDict() for r in requests.collect() if r.seq not in rejected]
    result = apply_product_requests(requests, shop)
    want, files = play(accepted, [r.asDict() for r in shop.products.collect()], [r.asDict() for r in shop.images.collect()])
    got = {tuple(r) for r in images_after_requests(result).collect()}
    assert got == want
    found = {f"product:{r.id}": r.image for r in result.products.select("id", "image").collect()}
    for product, file in files.items():
        if product.startswith("product:"):
            # The model doesn't know the names under which uploads are stored.
            assert (found[product] or "").endswith(".png") if (file or "").startswith("new-") else found[product] == file, product


@pytest.mark.parametrize("seed", [1, 2])
def test_random_logs(spark, seed):
    rng = random.Random(seed)
    table = lambda name, rows: spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows], SCHEMAS[name])
    products = [{"id": i, "name": f"p{i}", "slug": f"p{i}", "active": True, "image": f"old{i}"} for i in range(1, 41)]
    images = [{"id": i, "product_id": rng.randint(1, 40), "filename": f"f{i}", "sort_order": rng.choice([None, 0, 0, 1, 2, 5]),
               "is_primary": rng.choice([None, False, False, True])} for i in range(1, 90)]
    requests = []
    for seq in range(1, 260):
        op = rng.choice(["create", "update", "upload_image", "upload_image", "set_alt", "delete_image", "delete_image", "set_primary"])
        row = {"seq": seq, "op": op, "name": f"n{seq}", "slug": f"s{seq}", "price": "1", "alt_text": rng.choice([None, f"a{seq}"]),
               "image_id": rng.randint(1, 89), "file_path": "x.png", "file_mime": "image/png", "file_size": 5}
        if op == "update" or (op == "upload_image" and rng.random() < 0.7):
            row["product_id"] = rng.randint(1, 40)
        elif op == "upload_image":
            row["submission_id"] = max(1, seq + rng.randint(-9, 9))
        requests.append(row)
    shop = {"shop_products": products, "shop_product_images": images}
    compare(spark, table("product_requests", requests), Shop(*(table(n, shop.get(n, [])) for n in SHOP_TABLES)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_logs(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    compare(spark, read_table(spark, base, "product_requests"), load_shop(spark, base))
