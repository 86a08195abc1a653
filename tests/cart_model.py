"""A plain sequential model of the cart rules, one visitor at a time.

It is the brute-force check for the distributed replay: it walks each
visitor's events in (ts, event_id) order and keeps the cart in a dict.
"""

import pandas as pd

GAP = pd.Timedelta(hours=24)


def _stock_check(products, variants, pid, vk, q):
    p = products.get(pid)
    if p is None or p["active"] is not True:
        return "product_unavailable", None
    if vk is not None:
        v = variants.get(vk)
        if v is None or v["active"] is not True or v["product_id"] != pid:
            return "variant_unavailable", None
        stock = 0 if pd.isna(v["stock"]) else int(v["stock"])
    else:
        stock = 0 if pd.isna(p["stock"]) else int(p["stock"])
    return ("insufficient_stock" if stock < q else None), stock


def model_replay(base_dir):
    ev = pd.read_parquet(f"{base_dir}/cart_events.parquet").drop_duplicates("event_id")
    prods = pd.read_parquet(f"{base_dir}/shop_products.parquet")
    vars_ = pd.read_parquet(f"{base_dir}/shop_product_variants.parquet")
    products = {int(r.id): {"active": None if pd.isna(r.active) else bool(r.active), "stock": r.stock}
                for r in prods.itertuples()}
    variants = {int(r.id): {"active": None if pd.isna(r.active) else bool(r.active), "stock": r.stock,
                            "product_id": int(r.product_id)} for r in vars_.itertuples()}
    ev = ev.sort_values(["session_id", "ts", "event_id"])
    lines_out, outcomes = [], []
    for sid, g in ev.groupby("session_id", sort=False):
        sno, prev, lines, order = 1, None, {}, []

        def close():
            for pos, k in enumerate([k for k in order if k in lines], 1):
                lines_out.append((sid, sno, pos, k[0], k[1], lines[k][0], lines[k][1]))

        for r in g.itertuples(index=False):
            if prev is not None and (prev.action == "logout" or (r.ts - prev.ts) > GAP):
                close()
                sno, lines, order = sno + 1, {}, []
            prev = r
            a, applied, reason = r.action, None, None
            vk = None if (pd.isna(r.variant_id) or r.variant_id == 0) else int(r.variant_id)
            pid = None if pd.isna(r.product_id) else int(r.product_id)
            key = (pid, vk)
            if a == "add":
                q = 1 if pd.isna(r.quantity) else int(r.quantity)
                reason, stock = _stock_check(products, variants, pid, vk, q)
                if reason is not None:
                    applied = False
                elif key in lines:
                    if lines[key][0] + q > stock:
                        applied, reason = False, "exceeds_stock"
                    else:
                        lines[key][0] += q
                        applied = True
                else:
                    lines[key] = [q, r.ts]
                    order = [k for k in order if k != key] + [key]
                    applied = True
            elif a == "update":
                if pd.isna(r.quantity):
                    applied, reason = False, "missing_quantity"
                elif key not in lines:
                    applied, reason = False, "no_line"
                else:
                    applied = True
                    if int(r.quantity) <= 0:
                        del lines[key]
                    else:
                        lines[key][0] = int(r.quantity)
            elif a == "remove":
                if key not in lines:
                    applied, reason = False, "no_line"
                else:
                    del lines[key]
                    applied = True
            elif a == "clear":
                lines, order, applied = {}, [], True
            elif a in ("select_shipping", "logout"):
                applied = True
            outcomes.append((int(r.event_id), sid, sno, a, applied, reason))
        close()
    return lines_out, outcomes
