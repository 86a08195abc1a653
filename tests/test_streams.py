"""Streams over small made-up event folders, restarted from their checkpoints."""

import datetime as dt
import tempfile
from vitrine.sources.schemas import SCHEMAS
from vitrine.streaming.statuses import current_orders, latest_version, start_status_stream

T0 = dt.datetime(2025, 5, 1, 10, 0, 0)


def cart_rows(spark, rows):
    cols = [f.name for f in SCHEMAS["cart_events"].fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS["cart_events"])


def ev(eid, minutes, action, sid="visitor-a", **kw):
    return {"event_id": eid, "session_id": sid, "ts": T0 + dt.timedelta(minutes=minutes), "action": action, **kw}


def test_status_stream_keeps_the_highest_seq(spark):
    work = tempfile.mkdtemp(prefix="vitrine-status-test-")
    src = f"{work}/source"
    schema = SCHEMAS["status_changes"]
    orders = spark.createDataFrame([(1, "pending"), (2, "pending"), (3, "pending")], "id bigint, status string")
    spark.createDataFrame([(5, T0, 1, "shipped"), (6, T0, 2, None)], schema).write.mode("append").parquet(src)
    start_status_stream(spark, src, f"{work}/changes", f"{work}/ckpt").awaitTermination()
    spark.createDataFrame([(4, T0, 1, "pending"), (7, T0, 99, "x")], schema).write.mode("append").parquet(src)
    start_status_stream(spark, src, f"{work}/changes", f"{work}/ckpt").awaitTermination()
    got = {r.id: (r.status, r.changed) for r in current_orders(spark, orders, f"{work}/changes").collect()}
    assert got == {1: ("shipped", True), 2: (None, True), 3: ("pending", False)}


def test_status_stream_upserts_versions_of_the_orders_table(spark):
    from vitrine.streaming.statuses import latest_version
    work = tempfile.mkdtemp(prefix="vitrine-status-versions-test-")
    src = f"{work}/source"
    schema = SCHEMAS["status_changes"]
    orders = spark.createDataFrame([(1, "pending"), (2, "pending"), (3, "pending")], "id bigint, status string")
    batches = [[(5, T0, 1, "shipped"), (6, T0, 2, None)], [(4, T0, 1, "pending"), (7, T0, 99, "x")],
               [(8, T0, 2, "delivered")]]
    for rows in batches:
        spark.createDataFrame(rows, schema).write.mode("append").parquet(src)
        start_status_stream(spark, src, f"{work}/changes", f"{work}/ckpt", orders=orders,
                            orders_dir=f"{work}/orders").awaitTermination()
    got = {r.id: (r.status, r.status_seq) for r in latest_version(spark, f"{work}/orders").collect()}
    assert got == {1: ("shipped", 5), 2: ("delivered", 8), 3: ("pending", None)}


def test_missing_orders_version_is_rebuilt_from_the_change_log(spark, tmp_path):
    orders = spark.createDataFrame([(1, "pending"), (2, "pending")], "id long, status string")
    dirs = [str(tmp_path / name) for name in ("source", "changes", "checkpoint")]
    for seq, order_id, versions in ((1, 1, {}), (2, 2, {"orders": orders, "orders_dir": str(tmp_path / "orders")})):
        change = f"select {seq}L seq, timestamp'2026-01-01' changed_at, {order_id}L order_id, 'shipped' status"
        spark.sql(change).write.mode("append").parquet(dirs[0])
        start_status_stream(spark, *dirs, **versions).awaitTermination()
    found = latest_version(spark, str(tmp_path / "orders")).select("id", "status").collect()
    assert {tuple(r) for r in found} == {(1, "shipped"), (2, "shipped")}
