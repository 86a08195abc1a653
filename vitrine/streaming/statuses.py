"""Streaming upsert of order status changes.

Each micro-batch reduces its changes to the highest-seq change per order and
writes them under ``changes/batch=<id>`` with overwrite, so replaying a
micro-batch after a restart rewrites the same folder.  Optionally it also
upserts them into a table of orders that is kept in hash buckets.  Parquet has
no in-place MERGE, so the buckets that hold a changed order are written anew,
and a commit then names the current files of every bucket; all other files stay
as they are, and a replayed batch finds its commit and does nothing.  Without
that table the current orders are the base table merged with the change log on
read, and :func:`compact_statuses` folds the log into a new base snapshot.  A
lower-seq change arriving later never wins, because every merge is by seq,
not by arrival.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from vitrine.session import scratch_path
from vitrine.sources.commits import add_commit, exists, newest_commit
from vitrine.sources.events import stream_files
from vitrine.sources.shop import read_table, write_tables


def latest_changes(changes: DataFrame) -> DataFrame:
    """Highest-seq change per order: (order_id, seq, status)."""
    return changes.groupBy("order_id").agg(F.max_by(F.struct("seq", "status"), F.col("seq")).alias("c")) \
        .select("order_id", F.col("c.seq").alias("seq"), F.col("c.status").alias("status"))


def apply_order_statuses(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Each order named by a change takes the status of its highest-seq change
    (any value, any transition); unknown order ids do nothing.  Returns the
    orders table with a ``changed`` flag."""
    latest = latest_changes(changes).select(F.col("order_id").alias("_oid"), F.col("status").alias("_new"),
                                            F.lit(True).alias("_hit"))
    out = orders.join(latest, orders["id"] == latest["_oid"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    cols = [F.when(hit, F.col("_new")).otherwise(orders["status"]).alias("status") if c == "status"
            else orders[c] for c in orders.columns]
    return out.select(*cols, hit.alias("changed"))


def upsert_statuses(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the highest-seq change per order into an orders table that
    carries ``status_seq`` (the seq of its current status, null when none):
    a change applies only when its seq is higher."""
    latest = latest_changes(changes).select(F.col("order_id").alias("_oid"), F.col("seq").alias("_seq"),
                                            F.col("status").alias("_new"))
    out = orders.join(latest, orders["id"] == latest["_oid"], "left")
    wins = F.col("_seq").isNotNull() & (orders["status_seq"].isNull() | (F.col("_seq") > orders["status_seq"]))
    cols = [F.when(wins, F.col("_new")).otherwise(orders["status"]).alias("status") if c == "status"
            else F.when(wins, F.col("_seq")).otherwise(orders["status_seq"]).alias("status_seq")
            if c == "status_seq" else orders[c] for c in orders.columns]
    return out.select(*cols)


def _write_batch(batch: DataFrame, batch_id: int, changes_dir: str, orders: DataFrame | None,
                 orders_dir: str | None, buckets: int) -> None:
    latest_changes(batch).write.mode("overwrite").parquet(f"{changes_dir}/batch={batch_id}")
    if orders_dir is not None:
        _upsert_buckets(batch.sparkSession, batch_id, changes_dir, orders, orders_dir, buckets)


def _upsert_buckets(spark: SparkSession, batch_id: int, changes_dir: str, orders: DataFrame, orders_dir: str, buckets: int) -> None:
    """Bring the bucketed orders up to ``batch_id``, from the change log of all batches since their last commit."""
    number, table = newest_commit(spark, orders_dir)
    if number >= batch_id:
        return
    changes = (spark.read.parquet(changes_dir).filter(F.col("batch").between(number + 1, batch_id))
               .select("order_id", "seq", "status"))
    if table:
        buckets, files = table["buckets"], table["files"]
        touched = [str(r[0]) for r in changes.select(_bucket("order_id", buckets)).distinct().collect()]
        paths = [f"{orders_dir}/{files[b]}" for b in touched if b in files]
        schema = T.StructType.fromJson(table["schema"])
        previous = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    else:
        files, touched = {}, [str(b) for b in range(buckets)]
        previous = orders.withColumn("status_seq", F.lit(None).cast("long"))
        schema = previous.schema
    folder = f"written-{batch_id}-{os.urandom(4).hex()}"
    # Adaptive execution merges small buckets into one writer and splits a very large one.
    (upsert_statuses(previous, changes).withColumn("_bucket", _bucket("id", buckets)).hint("rebalance", "_bucket")
     .write.partitionBy("_bucket").parquet(f"{orders_dir}/{folder}"))
    written = {b: f"{folder}/_bucket={b}" for b in touched}
    files = {**files, **{b: path for b, path in written.items() if exists(spark, f"{orders_dir}/{path}")}}
    add_commit(spark, orders_dir, batch_id, {"buckets": buckets, "files": files, "schema": schema.jsonValue()})


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("_bucket")


def start_status_stream(spark: SparkSession, source_path: str, changes_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        orders: DataFrame | None = None, orders_dir: str | None = None, buckets: int = 64) -> StreamingQuery:
    """Stream status changes into ``changes_dir`` and, with ``orders`` and
    ``orders_dir``, upsert each micro-batch into the orders table there.

    ``buckets`` is the number of parts into which a new table is cut; choose it
    so that one part has a few hundred megabytes."""
    changes = stream_files(spark, "status_changes", source_path, max_files_per_trigger)
    writer = (changes.writeStream
              .foreachBatch(lambda df, bid: _write_batch(df, bid, changes_dir, orders, orders_dir, buckets))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_orders(spark: SparkSession, orders: DataFrame, changes_dir: str) -> DataFrame:
    """Orders with every change written so far applied (merge on read)."""
    try:
        log = spark.read.parquet(changes_dir).select("order_id", "seq", "status")
    except AnalysisException:
        return orders.withColumn("changed", F.lit(False))
    return apply_order_statuses(orders, log)


def compact_statuses(spark: SparkSession, orders: DataFrame, changes_dir: str, target_dir: str) -> None:
    """Write the merged orders as a new base snapshot in the new folder ``target_dir``."""
    current_orders(spark, orders, changes_dir).drop("changed").write.mode("errorifexists").parquet(target_dir)


def run_apply_order_statuses(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    out = apply_order_statuses(read_table(spark, base_dir, "shop_orders"),
                               read_table(spark, base_dir, "status_changes"))
    return write_tables({"shop_orders": out.drop("changed"),
                         "apply_order_statuses_report": out.select(F.col("id").alias("order_id"), "status", "changed")}, target_dir, (base_dir,))["apply_order_statuses_report"]


def latest_version(spark: SparkSession, orders_dir: str) -> DataFrame:
    """The orders as of the newest commit of the stream."""
    _, table = newest_commit(spark, orders_dir)
    schema = T.StructType.fromJson(table["schema"])
    files = [f"{orders_dir}/{path}" for path in table["files"].values()]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)


def run_stream_order_statuses(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream the status changes, upserting each micro-batch into the orders
    table, and return its newest version."""
    work = work_dir or scratch_path(spark, "statuses")
    orders = read_table(spark, base_dir, "shop_orders")
    query = start_status_stream(spark, f"{base_dir.rstrip('/')}/status_changes.parquet", f"{work}/changes",
                                f"{work}/checkpoint", orders=orders, orders_dir=f"{work}/orders")
    query.awaitTermination()
    out = latest_version(spark, f"{work}/orders")
    return out.select(F.col("id").alias("order_id"), "status", F.col("status_seq").isNotNull().alias("changed"))
