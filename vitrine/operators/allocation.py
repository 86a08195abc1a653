"""Reserve the stock on hand for open orders, first come, first served."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.ordering import chunked_running_sum, keyed_position, time_chunk
from vitrine.session import cut_lineage
from vitrine.sources.shop import Shop, load_shop

_SLICE_SECONDS = 7 * 24 * 3600
_OPEN = ("pending", "processing")


def _reserve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through the items of each pool in order, and keep those that the stock left covers."""
    pool, left = None, 0
    for batch in batches:
        taken = []
        for own, stock, quantity in zip(*(batch[c].to_pylist() for c in ("pool", "stock", "quantity"))):
            if own != pool:
                pool, left = own, stock
            taken.append(quantity <= left)
            left -= quantity if taken[-1] else 0
        yield batch.select(["item_id"]).filter(pa.array(taken, pa.bool_()))


def allocate_stock(shop: Shop) -> DataFrame:
    """One row per item of an open order: stock left before it, whether it is reserved, and whether its order is complete.

    An item that the stock left does not cover takes nothing, and later,
    smaller ones may still be reserved.  So each decision depends on the ones
    before.  But stock only falls: once a quantity is refused, the same quantity is
    refused ever after.  Of all items with quantity ``q``, only the first
    ``stock / q`` can be reserved, so few items have to be gone through one by
    one, however many want a popular product.  Running sums then give the rest.
    """
    stocks = shop.products.select(F.concat(F.lit("product "), "id").alias("pool"), F.col("id").alias("product_id"), "stock").unionByName(
        shop.variants.select(F.concat(F.lit("variant "), "id").alias("pool"), "product_id", "stock"))
    opened = shop.orders.filter(F.col("status").isin(*_OPEN)).select(F.col("id").alias("order_id"), "created_at")
    pool = F.when(F.col("variant_id") != 0, F.concat(F.lit("variant "), "variant_id")).otherwise(F.concat(F.lit("product "), "product_id"))
    items = (shop.order_items.select(F.col("id").alias("item_id"), "order_id", "product_id", "quantity", pool.alias("pool"))
             .join(opened, "order_id").join(stocks, ["pool", "product_id"], "left"))
    # Undated orders come last.
    items = cut_lineage(items.withColumn("stock", F.greatest(F.coalesce("stock", F.lit(0)), F.lit(0)))
                        .withColumn("slice", F.coalesce(time_chunk(F.col("created_at"), _SLICE_SECONDS), F.lit(2**62))))
    order = [F.col("created_at").asc_nulls_last(), F.col("order_id"), F.col("item_id")]

    wanted = keyed_position(items.filter("quantity > 0 and quantity <= stock"), ["pool", "quantity"], F.col("slice"), order)
    possible = wanted.filter("position <= stock div quantity").select("pool", "stock", "quantity", "created_at", "order_id", "item_id")
    taken = cut_lineage(possible.repartition("pool").sortWithinPartitions("pool", *order).mapInArrow(_reserve, "item_id long"))

    marked = items.join(taken.withColumn("taken", F.lit(True)), "item_id", "left")
    summed = chunked_running_sum(marked, ["pool"], "slice", order, {"used": F.when(F.col("taken"), F.col("quantity"))}, inclusive=False)
    out = cut_lineage(summed.select("item_id", "order_id", F.greatest(F.col("stock") - F.col("used"), F.lit(0)).cast("int").alias("stock_left"),
                                    (F.col("taken").isNotNull() | (F.col("quantity") <= 0)).alias("reserved")))
    ready = out.groupBy("order_id").agg(F.bool_and("reserved").alias("order_ready"))
    return out.join(ready, "order_id").select("item_id", "order_id", "stock_left", "reserved", "order_ready")


def run_allocate_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return allocate_stock(load_shop(spark, base_dir))
