"""Distributed ranking and running sums equal their single-task versions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators.ordering import chunked_running_sum, global_position, keyed_position


def test_global_position_matches_row_number(spark):
    # Many ties on the leading key, broken by id.
    df = spark.range(0, 5000).select(F.col("id"), (F.col("id") % 7).alias("k"))
    order = [F.col("k").desc(), F.col("id").asc()]
    got = {r.id: r.position for r in global_position(df, order, num_partitions=6).collect()}
    want = {r.id: r.p for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
    assert got == want


def test_keyed_position_and_running_sum(spark):
    df = spark.range(0, 3000).select((F.col("id") % 3).alias("key"), F.col("id"),
                                     ((F.col("id") * 7919) % 1000).alias("t"))
    order = [F.col("t").asc(), F.col("id").asc()]
    got = {r.id: r.position for r in keyed_position(df, ["key"], F.floor(F.col("t") / 100), order).collect()}
    w = Window.partitionBy("key").orderBy(*order)
    want = {r.id: r.p for r in df.select("id", F.row_number().over(w).alias("p")).collect()}
    assert got == want
    sums = chunked_running_sum(df.withColumn("c", F.floor(F.col("t") / 100)), ["key"], "c", order,
                               {"s": F.col("t")}, inclusive=False)
    want2 = {r.id: r.s for r in df.select("id", F.coalesce(F.sum("t").over(
        w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("s")).collect()}
    assert {r.id: r.s for r in sums.collect()} == want2


def test_global_position_with_many_adaptive_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        df = spark.range(0, 3000).select(F.col("id"), (F.col("id") % 5).alias("k"))
        order = [F.col("k").asc(), F.col("id").desc()]
        got = {r.id: r.position for r in global_position(df, order).collect()}
        want = {r.id: r.p for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("p")).collect()}
        assert got == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
