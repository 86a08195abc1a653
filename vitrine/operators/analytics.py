"""Figures for the analytics panel: customer retention, fulfilment times, demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.dates import utc
from vitrine.operators.ordering import keyed_position
from vitrine.session import cut_lineage
from vitrine.sources.shop import read_table

_HOUR = 3_600_000_000
_PERIOD_DAYS = 28
#: Periods of 28 days that a forecast looks at, and how much each weighs against the one after it.
_PERIODS, _FADE = 13, 0.8
#: The most recent of them, whose median keeps single large orders from ruling a forecast.
_MEDIAN_OF = 6


def _month(ts: str) -> Column:
    return F.date_format(utc(ts), "yyyy-MM")


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and for how much.

    Counts paid orders with a user and a date.  Orders are added up by
    customer and month first, so a heavy buyer has few rows in what follows.
    """
    paid = orders.filter("payment_status = 'paid' and user_id is not null and created_at is not null")
    months = paid.groupBy("user_id", _month("created_at").alias("month")).agg(
        F.count("*").alias("orders"), F.sum("total").alias("revenue"))
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    number = lambda month: F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")
    out = months.groupBy("cohort", (number("month") - number("cohort")).alias("months_after")).agg(
        F.count("*").alias("customers"), F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(20,2)").alias("revenue"))
    # Everybody buys in the cohort's own month.
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return out.select("cohort", "months_after", size.alias("cohort_size"), "customers", "orders", "revenue")


def fulfilment_times(orders: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Median and 90th percentile of the hours until orders ship and arrive, by the month they were placed.

    The first change (by seq) to 'shipped' or 'delivered' counts.  Percentiles
    are exact: times are ranked in slices of an hour, so a month of any size is ranked by many tasks.
    """
    first = lambda status: F.min(F.when(F.col("status") == status, F.struct("seq", "changed_at")))["changed_at"]
    moments = status_changes.filter(F.col("status").isin("shipped", "delivered")).groupBy("order_id").agg(
        first("shipped").alias("shipped"), first("delivered").alias("delivered"))
    since = lambda moment: F.unix_micros(moment) - F.unix_micros("created_at")
    dated = cut_lineage(orders.filter("created_at is not null").select(F.col("id").alias("order_id"), _month("created_at").alias("month"), "created_at")
                        .join(moments, "order_id", "left").select("order_id", "month", since("shipped").alias("ship"), since("delivered").alias("delivery")))
    counts = dated.groupBy("month").agg(F.count("*").alias("orders"), F.count("ship").alias("shipped"), F.count("delivery").alias("delivered"))

    times = dated.select("order_id", "month", F.stack(F.lit(2), F.lit("ship"), "ship", F.lit("delivery"), "delivery").alias("step", "micros")).filter("micros is not null")
    ranked = keyed_position(times, ["month", "step"], F.floor(F.col("micros") / _HOUR), [F.col("micros"), F.col("order_id")])
    found = ranked.join(counts, "month").withColumn("n", F.when(F.col("step") == "ship", F.col("shipped")).otherwise(F.col("delivered")))

    def percentile(step: str, tenths: int) -> Column:
        place = tenths * (F.col("n") - 1)
        part = F.pmod(place, F.lit(10)) / 10
        behind = F.col("position") - 1 - F.floor(place / 10)
        weight = F.when(behind == 0, 1 - part).when((behind == 1) & (part > 0), part)
        return F.sum(F.when(F.col("step") == step, weight * F.col("micros") / _HOUR))

    figures = found.groupBy("month").agg(*(percentile(step, tenths).alias(f"{step}_hours_{name}")
                                           for step in ("ship", "delivery") for name, tenths in (("median", 5), ("p90", 9))))
    return counts.join(figures, "month", "left")


def demand_forecast(orders: DataFrame, order_items: DataFrame, products: DataFrame,
                    as_of: dt.datetime = dt.datetime(2026, 6, 3, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Units of each active product that will be bought in the 28 days from ``as_of`` on.

    Paid orders before ``as_of`` are added up by product and period of 28
    days, counted backwards.  The forecast lies halfway between a mean that
    fades with age, which follows the level of sales, and the median of the
    last periods, which a single large order can't move.
    """
    period = F.expr(f"({int(as_of.timestamp()) * 1_000_000} - 1 - unix_micros(created_at)) div {_PERIOD_DAYS * 24 * _HOUR}")
    paid = orders.filter((F.col("payment_status") == "paid") & (F.col("created_at") < F.lit(as_of))).select(
        F.col("id").alias("order_id"), period.alias("period")).filter(F.col("period") < _PERIODS)
    units = [F.coalesce(F.sum(F.when(F.col("period") == i, F.col("quantity"))), F.lit(0)) for i in range(_PERIODS)]
    sold = order_items.join(paid, "order_id").groupBy("product_id").agg(F.array(*units).alias("units"))
    weights = [_FADE**i for i in range(_PERIODS)]
    mean = sum((F.col("units")[i] * w for i, w in enumerate(weights)), F.lit(0.0)) / sum(weights)
    last = F.sort_array(F.slice("units", 1, _MEDIAN_OF))
    median = (last[_MEDIAN_OF // 2 - 1] + last[_MEDIAN_OF // 2]) / 2
    active = products.filter("active").select(F.col("id").alias("product_id"))
    return active.join(sold, "product_id", "left").select(
        "product_id", F.coalesce(F.col("units")[0], F.lit(0)).alias("recent_units"),
        F.greatest(F.coalesce((mean + median) / 2, F.lit(0.0)), F.lit(0.0)).alias("forecast"))


def run_customer_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return customer_cohorts(read_table(spark, base_dir, "shop_orders"))


def run_fulfilment_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return fulfilment_times(read_table(spark, base_dir, "shop_orders"), read_table(spark, base_dir, "status_changes"))


def run_demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return demand_forecast(*(read_table(spark, base_dir, t) for t in ("shop_orders", "shop_order_items", "shop_products")))
