"""Distributed ranking, running counts and size-checked broadcasts.

A window with no partition key, or one whose key can be hot, puts its rows in
a single task.  These helpers rank and scan in parallel instead:

* :func:`global_position` ranks a whole table: range partitioning on the full,
  unique sort key spreads even a hot leading value over many partitions, each
  partition is sorted locally and checkpointed, and a tiny table of
  per-partition row counts turns local row numbers into global positions.
* :func:`chunked_running_sum` computes a running sum inside each key in time
  order, splitting every key into time chunks so a hot key is processed by
  many tasks; only the per-chunk totals (one row per key and chunk) are
  scanned per key.
* :func:`bounded_broadcast` broadcasts a side only after proving it holds at
  most ``max_rows`` rows; otherwise Spark keeps its own size-based choice.
* :func:`spread` shuffles a large table so that no task gets more rows than it
  can sort in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import cut_lineage

# One monotonically_increasing_id value holds the partition index above bit 33.
_ROW_BITS = 33
#: Rows that a task can hold in memory for several sorts and windows at once.
ROWS_AT_ONCE = 250_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df.repartition(*keys)`` with about ``ROWS_AT_ONCE`` of ``rows`` rows in a partition at most.

    Adaptive execution merges partitions until each has a certain compressed
    size.  Ids and short texts take many times that in memory, so on a large
    table sorts and windows would spill.  A given number of partitions is kept.
    """
    if rows <= ROWS_AT_ONCE:
        return df.repartition(*keys)
    # With fewer partitions than Spark's own shuffles have, a join would shuffle the rows again.
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-rows // ROWS_AT_ONCE)), *keys)


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df``."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                    num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based position by ``order``, which must be a total order.

    ``order`` must end with a unique key.  Without ``num_partitions`` the
    range partitions start at ``spark.sql.shuffle.partitions`` and adaptive
    execution may merge small ones; the partition id and local row number
    are written with each row in the same pass, so merging cannot change
    the positions.
    """
    # Range boundaries come from sampling, and a shuffle's row order is not
    # deterministic, so each row's partition and local row number are
    # written once with it; offsets and positions then come from the very
    # same numbers, also after an executor loss.
    ranged = df.repartitionByRange(num_partitions, *order) if num_partitions \
        else df.repartitionByRange(*order)
    ranged = (ranged.sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_rid", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)))
    ranged = cut_lineage(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row per partition: a proven bound for broadcasting.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + F.col("_rid") + 1).cast("long"))
            .drop("_pid", "_rid", "_off"))


def time_chunk(ts: Column, chunk_seconds: int) -> Column:
    """Index of the ``chunk_seconds``-wide time slice holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(chunk_seconds * 1_000_000)).cast("long")


def chunked_running_sum(df: DataFrame, keys: Sequence[str], chunk: str,
                        order: Sequence[Column], values: dict[str, Column],
                        inclusive: bool = True) -> DataFrame:
    """Running sums of ``values`` within ``keys`` in ``order``.

    ``chunk`` names a column that never decreases along ``order`` within a
    key (for example a time slice of the leading timestamp).  Rows are
    clustered by ``keys + chunk``; the in-chunk sum comes from a window over
    one chunk and the sum of all earlier chunks from a scan of the per-chunk
    totals.  With ``inclusive`` the current row counts.
    """
    part = [*keys, chunk]
    frame_end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    out = df
    for name, expr in values.items():
        out = out.withColumn(f"_v_{name}", expr.cast("long"))
        out = out.withColumn(f"_in_{name}", F.coalesce(F.sum(f"_v_{name}").over(w), F.lit(0)))
    totals = out.groupBy(*part).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    prev = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*[F.col(c).alias(f"_k_{c}") for c in part],
                           *[F.coalesce(F.sum(f"_t_{n}").over(prev), F.lit(0)).alias(f"_o_{n}")
                             for n in values])
    # Keys may be null (a line without a variant): match them null-safely.
    cond = None
    for c in part:
        eq = out[c].eqNullSafe(totals[f"_k_{c}"])
        cond = eq if cond is None else cond & eq
    out = out.join(totals, cond).drop(*[f"_k_{c}" for c in part])
    for name in values:
        out = out.withColumn(name, F.col(f"_in_{name}") + F.col(f"_o_{name}"))
        out = out.drop(f"_v_{name}", f"_in_{name}", f"_o_{name}")
    return out


def keyed_position(df: DataFrame, keys: Sequence[str], chunk: Column, order: Sequence[Column],
                   name: str = "position") -> DataFrame:
    """1-based position within ``keys`` by ``order``, chunked like
    :func:`chunked_running_sum` so a key with very many rows is ranked by many
    tasks.  ``chunk`` must never decrease along ``order``.
    """
    tmp = df.withColumn("_chunk", chunk)
    out = chunked_running_sum(tmp, keys, "_chunk", order, {name: F.lit(1)})
    return out.drop("_chunk")


def left_join_nullable(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                       salt: str, buckets: int = 4096) -> DataFrame:
    """Left join on a key that is often null, without a hot null partition.

    Rows with a null key can never match, yet a shuffle join would send them
    all to one partition.  Their join key is replaced by one of ``buckets``
    negative values drawn from ``salt``, and the join condition still
    requires a non-null key, so they spread evenly and match nothing.
    """
    salted = F.coalesce(F.col(left_key), -(F.pmod(F.xxhash64(F.col(salt)), F.lit(buckets)) + 1))
    tmp = left.withColumn("_jk", salted)
    cond = (tmp["_jk"] == right[right_key]) & tmp[left_key].isNotNull()
    return tmp.join(right, cond, "left").drop("_jk")


def id_base(df: DataFrame, col: str = "id") -> int:
    """The largest ``col`` in ``df`` (0 when empty): new rows get ids above it.

    One number comes back to the driver; new ids are then ``base + seq``,
    unique and increasing with seq without any global window.
    """
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0
