"""Cut a corpus into shards along a Hilbert curve over its metadata.

Each dimension is quantised into cells that hold about equally many rows.  The
Hilbert curve visits neighbouring cells one after the other, so every shard,
and every file in it, covers a small box in all dimensions, and a filter on
any of them can skip files by their minima and maxima.  Shards are runs of the
curve whose row counts differ by one at most.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.operators.ordering import global_position
from vitrine.session import scratch_path


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place on the Hilbert curve of each row of ``cells`` (rows x dimensions, each below 2**bits).

    Goes from the coarsest to the finest halving.  Each one picks an orthant
    by its Gray-code rank, and then turns and mirrors the axes so that the
    curve inside this orthant starts where the one before has ended.
    """
    axes = cells.astype(np.int64).T.copy()
    count = len(axes)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            far = (axis >> level & 1).astype(bool)
            swapped = np.where(far, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(far, low, swapped)
            axis ^= swapped
    place = np.zeros(axes.shape[1], np.int64)
    parity = np.zeros_like(place)
    for level in range(bits - 1, -1, -1):
        for i in range(count):
            parity ^= axes[i] >> level & 1
            place = place << 1 | parity
    return place


def _ordinal(docs: DataFrame, name: str) -> Column:
    """A number that keeps the order of a column: of a string, the first six bytes that differ."""
    if not isinstance(docs.schema[name].dataType, T.StringType):
        return F.col(name).cast("double")
    low, high = docs.agg(F.min(name), F.max(name)).first()
    low, high = (low or "").encode(), (high or "").encode()
    same = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
    head = F.substring(F.encode(name, "UTF-8"), same + 1, 6)
    return F.conv(F.rpad(F.hex(head), 12, "0"), 16, 10).cast("double")


def _curve(docs: DataFrame, dimensions: Sequence[str], bits: int) -> Column:
    """Each row's place on the Hilbert curve; nulls lie in the first cell."""
    numbers = [_ordinal(docs, d) for d in dimensions]
    steps = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = docs.agg(*[F.percentile_approx(n, steps, 10_000) for n in numbers]).first()
    cuts = [np.unique(np.array(c or [], float)) for c in cuts]

    @F.pandas_udf("long")
    def place(*columns: pd.Series) -> pd.Series:
        cells = [np.where(c.isna(), 0, np.searchsorted(at, c, "right")) for c, at in zip(columns, cuts)]
        return pd.Series(hilbert_index(np.stack(cells, axis=1), bits))

    return place(*numbers)


def _cut_equal_rows(placed: DataFrame, ranked: DataFrame, order: Sequence[str], firsts: Sequence[int], cuts: Sequence[Row]) -> DataFrame:
    """Correct the shard of rows whose key repeats across a cut: each side gets its exact share of them."""
    def any_of(keys: Sequence[Row]) -> Column:
        return reduce(or_, (reduce(and_, (F.col(c).eqNullSafe(F.lit(key[c])) for c in order)) for key in keys), F.lit(False))

    runs = ranked.filter(any_of(cuts)).groupBy(*order).agg(F.min("position").alias("begin"), F.count("*").alias("size")).collect()
    runs = sorted((r for r in runs if any(r.begin < first < r.begin + r.size for first in firsts)), key=lambda r: r.begin)
    if not runs:
        return placed
    # Numbered by themselves, the runs follow each other without the rows between them.
    equal = global_position(placed.filter(any_of(runs)), [F.col(c).asc_nulls_first() for c in order], "_position")
    missing, before = F.lit(0), 0
    for run in runs:
        missing = F.when(F.col("_position") > before, run.begin - 1 - before).otherwise(missing)
        before += run.size
    shard = sum(((F.col("_position") + missing >= first).cast("int") for first in firsts), F.lit(0))
    return placed.filter(~any_of(runs)).unionByName(equal.withColumn("shard", shard).drop("_position"))


def write_curve_shards(docs: DataFrame, path: str, dimensions: Sequence[str], shards: int = 8, id_col: str = "doc_id",
                       text_col: str = "text", bits: int = 5) -> DataFrame:
    """Write all rows in curve order as Parquet, one folder ``shard=N`` for each shard.

    Returns the rows as read back, with ``shard`` and ``slot`` (the place in
    its shard, from 0).  Rows with equal metadata cells follow each other by
    text, so copies lie together.  Nulls count as the least value; a run of rows
    equal in id and text may lie in several shards.  ``path`` must not exist.  Columns named like
    ``shard``, ``slot`` or ``curve`` are replaced; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot", "curve")
    placed = docs.withColumn("curve", _curve(docs, dimensions, bits)).withColumn("_text", F.xxhash64(text_col))
    order = ["curve", "_text", id_col]

    # Exact cuts: the keys at the first position of each shard.
    ranked = global_position(placed.select(*order), [F.col(c).asc_nulls_first() for c in order])
    count = ranked.count()
    firsts = sorted({-(-i * count // shards) + 1 for i in range(1, shards)})
    cuts = ranked.filter(F.col("position").isin(firsts)).orderBy("position").collect()
    shard = F.lit(0)
    for cut in cuts:
        known = F.lit(True) if cut[id_col] is None else F.col(id_col) >= cut[id_col]
        past = (F.col("curve") > cut.curve) | (F.col("curve") == cut.curve) & (
            (F.col("_text") > cut._text) | (F.col("_text") == cut._text) & F.coalesce(known, F.lit(False)))
        shard = shard + past.cast("int")
    placed = _cut_equal_rows(placed.withColumn("shard", shard), ranked, order, firsts, cuts)

    keys = [F.col("shard"), *(F.col(c).asc_nulls_first() for c in order)]
    (placed.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("_task", F.spark_partition_id())
     .withColumn("_row", F.monotonically_increasing_id()).drop("_text")
     .write.partitionBy("shard").parquet(path))
    kept = T.StructType([*docs.schema.fields, *(T.StructField(c, T.LongType()) for c in ("curve", "_row")),
                         T.StructField("_task", T.IntegerType()), T.StructField("shard", T.IntegerType())])
    written = spark.read.schema(kept).parquet(path)
    # One row for each shard and task that wrote to it.
    parts = written.groupBy("shard", "_task").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    before = Window.partitionBy("shard").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (written.join(F.broadcast(parts), ["shard", "_task"])
            .withColumn("slot", F.col("_row") - F.col("_first") + F.col("_before"))
            .select(*docs.columns, "curve", "shard", "slot"))


def run_curve_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of documents, clustered by source, language and length."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    out = write_curve_shards(docs, scratch_path(spark, "shards"), ["source", "lang", "n_chars"])
    text = F.coalesce("text", F.lit(""))
    return out.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                      F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
