"""Loading, conforming and snapshotting the eight shop tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.functions.dates import utc
from vitrine.session import scratch_path
from vitrine.sources.commits import add_commit, newest_commit
from vitrine.sources.schemas import COLUMN_DEFAULTS, SCHEMAS, SHOP_TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str, validate: bool = False) -> DataFrame:
    """Read one table with its declared schema.

    Parquet column pruning and filter pushdown still apply: only the columns a
    job selects are read.  With ``validate`` the file's own schema is checked
    first, which fails on a missing or mistyped column.
    """
    path = table_path(base_dir, name)
    schema = SCHEMAS[name]
    if validate:
        check_schema(spark.read.parquet(path), name)
    return spark.read.schema(schema).parquet(path)


def check_schema(df: DataFrame, name: str) -> None:
    """Raise ValueError when ``df`` lacks a declared column or types it otherwise."""
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{name}: " + "; ".join(problems))


@dataclass(frozen=True)
class Shop:
    """One snapshot of the eight shop tables."""

    users: DataFrame
    categories: DataFrame
    products: DataFrame
    product_categories: DataFrame
    variants: DataFrame
    images: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return dict(zip(SHOP_TABLES, (self.users, self.categories, self.products,
                                      self.product_categories, self.variants, self.images,
                                      self.orders, self.order_items)))


def load_shop(spark: SparkSession, base_dir: str, validate: bool = False) -> Shop:
    """Typed scan of the eight shop tables under ``base_dir``."""
    frames = [read_table(spark, base_dir, name, validate) for name in SHOP_TABLES]
    return Shop(*frames)


def table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate every shop table's schema and report its row count.

    Nothing is filtered or repaired.  The counts come from one union of
    per-table aggregates, which Spark answers mostly from Parquet metadata.
    """
    shop = load_shop(spark, base_dir, validate=True)
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in shop.tables().items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _default(table: str, column: str, dtype) -> Column:
    value = COLUMN_DEFAULTS.get(table, {}).get(column)
    return F.lit(value).cast(dtype)


def conform_frame(df: DataFrame, table: str) -> DataFrame:
    """Bring one export frame to the canonical schema of ``table``.

    Columns the frame has are kept as they are (explicit nulls stay null);
    columns it lacks take the schema default, else null.
    """
    present = set(df.columns)
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(_default(table, field.name, field.dataType).alias(field.name))
    return df.select(*cols)


def conform_table(table: str, *frames: DataFrame) -> DataFrame:
    """Conform several export shapes of one table and union them by name."""
    conformed = [conform_frame(f, table) for f in frames]
    out = conformed[0]
    for f in conformed[1:]:
        out = out.unionByName(f)
    return out


def write_snapshot(shop: Shop, target_dir: str, source_dirs: tuple[str, ...] = ()) -> dict[str, str]:
    """Write a complete copy of the eight tables, one sub-folder per table.

    ``shop_orders`` is partitioned by the UTC year-month of ``created_at``
    (null dates form their own partition).  Every run adds partitions of its
    own, and its commit then makes all eight tables current at once: a run
    that breaks off leaves the snapshot before it as it was, and readers never
    see tables of two runs.  Earlier partitions stay for those who still read
    them.  Writing into a folder that is being read is refused.
    """
    if any(_same_or_nested(target_dir, src) for src in source_dirs):
        raise ValueError("refusing to write a snapshot into a folder it reads")
    spark = shop.products.sparkSession
    number = newest_commit(spark, target_dir)[0] + 1
    snapshot = f"run-{number}-{os.urandom(4).hex()}"
    paths = {}
    for name, df in shop.tables().items():
        paths[name] = f"{target_dir.rstrip('/')}/{name}"
        df = df.withColumn("snapshot", F.lit(snapshot))
        if name == "shop_orders":
            # Rebalance by month: small months share one writer, a very large
            # month is split over several.
            df = df.withColumn("order_month", F.date_format(utc("created_at"), "yyyy-MM")).hint("rebalance", "order_month")
            df.write.mode("append").partitionBy("order_month", "snapshot").parquet(paths[name])
        else:
            df.write.mode("append").partitionBy("snapshot").parquet(paths[name])
    add_commit(spark, target_dir, number, {"snapshot": snapshot})
    return paths


def _same_or_nested(a: str, b: str) -> bool:
    a = os.path.abspath(a) if "://" not in a else a
    b = os.path.abspath(b) if "://" not in b else b
    return a == b or a.startswith(b.rstrip("/") + "/") or b.startswith(a.rstrip("/") + "/")


def write_tables(frames: dict[str, DataFrame], target_dir: str | None, source_dirs: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Write each frame to a new folder ``target_dir/<name>`` and return the
    frames as read back.  Without ``target_dir``, a fresh folder in the shared
    checkpoint folder is used.

    Jobs that change tables return new versions instead of updating Parquet
    in place; this writes them, together with side outputs such as rejected
    requests, into a folder that the job does not read.  Existing folders
    are never replaced: writing a table that is already there fails.
    """
    spark = next(iter(frames.values())).sparkSession
    target_dir = target_dir or scratch_path(spark, "tables")
    for src in source_dirs:
        if _same_or_nested(target_dir, src):
            raise ValueError("refusing to write tables into a folder the job reads")
    written = {}
    for name, df in frames.items():
        path = f"{target_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written[name] = spark.read.schema(df.schema).parquet(path)
    return written


def read_snapshot(spark: SparkSession, target_dir: str) -> Shop:
    """Read the newest snapshot that :func:`write_snapshot` has completed in a folder, with declared schemas."""
    number, current = newest_commit(spark, target_dir)
    if number < 0:
        raise FileNotFoundError(f"no complete snapshot in {target_dir}")
    frames = []
    for name in SHOP_TABLES:
        schema = T.StructType([*SCHEMAS[name].fields, T.StructField("snapshot", T.StringType())])
        written = spark.read.schema(schema).parquet(f"{target_dir.rstrip('/')}/{name}")
        frames.append(written.filter(F.col("snapshot") == current["snapshot"]).select(*SCHEMAS[name].names))
    return Shop(*frames)


def snapshot_counts(spark: SparkSession, target_dir: str) -> DataFrame:
    """Rows per table of a written snapshot, read back from ``target_dir``."""
    shop = read_snapshot(spark, target_dir)
    parts = [df.agg(F.count(F.lit(1)).alias("written_rows"))
             .select(F.lit(name).alias("table_name"), "written_rows")
             for name, df in shop.tables().items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run_load_shop(spark: SparkSession, base_dir: str) -> DataFrame:
    return table_row_counts(spark, base_dir)


def run_write_snapshot(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write a full copy of the shop under ``target_dir`` (a fresh folder in
    the shared checkpoint folder when not given) and report rows written."""
    target = target_dir or scratch_path(spark, "snapshot")
    write_snapshot(load_shop(spark, base_dir), target, source_dirs=(base_dir,))
    return snapshot_counts(spark, target)
