"""Session settings and helpers shared by the jobs."""

from __future__ import annotations

import atexit
import os
import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings that every job relies on: UTC timestamps, adaptive execution
# (runtime partition coalescing, skew-join splitting, broadcast conversion)
# and exact ANSI arithmetic.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "vitrine", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if master.startswith("local"):
        # In local mode the driver JVM runs every task.
        conf["spark.driver.memory"] = "12g"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster whoever runs the session must set it to shared storage: a
    folder on one machine's disk would be missing on the others, so a session
    without the setting fails here.  Only local sessions, whose tasks all run
    on one machine, get a temporary folder when nothing is configured.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = spark.conf.get("spark.master", "")
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise RuntimeError("spark.checkpoint.dir is not set: name a folder that the driver and "
                               f"all executors share (master {master!r})")
        configured = tempfile.mkdtemp(prefix="vitrine-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for one run."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{os.getpid()}-{os.urandom(4).hex()}"


# Folders made in this process that are to go before it ends.
_staged: set[str] = set()


def passing_folder(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder that is removed when this process ends."""
    path = scratch_path(spark, name)
    if not _staged:
        atexit.register(_remove_all, spark)
    _staged.add(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared checkpoint folder and
    return a frame that reads it back, so later steps start from a short
    plan and never recompute it.  The table is on shared storage, so it
    survives the loss of the executors that computed it.

    The table stays until :func:`release` is called with the returned frame,
    or else until this process ends.
    """
    spark = df.sparkSession
    path = passing_folder(spark, "stage")
    df.write.parquet(path)
    out = spark.read.schema(df.schema).parquet(path)
    out._staged_path = path
    return out


def release(*frames: DataFrame) -> None:
    """Remove the tables behind frames that :func:`cut_lineage` returned."""
    for df in frames:
        _remove(df.sparkSession, df._staged_path)


def _remove(spark: SparkSession, path: str) -> None:
    if path in _staged:
        target = spark._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
        _staged.discard(path)


def _remove_all(spark: SparkSession) -> None:
    if spark._jsc is None or spark._jsc.sc().isStopped():
        return
    for path in list(_staged):
        _remove(spark, path)
