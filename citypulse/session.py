"""Session helpers: UTC pinning, the shared work folder and run folders.

All feed times are UTC wall clock, so every entry point pins the session time
zone to UTC. Jobs that cut lineage or keep streaming state write under the
shared folder the cluster names in ``spark.checkpoint.dir``; a folder is only
invented when that setting is unset on a local master (tests, laptops).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CHECKPOINT_KEY = "spark.checkpoint.dir"
_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FOLDERS = 16


def build_session(master: str = "local[*]", app_name: str = "citypulse",
                  shuffle_partitions: int = 8, driver_memory: str = "8g",
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> SparkSession:
    """Feed times are UTC wall clock; parse and floor them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stores and streaming state.

    Read from ``spark.checkpoint.dir``. When it is unset and the master is
    local, a private folder is created and registered; on a cluster an unset
    setting is an error, because a machine-local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a shared folder before running citypulse jobs")
        root = tempfile.mkdtemp(prefix="citypulse-")
        spark.conf.set(_CHECKPOINT_KEY, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the work root for one run of a job."""
    return f"{work_root(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in a fresh run folder and read it back, so that later steps don't compute it again."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_two(df: DataFrame, condition: Column, name: str) -> tuple[DataFrame, DataFrame]:
    """Write ``df`` once, its rows apart by ``condition``, and read both outputs back: (where it holds, all other rows)."""
    path = new_run_dir(df.sparkSession, name)
    df.withColumn("accepted", F.coalesce(condition, F.lit(False))).write.partitionBy("accepted").parquet(path)
    both = df.sparkSession.read.schema(T.StructType([*df.schema, T.StructField("accepted", T.BooleanType())])).parquet(path)
    return both.where("accepted").drop("accepted"), both.where("not accepted").drop("accepted")


@contextmanager
def folders_open(spark: SparkSession) -> Iterator[None]:
    """Partitioned writes in this block keep a file open for each folder instead of sorting their rows by folder.

    The sort holds all rows of a task in memory, which for long texts is many times
    what was read. Only rows of a task beyond its first ``OPEN_FOLDERS`` folders are still sorted.
    """
    before = spark.conf.get(_WRITERS_KEY)
    spark.conf.set(_WRITERS_KEY, str(OPEN_FOLDERS))
    try:
        yield
    finally:
        spark.conf.set(_WRITERS_KEY, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (staging data)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def spread(df):
    """Spread a scan that would leave most of the cluster's cores idle.

    Large inputs arrive in many splits and are returned unchanged; a small
    input stored as one row group would otherwise be parsed by one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 4 * df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
