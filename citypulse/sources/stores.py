"""Result stores on Parquet: keyed upserts that rewrite only touched partitions.

The quarter-hour means are kept in two layouts of the same rows, both
partitioned by the bucket's ``day`` (a nightly run touches one or a few days):

* ``by_time``: sorted by ``(measure, bucket, latitude, longitude)`` within a
  day, for map requests (one measure, one quarter hour: one day folder, and
  Parquet statistics skip the other measures' row groups);
* ``by_sensor``: partitioned first by ``part``, a hash of the series, and sorted
  by ``(measure, latitude, longitude, bucket)``. One series' history lies in one
  part, as a contiguous, statistics-skippable range of each file.

Rows are spread over writers with the ``rebalance`` hint on the day, so
adaptive execution splits a heavy day over several files instead of one task.

An upsert reads only the partitions its new rows touch (a semi-join on the
partition columns, which dynamic partition pruning turns into a partition
filter), replaces rows with a matching key, keeps all others, stores both apart
from the table first and rewrites exactly those partitions with dynamic
partition overwrite. Keys compare null-safely: a null latitude is a key value
of its own. Writing the same rows twice leaves the same table. One writer per
store is assumed; readers may see a partition being replaced.

A stream would rewrite whole days with every micro-batch. It appends its changed
keys to a table of changes instead (``append_changes``); ``read_live`` shows the
means with them, and ``merge_changes`` upserts them all in one go.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse.session import path_exists, stored, use_utc, work_root

MEANS_KEY = ("measure", "bucket", "latitude", "longitude")
MEANS_COLUMNS = ("measure", "bucket", "latitude", "longitude", "value")
PARTITIONS = ("day",)
SERIES_PARTS = 8

STORED_MEANS = T.StructType([
    T.StructField("measure", T.StringType()),
    T.StructField("bucket", T.TimestampType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("day", T.DateType()),
])

STATS = T.StructType([
    T.StructField("measure", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("stddev", T.DoubleType()),
])


CHANGES = "measure string, bucket timestamp, latitude string, longitude string, value double, batch long"


def series_part(measure, latitude, longitude) -> F.Column:
    """The part of the by-sensor layout that holds a series."""
    return F.pmod(F.xxhash64(measure, latitude, longitude), F.lit(SERIES_PARTS)).cast("int")


def null_safe_key(left: DataFrame, right: DataFrame, key) -> F.Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in key])


def rows_to_keep(old: DataFrame, new: DataFrame) -> DataFrame:
    """Old means whose key has no new one.

    New means can be as many as the archive gives. Stored or cached they look
    small enough to be sent to every executor, and are not; a merge join never
    brings them to the driver.
    """
    return old.join(new.hint("merge"), null_safe_key(old, new, MEANS_KEY), "left_anti")


def _last_values(changes: DataFrame) -> DataFrame:
    """The value written last for each key; the batch number decides within a millisecond.

    Both are one number, since a struct would have all changes sorted twice.
    """
    order = F.expr("shiftleft(written div 1000, 21) + batch % 2097152")
    return changes.groupBy(*MEANS_KEY).agg(F.max_by("value", order).alias("value"))


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    work_root(spark)


class MeansStore:
    """The stored quarter-hour means, in the by-time and by-sensor layouts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = use_utc(spark)  # day folders follow UTC whatever the session was set to
        self.path = path.rstrip("/")
        self.by_time_path = f"{self.path}/by_time"
        self.by_sensor_path = f"{self.path}/by_sensor"
        self.changes_path, self.merged_path = f"{self.path}/changes", f"{self.path}/merged"

    def _with_day(self, rows: DataFrame) -> DataFrame:
        return rows.select(*MEANS_COLUMNS).withColumn("day", F.to_date("bucket"))

    def _write(self, rows: DataFrame, mode: str) -> None:
        rows = rows.select("measure", "bucket", "latitude", "longitude", "value", "day")
        opts = {"partitionOverwriteMode": "dynamic"}
        spread = rows.hint("rebalance", *PARTITIONS)
        (spread.sortWithinPartitions(*PARTITIONS, "measure", "bucket", "latitude", "longitude")
         .write.mode(mode).options(**opts).partitionBy(*PARTITIONS).parquet(self.by_time_path))
        (spread.withColumn("part", series_part("measure", "latitude", "longitude"))
         .sortWithinPartitions("part", *PARTITIONS, "measure", "latitude", "longitude", "bucket")
         .write.mode(mode).options(**opts).partitionBy("part", *PARTITIONS).parquet(self.by_sensor_path))

    def create(self, rows: DataFrame) -> MeansStore:
        """Start the store from existing means (one row per key)."""
        self._write(self._with_day(rows), "overwrite")
        return self

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(STORED_MEANS).parquet(path)

    def read(self) -> DataFrame:
        """The by-time table as ``measure, bucket, latitude, longitude, value``."""
        return self._read(self.by_time_path).select(*MEANS_COLUMNS)

    def read_by_sensor(self) -> DataFrame:
        return self._read(self.by_sensor_path).select(*MEANS_COLUMNS)

    def series(self, measure: str, latitude: str | None, longitude: str | None) -> DataFrame:
        """One series' history in time order; only its part of the by-sensor layout is read."""
        key = {"measure": measure, "latitude": latitude, "longitude": longitude}
        values = {name: F.lit(value).cast("string") for name, value in key.items()}
        rows = self.spark.read.schema(T.StructType([*STORED_MEANS, T.StructField("part", T.IntegerType())])).parquet(self.by_sensor_path)
        found = rows.where(F.col("part") == series_part(*values.values()))
        for name, value in values.items():
            found = found.where(F.col(name).eqNullSafe(value))
        return found.select(*MEANS_COLUMNS).orderBy("bucket")

    def append_changes(self, rows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's changed keys; the same batch again replaces its own rows."""
        rows.select(*MEANS_COLUMNS).write.mode("overwrite").parquet(f"{self.changes_path}/batch={batch_id}")

    def _changes(self) -> DataFrame | None:
        """Changed keys written since the last merge, with the time of their file; None before the first change."""
        if not path_exists(self.spark, self.changes_path):
            return None
        written = F.unix_micros("_metadata.file_modification_time")
        merged = self.spark.read.schema("until long").parquet(self.merged_path).first().until if path_exists(self.spark, self.merged_path) else 0
        return self.spark.read.schema(CHANGES).parquet(self.changes_path).where(written > merged).select("*", written.alias("written"))

    def read_live(self) -> DataFrame:
        """The by-time table with all changes that are not merged yet."""
        means, changes = self.read(), self._changes()
        if changes is None:
            return means
        changes = _last_values(changes)
        return rows_to_keep(means, changes).unionByName(changes)

    def merge_changes(self) -> None:
        """Upsert the changes since the last merge into the touched days; to run now and then."""
        changes = self._changes()
        if changes is not None and (until := changes.agg(F.max("written")).first()[0]):
            self.upsert(_last_values(changes.where(F.col("written") <= until)))
            self.spark.createDataFrame([(until,)], "until long").coalesce(1).write.mode("overwrite").parquet(self.merged_path)

    def read_partitioned(self) -> DataFrame:
        """The by-time table with its ``day`` partition column, for pruned lookups."""
        return self._read(self.by_time_path)

    def upsert(self, new_rows: DataFrame) -> None:
        """Replace rows whose key has a new row, add the rest; touched partitions only."""
        new = stored(self._with_day(new_rows), "new-means")
        touched = F.broadcast(new.select(*PARTITIONS).distinct())
        old = self._read(self.by_time_path).join(touched, list(PARTITIONS), "left_semi")
        # Only means of days that the store holds can replace any; all others needn't be moved and sorted to find that out.
        rivals = new.join(F.broadcast(old.select(*PARTITIONS).distinct()), list(PARTITIONS), "left_semi")
        kept = stored(rows_to_keep(old, rivals).select(*new.columns), "kept-means")
        self._write(kept.unionByName(new), "overwrite")


class StatsStore:
    """The per-measure statistics table; small, rewritten whole after a checkpoint."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def create(self, rows: DataFrame) -> StatsStore:
        rows.select("measure", "mean", "stddev").write.mode("overwrite").parquet(self.path)
        return self

    def read(self) -> DataFrame:
        return self.spark.read.schema(STATS).parquet(self.path)

    def update_columns(self, new_values: DataFrame, columns: tuple[str, ...]) -> None:
        """column_upsert: set ``columns`` of the measures in ``new_values``, keep the other columns."""
        ensure_checkpoint_dir(self.spark)
        self._replace(column_upsert(self.read(), new_values, columns))

    def _replace(self, rows: DataFrame) -> None:
        rows.checkpoint(eager=True).write.mode("overwrite").parquet(self.path)


def column_upsert(stored: DataFrame, new_values: DataFrame, columns: tuple[str, ...],
                  key: str = "measure") -> DataFrame:
    """Stored rows with ``columns`` taken from ``new_values`` where the key matches.

    Keys new to the table are added with their new columns and nulls elsewhere;
    stored keys without a new value are unchanged.
    """
    new = new_values.select(key, *[F.col(c).alias(f"_new_{c}") for c in columns]).withColumn("_hit", F.lit(True))
    joined = stored.join(new, key, "full_outer")
    out = []
    for name in stored.columns:
        if name == key:
            out.append(F.col(key))
        elif name in columns:
            out.append(F.when(F.col("_hit"), F.col(f"_new_{name}")).otherwise(F.col(name)).alias(name))
        else:
            out.append(F.col(name))
    return joined.select(*out)


class ProfileTables:
    """Day profiles, day labels and centroids, partitioned by measure.

    ``write`` replaces all rows of the measures it is given (centroids);
    ``upsert`` replaces those with the same measure and day and keeps other days.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, name: str, rows: DataFrame) -> None:
        (rows.repartition("measure").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("measure").parquet(f"{self.path}/{name}"))

    def upsert(self, name: str, rows: DataFrame, schema: T.StructType) -> None:
        """Add rows with one for each (measure, day), in place of stored ones with the same key."""
        ensure_checkpoint_dir(self.spark)
        rows = rows.select(*schema.names)
        if self._exists(name):
            touched = self.read(name, schema).join(rows.select("measure").distinct(), "measure", "left_semi")
            kept = touched.join(rows.select("measure", "day"), ["measure", "day"], "left_anti")
            rows = rows.unionByName(kept).checkpoint(eager=True)
        self.write(name, rows)

    def _exists(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path}/{name}")

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")
