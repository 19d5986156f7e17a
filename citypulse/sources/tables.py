"""Declared schemas of the input tables, read without inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_POLLS = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

ARCHIVE_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
])

EXTRACTION_RULES = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("field", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("numeric", T.BooleanType()),
])

MEASURE_STATS = T.StructType([
    T.StructField("measure", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("stddev", T.DoubleType()),
])

MEANS = T.StructType([
    T.StructField("measure", T.StringType()),
    T.StructField("bucket", T.TimestampType()),
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("value", T.DoubleType()),
])

CENTERS = T.StructType([
    T.StructField("measure", T.StringType()),
    T.StructField("cluster_id", T.IntegerType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

MEASURE_DISPLAY = T.StructType([
    T.StructField("measure", T.StringType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("unit", T.StringType()),
])

PROFILE_STORE = T.StructType([
    T.StructField("measure", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])

LABEL_STORE = T.StructType([
    T.StructField("measure", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("cluster_id", T.LongType()),
])

SCHEMAS = {
    "feed_polls": FEED_POLLS,
    "archive_lines": ARCHIVE_LINES,
    "extraction_rules": EXTRACTION_RULES,
    "stats_store": MEASURE_STATS,
    "means_store": MEANS,
    "center_store": CENTERS,
    "measure_display": MEASURE_DISPLAY,
    "profile_store": PROFILE_STORE,
    "label_store": LABEL_STORE,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table under ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """Path for a file-stream source over table ``name``.

    The file source lists a directory (or a glob); a table stored as a single
    file is matched by a one-character class so it reads the same way.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
