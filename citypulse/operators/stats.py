"""Per-measure statistics of readings: mean and sample standard deviation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The original statistics job measured spread around this constant, not the mean.
ORIGINAL_JOB_CENTER = 19.0


def measure_mean(readings: DataFrame) -> DataFrame:
    """Number of readings and their mean, per measure."""
    return readings.groupBy("measure").agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"))


def _stddev_around(center: float):
    """sqrt(sum((v - c)^2) / (n - 1)); null for one reading."""
    n = F.count(F.lit(1))
    ss = F.sum(F.pow(F.col("value") - F.lit(float(center)), 2))
    return F.when(n > 1, F.sqrt(ss / (n - 1)))


def measure_stddev(readings: DataFrame, center: float | None = None) -> DataFrame:
    """Sample standard deviation per measure, around its mean or around ``center``."""
    spread = F.stddev_samp("value") if center is None else _stddev_around(center)
    return readings.groupBy("measure").agg(F.count(F.lit(1)).alias("n"), spread.alias("stddev"))


def measure_stats(readings: DataFrame) -> DataFrame:
    """Mean and sample standard deviation per measure in one aggregation."""
    return readings.groupBy("measure").agg(F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"))


def reference_stats(readings: DataFrame, center: float = ORIGINAL_JOB_CENTER) -> DataFrame:
    """Mean, and spread around a constant centre, as the original job stored them."""
    return readings.groupBy("measure").agg(F.avg("value").alias("mean"), _stddev_around(center).alias("stddev"))
