"""Quarter-hour means and daily profiles.

A series is a measure at one position (latitude and longitude as text). Means
are reduced per (series, bucket) with partial aggregation, so a position that
holds a large share of the readings is pre-aggregated on every mapper before
the shuffle. Daily profiles are reduced per (measure, day, slot) before they
are collected into arrays, so no array ever holds more than one value per slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.functions.timeslots import DEFAULT_WIDTH_MINUTES, floor_time, slot_of, slots_per_day

SERIES_KEY = ("measure", "bucket", "latitude", "longitude")


def bucket_means(readings: DataFrame, width_minutes: int = DEFAULT_WIDTH_MINUTES) -> DataFrame:
    """Mean per (measure, bucket, latitude, longitude); empty buckets give no row."""
    bucketed = readings.select("measure", floor_time(F.col("ts"), width_minutes).alias("bucket"),
                               "latitude", "longitude", "value")
    return bucketed.groupBy(*SERIES_KEY).agg(F.avg("value").alias("value"))


def _slotted(means: DataFrame, width_minutes: int) -> DataFrame:
    return means.select("*", F.to_date("bucket").alias("day"), slot_of(F.col("bucket"), width_minutes).alias("slot"))


def _as_profile(slot_values: DataFrame, keys: list[str]) -> DataFrame:
    pairs = F.array_sort(F.collect_list(F.struct("slot", "value")))
    prof = slot_values.groupBy(*keys).agg(pairs.alias("_p"))
    return prof.select(*keys, F.col("_p.slot").alias("slots"), F.col("_p.value").alias("values"))


def day_profiles(means: DataFrame, width_minutes: int = DEFAULT_WIDTH_MINUTES) -> DataFrame:
    """Per (measure, day): filled slots ascending and the pooled mean of all series in each.

    ``means`` are bucket means at 15 minutes (or any width); with a wider
    ``width_minutes`` each slot pools every series mean falling in it, each
    series mean weighing once.
    """
    slot_values = (_slotted(means, width_minutes).groupBy("measure", "day", "slot")
                   .agg(F.avg("value").alias("value")))
    return _as_profile(slot_values, ["measure", "day"])


def complete_days(profiles: DataFrame, width_minutes: int = DEFAULT_WIDTH_MINUTES) -> DataFrame:
    """Profiles with every slot of the day filled; gaps are dropped, never filled."""
    return (profiles.where(F.size("slots") == F.lit(slots_per_day(width_minutes)))
            .select("measure", "day", "values"))


def day_slot_counts(profiles: DataFrame, width_minutes: int = DEFAULT_WIDTH_MINUTES) -> DataFrame:
    """Filled slots per (measure, day) and whether the day is complete."""
    n = F.size("slots")
    return profiles.select("measure", "day", n.cast("int").alias("slots"),
                           (n == F.lit(slots_per_day(width_minutes))).alias("complete"))


def sensor_day_profiles(means: DataFrame, width_minutes: int = DEFAULT_WIDTH_MINUTES) -> DataFrame:
    """Per (measure, position, day): the series' own slot values and whether all slots are filled.

    Bucket means hold one row per series and bucket, so at their own width a
    slot holds exactly one mean and the rows go straight into the arrays; a
    wider width first averages the series' buckets per slot.
    """
    slot_values = _slotted(means, width_minutes)
    if width_minutes != DEFAULT_WIDTH_MINUTES:
        slot_values = (slot_values.groupBy("measure", "latitude", "longitude", "day", "slot")
                       .agg(F.avg("value").alias("value")))
    prof = _as_profile(slot_values, ["measure", "latitude", "longitude", "day"])
    return prof.withColumn("complete", F.size("slots") == F.lit(slots_per_day(width_minutes)))
