"""Queries over the stored results: map points, series, statistics, clusters.

Every key is an optional exact filter; without it a query covers the whole
table, and an unknown key gives an empty result rather than an error.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.mapstyle import (DEFAULT_HIGH, DEFAULT_LOW, DEFAULT_SUFFIX, capitalized,
                                          one_decimal_label, point_feature, spread_color)
from citypulse.functions.timeslots import DEFAULT_WIDTH_MINUTES, slot_label

SECONDS_PER_DAY = 86400


def _eq_filters(df: DataFrame, **filters) -> DataFrame:
    for name, value in filters.items():
        if value is not None:
            df = df.where(F.col(name) == F.lit(value))
    return df


def measure_map(means: DataFrame, measure: str | None = None, bucket=None) -> DataFrame:
    """Every position's stored mean for one measure and one exact quarter hour.

    On a store read with its ``day`` partition column the bucket also fixes
    the day, so only that partition is listed and read.
    """
    if bucket is not None and "day" in means.columns:
        day = bucket.date() if isinstance(bucket, _dt.datetime) else F.to_date(F.lit(bucket))
        means = means.where(F.col("day") == F.lit(day))
    out = _eq_filters(means, measure=measure, bucket=bucket)
    return out.select("measure", "bucket", "latitude", "longitude", "value")


def stored_stats(stats: DataFrame, measure: str | None = None) -> DataFrame:
    """The stored statistics rows, optionally for one measure."""
    return _eq_filters(stats, measure=measure).select("measure", "mean", "stddev")


def has_position() -> Column:
    """Whether latitude is present and longitude does not read as 0, which stands for a missing one."""
    lon_zero = F.coalesce(F.col("longitude").try_cast("double") == F.lit(0.0), F.lit(False))
    return F.col("latitude").isNotNull() & (F.col("latitude") != F.lit("")) & F.col("longitude").isNotNull() & ~lon_zero


def valid_points(means: DataFrame, low: float | Column = DEFAULT_LOW, high: float | Column = DEFAULT_HIGH) -> DataFrame:
    """Means that can be drawn: latitude present, longitude not reading as 0, low < value < high."""
    return means.where(has_position() & (F.col("value") > F.lit(low)) & (F.col("value") < F.lit(high)))


def map_features(means: DataFrame, stats: DataFrame, low: float | Column = DEFAULT_LOW, high: float | Column = DEFAULT_HIGH,
                 suffix: str | Column = DEFAULT_SUFFIX) -> DataFrame:
    """Drawable means coloured by their spread and rendered as GeoJSON point features."""
    spread = stats.where(F.col("stddev") > 0).select("measure", F.col("stddev").alias("_sd"))
    pts = valid_points(means, low, high).join(spread, "measure")
    color = spread_color(F.col("value"), F.col("_sd"))
    label = one_decimal_label(F.col("value"), suffix)
    title = capitalized(F.col("measure"))
    out = pts.select("measure", "bucket", "latitude", "longitude", "value",
                     color.alias("color"), label.alias("label"), title.alias("title"))
    return out.withColumn("feature", point_feature(F.col("latitude"), F.col("longitude"), F.col("title"),
                                                   F.col("label"), F.col("color")))


def map_request(means: DataFrame, stats: DataFrame, measure: str | None = None, bucket=None) -> DataFrame:
    """One GeoJSON FeatureCollection per (measure, bucket) of the stored means."""
    return _collections(map_features(measure_map(means, measure, bucket), stats))


def map_request_by_measure_bounds(means: DataFrame, stats: DataFrame, display: DataFrame, measure: str | None = None, bucket=None) -> DataFrame:
    """map_request with each measure's own display bounds and unit from ``display``; measures without any aren't drawn."""
    bounded = measure_map(means, measure, bucket).join(display.select("measure", "low", "high", "unit"), "measure")
    return _collections(map_features(bounded, stats, F.col("low"), F.col("high"), F.col("unit")))


def _collections(feats: DataFrame) -> DataFrame:
    grouped = feats.groupBy("measure", "bucket").agg(F.count(F.lit(1)).alias("points"),
                                                     F.collect_list("feature").alias("_f"))
    collection = F.concat(F.lit('{"type":"FeatureCollection","features":['), F.array_join("_f", ","), F.lit("]}"))
    return grouped.select("measure", "bucket", "points", collection.alias("collection"))


def sensor_series(means: DataFrame, measure: str | None = None, latitude: str | None = None,
                  longitude: str | None = None) -> DataFrame:
    """Stored quarter-hour history of the matching series, in (series, bucket) order."""
    out = _eq_filters(means, measure=measure, latitude=latitude, longitude=longitude)
    return (out.select("measure", "bucket", "latitude", "longitude", "value")
            .orderBy(F.col("measure").asc_nulls_first(), F.col("latitude").asc_nulls_first(),
                     F.col("longitude").asc_nulls_first(), F.col("bucket").asc_nulls_first()))


def cluster_center(centers: DataFrame, measure: str | None = None, cluster_id: int | None = None,
                   width_minutes: int = DEFAULT_WIDTH_MINUTES) -> DataFrame:
    """One row per centroid slot: slot number, HH:mm start and value."""
    c = _eq_filters(centers.dropDuplicates(["measure", "cluster_id"]), measure=measure, cluster_id=cluster_id)
    exploded = c.select("measure", "cluster_id", F.posexplode("values").alias("slot", "value"))
    return exploded.select("measure", "cluster_id", F.col("slot").cast("int").alias("slot"),
                           slot_label(F.col("slot"), width_minutes).alias("time_label"), "value")


def day_values(profiles: DataFrame, measure: str | None = None, day=None,
               width_minutes: int = DEFAULT_WIDTH_MINUTES) -> DataFrame:
    """One row per filled slot of the matching daily profiles, gaps included as missing rows."""
    p = _eq_filters(profiles, measure=measure, day=day)
    exploded = p.select("measure", "day", F.inline(F.arrays_zip(F.col("slots").alias("slot"),
                                                                F.col("values").alias("value"))))
    return exploded.select("measure", "day", F.col("slot").cast("int").alias("slot"),
                           slot_label(F.col("slot"), width_minutes).alias("time_label"), "value")


def cluster_calendar(labels: DataFrame) -> DataFrame:
    """Labelled days with their UTC midnight in epoch seconds, for a calendar heat map."""
    return labels.select("measure", "day",
                         (F.unix_date("day").cast("long") * SECONDS_PER_DAY).alias("epoch_s"), "cluster_id")


def day_vs_cluster(days: DataFrame, labels: DataFrame, centers: DataFrame, day=None, cluster_id: int | None = None,
                   width_minutes: int = DEFAULT_WIDTH_MINUTES) -> DataFrame:
    """A complete day's curve next to a centroid's, slot by slot (default: the day's own cluster)."""
    d = _eq_filters(days, day=day)
    lab = labels.select("measure", "day", F.col("cluster_id").alias("_label"))
    chosen = d.join(lab, ["measure", "day"])
    chosen = chosen.withColumn("cluster_id", F.lit(cluster_id).cast("int") if cluster_id is not None
                               else F.col("_label"))
    c = centers.dropDuplicates(["measure", "cluster_id"]).select("measure", "cluster_id",
                                                                 F.col("values").alias("_cv"))
    joined = chosen.join(c, ["measure", "cluster_id"])
    exploded = joined.select("measure", "day", "cluster_id", F.posexplode(F.arrays_zip(
        F.col("values").alias("d"), F.col("_cv").alias("c"))).alias("slot", "_z"))
    return exploded.select("measure", "day", F.col("slot").cast("int").alias("slot"),
                           slot_label(F.col("slot"), width_minutes).alias("time_label"),
                           F.col("_z.d").alias("day_value"), F.col("_z.c").alias("center_value"), "cluster_id")
