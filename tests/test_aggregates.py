"""Statistics, sigma filter, means, profiles, k-means, stores and map styling."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from citypulse.functions.mapstyle import one_decimal_label, spread_color
from citypulse.operators import results
from citypulse.operators.profiles import bucket_means, complete_days, day_profiles
from citypulse.operators.readings import sigma_filter
from citypulse.operators.stats import measure_stddev
from citypulse.sources.stores import MeansStore, StatsStore

READINGS = "measure string, latitude string, longitude string, ts timestamp, value double"


def t(h, m):
    return dt.datetime(2024, 1, 1, h, m)


def test_stddev_around_mean_and_centre(spark):
    df = spark.createDataFrame([("x", "1", "2", t(0, 0), v) for v in (10.0, 20.0, 30.0)]
                               + [("y", "1", "2", t(0, 0), 5.0)], READINGS)
    got = {r.measure: r.stddev for r in measure_stddev(df).collect()}
    assert got == {"x": 10.0, "y": None}
    centred = {r.measure: r.stddev for r in measure_stddev(df, center=19.0).collect()}
    assert centred["x"] == pytest.approx(10.074720839804943, abs=1e-12)


def test_sigma_filter_is_strict(spark):
    df = spark.createDataFrame([("x", "1", "2", t(0, 0), v) for v in (0.0, 0.1, 39.9, 40.0)]
                               + [("z", "1", "2", t(0, 0), 1.0), ("c", "1", "2", t(0, 0), 1.0)], READINGS)
    stats = spark.createDataFrame([("x", 20.0, 10.0), ("c", 1.0, 0.0), ("n", 1.0, None)],
                                  "measure string, mean double, stddev double")
    assert sorted(r.value for r in sigma_filter(df, stats).collect()) == [0.1, 39.9]


def test_bucket_means_and_null_positions(spark):
    df = spark.createDataFrame([("x", "1", "2", t(8, 46), 10.0), ("x", "1", "2", t(8, 59), 20.0),
                                ("x", "1", "2", t(9, 0), 40.0), ("x", None, None, t(9, 0), 1.0),
                                ("x", None, None, t(9, 5), 3.0), ("x", "1.0", "2", t(9, 0), 7.0)], READINGS)
    got = sorted(((r.bucket, r.latitude or "", r.latitude is None, r.value) for r in bucket_means(df).collect()))
    assert got == [(t(8, 45), "1", False, 15.0), (t(9, 0), "", True, 2.0), (t(9, 0), "1", False, 40.0),
                   (t(9, 0), "1.0", False, 7.0)]


def test_day_profiles_pool_series_and_complete_days(spark):
    means = spark.createDataFrame([("x", t(0, 0), "a", "1", 10.0), ("x", t(0, 0), "b", "1", 30.0),
                                   ("x", t(6, 0), "a", "1", 5.0)],
                                  "measure string, bucket timestamp, latitude string, longitude string, value double")
    prof = day_profiles(means, 360).collect()
    assert [(r.slots, r.values) for r in prof] == [([0, 1], [20.0, 5.0])]
    full = [("x", dt.datetime(2024, 1, 2, h, 0), "a", "1", float(h)) for h in range(0, 24, 6)]
    means2 = spark.createDataFrame(full, means.schema).unionByName(means)
    days = complete_days(day_profiles(means2, 360), 360).collect()
    assert [(r.day, r.values) for r in days] == [(dt.date(2024, 1, 2), [0.0, 6.0, 12.0, 18.0])]


def test_means_store_upsert_is_idempotent_and_keeps_other_keys(spark, scratch):
    schema = "measure string, bucket timestamp, latitude string, longitude string, value double"
    store = MeansStore(spark, f"{scratch}/means").create(spark.createDataFrame(
        [("a", t(0, 0), "1", "1", 1.0), ("b", t(0, 0), "1", "1", 2.0),
         ("b", dt.datetime(2024, 1, 5), "1", "1", 9.0)], schema))
    new = spark.createDataFrame([("b", t(0, 0), "1", "1", 3.0), ("c", t(0, 0), None, "1", 4.0)], schema)
    store.upsert(new)
    store.upsert(new)
    got = sorted((r.measure, r.bucket, r.value) for r in store.read().collect())
    assert got == [("a", t(0, 0), 1.0), ("b", t(0, 0), 3.0), ("b", dt.datetime(2024, 1, 5), 9.0), ("c", t(0, 0), 4.0)]
    assert sorted(r.value for r in store.read_by_sensor().collect()) == [1.0, 3.0, 4.0, 9.0]
    pruned = results.measure_map(store.read_partitioned(), "b", dt.datetime(2024, 1, 5))
    assert [r.value for r in pruned.collect()] == [9.0]
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_column_upsert_keeps_other_columns(spark, scratch):
    stats = StatsStore(spark, f"{scratch}/stats").create(spark.createDataFrame(
        [("a", 1.0, 2.0), ("b", 3.0, None), ("c", 7.0, 1.0)], "measure string, mean double, stddev double"))
    new = spark.createDataFrame([("a", 5.0), ("b", 6.0), ("d", 8.0)], "measure string, mean double")
    stats.update_columns(new, ("mean",))
    stats.update_columns(new, ("mean",))
    got = sorted(tuple(r) for r in stats.read().collect())
    assert got == [("a", 5.0, 2.0), ("b", 6.0, None), ("c", 7.0, 1.0), ("d", 8.0, None)]


def test_map_colours_and_labels(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 20.0, 27.0, 40.0)], "v double")
    colours = [r[0] for r in df.select(spread_color(F.col("v"), F.lit(27.0))).collect()]
    assert colours == ["#0000ff", "#00bd42", "#00ff00", "#7a8500"]
    vals = [0.15, 0.25, -0.25, 2.25, -0.04, 44.96, 10.0, 0.35, 1.45]
    labels = [r[0] for r in spark.createDataFrame([(v,) for v in vals], "v double")
              .select(one_decimal_label(F.col("v"), "")).collect()]
    assert labels == ["0.1", "0.3", "-0.3", "2.3", "-0.0", "45.0", "10.0", "0.3", "1.4"]
