"""The named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``
(``feed_polls``, ``archive_lines``, ``extraction_rules``, ``stats_store``,
``means_store``, ``center_store``). Queries that store results write them
below a fresh run folder in the shared work folder (``spark.checkpoint.dir``)
and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions.rules import RuleSet
from citypulse.functions.timeslots import DEFAULT_WIDTH_MINUTES
from citypulse.operators import fleet, results, series
from citypulse.operators.changes import drop_unchanged as _drop_unchanged
from citypulse.operators.ingest import (extract_fields as _extract_fields, normalize_records as _normalize,
                                        parking_state as _parking_state, route_by_type as _route,
                                        unknown_tag_report as _unknown_tag_report)
from citypulse.operators.profiles import (bucket_means as _bucket_means, complete_days as _complete_days,
                                          day_profiles as _day_profiles, day_slot_counts as _day_slot_counts,
                                          sensor_day_profiles as _sensor_day_profiles)
from citypulse.operators.readings import (add_time_bucket, archive_readings, flatten_measures as _flatten,
                                          outlier_report as _outlier_report, sample_records as _sample_records,
                                          select_measures as _select_measures, sigma_filter as _sigma_filter,
                                          unparsed_values_report as _unparsed_values_report)
from citypulse.operators.stats import (measure_mean as _measure_mean, measure_stats as _measure_stats,
                                       measure_stddev as _measure_stddev, reference_stats as _reference_stats)
from citypulse.plans import jobs
from citypulse.session import new_run_dir, spread, stored, stored_in_two, use_utc
from citypulse.sources import archive, feed
from citypulse.sources.stores import MeansStore, ProfileTables, StatsStore, column_upsert as _column_upsert
from citypulse.sources.tables import read_table

DEFAULT_SEED = 42


# ---------------------------------------------------------------- inputs

def _rules(spark: SparkSession, data_dir: str) -> tuple[RuleSet, DataFrame]:
    df = read_table(spark, data_dir, "extraction_rules")
    return RuleSet.from_df(df), df


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "archive_lines"))


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    rules, _ = _rules(spark, data_dir)
    return archive_readings(_lines(spark, data_dir), rules)


def _record_columns(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    use_utc(spark)
    rules, _ = _rules(spark, data_dir)
    return archive.record_columns(_lines(spark, data_dir), rules, fields)


def _polls(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "feed_polls")


def _markers(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.snapshot_explode(_polls(spark, data_dir))


def _cleaned_means(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = read_table(spark, data_dir, "stats_store")
    return jobs.cleaned_means(_readings(spark, data_dir), stats)


def _profiles(spark: SparkSession, data_dir: str, width: int = DEFAULT_WIDTH_MINUTES) -> DataFrame:
    return _day_profiles(_cleaned_means(spark, data_dir), width)


def _complete(spark: SparkSession, data_dir: str, width: int = DEFAULT_WIDTH_MINUTES) -> DataFrame:
    return _complete_days(_profiles(spark, data_dir, width), width)


# ---------------------------------------------------------------- archive and readings

def archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    rules, _ = _rules(spark, data_dir)
    return archive.archive_records(_lines(spark, data_dir), rules)


def archive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    rules, _ = _rules(spark, data_dir)
    return archive.archive_quarantine(_lines(spark, data_dir), rules)


def archive_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive.archive_dedup(read_table(spark, data_dir, "archive_lines"))


def flatten_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _readings(spark, data_dir)


def time_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_time_bucket(_readings(spark, data_dir))


def select_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _select_measures(_readings(spark, data_dir), ["temperature"])


def sample_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = archive_scan(spark, data_dir).drop("year", "month")
    return _sample_records(records, 0.1, True, DEFAULT_SEED)


def sigma_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sigma_filter(_readings(spark, data_dir), read_table(spark, data_dir, "stats_store"), 2.0)


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _outlier_report(_readings(spark, data_dir), read_table(spark, data_dir, "stats_store"), 2.0)


def unparsed_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    rules, rules_df = _rules(spark, data_dir)
    records = archive.archive_field_texts(_lines(spark, data_dir), rules)
    texts = records.select("tags", F.struct("field", "text").alias("_f"))
    return _unparsed_values_report(texts, rules_df)


def parking_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.parking_occupancy(_record_columns(spark, data_dir, "parking"))


def fleet_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.fleet_status(_record_columns(spark, data_dir, fleet.BATTERY_FIELD))


def position_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.position_drift(_record_columns(spark, data_dir))


def vehicle_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fleet.vehicle_routes(_record_columns(spark, data_dir), _rules(spark, data_dir)[0])


def series_gaps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.series_gaps(_bucket_means(_readings(spark, data_dir)))


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.calibration_report(_bucket_means(_readings(spark, data_dir)))


def area_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.area_means(_cleaned_means(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.measure_correlations(area_means(spark, data_dir))


def means_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.means_audit(read_table(spark, data_dir, "means_store"), _cleaned_means(spark, data_dir))


def measure_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _measure_mean(_readings(spark, data_dir))


def measure_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    return _measure_stddev(_readings(spark, data_dir))


def reference_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reference_stats(_readings(spark, data_dir))


def _sampled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of a sample of archive lines; a line holds one record, and its values keep their JSON types."""
    rules, _ = _rules(spark, data_dir)
    return archive_readings(_sample_records(_lines(spark, data_dir), 0.1, True, DEFAULT_SEED), rules)


def sampled_measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = _sampled_readings(spark, data_dir)
    return readings.groupBy("measure").agg(F.count(F.lit(1)).alias("m"), F.avg("value").alias("mean"),
                                           F.stddev_samp("value").alias("stddev"))


def sampled_quarter_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.cleaned_means(_sampled_readings(spark, data_dir), read_table(spark, data_dir, "stats_store"))


def bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return _bucket_means(_readings(spark, data_dir))


def day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ProfileTables(spark, new_run_dir(spark, "day_profiles"))
    tables.write("day_profiles", _profiles(spark, data_dir))
    return tables.read("day_profiles", jobs.PROFILES).select("measure", "day", "slots", "values")


def complete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return _complete(spark, data_dir)


def day_slot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _day_slot_counts(_profiles(spark, data_dir))


def sensor_day_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sensor_day_profiles(_cleaned_means(spark, data_dir))


# ---------------------------------------------------------------- clusters


def day_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.day_values(_profiles(spark, data_dir))


def cluster_center(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.cluster_center(read_table(spark, data_dir, "center_store"))


# ---------------------------------------------------------------- feed (batch)

def snapshot_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    return _markers(spark, data_dir)


def snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    _usable, rejects = stored_in_two(feed.parse_messages(_polls(spark, data_dir)), F.col("reason").isNull(), "messages")
    return rejects.select("msg_id", "msg_key", "reason")


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_health(_polls(spark, data_dir))


def route_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    rules, _ = _rules(spark, data_dir)
    known, _unknown = stored_in_two(_markers(spark, data_dir), rules.is_known(F.col("tags")), "markers")
    return known.select("msg_id", "pos", "title", "tags")


def unknown_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rules, _ = _rules(spark, data_dir)
    _known, unknown = _route(_markers(spark, data_dir), rules)
    return _unknown_tag_report(unknown)


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    rules, _ = _rules(spark, data_dir)
    known, _ = _route(_markers(spark, data_dir), rules)
    return _extract_fields(known, rules).select("msg_id", "pos", "fields")


def parking_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parking_state(_markers(spark, data_dir))


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    rules, _ = _rules(spark, data_dir)
    known, _ = _route(_markers(spark, data_dir), rules)
    return _normalize(known, rules)


def drop_unchanged(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drop_unchanged(_markers(spark, data_dir)).select("msg_id", "pos", "title", "request_time")


def feed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    rules, _ = _rules(spark, data_dir)
    return jobs.feed_backfill(spark, _polls(spark, data_dir), rules, new_run_dir(spark, "feed_backfill"))


def feed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    rules, _ = _rules(spark, data_dir)
    records, _rejects, _unknown = jobs.backfill_records(_polls(spark, data_dir), rules)
    return _flatten(records, rules, keep=("msg_id", "pos"))


def reject_recovery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed's backfilled archive, completed by the records of markers whose type was miswritten."""
    rules, _ = _rules(spark, data_dir)
    run, polls = new_run_dir(spark, "reject_recovery_job"), _polls(spark, data_dir)
    jobs.feed_backfill(spark, polls, rules, run)
    return jobs.reject_recovery_job(polls, rules, f"{run}/rejected_markers", f"{run}/archive")


# ---------------------------------------------------------------- stores and jobs

def _means_store(spark: SparkSession, data_dir: str, name: str) -> MeansStore:
    return MeansStore(spark, f"{new_run_dir(spark, name)}/means").create(read_table(spark, data_dir, "means_store"))


def _stats_store(spark: SparkSession, data_dir: str, run_dir: str) -> StatsStore:
    return StatsStore(spark, f"{run_dir}/stats").create(read_table(spark, data_dir, "stats_store"))


def table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _means_store(spark, data_dir, "table_upsert")
    store.upsert(_bucket_means(_readings(spark, data_dir)))
    return store.read()


def column_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = _stats_store(spark, data_dir, new_run_dir(spark, "column_upsert"))
    stats.update_columns(_measure_mean(_readings(spark, data_dir)).select("measure", "mean"), ("mean",))
    return stats.read()


def measure_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    run = new_run_dir(spark, "measure_stats_job")
    rules, _ = _rules(spark, data_dir)
    stats = _stats_store(spark, data_dir, run)
    readings = jobs.write_readings(_lines(spark, data_dir), rules, f"{run}/readings")
    jobs.measure_stats_job(readings, stats)
    return stats.read()


def quarter_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _means_store(spark, data_dir, "quarter_means_job")
    return jobs.quarter_means_job(_readings(spark, data_dir), read_table(spark, data_dir, "stats_store"), store)


def day_cluster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ProfileTables(spark, new_run_dir(spark, "day_cluster_job"))
    return jobs.day_cluster_job(_cleaned_means(spark, data_dir), tables)


def day_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ProfileTables(spark, new_run_dir(spark, "day_history_job"))
    tables.write("day_profiles", read_table(spark, data_dir, "profile_store").select(*jobs.DAYS.names))
    labels = read_table(spark, data_dir, "label_store")
    tables.write("day_clusters", labels.select("day", F.col("cluster_id").cast("int").alias("cluster_id"), "measure"))
    return jobs.day_history_job(stored(_complete(spark, data_dir), "complete-days"), read_table(spark, data_dir, "center_store"), tables)


def nightly_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    run = new_run_dir(spark, "nightly_batch")
    rules, _ = _rules(spark, data_dir)
    stats = _stats_store(spark, data_dir, run)
    means = MeansStore(spark, f"{run}/means").create(read_table(spark, data_dir, "means_store"))
    jobs.nightly_batch(spark, _lines(spark, data_dir), rules, stats, means, ProfileTables(spark, f"{run}/profiles"),
                       run)
    return means.read()


# ---------------------------------------------------------------- result queries

def measure_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.measure_map(read_table(spark, data_dir, "means_store"))


def measure_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.stored_stats(read_table(spark, data_dir, "stats_store"))


def valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.valid_points(read_table(spark, data_dir, "means_store"))


def map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.map_features(read_table(spark, data_dir, "means_store"), read_table(spark, data_dir, "stats_store"))


def map_request(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.map_request(read_table(spark, data_dir, "means_store"), read_table(spark, data_dir, "stats_store"))


def map_request_by_measure_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    means, stats, display = (read_table(spark, data_dir, name) for name in ("means_store", "stats_store", "measure_display"))
    return results.map_request_by_measure_bounds(means, stats, display)


def sensor_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return results.sensor_series(_means_store(spark, data_dir, "sensor_series").read_by_sensor())
