"""The batch jobs: statistics, cleaned quarter-hour means, day clusters, backfill.

``nightly_batch`` runs the three archive jobs in order and parses the archive
once: the readings are written as a Parquet table in the run folder (a
lineage cut that survives the loss of executors), and both the statistics and
the means read it back with only the columns they need.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse.functions.rules import RuleSet
from citypulse.functions.timeslots import DEFAULT_WIDTH_MINUTES
from citypulse.operators import kmeans
from citypulse.operators.changes import drop_unchanged
from citypulse.operators.ingest import normalize_records, recognize_types, route_by_type
from citypulse.operators.profiles import bucket_means, complete_days, day_profiles
from citypulse.operators.readings import archive_readings, sigma_filter
from citypulse.operators.stats import measure_stats
from citypulse.session import path_exists, stored
from citypulse.sources.archive import complete_archive, write_archive
from citypulse.sources.feed import explode_markers, parse_messages
from citypulse.sources.stores import MeansStore, ProfileTables, StatsStore

READINGS = T.StructType([
    T.StructField("measure", T.StringType()), T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.DoubleType()), T.StructField("reason", T.StringType()),
])

PROFILES = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("slots", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())), T.StructField("measure", T.StringType()),
])
LABELS = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("cluster_id", T.IntegerType()),
    T.StructField("distance", T.DoubleType()), T.StructField("measure", T.StringType()),
])
DAYS = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("values", T.ArrayType(T.DoubleType())), T.StructField("measure", T.StringType()),
])
DAY_LABELS = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("cluster_id", T.IntegerType()), T.StructField("measure", T.StringType()),
])
REJECTED_MARKERS = ("msg_id long, pos int, request_time timestamp, title string, tags string, latitude string, longitude string, content string,"
                    " image string, extra map<string,string>, known_tag string, fields map<string,string>")
CENTROIDS = T.StructType([
    T.StructField("cluster_id", T.IntegerType()), T.StructField("values", T.ArrayType(T.DoubleType())),
    T.StructField("measure", T.StringType()),
])


@dataclass
class JobReport:
    """What a job did, for logs and monitoring."""
    skipped_lines: dict = field(default_factory=dict)


def write_readings(lines: DataFrame, rules: RuleSet, path: str) -> DataFrame:
    """Parse the archive once into a readings table (with one row per skipped line)."""
    archive_readings(lines, rules, with_rejects=True).write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.schema(READINGS).parquet(path)


def _skipped(readings_table: DataFrame) -> dict:
    rows = readings_table.where(F.col("reason").isNotNull()).groupBy("reason").count().collect()
    return {r["reason"]: r["count"] for r in rows}


def measure_stats_job(readings_table: DataFrame, stats: StatsStore) -> JobReport:
    """Store every measure's mean and sample stddev as two column updates of the statistics table."""
    good = readings_table.where(F.col("reason").isNull())
    fresh = measure_stats(good).persist()
    stats.update_columns(fresh.select("measure", "mean"), ("mean",))
    stats.update_columns(fresh.select("measure", "stddev"), ("stddev",))
    fresh.unpersist()
    return JobReport(_skipped(readings_table))


def cleaned_means(readings: DataFrame, stats: DataFrame, k: float = 2.0,
                  width_minutes: int = DEFAULT_WIDTH_MINUTES) -> DataFrame:
    """Quarter-hour means of the readings the stored statistics keep."""
    return bucket_means(sigma_filter(readings.select("measure", "latitude", "longitude", "ts", "value"),
                                     stats, k), width_minutes)


def quarter_means_job(readings: DataFrame, stats: DataFrame, store: MeansStore, k: float = 2.0) -> DataFrame:
    """Upsert the cleaned quarter-hour means into both layouts; returns the by-time table."""
    store.upsert(cleaned_means(readings, stats, k))
    return store.read()


def day_cluster_job(means: DataFrame, tables: ProfileTables, measures=None, k: int = 6, iterations: int = 3,
                    width_minutes: int = DEFAULT_WIDTH_MINUTES) -> DataFrame:
    """Profiles, k-means day labels and centroids per measure; returns labelled complete days.

    Writes the profile, label and centroid tables. The complete days are
    persisted once and reused by every Lloyd round and the final labelling.
    """
    if measures is not None:
        means = means.where(F.col("measure").isin(*list(measures)))
    profiles = day_profiles(means, width_minutes)
    tables.upsert("day_profiles", profiles, PROFILES)
    days = complete_days(tables.read("day_profiles", PROFILES), width_minutes).persist()
    centers = kmeans.fit_fixed_start(days, k, iterations)
    tables.write("cluster_centers", centers)
    labels = kmeans.assign(days, centers)
    tables.upsert("day_clusters", labels, LABELS)
    days.unpersist()
    stored = tables.read("day_clusters", LABELS)
    prof = tables.read("day_profiles", PROFILES)
    return stored.join(prof, ["measure", "day"]).select("measure", "day", "cluster_id", "values")


def day_history_job(days: DataFrame, centers: DataFrame, tables: ProfileTables) -> DataFrame:
    """Add complete ``days`` and their labels to the stored ones by (measure, day); returns every day found in either table.

    Days of measures without centroids get no label; a stored label stays until a new one replaces it.
    """
    tables.upsert("day_profiles", days, DAYS)
    tables.upsert("day_clusters", kmeans.assign(days, centers), DAY_LABELS)
    profiles, labels = tables.read("day_profiles", DAYS), tables.read("day_clusters", DAY_LABELS)
    return profiles.join(labels, ["measure", "day"], "full_outer").select("measure", "day", F.col("cluster_id").cast("long").alias("cluster_id"), "values")


def nightly_batch(spark: SparkSession, lines: DataFrame, rules: RuleSet, stats: StatsStore, means: MeansStore,
                  tables: ProfileTables, run_dir: str, k: int = 6, iterations: int = 3) -> JobReport:
    """Statistics, then cleaned means with the refreshed statistics, then day clusters."""
    readings = write_readings(lines, rules, f"{run_dir}/readings")
    report = measure_stats_job(readings, stats)
    good = readings.where(F.col("reason").isNull())
    cleaned_path = f"{run_dir}/cleaned_means"
    cleaned_means(good, stats.read(), 2.0).write.mode("overwrite").parquet(cleaned_path)
    cleaned = spark.read.parquet(cleaned_path)
    means.upsert(cleaned)
    day_cluster_job(cleaned, tables, k=k, iterations=iterations)
    return report


def backfill_records(polls: DataFrame, rules: RuleSet) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(records, rejects, unknown) for retained poll messages replayed in event-time order."""
    parsed = parse_messages(polls)
    rejects = parsed.where(F.col("reason").isNotNull()).select("msg_id", "msg_key", "reason")
    markers = explode_markers(parsed)
    kept = drop_unchanged(markers)
    known, unknown = route_by_type(kept, rules)
    return normalize_records(known, rules, with_json=False), rejects, unknown


def feed_backfill(spark: SparkSession, polls: DataFrame, rules: RuleSet, run_dir: str) -> DataFrame:
    """Rebuild archive records from poll messages; writes records, archive, rejects and unknown tags."""
    records, rejects, unknown = backfill_records(polls, rules)
    rejects.write.mode("overwrite").parquet(f"{run_dir}/rejects")
    unknown.drop("extra").write.mode("overwrite").parquet(f"{run_dir}/unknown_tags")
    records.write.mode("overwrite").parquet(f"{run_dir}/records")
    written = spark.read.parquet(f"{run_dir}/records")
    write_archive(written, f"{run_dir}/archive", mode="overwrite")
    return written


def reject_recovery_job(polls: DataFrame, rules: RuleSet, markers_path: str, archive_path: str) -> DataFrame:
    """Keep markers of unknown type in full, and archive those whose type was only miswritten; returns the kept markers.

    Markers are known by message and position, and archived lines by their text,
    so running again over the same messages adds nothing to either.
    """
    spark = polls.sparkSession
    known, unknown = route_by_type(stored(drop_unchanged(explode_markers(parse_messages(polls))), "kept-markers"), rules)
    markers = stored(recognize_types(unknown, rules), "rejected-markers")
    recovered = markers.where("known_tag is not null").withColumn("tags", F.col("known_tag"))
    complete_archive(recovered, normalize_records(known, rules, with_json=False), archive_path)
    new = markers
    if path_exists(spark, markers_path):
        new = markers.join(spark.read.schema(REJECTED_MARKERS).parquet(markers_path).select("msg_id", "pos"), ["msg_id", "pos"], "left_anti")
    new.write.mode("append").parquet(markers_path)
    return spark.read.schema(REJECTED_MARKERS).parquet(markers_path)
