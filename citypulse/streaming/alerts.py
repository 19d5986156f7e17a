"""Live outlier alerts: readings outside the stored statistics, as the feed streams in.

The alerts follow the records that the ingest has written, so repeated and
unchanged reports don't alert again. The statistics are a small stored table;
each micro-batch joins its readings with it. The file sink and its checkpoint
neither lose nor repeat an alert when the query is started again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citypulse.functions.rules import RuleSet
from citypulse.operators.readings import flatten_measures, outlier_readings
from citypulse.streaming.ingest import IngestPaths, read_records_stream, trigger

ALERTS = ("msg_id long, pos int, title string, measure string, latitude string, longitude string, ts timestamp, value double,"
          " mean double, stddev double")


def outlier_alerts(records: DataFrame, rules: RuleSet, stats: DataFrame, k: float = 2.0) -> DataFrame:
    """One alert for each reading of ``records`` at least ``k`` stored standard deviations from the stored mean."""
    readings = flatten_measures(records, rules, keep=("msg_id", "pos", "title"))
    return outlier_readings(readings, stats, k).select("msg_id", "pos", "title", "measure", "latitude", "longitude", "ts", "value", "mean", "stddev")


def start_alerts(spark: SparkSession, paths: IngestPaths, rules: RuleSet, stats: DataFrame, k: float = 2.0,
                 available_now: bool = False, trigger_seconds: int | None = None):
    """Write the alerts of the ingested records to the deployment's ``alerts`` folder."""
    alerts = outlier_alerts(read_records_stream(spark, paths), rules, stats, k)
    writer = (alerts.writeStream.format("parquet").option("path", paths.out("alerts"))
              .option("checkpointLocation", paths.checkpoint("alerts")).outputMode("append"))
    return trigger(writer, available_now, trigger_seconds).start()
