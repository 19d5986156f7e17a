"""Live board: every sensor's newest value of each measure, kept current as the feed streams in.

The board follows the records that the ingest has written. The newest reading
per sensor and measure is kept in the checkpointed state, so it doesn't depend
on how the stream is cut into micro-batches, and a record without a number for
a measure leaves that measure's row as it is. Each micro-batch writes the board
from the state: it has one row per sensor and measure, so its size follows the
fleet, not the stream, and a micro-batch that is run again after a crash gives the same board.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions.rules import RuleSet
from citypulse.operators.readings import flatten_measures
from citypulse.streaming.ingest import IngestPaths, read_records_stream, trigger

BOARD = "title string, measure string, tags string, latitude string, longitude string, ts timestamp, value double"
PARTS = 8


def newest_readings(records: DataFrame, rules: RuleSet) -> DataFrame:
    """The newest reading per (title, measure), of one time the one that came last; records without a title take no part."""
    readings = flatten_measures(records.where(F.col("title").isNotNull()), rules, keep=("msg_id", "pos", "title", "tags"))
    newest = F.max(F.struct("ts", "msg_id", "pos", "tags", "latitude", "longitude", "value")).alias("newest")
    return readings.groupBy("title", "measure").agg(newest).select(
        "title", "measure", *[f"newest.{name}" for name in ("tags", "latitude", "longitude", "ts", "value")])


def start_board(spark: SparkSession, paths: IngestPaths, rules: RuleSet, available_now: bool = False, trigger_seconds: int | None = None):
    """Keep the deployment's ``board`` table current with the ingested records.

    The new parts are written beside the old ones and take their place when all
    are complete, so that readers don't wait for a micro-batch.
    """
    def write(board: DataFrame, _batch: int) -> None:
        parts = board.withColumn("part", F.pmod(F.xxhash64("title"), F.lit(PARTS)))
        parts.repartition("part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(paths.out("board"))

    writer = (newest_readings(read_records_stream(spark, paths), rules).writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", paths.checkpoint("board")))
    return trigger(writer, available_now, trigger_seconds).start()


def read_board(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The board as the last micro-batch left it."""
    return spark.read.schema(BOARD).parquet(paths.out("board")).drop("part")
