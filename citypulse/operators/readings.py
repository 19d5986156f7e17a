"""Readings: records unpivoted to one numeric value per measure, and their filters.

A reading is ``(measure, latitude, longitude, ts, value)``. The position, not
the sensor id, identifies a series, so co-located sensors share series.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.functions.rules import RuleSet
from citypulse.sources.archive import archive_field_texts, parse_once
from citypulse.functions.timeslots import DEFAULT_WIDTH_MINUTES, floor_time
from citypulse.functions.values import leading_number, parking_value

PARKING_FIELD = "parking"
READING_COLUMNS = ("measure", "latitude", "longitude", "ts", "value")


def field_value(field, text):
    """Numeric value of one field's text: the parking state or the leading number."""
    return F.when(field == F.lit(PARKING_FIELD), parking_value(text)).otherwise(leading_number(text))


def flatten_measures(records: DataFrame, rules: RuleSet, keep: tuple[str, ...] = ()) -> DataFrame:
    """One reading per numeric field of the record's type present in ``fields``.

    Runs row-local (explode of at most a handful of fields), so it fuses with
    the scan and the following partial aggregation.
    """
    names = rules.numeric_field_names(F.col("tags"))
    present = F.filter(names, lambda n: F.map_contains_key(F.col("fields"), n))
    exploded = records.select(*keep, "latitude", "longitude", F.col("request_time").alias("ts"),
                              F.col("fields"), F.explode(present).alias("measure"))
    value = field_value(F.col("measure"), F.col("fields")[F.col("measure")])
    return (exploded.select(*keep, "measure", "latitude", "longitude", "ts", value.alias("value"))
            .where(F.col("value").isNotNull()))


def archive_readings(lines: DataFrame, rules: RuleSet, keep: tuple[str, ...] = (),
                     with_rejects: bool = False) -> DataFrame:
    """flatten_measures straight from archive lines, without building record maps.

    Same readings as ``flatten_measures(archive_records(lines))``: one per
    numeric rule field of the record's tag present as a JSON string. With
    ``with_rejects`` every unusable line also yields one row with a null
    measure and its ``reason``, so a job can count what it skipped in the
    same pass.
    """
    texts = archive_field_texts(lines, rules, keep, usable_only=not with_rejects)
    # Worked out once: a filter on a plain column would work every value out twice.
    valued = texts.select(*keep, "latitude", "longitude", F.col("request_time").alias("ts"), "reason", F.col("field").alias("measure"),
                          *parse_once(field_value(F.col("field"), F.col("text")).alias("value")))
    out = valued.where(F.col("value").isNotNull() | F.col("measure").isNull())
    return out.select(*keep, "measure", "latitude", "longitude", "ts", "value", *(["reason"] if with_rejects else []))


def add_time_bucket(readings: DataFrame, width_minutes: int = DEFAULT_WIDTH_MINUTES) -> DataFrame:
    """time_bucket: each reading with its time floored to the bucket start."""
    return readings.withColumn("bucket", floor_time(F.col("ts"), width_minutes))


def select_measures(readings: DataFrame, measures=("temperature",)) -> DataFrame:
    """Keep readings of the listed measures (exact names); an empty list keeps none."""
    measures = list(measures)
    if not measures:
        return readings.where(F.lit(False))
    return readings.where(F.col("measure").isin(*measures))


def sample_records(records: DataFrame, fraction: float = 0.1, with_replacement: bool = True,
                   seed: int = 17) -> DataFrame:
    """Seeded sample of whole records, drawn before flattening.

    Each record's draw comes from a hash of the seed and the record, so the
    sample doesn't depend on how the input is partitioned; identical records
    are drawn alike. With replacement, a record is drawn a Poisson-distributed
    number of times with mean ``fraction``.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.to_json(F.struct(*records.columns))), 11) / F.lit(float(1 << 53))
    if not with_replacement:
        return records.where(draw < fraction)
    below, term, times = math.exp(-fraction), math.exp(-fraction), F.lit(0)
    for n in itertools.count(1):  # count the steps of the distribution function below the draw
        times = times + (F.col("_draw") >= below).cast("int")
        term *= fraction / n
        if below + term == below:
            break
        below += term
    # Compared once: a filter on the sum of all steps would turn each record into text again for every step.
    drawn = records.withColumn("_draw", draw).where(F.col("_draw") >= math.exp(-fraction)).withColumn("_times", times)
    return drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_times"))).select(*records.columns)


def _stats_lookup(stats: DataFrame) -> DataFrame:
    """Usable statistics: the measures with a positive stddev.

    The statistics table holds one row per measure, so the planner broadcasts
    it by its size and the readings are not shuffled for the lookup.
    """
    usable = stats.where(F.col("stddev").isNotNull() & (F.col("stddev") > 0) & F.col("mean").isNotNull())
    return usable.select("measure", F.col("mean").alias("_mean"), F.col("stddev").alias("_stddev"))


def sigma_filter(readings: DataFrame, stats: DataFrame, k: float = 2.0) -> DataFrame:
    """Keep readings strictly within ``k`` stored standard deviations of the stored mean."""
    joined = readings.join(_stats_lookup(stats), "measure", "inner")
    kept = joined.where(F.abs(F.col("value") - F.col("_mean")) < F.lit(k) * F.col("_stddev"))
    return kept.select(*readings.columns)


def outlier_readings(readings: DataFrame, stats: DataFrame, k: float = 2.0) -> DataFrame:
    """Readings at least ``k`` stored standard deviations away from the stored mean, with both statistics.

    The opposite of ``sigma_filter``, but for measures without a positive standard deviation: neither returns them.
    """
    joined = readings.join(_stats_lookup(stats), "measure")
    return joined.where(F.abs(F.col("value") - F.col("_mean")) >= F.lit(k) * F.col("_stddev")) \
        .select(*readings.columns, F.col("_mean").alias("mean"), F.col("_stddev").alias("stddev"))


def outlier_report(readings: DataFrame, stats: DataFrame, k: float = 2.0) -> DataFrame:
    """Per measure: readings, how many the stored statistics keep and drop."""
    joined = readings.join(_stats_lookup(stats), "measure", "left")
    inside = F.abs(F.col("value") - F.col("_mean")) < F.lit(k) * F.col("_stddev")
    agg = joined.groupBy("measure").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(inside, F.lit(1))).alias("kept"),
        F.max(F.col("_stddev").isNotNull()).alias("has_stats"))
    return agg.select("measure", "readings", "kept", (F.col("readings") - F.col("kept")).alias("dropped"),
                      "has_stats")


def unparsed_values_report(field_texts: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Per numeric rule (tag, field): values present as text, and how many give no reading.

    ``field_texts`` has one row per present numeric field: ``tags`` and ``_f``
    (``struct<field, text>``); fields without text are absent. Every numeric rule gets a row, zeros included.
    """
    value = field_value(F.col("_f.field"), F.col("_f.text"))
    counts = field_texts.where(F.col("_f.text").isNotNull()).groupBy(F.col("tags"), F.col("_f.field").alias("field")).agg(
        F.count(F.lit(1)).alias("present"), F.count(F.when(value.isNull(), F.lit(1))).alias("unparsed"))
    pairs = (rules_df.where(F.col("numeric") & F.col("field").isNotNull())
             .select("tag", "field").distinct())
    joined = pairs.join(counts, (pairs["tag"] == counts["tags"]) & (pairs["field"] == counts["field"]), "left")
    return joined.select(pairs["tag"], pairs["field"],
                         F.coalesce(counts["present"], F.lit(0)).cast("bigint").alias("present"),
                         F.coalesce(counts["unparsed"], F.lit(0)).cast("bigint").alias("unparsed"))
