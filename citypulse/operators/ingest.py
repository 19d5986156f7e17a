"""Markers to sensor records: routing by type, field extraction, normalisation.

A marker's search text is its ``content`` followed by its ``image`` (a
missing part counts as empty). The rules of the marker's exact tag say which
labelled fields to capture; markers of unknown type go to a reject output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citypulse.functions.rules import RuleSet
from citypulse.functions.values import PARKING_OFF_ICON, PARKING_ON_ICON
from citypulse.sources.archive import record_json

PARKING_TAG = "PARKING"


def search_text() -> Column:
    return F.concat(F.coalesce(F.col("content"), F.lit("")), F.coalesce(F.col("image"), F.lit("")))


def route_by_type(markers: DataFrame, rules: RuleSet) -> tuple[DataFrame, DataFrame]:
    """Split markers into (known, unknown) by exact tag; together they hold every marker once."""
    known = rules.is_known(F.col("tags"))
    return markers.where(known), markers.where(~known)


def extract_fields(known: DataFrame, rules: RuleSet) -> DataFrame:
    """Add ``fields``: each rule field's captured text for the marker's type."""
    return known.withColumn("fields", rules.extract(F.col("tags"), search_text()))


def parking_state(markers: DataFrame) -> DataFrame:
    """Occupied (1.0) or free (0.0) parking readings read from the icon name."""
    s = search_text()
    value = F.when(s.contains(PARKING_ON_ICON), F.lit(1.0)).when(s.contains(PARKING_OFF_ICON), F.lit(0.0))
    out = markers.where(F.col("tags") == F.lit(PARKING_TAG)).select(
        "msg_id", "pos", F.lit("parking").alias("measure"), "latitude", "longitude",
        F.col("request_time").alias("ts"), value.alias("value"))
    return out.where(F.col("value").isNotNull())


def normalize_records(known: DataFrame, rules: RuleSet, with_json: bool = True) -> DataFrame:
    """Sensor records: marker keys, extracted fields and extra keys, stamped with the poll time."""
    recs = extract_fields(known, rules).select(
        "msg_id", "pos", "request_time", "title", "tags", "latitude", "longitude", "fields", "extra")
    if with_json:
        recs = recs.withColumn("record", record_json(recs))
    return recs


def recognize_types(unknown: DataFrame, rules: RuleSet) -> DataFrame:
    """Markers of unknown type with ``known_tag``, the type that was meant, and its ``fields``; both null where none can be told."""
    meant = unknown.withColumn("known_tag", rules.meant_tag(F.col("tags")))
    return meant.withColumn("fields", F.when(F.col("known_tag").isNotNull(), rules.extract(F.col("known_tag"), search_text())))


def unknown_tag_report(unknown: DataFrame) -> DataFrame:
    """Per unknown tag text: markers, distinct sensors, first and last poll time."""
    return unknown.groupBy("tags").agg(
        F.count(F.lit(1)).alias("markers"), F.countDistinct("title").alias("sensors"),
        F.min("request_time").alias("first_seen"), F.max("request_time").alias("last_seen"))
