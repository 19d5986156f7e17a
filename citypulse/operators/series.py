"""Series compared with each other, with their own past and with what is stored.

A series is a measure at one position; coordinates compare as text, and null
coordinates are equal to each other. All of these take quarter-hour means
(``measure, bucket, latitude, longitude, value``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citypulse.functions.positions import hundredth_below, on_map
from citypulse.functions.timeslots import DEFAULT_WIDTH_MINUTES, slot_of, slots_per_day
from citypulse.session import stored
from citypulse.sources.archive import parse_once
from citypulse.sources.stores import MEANS_KEY, null_safe_key

SERIES = ("measure", "latitude", "longitude")
#: Relative difference up to which a stored mean counts as the computed one.
TOLERANCE = 1e-6


def series_gaps(means: DataFrame, width_minutes: int = DEFAULT_WIDTH_MINUTES) -> DataFrame:
    """Per series and day the quarter hours without a reading, after the series' first and up to the latest of all.

    Days on which no series has a reading are left out as an outage of the feed.
    A series that stopped gives a row for every later day. ``means`` is read
    once, into a stored table with one row per series and day. Its days, 366 a
    year at most, come to the driver.
    """
    slots, step = slots_per_day(width_minutes), width_minutes * 60
    # A bit for each slot with a reading, 64 to a column: sets of times would be many times larger and slower to merge.
    words = {f"slots_{first}": first for first in range(0, slots, 64)}
    slotted = means.select(*SERIES, "bucket", F.to_date("bucket").alias("day"), slot_of(F.col("bucket"), width_minutes).alias("slot"))
    bits = [F.bit_or(F.when(F.col("slot").between(first, first + 63), F.expr(f"shiftleft(1L, slot - {first})")).otherwise(F.lit(0))).alias(name)
            for name, first in words.items()]
    there = stored(slotted.groupBy(*SERIES, "day").agg(F.min("bucket").alias("first_bucket"), F.max("bucket").alias("last_bucket"), *bits), "series-days")
    days = there.groupBy("day").agg(F.max(F.unix_seconds("last_bucket")).alias("latest")).collect()
    if not days:
        return means.sparkSession.createDataFrame([], "measure string, latitude string, longitude string, day date, missing array<timestamp>, last_bucket timestamp")
    day_starts = F.array(*[F.lit(r["day"]) for r in sorted(days)])
    spans = there.groupBy(*SERIES).agg(F.min("first_bucket").alias("first_bucket"), F.max("last_bucket").alias("last_bucket"))
    wanted = spans.select("*", F.explode(F.filter(day_starts, lambda day: day >= F.to_date("first_bucket"))).alias("day"))
    joined = wanted.join(there, null_safe_key(wanted, there, (*SERIES, "day")), "left").select(*[wanted[c] for c in wanted.columns], *words)
    start = F.unix_seconds(F.col("day").cast("timestamp"))
    first_slot, last_slot = [((time - start) / step).cast("int") for time in (F.unix_seconds("first_bucket"), F.lit(max(r["latest"] for r in days)))]

    def empty_slots(name: str, first: int) -> Column:
        all_slots = F.array(*[F.lit(slot) for slot in range(first, min(first + 64, slots))])
        return F.filter(all_slots, lambda slot: (slot >= F.col("first_slot")) & (slot <= F.col("last_slot")) & (F.getbit(name, slot - first) == 0))

    bounded = joined.select(*SERIES, "day", "last_bucket", start.alias("start"), first_slot.alias("first_slot"), last_slot.alias("last_slot"),
                            *[F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in words])
    times = F.transform(F.concat(*[empty_slots(*word) for word in words.items()]), lambda slot: F.timestamp_seconds(F.col("start") + slot * step))
    # Worked out once: a filter on a plain column would work the times out twice.
    return bounded.select(*SERIES, "day", *parse_once(times.alias("missing")), "last_bucket").where(F.size("missing") > 0)


def calibration_report(means: DataFrame) -> DataFrame:
    """Each series' average beside the average of the city's median over the same quarter hours.

    The median of a quarter hour is exact, over all series of the measure; the
    middle two are averaged. Quarter hours with a single series say nothing
    about it and are left out.
    """
    quarter = Window.partitionBy("measure", "bucket")
    compared = means.select("*", F.median("value").over(quarter).alias("city"), F.count("*").over(quarter).alias("n")).where("n > 1")
    return compared.groupBy(*SERIES).agg(F.count("*").alias("buckets"), F.avg("value").alias("own_mean"), F.avg("city").alias("city_mean"))


def area_means(means: DataFrame) -> DataFrame:
    """Mean per measure, quarter hour and area of 0.01 degrees, over the series in it; each series weighs once.

    Areas are named by their lower edges. Positions that aren't plain decimals
    of a place on earth take no part, nor does longitude 0, which stands for a missing one.
    """
    latitude, longitude = F.col("latitude"), F.col("longitude")
    placed = means.where(on_map(latitude, longitude)).select(
        "measure", "bucket", hundredth_below(latitude).alias("area_latitude"), hundredth_below(longitude).alias("area_longitude"), "value")
    return placed.groupBy("measure", "bucket", "area_latitude", "area_longitude").agg(F.count("*").alias("series"), F.avg("value").alias("value"))


def measure_correlations(areas: DataFrame) -> DataFrame:
    """Pearson's correlation of every two measures over the areas and quarter hours in which both have a mean.

    ``areas`` are rows of ``area_means``. An area holds one mean per measure, so
    its pairs are bounded by the number of measures. The correlation is null for
    a single meeting and for measures that never vary by more than the tolerance.
    """
    place = ["bucket", "area_latitude", "area_longitude"]
    met = areas.groupBy(*place).agg(F.array_sort(F.collect_list(F.struct("measure", "value"))).alias("means"))
    first = met.select("means", F.posexplode("means").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("means", F.col("at") + 2, F.size("means"))).alias("b"))
    a, b = F.col("a.value"), F.col("b.value")
    varies = (F.max(a) - F.min(a) > TOLERANCE) & (F.max(b) - F.min(b) > TOLERANCE)
    correlation = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))  # F.corr fails where a measure never varies
    return pairs.groupBy(F.col("a.measure").alias("measure_a"), F.col("b.measure").alias("measure_b")).agg(
        F.count("*").alias("meetings"), F.when(varies, F.round(correlation, 6)).alias("correlation"))


def means_audit(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Stored and computed means side by side: ``same``, ``stale``, or found on one side only. Nothing is written."""
    old = stored.select(*MEANS_KEY, F.col("value").alias("stored"), F.lit(True).alias("in_store"))
    new = computed.select(*MEANS_KEY, F.col("value").alias("computed"), F.lit(True).alias("in_archive"))
    both = old.join(new, null_safe_key(old, new, MEANS_KEY), "full_outer")
    close = F.abs(F.col("stored") - F.col("computed")) <= TOLERANCE * F.greatest(F.lit(1.0), F.abs("computed"))
    status = F.when(F.col("in_archive").isNull(), "stored_only").when(F.col("in_store").isNull(), "archive_only").when(close, "same").otherwise("stale")
    return both.select(*[F.when(F.col("in_store"), old[k]).otherwise(new[k]).alias(k) for k in MEANS_KEY], "stored", "computed", status.alias("status"))
