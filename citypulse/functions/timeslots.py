"""Quarter-hour buckets, day slots and their labels.

Buckets are aligned to midnight UTC; the width must divide a day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_WIDTH_MINUTES = 15
MINUTES_PER_DAY = 1440


def check_width(width_minutes: int) -> int:
    if width_minutes <= 0 or MINUTES_PER_DAY % width_minutes:
        raise ValueError(f"bucket width must divide a day, got {width_minutes} minutes")
    return width_minutes


def slots_per_day(width_minutes: int = DEFAULT_WIDTH_MINUTES) -> int:
    return MINUTES_PER_DAY // check_width(width_minutes)


def floor_time(ts: Column, width_minutes: int = DEFAULT_WIDTH_MINUTES) -> Column:
    """``ts`` floored to the start of its ``width_minutes`` interval."""
    step = check_width(width_minutes) * 60 * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def slot_of(bucket: Column, width_minutes: int = DEFAULT_WIDTH_MINUTES) -> Column:
    """0-based slot of the day: minutes since midnight divided by the width."""
    minutes = F.hour(bucket) * 60 + F.minute(bucket)
    return (minutes / F.lit(check_width(width_minutes))).cast("int")


def slot_label(slot: Column, width_minutes: int = DEFAULT_WIDTH_MINUTES) -> Column:
    """Start of a slot as HH:mm (slot 0 is 00:00)."""
    minutes = slot * F.lit(check_width(width_minutes))
    return F.format_string("%02d:%02d", (minutes / 60).cast("int"), minutes % 60)
