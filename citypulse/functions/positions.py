"""Coordinate texts as numbers: plain decimals, and the hundredth of a degree below them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?\z"
EARTH_RADIUS_KM = 6371.0
HUNDREDTHS = r"\A(-?[0-9]+(?:\.[0-9]{1,2})?)([0-9]*)\z"


def plain_number(text: Column) -> Column:
    """The value of a plain decimal text (optional minus, digits, optionally a point and digits), else null."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def hundredth_below(text: Column) -> Column:
    """The largest multiple of 0.01 not above a plain decimal text, worked out in decimal; null for other texts."""
    whole = F.when(text.rlike(PLAIN_DECIMAL), F.regexp_extract(text, HUNDREDTHS, 1)).try_cast("decimal(5,2)")
    return (whole - F.when(text.startswith("-") & _has_more(text), F.lit("0.01").cast("decimal(3,2)")).otherwise(F.lit(0))).try_cast("decimal(5,2)")


def _has_more(text: Column) -> Column:
    """Whether a plain decimal text has digits other than 0 behind its second decimal place."""
    return F.regexp_extract(text, HUNDREDTHS, 2).rlike("[1-9]")


def on_map(latitude: Column, longitude: Column) -> Column:
    """Whether both texts are plain decimals of a place on earth: latitude up to 90, longitude up to 180 and not 0."""
    def within(text: Column, most: int) -> Column:
        below = hundredth_below(text)
        return (below >= -most) & ((below < most) | ((below == most) & ~_has_more(text)))

    zero = (hundredth_below(longitude) == 0) & ~_has_more(longitude)
    return F.coalesce(within(latitude, 90) & within(longitude, 180) & ~zero, F.lit(False))


def distance_km(a: Column, b: Column) -> Column:
    """Great-circle distance between two structs with ``latitude`` and ``longitude`` in degrees."""
    north, east = F.radians(b["latitude"] - a["latitude"]), F.radians(b["longitude"] - a["longitude"])
    chord = F.pow(F.sin(north / 2), 2) + F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"])) * F.pow(F.sin(east / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))
