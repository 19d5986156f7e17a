"""Map styling of stored means: colour by spread, one-decimal labels, GeoJSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display defaults of the map viewer: temperature bounds and unit suffix.
DEFAULT_LOW = -10.0
DEFAULT_HIGH = 45.0
DEFAULT_SUFFIX = " ºC"


def spread_color(value: Column, stddev: Column) -> Column:
    """'#rrggbb': blue below one stddev, green at one, red towards two (r = value / stddev in [0, 2])."""
    r = F.least(F.greatest(value / stddev, F.lit(0.0)), F.lit(2.0))
    blue = F.greatest(F.floor(F.lit(255.0) * (F.lit(1.0) - r)), F.lit(0)).cast("int")
    red = F.greatest(F.floor(F.lit(255.0) * (r - F.lit(1.0))), F.lit(0)).cast("int")
    green = F.lit(255) - blue - red
    return F.format_string("#%02x%02x%02x", red, green, blue)


def tenths_half_away(value: Column) -> Column:
    """round(value * 10) on the double's exact value, exact halves away from zero, as a long.

    ``10 v`` is formed exactly as ``p + e`` from ``8 v + 2 v`` (both exact) by
    the TwoSum error-free transformation; the fractional part of ``p`` is
    exact, so comparing it with one half corrected by ``e`` decides the
    rounding exactly, unlike rounding the shortest decimal text (0.15 -> 0.2).
    """
    a = F.abs(value) * F.lit(8.0)
    b = F.abs(value) * F.lit(2.0)
    p = a + b
    bb = p - a
    e = (a - (p - bb)) + (b - bb)
    k = F.floor(p)
    frac = p - k
    up = (frac - F.lit(0.5)) >= -e
    n = k + F.when(up, F.lit(1)).otherwise(F.lit(0))
    return n.cast("long")


def one_decimal_label(value: Column, suffix: str = DEFAULT_SUFFIX) -> Column:
    """The value to one decimal (exact value, halves away from zero) followed by ``suffix``."""
    n = tenths_half_away(value)
    sign = F.when(value < 0, F.lit("-")).otherwise(F.lit(""))
    text = F.concat(sign, (n / 10).cast("long").cast("string"), F.lit("."), (n % 10).cast("string"))
    return F.concat(text, F.lit(suffix))


def capitalized(text: Column) -> Column:
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 1 << 30))


def point_feature(latitude: Column, longitude: Column, title: Column, label: Column, color: Column) -> Column:
    """GeoJSON Feature text: a Point at [longitude, latitude] with viewer properties."""
    geometry = F.struct(F.lit("Point").alias("type"),
                        F.array(longitude.try_cast("double"), latitude.try_cast("double")).alias("coordinates"))
    props = F.struct(title.alias("title"), label.alias("description"),
                     F.lit("small").alias("marker-size"), color.alias("marker-color"))
    return F.to_json(F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"), props.alias("properties")))


def line_feature(coordinates: Column, title: Column) -> Column:
    """GeoJSON Feature text: a LineString through ``coordinates``, an array of [longitude, latitude]."""
    geometry = F.struct(F.lit("LineString").alias("type"), coordinates.alias("coordinates"))
    return F.to_json(F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"), F.struct(title.alias("title")).alias("properties")))
