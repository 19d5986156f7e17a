"""Parsing of feed texts: poll times and leading numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Poll times are printed as yyyy-MM-dd HH:mm:ss, nothing before or after.
POLL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
POLL_TIME_SHAPE = r"^(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"

# A reading is the longest leading run of -?[0-9.]* that forms a decimal number;
# the lookahead rejects a run that continues past the decimal ('1.2.3').
LEADING_DECIMAL = r"^(-?(?:[0-9]+\.?[0-9]*|\.[0-9]+))(?![0-9.])"

# Icon states of parking sensors, as archived in the record's parking field.
PARKING_ON_ICON = "parking2.png"
PARKING_OFF_ICON = "parking_off2.png"
PARKING_ON_TEXT = "parking"
PARKING_OFF_TEXT = "parking_off"


def poll_time(text: Column) -> Column:
    """Timestamp of a yyyy-MM-dd HH:mm:ss text; null when malformed or invalid."""
    return F.when(text.rlike(POLL_TIME_SHAPE), text.try_cast("timestamp"))


def format_poll_time(ts: Column) -> Column:
    return F.date_format(ts, POLL_TIME_FORMAT)


def leading_number(text: Column) -> Column:
    """The value of a printed reading: '21.5 C' -> 21.5, '1,5' -> 1.0; null if none."""
    return F.regexp_extract(text, LEADING_DECIMAL, 1).try_cast("double")


def parking_value(text: Column) -> Column:
    """1.0 for an occupied parking record, 0.0 for a free one, else null."""
    return (F.when(text == F.lit(PARKING_ON_TEXT), F.lit(1.0))
            .when(text == F.lit(PARKING_OFF_TEXT), F.lit(0.0)))


def parking_text_from_icon(text: Column) -> Column:
    """The archived parking field read from a marker's content and icon."""
    return (F.when(text.contains(PARKING_ON_ICON), F.lit(PARKING_ON_TEXT))
            .when(text.contains(PARKING_OFF_ICON), F.lit(PARKING_OFF_TEXT)))
