"""The archive read by plain Python, to compare queries with."""

from __future__ import annotations

import collections
import datetime as dt
import json
import re

import duckdb

TIME = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}")
NUMBER = re.compile(r"(-?(?:[0-9]+\.?[0-9]*|\.[0-9]+))(?![0-9.])")


class Written(str):
    """A JSON number as it is written."""


def table(data_dir: str, name: str) -> list[tuple]:
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet')").fetchall()
    return [tuple(v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in row) for row in rows]


def time_of(text) -> dt.datetime | None:
    try:
        return dt.datetime.fromisoformat(text) if TIME.fullmatch(text) else None
    except (TypeError, ValueError):
        return None


def record(line: str) -> dict | None:
    """A usable line's keys, with ``requesttime`` as a time."""
    try:
        found = json.loads(line, parse_int=Written, parse_float=Written)
    except (TypeError, ValueError):
        return None
    if not isinstance(found, dict) or type(found.get("tags")) is not str or not time_of(found.get("requesttime")):
        return None
    return {**found, "requesttime": time_of(found["requesttime"])}


def records(data_dir: str) -> list[dict]:
    return [r for r in (record(line) for _, line, _, _ in table(data_dir, "archive_lines")) if r]


def number(text) -> float | None:
    found = NUMBER.match(text) if isinstance(text, str) else None
    return float(found[1]) if found else None


def floored(time: dt.datetime, minutes: int = 15) -> dt.datetime:
    return time.replace(minute=time.minute // minutes * minutes, second=0)


def readings(data_dir: str) -> list[tuple]:
    """(measure, latitude, longitude, time, value) of every numeric field that is a string."""
    fields = collections.defaultdict(list)
    for tag, field, _, numeric in table(data_dir, "extraction_rules"):
        if numeric and field:
            fields[tag].append(field)
    out = []
    for r in records(data_dir):
        for field in set(fields[r["tags"]]):
            text = r.get(field)
            value = {"parking": 1.0, "parking_off": 0.0}.get(text) if field == "parking" else number(text) if type(text) is str else None
            if value is not None:
                out.append((field, r.get("latitude"), r.get("longitude"), r["requesttime"], value))
    return out


def means(rows: list[tuple]) -> dict[tuple, float]:
    """Mean by (measure, bucket, latitude, longitude)."""
    values = collections.defaultdict(list)
    for measure, latitude, longitude, time, value in rows:
        values[measure, floored(time), latitude, longitude].append(value)
    return {key: sum(v) / len(v) for key, v in values.items()}


def cleaned(rows: list[tuple], stats: list[tuple]) -> list[tuple]:
    """Readings within two stored standard deviations of the stored mean."""
    known = {measure: (mean, stddev) for measure, mean, stddev in stats if stddev}
    return [r for r in rows if r[0] in known and abs(r[4] - known[r[0]][0]) < 2 * known[r[0]][1]]
