"""Vehicle routes, the day's outlook, recovered markers and the live board against plain Python."""

import collections
import datetime as dt
import json
import math

import pytest
from plain_archive import  number, records, table

from citypulse.functions.rules import Rule, RuleSet
from citypulse.operators import fleet
from citypulse.operators.changes import drop_unchanged
from citypulse.plans import queries
from citypulse.sources.archive import read_archive
from citypulse.sources.feed import snapshot_explode

RULES = RuleSet([Rule("noise", "noise", "Noise: ", True), Rule("BUS", "speed", "Speed: ", True), Rule("bus stop", "people", "People: ", True),
                 Rule("Bus Stop", "people", "People: ", True)])
RECORDS = "request_time timestamp, title string, tags string, latitude string, longitude string"


def at(hour, minute=0, day=1):
    return dt.datetime(2026, 3, day, hour, minute)


def km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = [[math.radians(x) for x in p] for p in (a, b)]
    return 6371 * math.acos(min(1, math.sin(lat_a) * math.sin(lat_b) + math.cos(lat_a) * math.cos(lat_b) * math.cos(lon_a - lon_b)))


def plain_routes(rows, vehicles):
    days = collections.defaultdict(set)
    for time, title, tags, latitude, longitude in rows:
        if title is not None and tags in vehicles and latitude and longitude and float(longitude):
            days[title, time.date()].add((time, float(latitude), float(longitude)))
    found = {}
    for key, seen in days.items():
        seen, path = sorted(seen), []
        for _, *point in seen:
            if not path or path[-1] != point:
                path.append(point)
        if len(path) > 1:
            found[key] = (path, seen[0][0], seen[-1][0], sum(km(*pair) for pair in zip(path, path[1:])))
    return found


def check_routes(rows, expected):
    assert {(r.title, r.day) for r in rows} == expected.keys() and len(rows) == len(expected)
    for r in rows:
        path, first, last, length = expected[r.title, r.day]
        assert (r.points, r.first_time, r.last_time) == (len(path), first, last) and r.length_km == pytest.approx(length, abs=1e-3)
        assert json.loads(r.route) == {"type": "Feature", "geometry": {"type": "LineString", "coordinates": [[lon, lat] for lat, lon in path]},
                                       "properties": {"title": r.title}}


def test_vehicle_routes(spark, sf001):
    vehicles = {tag for tag, field, *_ in table(sf001, "extraction_rules") if field == "speed"}
    rows = [(r["requesttime"], r.get("title"), r["tags"], r.get("latitude"), r.get("longitude")) for r in records(sf001)]
    expected = plain_routes(rows, vehicles)
    assert expected
    check_routes(queries.vehicle_routes(spark, sf001).collect(), expected)


def test_routes_of_odd_records(spark):
    rows = [(at(8), "b", "BUS", "1.0", "2"), (at(8), "b", "BUS", "1.0", "2"), (at(8, 5), "b", "BUS", "1.00", "2.0"), (at(8, 10), "b", "BUS", "0.5", "2"),
            (at(8, 10), "b", "BUS", "0.0", "3"), (at(8, 15), "b", "BUS", "-0.0", "2"), (at(8, 16), "b", "BUS", "0", "2"), (at(9), "b", "BUS", "1", "0"),
            (at(9), "b", "BUS", None, "2"), (at(9), "b", "BUS", "", "2"), (at(1, day=2), "b", "BUS", "5", "5"), (at(8), None, "BUS", "1", "1"), (at(9), None, "BUS", "2", "1"),
            (at(8), "n", "noise", "1", "1"), (at(9), "n", "noise", "2", "1"), (at(8), "stands", "BUS", "1", "1"), (at(9), "stands", "BUS", "1", "1")]
    expected = plain_routes(rows, {"BUS"})
    assert expected["b", dt.date(2026, 3, 1)][0] == [[1, 2], [0, 3], [0.5, 2], [0, 2]] and len(expected) == 1
    made_up = spark.createDataFrame(rows, RECORDS)
    check_routes(fleet.vehicle_routes(made_up, RULES).collect(), expected)
    assert fleet.vehicle_routes(made_up.limit(0), RULES).collect() == []


def lines(spark, path):
    return collections.Counter((r.year, r.month, r.line) for r in read_archive(spark, path).collect())


def test_recovery_over_the_whole_feed(spark, sf001):
    found = queries.reject_recovery_job(spark, sf001).collect()
    known = {tag for tag, *_ in table(sf001, "extraction_rules")}
    for r in found:
        meant = [tag for tag in known if r.tags is not None and tag.lower() == r.tags.strip().lower()]
        assert r.tags not in known and r.known_tag == (meant[0] if len(meant) == 1 else None)
    keys = {(r.msg_id, r.pos) for r in found}
    others = {(r.msg_id, r.pos) for r in queries.feed_backfill(spark, sf001).collect()}
    assert not keys & others and keys | others == {(r.msg_id, r.pos) for r in queries.drop_unchanged(spark, sf001).collect()} and len(keys) == len(found)


def plain_board(found, numeric):
    board = {}
    for r in sorted(found, key=lambda r: (r.request_time, r.msg_id, r.pos)):
        for field, text in r.fields.items():
            value = {"parking": 1.0, "parking_off": 0.0}.get(text) if field == "parking" else number(text)
            if r.title is not None and (r.tags, field) in numeric and value is not None:
                board[r.title, field] = (r.tags, r.latitude, r.longitude, r.request_time, value)
    return board


def shown(rows):
    found = {(r.title, r.measure): (r.tags, r.latitude, r.longitude, r.ts, r.value) for r in rows}
    assert len(found) == len(rows)
    return found
