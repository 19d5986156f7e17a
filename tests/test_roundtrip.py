"""Exact round trips: records through the JSON-lines archive, features through GeoJSON."""

import datetime as dt
import json

from citypulse.functions.rules import Rule, RuleSet
from citypulse.operators import results
from citypulse.sources.archive import archive_records, read_archive, write_archive

RULES = RuleSet([Rule("noise", "noise", "Noise: ", True), Rule("noise", "battery-level", "Battery level: ", False)])
RECORDS = ("request_time timestamp, title string, tags string, latitude string, longitude string, "
           "fields map<string,string>, extra map<string,string>")


def by_time_and_title(row):
    return row.request_time, row.title


def test_archive_round_trip(spark, scratch):
    # Made-up sensor records, including odd ones: null position, extra keys, unicode units, a '~'.
    rows = [(dt.datetime(2026, 3, 31, 23, 59, 59), "s1", "noise", "47.41000", "-2.2", {"noise": "50.1 dBA"},
             {"zone": "Z-1"}),
            (dt.datetime(2026, 4, 1, 0, 0, 0), "s1", "noise", None, None, {"noise": "N/A", "battery-level": "9 %"},
             {}),
            (dt.datetime(2026, 4, 1, 0, 0, 5), "s2", "noise", "47.3", "-2.1", {"noise": "5 µg/m³ ~ x"},
             {"notes": "a \"quoted\" note\nover two lines"})]
    src = spark.createDataFrame(rows, RECORDS)
    path = f"{scratch}/archive"
    write_archive(src, path)
    lines = read_archive(spark, path)
    assert sorted((r.year, r.month) for r in lines.collect()) == [(2026, 3), (2026, 4), (2026, 4)]
    back = archive_records(lines, RULES).drop("year", "month")
    got = sorted(back.collect(), key=by_time_and_title)
    exp = sorted(src.collect(), key=by_time_and_title)
    assert [tuple(r) for r in got] == [tuple(r) for r in exp]


def test_map_request_geojson(spark):
    means = spark.createDataFrame(
        [("temperature", dt.datetime(2026, 3, 6, 8, 0), "47.3", "-2.1", 20.0),
         ("temperature", dt.datetime(2026, 3, 6, 8, 0), "47.4", "-2.2", 40.0),
         ("temperature", dt.datetime(2026, 3, 6, 8, 0), "", "-2.2", 10.0),
         ("temperature", dt.datetime(2026, 3, 6, 8, 0), "47.5", "0.0", 10.0),
         ("noise", dt.datetime(2026, 3, 6, 8, 0), "47.4", "-2.2", 30.0)],
        "measure string, bucket timestamp, latitude string, longitude string, value double")
    stats = spark.createDataFrame([("temperature", 15.0, 27.0), ("noise", 50.0, None)],
                                  "measure string, mean double, stddev double")
    out = results.map_request(means, stats).collect()
    assert len(out) == 1 and out[0].points == 2
    doc = json.loads(out[0].collection)
    assert doc["type"] == "FeatureCollection"
    feats = sorted(doc["features"], key=lambda f: f["geometry"]["coordinates"][1])
    assert feats[0]["geometry"] == {"type": "Point", "coordinates": [-2.1, 47.3]}
    assert feats[0]["properties"] == {"title": "Temperature", "description": "20.0 ºC", "marker-size": "small",
                                      "marker-color": "#00bd42"}
    assert feats[1]["properties"]["marker-color"] == "#7a8500"
