"""Feed messages: explode, rejects, records, readings and the change filter."""

import datetime as dt
import json

from pyspark.sql import functions as F

from citypulse.functions.rules import Rule, RuleSet
from citypulse.operators.changes import drop_unchanged
from citypulse.operators.ingest import normalize_records, parking_state, route_by_type
from citypulse.operators.readings import flatten_measures
from citypulse.session import stored_in_two
from citypulse.sources.feed import snapshot_explode, snapshot_rejects
from citypulse.sources.tables import FEED_POLLS

RULES = RuleSet([Rule("light", "luminosity", "Luminosity: ", True), Rule("light", "temperature", "Temperature: ", True),
                 Rule("light", "battery-level", "Battery level: ", False), Rule("PARKING", "parking", None, True),
                 Rule("panel", None, None, False)])

# A made-up poll message in the feed's format.
MESSAGE = '2024-01-01 08:46:10~' + json.dumps({"markers": [
    {"title": "l1", "tags": "light", "latitude": "10.5", "longitude": "-20.25", "image": "i/l.png",
     "content": "<br>Battery level: 71 %<br>Temperature: 20.5 C<br>Luminosity: 310 lux<br>"},
    {"title": "p1", "tags": "PARKING", "latitude": "10.6", "longitude": "-20.5", "image": "i/parking2.png",
     "content": ""},
    {"title": "b1", "tags": "panel", "latitude": "10.7", "longitude": "-20.75", "image": "i/b.png",
     "content": "12 free ~ x", "zone": "Z-1"},
    {"title": "x1", "tags": "unknown", "latitude": "", "longitude": "0", "image": "i/x.png",
     "content": "<br>Noise: 50<br>"}]})


def polls(spark, values):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(i, f"k{i}", v, t) for i, v in enumerate(values)], FEED_POLLS)


def test_message_to_readings(spark):
    markers = snapshot_explode(polls(spark, [MESSAGE]))
    assert markers.count() == 4
    known, unknown = route_by_type(markers, RULES)
    assert [r.title for r in unknown.collect()] == ["x1"]
    records = normalize_records(known, RULES)
    by_title = {r.title: r for r in records.collect()}
    assert by_title["l1"].fields["battery-level"] == "71 %"
    assert by_title["b1"].extra == {"zone": "Z-1"}
    assert json.loads(by_title["b1"].record) == {"title": "b1", "tags": "panel", "latitude": "10.7",
                                                "longitude": "-20.75", "zone": "Z-1",
                                                "requesttime": "2024-01-01 08:46:10"}
    readings = flatten_measures(records, RULES).withColumn("bucket", F.date_format(
        F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 900) * 900), "HH:mm:ss"))
    got = sorted((r.measure, r.value, r.bucket) for r in readings.collect())
    assert got == [("luminosity", 310.0, "08:45:00"), ("parking", 1.0, "08:45:00"), ("temperature", 20.5, "08:45:00")]


def test_rejects(spark):
    values = ["no separator", "2024-13-01 00:00:00~{}", "2024-01-01 00:00:00~{bad", "2024-01-01 00:00:00~<html>",
              '2024-01-01 00:00:00~{"other": 1}', '2024-01-01 00:00:00~{"markers": []}',
              '2024-01-01 00:00:00~{"markers": "x"}', MESSAGE]
    got = {r.msg_id: r.reason for r in snapshot_rejects(polls(spark, values)).collect()}
    assert got == {0: "no_separator", 1: "bad_time", 2: "bad_json", 3: "bad_json", 4: "no_markers", 6: "no_markers"}
    assert snapshot_explode(polls(spark, values)).where("msg_id = 7").count() == 4


def marker_rows(spark, rows):
    return spark.createDataFrame(
        [(m, p, dt.datetime(2024, 1, 1, 0, m), t, c, i) for m, p, t, c, i in rows],
        "msg_id long, pos int, request_time timestamp, title string, content string, image string")


def test_drop_unchanged_keeps_changes_not_duplicates(spark):
    rows = [(1, 0, "s", "A", "i"), (2, 0, "s", "A", "i"), (3, 0, "s", "B", "i"), (4, 0, "s", "A", "i"),
            (5, 0, None, "A", None), (6, 0, None, "A", None), (7, 0, None, "A", ""), (8, 0, "t", None, None)]
    once = drop_unchanged(marker_rows(spark, rows))
    assert sorted(r.msg_id for r in once.collect()) == [1, 3, 4, 5, 7, 8]
    assert drop_unchanged(once).count() == once.count()


def test_drop_unchanged_across_days(spark):
    # One sensor, and markers without a title, over many days, some of them without markers.
    start = dt.datetime(2024, 1, 1)
    rows = [(m, 0, start + dt.timedelta(hours=7 * m + 72 * (m // 20)), title, "A" if (m // 3) % 2 else "B", "i")
            for m in range(300) for title in ("hot", None)]
    markers = spark.createDataFrame(rows, "msg_id long, pos int, request_time timestamp, title string, content string, image string")
    for parts in (1, 7):
        kept = drop_unchanged(markers.repartition(parts)).collect()
        assert sorted(r.msg_id for r in kept if r.title) == list(range(0, 300, 3))
        assert sorted(r.msg_id for r in kept if r.title is None) == list(range(0, 300, 3))


def test_only_one_complete_object_is_a_payload(spark):
    # Made-up payloads, broken on purpose.
    good = '{"markers":[{"title":"a"}]}'
    payloads = [good, good + " " + good, good + "}", good + ' {"a":1}', good + "  "]
    polls = spark.createDataFrame([(i, "k", "2024-01-01 00:00:00~" + p, None) for i, p in enumerate(payloads)], FEED_POLLS)
    assert sorted((r.msg_id, r.reason) for r in snapshot_rejects(polls).collect()) == [(1, "bad_json"), (2, "bad_json"), (3, "bad_json")]


def test_time_to_extract_grows_with_the_text(spark):
    """A long line without the label is searched once, not from each of its characters."""
    rule = RuleSet([Rule("light", "luminosity", "Luminosity: ", True)])
    texts = ["x" * 3_000_000, "x\nLuminosity: 1 lux Luminosity: 2 lux<br>\nLuminosity: 3", "Luminosity: a\r b", "none\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "content string")
    found = rows.select(rule.extract(F.lit("light"), F.col("content")).alias("fields")).collect()
    assert [r.fields for r in found] == [{}, {"luminosity": "2 lux"}, {"luminosity": "a\r b"}, {}]


def test_parking_state(spark):
    icons = ["a/parking2.png", "a/parking_off2.png", "a/parking.png", None]
    markers = [{"title": f"p{i}", "tags": tag, "latitude": "1", "content": "", "image": icon} for tag in ("PARKING", "parking") for i, icon in enumerate(icons)]
    found = parking_state(snapshot_explode(polls(spark, ["2024-01-01 08:46:10~" + json.dumps({"markers": markers})]))).collect()
    at = dt.datetime(2024, 1, 1, 8, 46, 10)
    assert sorted(map(tuple, found)) == [(0, 0, "parking", "1", None, at, 1.0), (0, 1, "parking", "1", None, at, 0.0)]


def test_both_outputs_hold_every_row_once(spark):
    rows = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "tags string")
    known, others = stored_in_two(rows, F.col("tags") == "a", "made-up")
    assert [r.tags for r in known.collect()] == ["a", "a"] and sorted((r.tags or "") for r in others.collect()) == ["", "b"]
