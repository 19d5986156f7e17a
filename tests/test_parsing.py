"""Hand-computed cases for value parsing, field extraction, buckets and records."""

import datetime as dt

from pyspark.sql import functions as F

from citypulse.functions.rules import Rule, RuleSet
from citypulse.functions.timeslots import floor_time, slot_label
from citypulse.functions.values import leading_number, poll_time

RULES = RuleSet([
    Rule("irrigation", "soil-temperature", "Soil Temperature: ", True),
    Rule("irrigation", "temperature", ">Temperature: ", True),
    Rule("light", "temperature", "Temperature: ", True),
    Rule("light", "battery-level", "Battery level: ", False),
    Rule("vehicle_counter", "count", "Count:", True),
    Rule("PARKING", "parking", None, True),
    Rule("panel", None, None, False),
])


def test_leading_number(spark):
    cases = [("21.5 C", 21.5), ("-3.2", -3.2), (".5", 0.5), ("5.", 5.0), ("1,5", 1.0), ("1e3", 1.0),
             (" 12", None), ("+4", None), ("1.2.3", None), ("-", None), (".", None), ("N/A", None), ("", None),
             (None, None), ("-.5 x", -0.5), ("0007", 7.0)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(leading_number(F.col("t"))).collect()]
    assert got == [v for _, v in cases]


def test_poll_time(spark):
    df = spark.createDataFrame([("2026-03-16 00:01:00",), ("2026-02-30 10:00:00",), ("2026-03-16T00:01:00",),
                                ("2026-03-16 00:01:00 ",), (None,)], "t string")
    got = [r[0] for r in df.select(poll_time(F.col("t"))).collect()]
    assert got == [dt.datetime(2026, 3, 16, 0, 1), None, None, None, None]


def test_floor_and_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 8, 44, 59),), (dt.datetime(2024, 1, 1, 8, 45),),
                                (dt.datetime(2024, 1, 1, 23, 59, 59),)], "ts timestamp")
    got = [r[0] for r in df.select(floor_time(F.col("ts"))).collect()]
    assert got == [dt.datetime(2024, 1, 1, 8, 30), dt.datetime(2024, 1, 1, 8, 45), dt.datetime(2024, 1, 1, 23, 45)]
    labels = spark.range(3).select(slot_label(F.lit(95), 15), slot_label(F.lit(0), 15), slot_label(F.lit(5), 60))
    assert tuple(labels.first()) == ("23:45", "00:00", "05:00")


def test_extract_fields(spark):
    content = "<br>Temperature: 20 C<br>Soil Temperature: 9 C<br>"
    rows = [("irrigation", content, "i.png"),
            ("light", "<br>Battery level: 71 %<br>Temperature: 20.5 C\nTemperature: 7<br>", ""),
            ("light", "<br>Temperature: 1 Temperature: 2<br>", None),
            ("vehicle_counter", "<br>Count: 12<br>", None),
            ("PARKING", "", "img/parking_off2.png"),
            ("PARKING", "", "img/parking_unknown.png"),
            ("panel", "12 free", "b.png")]
    df = spark.createDataFrame(rows, "tags string, content string, image string")
    text = F.concat(F.coalesce("content", F.lit("")), F.coalesce("image", F.lit("")))
    got = [r[0] for r in df.select(RULES.extract(F.col("tags"), text)).collect()]
    assert got[0] == {"soil-temperature": "9 C", "temperature": "20 C"}
    assert got[1] == {"battery-level": "71 %", "temperature": "20.5 C\nTemperature: 7"}
    assert got[2] == {"temperature": "2"}
    assert got[3] == {"count": " 12"}
    assert got[4] == {"parking": "parking_off"}
    assert got[5] == {}
    assert got[6] == {}
