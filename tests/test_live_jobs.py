"""Live jobs over made-up feed messages: every sink gets each record once, however the input is split and across restarts."""

import collections
import datetime as dt
import json

from plain_archive import table, time_of

from citypulse.plans import queries
from citypulse.sources.tables import FEED_POLLS

STATS = "measure string, mean double, stddev double"


def outputs(spark, paths):
    archived = sorted(r.value for r in spark.read.text(paths.out("archive")).collect())
    messages = sorted(r.value for r in spark.read.text(paths.out("messages")).collect())
    alerts = sorted((r.msg_id, r.pos, r.measure, r.value, r.mean, r.stddev) for r in spark.read.parquet(paths.out("alerts")).collect())
    return archived, messages, alerts


def test_feed_health(spark, sf001):
    rejects = {r.msg_id for r in queries.snapshot_rejects(spark, sf001).collect()}
    groups, seen = collections.defaultdict(lambda: [0, 0, 0, 0, None]), set()
    for msg_id, key, value, received in table(sf001, "feed_polls"):
        time = time_of(value.split("~")[0]) if "~" in value else None
        group = groups[key.rpartition(";")[0] if ";" in key else key, time and time.replace(minute=0, second=0)]
        group[0] += 1
        group[1] += (key, value) in seen
        group[2] += msg_id in rejects
        group[3] += msg_id not in rejects and not json.loads(value.split("~", 1)[1])["markers"]
        if time:
            delay = (received - time).total_seconds()
            group[4] = delay if group[4] is None else max(delay, group[4])
        seen.add((key, value))
    found = {(r.feed, r.hour): [r.messages, r.repeated, r.rejected, r.empty, r.max_delay_s] for r in queries.feed_health_report(spark, sf001).collect()}
    assert found == dict(groups)


def test_feed_health_of_odd_messages(spark, scratch):
    t = dt.datetime(2026, 4, 13, 7, 0, 1, 500000)
    rows = [(1, "u;x;k", "2026-04-13 06:59:59~{\"markers\":[]}", t), (2, "u;x;k", "2026-04-13 06:59:59~{\"markers\":[]}", t), (3, "u;x;k", "no time~{}", t),
            (4, "no feed", "nothing", t), (5, "u;x;z", "2026-04-13 06:00:00~{bad", t - dt.timedelta(hours=2))]
    spark.createDataFrame(rows, FEED_POLLS).write.parquet(f"{scratch}/feed_polls.parquet")
    found = {tuple(r) for r in queries.feed_health_report(spark, scratch).collect()}
    hour = dt.datetime(2026, 4, 13, 6)
    assert found == {("u;x", hour, 3, 1, 1, 2, 2.5), ("u;x", None, 1, 0, 1, 0, None), ("no feed", None, 1, 0, 1, 0, None)}
