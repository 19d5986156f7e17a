"""Streaming change filter with per-sensor state kept in the query checkpoint.

Per title (null titles form one group) the state is the last kept marker's
poll time, a SHA-256 digest of its ``(content, image)`` pair (never the text
itself), the number of kept markers and the last kept ``msg_id``. Within a
micro-batch a title's markers are taken in ``(msg_id, pos)`` order, i.e.
arrival order; a marker older than the state's time is dropped as late, and
one whose digest equals the state's is dropped as unchanged. The state lives
in the checkpoint, so a restarted query resumes from it and the kept markers
are the same for any micro-batch split.

The state has one small row per sensor of the fleet, so it is bounded by the
fleet size and never needs eviction.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from citypulse.operators.changes import change_digest

PASS_THROUGH = ("msg_id", "pos", "title", "request_time", "tags", "latitude", "longitude",
                "content", "image", "extra_json", "digest")
OUTPUT_SCHEMA = ("msg_id long, pos int, title string, request_time timestamp, tags string, latitude string, "
                 "longitude string, content string, image string, extra_json string, digest string")
STATE_SCHEMA = "last_time_us long, digest string, kept long, last_msg_id long"

# The state function ships with the job, so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _micros(ts: pd.Series) -> pd.Series:
    """Timestamps as microseconds since the epoch, whatever their pandas resolution."""
    return ts.astype("datetime64[us]").astype("int64") if getattr(ts.dt, "tz", None) is None else \
        ts.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]").astype("int64")


def keep_changed(key, batches, state):
    """applyInPandasWithState function: yield the group's kept markers and update its state."""
    pdf = pd.concat(list(batches), ignore_index=True)
    if pdf.empty:
        return
    pdf = pdf.sort_values(["msg_id", "pos"], kind="stable").reset_index(drop=True)
    if state.exists:
        last_us, digest, kept, last_msg = state.get
        has_state = True
    else:
        last_us, digest, kept, last_msg = None, None, 0, None
        has_state = False
    times = _micros(pdf["request_time"]).tolist()
    keep = []
    for i, (t, d, m) in enumerate(zip(times, pdf["digest"].tolist(), pdf["msg_id"].tolist())):
        if has_state and t < last_us:
            continue
        if has_state and d == digest:
            continue
        keep.append(i)
        last_us, digest, kept, last_msg, has_state = t, d, kept + 1, m, True
    state.update((int(last_us), digest, int(kept), int(last_msg)))
    if keep:
        yield pdf.iloc[keep]


def stream_drop_unchanged(markers: DataFrame) -> DataFrame:
    """Kept markers of a marker stream; carries tags, position, extra (as JSON) and the digest."""
    staged = markers.select(
        "msg_id", "pos", "title", "request_time", "tags", "latitude", "longitude", "content", "image",
        F.to_json("extra").alias("extra_json"), change_digest().alias("digest"))
    return staged.groupBy("title").applyInPandasWithState(
        keep_changed, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def restore_extra(kept: DataFrame) -> DataFrame:
    return kept.withColumn("extra", F.from_json("extra_json", "map<string,string>")).drop("extra_json")
