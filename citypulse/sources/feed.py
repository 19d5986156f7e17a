"""Feed poll messages: ``<yyyy-MM-dd HH:mm:ss>~{"markers":[...]}``.

One message holds the state of the whole fleet at one poll. Parsing splits at
the first ``~`` only (a ``~`` inside the payload is kept) and reads the
payload in one JSON pass. Messages that cannot be parsed are kept apart with
a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.functions.values import poll_time
from citypulse.sources.archive import STRICT_JSON, is_one_object, parse_once
from citypulse.sources.tables import FEED_POLLS

MARKER_KEYS = ("title", "tags", "latitude", "longitude", "content", "image")


def parse_messages(polls: DataFrame) -> DataFrame:
    """Add ``request_time``, ``_markers`` (array of key -> text maps) and ``reason``.

    ``reason`` is null for a usable message, else the first failing check:
    ``no_separator``, ``bad_time``, ``bad_json`` (payload not one complete
    JSON object) or ``no_markers`` (no ``markers`` array).
    """
    value = F.col("value")
    sep = F.instr(value, "~")
    time_text = F.when(sep > 0, F.substring(value, F.lit(1), sep - 1))
    payload = F.when(sep > 0, F.expr("substring(value, instr(value, '~') + 1)"))
    doc = F.when(payload.rlike(r"\}\s*$") & is_one_object(payload), F.from_json(payload, "map<string,variant>", STRICT_JSON))
    staged = polls.select("*", *parse_once(poll_time(time_text).alias("request_time"), doc.alias("_doc")))
    markers_v = F.col("_doc")["markers"]
    is_array = F.coalesce(F.schema_of_variant(markers_v).startswith("ARRAY"), F.lit(False))
    elements = F.try_variant_get(markers_v, "$", "array<variant>")
    as_maps = F.transform(elements, lambda e: F.try_variant_get(e, "$", "map<string,string>"))
    reason = (F.when(sep == 0, F.lit("no_separator"))
              .when(F.col("request_time").isNull(), F.lit("bad_time"))
              .when(F.col("_doc").isNull(), F.lit("bad_json"))
              .when(~is_array, F.lit("no_markers")))
    return staged.select(*polls.columns, "request_time",
                         F.when(reason.isNull(), as_maps).alias("_markers"), reason.alias("reason")).drop("_doc")


def explode_markers(parsed: DataFrame, keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """One row per marker of the usable messages, with its 0-based position."""
    good = parsed.where(F.col("reason").isNull())
    exploded = good.select(*keep, "request_time", F.posexplode("_markers").alias("pos", "_m"))
    m = F.coalesce(F.col("_m"), F.create_map().cast("map<string,string>"))
    fixed = F.array(*[F.lit(k) for k in MARKER_KEYS])
    return exploded.select(
        *keep, F.col("pos").cast("int").alias("pos"), "request_time",
        *[m[k].alias(k) for k in MARKER_KEYS],
        F.map_filter(m, lambda k, v: ~F.array_contains(fixed, k)).alias("extra"))


def snapshot_explode(polls: DataFrame) -> DataFrame:
    """Markers of every parseable poll message: msg_id, pos, request_time, keys and extra."""
    return explode_markers(parse_messages(polls))


def snapshot_rejects(polls: DataFrame) -> DataFrame:
    """Poll messages that cannot be parsed into markers, with the reason."""
    return parse_messages(polls).where(F.col("reason").isNotNull()).select("msg_id", "msg_key", "reason")


def feed_health(polls: DataFrame) -> DataFrame:
    """Per feed and hour of the poll time: messages, repeats, rejects, empty ones and the largest delay in seconds.

    The feed is the message key up to its last ``;``. Messages without a valid
    poll time form one group per feed, with a null hour. Repeats are counted
    from one row per distinct message, of which only a digest is shuffled.
    """
    feed = F.when(F.col("msg_key").contains(";"), F.regexp_extract("msg_key", "(?s)\\A(.*);", 1)).otherwise(F.col("msg_key"))
    delay = (F.unix_micros("received_at") - F.unix_micros("request_time")) / 1e6
    messages = parse_messages(polls).select(
        "msg_key", F.sha2("value", 256).alias("digest"), feed.alias("feed"), F.date_trunc("hour", "request_time").alias("hour"), delay.alias("delay"),
        F.col("reason").isNotNull().cast("int").alias("rejected"), F.coalesce(F.size("_markers") == 0, F.lit(False)).cast("int").alias("empty"))
    distinct = messages.groupBy("feed", "hour", "msg_key", "digest").agg(
        F.count("*").alias("n"), F.sum("rejected").alias("rejected"), F.sum("empty").alias("empty"), F.max("delay").alias("delay"))
    return distinct.groupBy("feed", "hour").agg(
        F.sum("n").alias("messages"), F.sum(F.col("n") - 1).alias("repeated"), F.sum("rejected").alias("rejected"),
        F.sum("empty").alias("empty"), F.max("delay").alias("max_delay_s"))


def read_polls_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """snapshot_stream: poll messages from a Parquet folder as a stream, declared schema.

    The file source records processed files in the query checkpoint, so a
    restart resumes after the last processed batch. On a broker, read
    ``format("kafka")`` and cast ``value`` to a string instead.
    """
    reader = spark.readStream.schema(FEED_POLLS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
