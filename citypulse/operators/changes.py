"""Change filter: keep a sensor's marker only when its report changed.

Per sensor title (null titles form one group), in order of
``(request_time, pos, msg_id)``, a marker is kept when it is the first or when
its ``(content, image)`` pair differs null-safely from the previous marker's.
A, A, B, A keeps the first, third and fourth marker, so this is not a
de-duplication. A change of position alone does not count.

The comparison needs each marker's predecessor. A window partitioned by title
alone would send a hot sensor's whole history to one task, so the history is
split by day, a fixed key. Inside a day the predecessor is the row before; a
day's first marker takes the last digest of the title's previous day that has
markers, from a table with one row per title and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER = ("request_time", "pos", "msg_id")


def change_digest() -> F.Column:
    """Fixed-length digest of the (content, image) pair; null parts stay distinct from empty ones."""
    return F.sha2(F.to_json(F.struct(F.col("content"), F.col("image"))), 256)


def drop_unchanged(markers: DataFrame) -> DataFrame:
    """Markers whose (content, image) differs from the same title's previous marker."""
    title = ["_null_title", "_title"]
    staged = markers.withColumns({
        "_null_title": F.col("title").isNull(), "_title": F.coalesce("title", F.lit("")),
        "_day": F.to_date("request_time"), "_digest": change_digest()})
    last_of_day = staged.groupBy(*title, "_day").agg(F.max_by("_digest", F.struct(*ORDER)).alias("_last"))
    day_before = last_of_day.withColumn("_before", F.lag("_last").over(Window.partitionBy(*title).orderBy("_day"))).drop("_last")
    in_day = Window.partitionBy(*title, "_day").orderBy(*ORDER)
    with_previous = staged.withColumn("_previous", F.lag("_digest").over(in_day)).join(day_before, [*title, "_day"])
    previous = F.coalesce("_previous", "_before")
    return with_previous.where(previous.isNull() | (previous != F.col("_digest"))).select(*markers.columns)
