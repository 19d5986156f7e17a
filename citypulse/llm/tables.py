"""Tables in the shared folder, and global row numbers.

Every operator that needs the same rows twice writes them once as Parquet
below the folder in ``spark.checkpoint.dir`` and reads them back, so a lost
executor costs a re-read and never a different result.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.session import new_run_dir, remove_own_path

#: monotonically_increasing_id() holds the partition above this many bits.
_ROW_BITS = 33
#: Tables written by the function that is running, if it clears up after itself.
_OPEN: ContextVar[list[str] | None] = ContextVar("tables", default=None)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once in the shared folder and read it back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    if (tables := _OPEN.get()) is not None:
        tables.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def leaving_only_the_result(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store the DataFrame that ``function`` returns, and then delete all other tables that it has stored."""
    @wraps(function)
    def run(*args, **options) -> DataFrame:
        around, own = _OPEN.get(), []
        _OPEN.set(own)
        try:
            result = stored(function(*args, **options), function.__name__.strip("_"))
            kept = own.pop()
        finally:
            _OPEN.set(around)
            for path in own:
                remove_own_path(SparkSession.active(), path)
        if around is not None:
            around.append(kept)
        return result
    return run


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to be none of the columns."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def row_numbers(df: DataFrame, order: list[str], name: str, column: str = "row_number") -> tuple[DataFrame, int]:
    """Number the rows of ``df`` from 0 in the order of the columns ``order``; also returns their count.

    The rows are sorted by ranges and written, each with its range and its
    place there. Only one total per range comes to the driver, so no task
    handles more than a range. Rows equal in ``order`` are numbered in any order.
    """
    place = F.monotonically_increasing_id()
    ranged = stored(
        df.repartitionByRange(*order).sortWithinPartitions(*order).select(
            "*", F.shiftright(place, _ROW_BITS).cast("int").alias("_range"),
            place.bitwiseAND((1 << _ROW_BITS) - 1).alias("_place")), name)
    before, total = running_totals(ranged, "_range", F.count("*"))
    if not total:
        return ranged.select(*df.columns, F.lit(0).cast("long").alias(column)), 0
    numbered = ranged.join(F.broadcast(before), "_range")
    return numbered.select(*df.columns, (F.col("_before") + F.col("_place")).alias(column)), total


def running_totals(df: DataFrame, part: str, amount) -> tuple[DataFrame, int]:
    """For each value of ``part``, the sum of ``amount`` over all smaller ones, and the whole sum.

    ``part`` numbers the written ranges of a table: the driver sees one row for each.
    """
    rows = df.groupBy(part).agg(amount.alias("n")).orderBy(part).collect()
    before, total = [], 0
    for at, n in rows:
        before.append((at, total))
        total += n
    return df.sparkSession.createDataFrame(before, f"{part} int, _before long"), total
