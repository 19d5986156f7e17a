"""Reproducible shuffle into shards: a keyed permutation of global row numbers.

A Feistel network permutes the smallest domain of 4^h numbers that holds all
rows; numbers that fall outside are permuted again until they fall inside
(cycle walking). Row ``r`` then goes to shard ``p(r) % shards`` and slot
``p(r) // shards``. Both can be computed for any row without a lookup, and
``rows_at`` turns a shard and slot back into the row number.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from citypulse.llm.tables import free_name, row_numbers

ROUNDS = 6


class RowPermutation:
    """A permutation of 0 .. n-1 fixed by ``seed``."""

    def __init__(self, n: int, seed: int = 0):
        self.n = n
        self.half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
        self.mask = np.uint64((1 << self.half) - 1)
        self.keys = np.random.default_rng(seed).integers(0, 2**63, ROUNDS, dtype=np.uint64)

    def _mixed(self, x: np.ndarray, key: np.uint64) -> np.ndarray:
        x = (x + key) * np.uint64(0x9E3779B97F4A7C15)
        x ^= x >> np.uint64(29)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        return (x ^ (x >> np.uint64(32))) & self.mask

    def _once(self, x: np.ndarray, back: bool) -> np.ndarray:
        left, right = x >> np.uint64(self.half), x & self.mask
        for key in self.keys[::-1] if back else self.keys:
            if back:
                left, right = right ^ self._mixed(left, key), left
            else:
                left, right = right, left ^ self._mixed(right, key)
        return (left << np.uint64(self.half)) | right

    def _walk(self, rows, back: bool) -> np.ndarray:
        out = self._once(np.asarray(rows, dtype=np.uint64), back)
        while (outside := out >= self.n).any():
            out[outside] = self._once(out[outside], back)
        return out.astype(np.int64)

    def positions(self, rows) -> np.ndarray:
        return self._walk(rows, back=False)

    def rows(self, positions) -> np.ndarray:
        return self._walk(positions, back=True)

    def rows_at(self, shard, slot, shards: int) -> np.ndarray:
        """The row numbers that lie at these shards and slots."""
        return self.rows(np.asarray(slot) * shards + np.asarray(shard))


def shard_rows(df: DataFrame, order: list[str], shards: int = 16, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 .. shards-1) and ``slot`` (gapless from 0 in each shard) to every row.

    The rows are numbered in the order of the columns ``order``, nulls first,
    which must tell rows apart for the result to be reproducible; rows equal
    in them may swap places. Only these columns are sorted: whole rows move once,
    to meet their numbers. Shard sizes differ by one row at most. An empty
    table gives an empty result. Columns named ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in df.columns if c not in ("shard", "slot")]
    key, first, place = (free_name(df, name) for name in ("_key", "_first", "_place"))
    kind = T.StructType([T.StructField(c, df.schema[c].dataType) for c in order])  # as it is read back, or the join would move the rows twice
    keyed = df.withColumn(key, F.struct(*order).cast(kind))
    numbered, total = row_numbers(keyed.select(key), [key], "row-numbers", first)
    permutation = RowPermutation(total, seed)

    @F.pandas_udf("long")
    def position(rows: pd.Series) -> pd.Series:
        return pd.Series(permutation.positions(rows.to_numpy()))

    same_key = Window.partitionBy(key).orderBy(key)
    firsts = numbered.groupBy(key).agg(F.min(first).alias(first)).hint("merge")  # a broadcast would leave the rows to be moved again for their places
    placed = keyed.join(firsts, key) \
        .withColumn(place, position(F.col(first) + F.row_number().over(same_key) - 1))
    return placed.select(*kept, (F.col(place) % shards).cast("int").alias("shard"), F.expr(f"`{place}` div {shards}").alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=N`` for each shard, the rows of each file in slot order.

    Every task writes its rows to all shards, so that no row has to move again.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
