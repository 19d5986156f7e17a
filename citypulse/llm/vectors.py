"""Vectors in blocks: what both vector searches share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame) -> DataFrame:
    """(vec_id, embedding) as doubles, without null vectors and those that hold null or non-finite components.

    Only vectors of the most common length can be multiplied with each other; others are left out too.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")) \
        .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (common["n"] if common else 0))


def in_blocks(rows: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each value of ``keys``, a bounded group of vectors: (keys, ids, matrix)."""
    def packed(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id", kind="stable")
        return pd.DataFrame([(*key, group["vec_id"].to_numpy(np.int64).tobytes(), np.stack(group["embedding"]).astype(np.float64).tobytes())],
                            columns=[*keys, "ids", "matrix"])

    types = dict(rows.dtypes)
    return rows.groupBy(*keys).applyInPandas(packed, ", ".join(f"{k} {types[k]}" for k in keys) + ", ids binary, matrix binary")


def opened(ids: bytes, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, dtype=np.int64)
    return ids, np.frombuffer(matrix, dtype=np.float64).reshape(len(ids), -1)


#: Queries whose best results a task holds before it passes them on, about 500 bytes each.
HELD_QUERIES = 100_000


def _rows(found: list[tuple[int, np.ndarray, np.ndarray]]) -> pd.DataFrame:
    return pd.DataFrame({"query_id": np.repeat([q for q, _, _ in found], [len(v) for _, v, _ in found]),
                         "vec_id": np.concatenate([v for _, v, _ in found]), "score": np.concatenate([s for _, _, s in found])})


def search_blocks(pairs: DataFrame, search: Callable, score: str, k: int | None = None) -> DataFrame:
    """Run ``search(row)`` on rows that hold a block of queries and one of candidates; it yields (query_id, vec_ids, scores).

    With ``k``, a task merges what it finds for a query in all its blocks and passes only the ``k`` best on.
    """
    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for row in (row for batch in batches for row in batch.itertuples(index=False)):
            found = list(search(row))
            if k is None:
                if found:
                    yield _rows(found)
                continue
            for query_id, ids, scores in found:
                if query_id in held:
                    ids, scores = np.concatenate([held[query_id][0], ids]), np.concatenate([held[query_id][1], scores])
                    highest = np.argsort(-scores, kind="stable")
                    ids, first = np.unique(ids[highest], return_index=True)
                    scores = scores[highest][first]
                    best = np.lexsort((ids, -scores))[:k]
                    ids, scores = ids[best], scores[best]
                held[query_id] = ids, scores
            if len(held) > HELD_QUERIES:
                yield _rows([(q, *best) for q, best in held.items()])
                held.clear()
        if held:
            yield _rows([(q, *best) for q, best in held.items()])

    return pairs.mapInPandas(searched, f"query_id long, vec_id long, score {score}")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest scores of each query, ties to the smaller vec_id."""
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
