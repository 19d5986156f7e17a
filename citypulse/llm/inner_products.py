"""Exact search for the largest inner products, with vectors in buckets of similar length.

A bucket holds the next longest vectors. The bucket of the longest ones gives
every query a first threshold, the score that a vector must reach to matter.
Divided by the lengths of the query and the bucket's longest vector, it is the
cosine that this bucket must reach. Above 1, the bucket has nothing for the
query. A high cosine leaves only a narrow range for the coordinate in which the
query is strongest, and only vectors in it are multiplied; with a low cosine,
the vectors that are long enough are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.tables import row_numbers, stored
from citypulse.llm.vectors import in_blocks, opened, ranked, search_blocks, usable_vectors

#: Vectors in a bucket, and queries in a block.
BUCKET, QUERY_BLOCK = 4096, 1024
#: Query blocks are sent once to this many buckets together, as long as enough parts are left for all cores.
TOGETHER, PARTS = 16, 64
#: From this local cosine on, coordinates are compared before products are made.
COORDINATE_COSINE = 0.6
#: Allowance for rounding in bounds; products themselves are exact.
_SLACK = 1e-9


def _candidates(query: np.ndarray, length: float, threshold: float, unit: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Places of the bucket's vectors whose product with the query can reach ``threshold``."""
    if not np.isfinite(threshold) or threshold <= 0 or length == 0:
        return np.arange(len(lengths))
    cosine = threshold / (length * lengths.max()) if lengths.max() else np.inf
    if cosine > 1 + _SLACK:
        return np.zeros(0, dtype=np.int64)
    long_enough = length * lengths >= threshold * (1 - _SLACK)
    if cosine >= COORDINATE_COSINE:
        focus = int(np.abs(query).argmax())
        at = query[focus] / length
        spread = np.sqrt(max(0.0, (1 - min(cosine, 1.0) ** 2) * (1 - at**2)))
        long_enough &= np.abs(unit[:, focus] - at * np.clip(cosine, None, 1)) <= spread + (1 - min(cosine, 1.0)) * abs(at) + 1e-6
    return np.flatnonzero(long_enough)


def _products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer products: in doubles where no sum can leave their 53 bits, else in 64-bit integers."""
    if len(vectors) and np.abs(vectors).max() * np.abs(query).max() * len(query) >= 2**53:
        return vectors.astype(np.int64) @ query.astype(np.int64)
    return (vectors @ query).astype(np.int64)


def _search(k: int):
    def search(row) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        ids, vectors = opened(row.ids, row.matrix)
        query_ids, queries = opened(row.query_ids, row.query_matrix)
        queries, thresholds = queries[:, :-1], queries[:, -1]
        lengths = np.linalg.norm(vectors, axis=1)
        unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        for query_id, query, length, threshold in zip(query_ids, queries, np.linalg.norm(queries, axis=1), thresholds, strict=True):
            at = _candidates(query, length, threshold, unit, lengths)
            at = at[ids[at] != query_id]
            scores = _products(vectors[at], query)
            if len(scores) > k:
                enough = scores >= np.partition(scores, -k)[-k]
                at, scores = at[enough], scores[enough]
            best = np.lexsort((ids[at], -scores))[:k]
            yield query_id, ids[at[best]], scores[best]
    return search


def largest_products(vectors: DataFrame, is_query, k: int = 5, scale: int = 256) -> DataFrame:
    """For each vector that ``is_query`` holds for, the ``k`` others with the largest integer inner product.

    Components are turned into ``floor(scale * x)`` first; those beyond 2^53
    are cut to it. Returns (query_id, rank, vec_id, score), ties to the smaller
    vec_id, and fewer than ``k`` rows where there are fewer vectors. Unusable
    vectors take no part (see ``usable_vectors``). Repeated ids count once, with their best score.
    """
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-2.0**53), F.least(F.lit(2.0**53), F.floor(x * scale).cast("double"))))
    rows = usable_vectors(vectors).select("vec_id", whole.alias("embedding"))
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    numbered, total = row_numbers(rows.withColumn("shortness", -squares), ["shortness", "vec_id"], "by-length")
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    buckets = stored(in_blocks(numbered.select("vec_id", "embedding", F.expr(f"row_number div {BUCKET}").alias("bucket")), ["bucket"]), "buckets")

    queries = rows.where(is_query)
    queries = queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(queries.count() // QUERY_BLOCK + 1)))
    first = _query_blocks(queries.withColumn("threshold", F.lit(float("-inf")))).crossJoin(F.broadcast(buckets.where("bucket = 0")))
    found = stored(search_blocks(first, _search(k), "long"), "first-products")
    kth = found.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).cast("double").alias("threshold"))
    known = queries.join(kth.hint("merge"), F.col("vec_id") == F.col("query_id"), "left").withColumn("threshold", F.coalesce("threshold", F.lit(float("-inf"))))
    last = (total - 1) // BUCKET
    if last:
        found = found.union(search_blocks(_met(buckets.where("bucket > 0"), known, last), _search(k), "long", k))
    return ranked(found, k)


def _query_blocks(queries: DataFrame) -> DataFrame:
    """(query_ids, query_matrix) for each block; a query's threshold follows its components."""
    blocks = in_blocks(queries.select("vec_id", "block", F.concat("embedding", F.array("threshold")).alias("embedding")), ["block"])
    return blocks.select(F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"))


def _met(buckets: DataFrame, queries: DataFrame, last: int) -> DataFrame:
    """Each bucket, up to number ``last``, with each block of queries.

    The copies of the blocks are many times larger than the planner expects. A
    merge join keeps both sides on the executors, and a task holds only the
    buckets of one part while the blocks pass by.
    """
    together = max(1, min(TOGETHER, last // PARTS))
    sent = _query_blocks(queries).select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last // together).cast("long"))).alias("part"))
    return sent.join(buckets.withColumn("part", F.expr(f"bucket div {together}")).hint("merge"), "part")
