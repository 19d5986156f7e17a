"""Approximate nearest neighbours by the largest inner product, along shifted Hilbert curves.

Vectors are projected to a few dimensions in several random ways, each with its
own shift, and every projection is ordered along a Hilbert curve. Spark sorts
the keys by ranges and cuts each order into blocks. A query is compared with
the vectors in its own block and those around it, in every order, and the
exact products of all of them are ranked together.

How many blocks around its own a query has to see depends on the data: few for
vectors that lie in clusters, nearly all for vectors without any structure. It
is measured on a bounded sample of queries, for which all vectors are searched,
and so is the number of orders that reaches these neighbours with the fewest blocks.
One more coordinate makes up for the difference in length, so that the largest
inner product is also the nearest vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citypulse.llm.tables import row_numbers, stored
from citypulse.llm.vectors import in_blocks, opened, ranked, search_blocks, usable_vectors

#: Orders, dimensions of each projection and bits of each coordinate in a key.
ORDERS, DIMENSIONS, BITS = 3, 8, 6
#: Vectors in a block of an order.
BLOCK = 2048
#: Vectors that the projections are scaled by, and queries that the window is measured on.
SCALE_SAMPLE, WINDOW_SAMPLE = 4096, 256
#: Share of the sampled queries' true neighbours that the window must hold.
RECALL = 0.95


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Places on the Hilbert curve of the rows of ``cells``, whole numbers of ``bits`` bits in each column."""
    x = cells.astype(np.int64).T.copy()
    q = 1 << (bits - 1)
    while q > 1:  # undo the turns of the curve, from the largest cubes to the smallest
        low = q - 1
        for axis in range(len(x)):
            turned = (x[axis] & q) > 0
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[axis] ^= swap
        q >>= 1
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips, q = np.zeros(x.shape[1], dtype=np.int64), 1 << (bits - 1)
    while q > 1:
        flips ^= np.where((x[-1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= flips
    key = np.zeros(x.shape[1], dtype=np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


class Curves:
    """The projections and shifts of all orders, scaled by a sample of vectors."""

    def __init__(self, sample: np.ndarray, seed: int = 0):
        random = np.random.default_rng(seed)
        self.longest = float((sample**2).sum(axis=1).max())
        sample = self.lifted(sample)
        self.centre = sample.mean(axis=0)
        self.axes = random.standard_normal((ORDERS, sample.shape[1], DIMENSIONS))
        self.spread = np.maximum(((sample - self.centre) @ self.axes).std(axis=1, keepdims=True), 1e-12)
        self.shifts = random.uniform(-0.5, 0.5, (ORDERS, 1, DIMENSIONS))

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """With one more coordinate that brings all candidates to the length of the longest."""
        return np.column_stack([vectors, np.sqrt(np.maximum(0, self.longest - (vectors**2).sum(axis=1)))])

    def keys(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        """A row of keys for each order."""
        points = np.column_stack([vectors, np.zeros(len(vectors))]) if query else self.lifted(vectors)
        at = ((points - self.centre) @ self.axes / self.spread + self.shifts + 3) / 6
        return np.stack([hilbert_keys(np.clip(cells * (1 << BITS), 0, (1 << BITS) - 1)) for cells in at])


def _best(k: int):
    def search(row) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        ids, vectors = opened(row.ids, row.matrix)
        query_ids, queries = opened(row.query_ids, row.query_matrix)
        for at in range(0, len(queries), 256):
            products = queries[at:at + 256] @ vectors.T
            products[query_ids[at:at + 256, None] == ids] = -np.inf
            least = np.partition(products, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            for query_id, query, scores, enough in zip(query_ids[at:at + 256], queries[at:at + 256], products, least, strict=True):
                near = np.flatnonzero((scores >= enough - 1e-9 * abs(enough) if np.isfinite(enough) else scores > -np.inf) & np.isfinite(scores))
                exact = (vectors[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -exact))[:k]
                yield query_id, ids[near[best]], exact[best]
    return search


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, recall: float = RECALL) -> DataFrame:
    """For each vector that ``is_query`` holds for, the ``k`` others with the largest inner product that are found.

    Returns (query_id, rank, vec_id, score), scores in double precision on the
    original vectors, ties to the smaller vec_id. Zero vectors and unusable
    ones take no part (see ``usable_vectors``); repeated ids count once.
    """
    spark = vectors.sparkSession
    rows = stored(usable_vectors(vectors).where(F.exists("embedding", lambda x: x != 0)), "vectors")
    sample = [r["embedding"] for r in rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SCALE_SAMPLE).collect()]
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    curves = Curves(np.array(sample))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                points = np.stack(batch["embedding"])
                for query, chosen in ((False, np.ones(len(batch), bool)), (True, batch["asks"].to_numpy(bool))):
                    if chosen.any():
                        for order, keys in enumerate(curves.keys(points[chosen], query)):
                            yield pd.DataFrame({"curve": order, "key": keys, "vec_id": batch["vec_id"].to_numpy()[chosen], "asks": query})

    keyed = rows.select("vec_id", "embedding", F.coalesce(is_query, F.lit(False)).alias("asks")) \
        .mapInPandas(placed, "curve int, key long, vec_id long, asks boolean")
    numbered, _ = row_numbers(stored(keyed, "curve-keys"), ["curve", "key", "vec_id", "asks"], "curves")
    blocks = stored(numbered.select("curve", "vec_id", "asks", F.expr(f"row_number div {BLOCK}").alias("block")), "curve-blocks")
    orders, around = _window(rows, blocks, k, recall)

    packed = stored(in_blocks(blocks.where(F.col("curve") < orders).join(rows, "vec_id"), ["curve", "block", "asks"]), "packed-blocks")
    queries = packed.where("asks").select("curve", F.explode(F.sequence(F.col("block") - around, F.col("block") + around)).alias("block"),
                                          F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix"))
    return ranked(search_blocks(packed.where("not asks").join(queries, ["curve", "block"]), _best(k), "double", k), k)


def _window(rows: DataFrame, blocks: DataFrame, k: int, recall: float) -> tuple[int, int]:
    """How many orders to use, and how many blocks to each side a query has to see in them.

    These hold the share ``recall`` of the true neighbours of a sample of queries in at least one of the orders.
    """
    asking = blocks.where("asks").select("vec_id").distinct().orderBy(F.xxhash64("vec_id"), "vec_id").limit(WINDOW_SAMPLE)
    sample = rows.join(asking, "vec_id").dropDuplicates(["vec_id"]).collect()
    if not sample:
        return 1, 0
    query_ids, queries = np.array([r["vec_id"] for r in sample]), np.array([r["embedding"] for r in sample])

    def true_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                scores = queries @ np.stack(batch["embedding"]).T
                scores[query_ids[:, None] == batch["vec_id"].to_numpy()] = -np.inf
                best = np.argsort(-scores, axis=1)[:, :k]
                yield pd.DataFrame({"query_id": np.repeat(query_ids, best.shape[1]), "vec_id": batch["vec_id"].to_numpy()[best].ravel(),
                                    "score": np.take_along_axis(scores, best, axis=1).ravel()})

    true = ranked(rows.mapInPandas(true_neighbours, "query_id long, vec_id long, score double").where("score > double('-infinity')"), k)
    places = blocks.select("curve", "block", "vec_id", "asks")
    apart = true.select("query_id", "vec_id").join(places.where("not asks"), "vec_id").join(
        places.where("asks").select("curve", F.col("vec_id").alias("query_id"), F.col("block").alias("own")), ["query_id", "curve"]) \
        .groupBy("query_id", "vec_id", "curve").agg(F.min(F.abs(F.col("block") - F.col("own"))).alias("apart"))
    found = apart.orderBy("query_id", "vec_id", "curve").select("apart").collect()  # of at most WINDOW_SAMPLE * k neighbours
    if not found:
        return 1, 0
    far = np.minimum.accumulate(np.array([r["apart"] for r in found]).reshape(-1, ORDERS), axis=1)
    windows = np.sort(far, axis=0)[min(len(far) - 1, int(np.ceil(recall * len(far))))]
    whole = blocks.agg(F.max("block")).first()[0] // ORDERS + 1
    orders = min(range(1, ORDERS + 1), key=lambda n: n * min(2 * windows[n - 1] + 1, whole))
    return orders, int(windows[orders - 1])
