"""Vector searches against all products."""

import numpy as np
from pyspark.sql import functions as F

from citypulse.llm import inner_products, vector_neighbours

SCHEMA = "vec_id long, embedding array<float>, rank int"


def made_up_vectors():
    random = np.random.default_rng(4)
    vectors = random.standard_normal((600, 8)).astype(np.float32) * random.uniform(0.2, 2, (600, 1)).astype(np.float32)
    vectors[100:140] = vectors[100]  # ties
    return vectors


def table(spark):
    odd = [(900, None), (901, []), (902, [None] * 8), (903, [float("nan")] * 8), (904, [float("inf")] * 8), (905, [1.0, 2.0])]
    return spark.createDataFrame([(i, v, 1) for i, v in [*enumerate(made_up_vectors().tolist()), *odd]], SCHEMA)


def best(vectors, query, k):
    scores = vectors @ vectors[query]
    order = [i for i in np.lexsort((np.arange(len(vectors)), -scores)) if i != query][:k]
    return [(int(i), scores[i]) for i in order]


def found(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_largest_products_are_exact(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "BUCKET", 64)
    whole = np.floor(256 * made_up_vectors().astype(float))
    rows = found(inner_products.largest_products(table(spark), F.col("vec_id") % 50 == 0).collect())
    assert rows == {q: best(whole, q, 5) for q in range(0, 600, 50)}
    assert inner_products.largest_products(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_nearest_vectors_reach_the_recall(spark, monkeypatch):
    monkeypatch.setattr(vector_neighbours, "BLOCK", 32)
    rows = found(vector_neighbours.nearest_vectors(table(spark), F.col("vec_id") % 20 == 0).collect())
    true = {q: best(made_up_vectors().astype(float), q, 20) for q in range(0, 600, 20)}
    assert rows.keys() == true.keys()
    hits = sum(len({v for v, _ in rows[q]} & {v for v, _ in true[q]}) for q in true)
    assert hits >= 0.9 * 20 * len(true)
    assert vector_neighbours.nearest_vectors(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_query_blocks_meet_buckets_on_the_executors(spark, monkeypatch):
    for name, value in {"BUCKET": 16, "QUERY_BLOCK": 4, "PARTS": 4}.items():
        monkeypatch.setattr(inner_products, name, value)
    plans, met = [], inner_products._met
    monkeypatch.setattr(inner_products, "_met", lambda *given: plans.append(met(*given)) or plans[-1])
    whole = np.floor(256 * made_up_vectors().astype(float))
    rows = found(inner_products.largest_products(table(spark), F.col("vec_id") % 50 == 0).collect())
    assert rows == {q: best(whole, q, 5) for q in range(0, 600, 50)}
    plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
