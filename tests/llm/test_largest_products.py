"""Largest inner products against a comparison of every query with every vector."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from flumen.llm import largest_products as search
from flumen.llm.largest_products import largest_products, nearest_embeddings


def brute_force(rows, is_query, k):
    """Every query row against all other rows."""
    found = []
    width = max((len(v) for _, v in rows), default=0)
    whole = [(i, list(v) + [0] * (width - len(v))) for i, v in rows]
    for n, (query, a) in enumerate(whole):
        if is_query(query):
            scores = [(-sum(map(int.__mul__, a, b)), i is None, i or 0) for m, (i, b) in enumerate(whole) if m != n]
            found += [(query, rank, None if missing else i, -s) for rank, (s, missing, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found, key=str)


def vectors_of(kind: str) -> list:
    draw = np.random.default_rng(7)
    if kind == "unequal lengths":  # a few long vectors, many short ones
        return [(i, [int(x) for x in draw.normal(0, 2000 / (1 + i % 97), 12)]) for i in range(3000)]
    if kind == "ties":
        return [(i, [int(x) for x in draw.integers(-1, 2, 4)]) for i in range(2000)]
    if kind == "one vector in a third of the rows":
        return [(i, [5, -3, 2] if i % 3 == 0 else [int(x) for x in draw.integers(-9, 9, 3)]) for i in range(1500)]
    if kind == "few":
        return [(0, [1, 2]), (100, [3, 4]), (7, [0, 0])]
    if kind == "odd rows":
        return [(0, [3, 1]), (0, [3, 1]), (100, [2]), (100, []), (None, [9, 9]), (5, [1, 1, 4]), (6, [-1, -1]), (-100, [3, 1])]
    return []


@pytest.mark.parametrize("kind", ["unequal lengths", "ties", "one vector in a third of the rows", "few", "odd rows", "none"])
def test_same_as_comparing_all(spark, monkeypatch, kind):
    monkeypatch.setattr(search, "QUERY_NUMBERS", 100)  # several blocks of queries
    rows = vectors_of(kind)
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>").repartition(5).withColumn("score", F.lit("x"))
    got = largest_products(df, F.col("vec_id") % 100 == 0, 10)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, lambda i: i is not None and i % 100 == 0, 10)


def test_null_and_unfinished_vectors_take_no_part(spark, tmp_path):
    good = {0: [0.5, -0.25], 1: [0.1, 0.7], 200: [-0.3, 0.0]}
    rows = [*good.items(), (2, None), (3, [0.1, None]), (100, [math.nan, 1.0]), (4, [math.inf, 1.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in good.items()]
    assert sorted(map(tuple, nearest_embeddings(spark, str(tmp_path)).collect()), key=str) == brute_force(whole, lambda i: i % 100 == 0, 10)


def test_stored_embeddings(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/embeddings.parquet").collect()
    whole = [(r["vec_id"], [math.floor(1024 * x) for x in r["embedding"]]) for r in rows]
    assert sorted(map(tuple, nearest_embeddings(spark, sf001).collect()), key=str) == brute_force(whole, lambda i: i % 100 == 0, 10)
