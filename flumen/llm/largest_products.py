"""Exact search for the vectors with the largest inner products.

Vectors are looked at by descending length. A query and a vector can't score
more than the product of their lengths, so short vectors are left out without a
look at them. For the others the vectors are rotated along their principal
directions, which puts most of each length into the first coordinates: after a
part of the coordinates, the sum so far plus the product of what is left of both
lengths (Cauchy-Schwarz) is the most that the score can still become. Whatever
could reach a query's k best is scored exactly, in whole numbers.

Queries go to all tasks in blocks of bounded size; vectors stay where they are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flumen.llm.common import checkpointed, read_table

NEIGHBOURS = 10
SCALE = 1024
#: Numbers in a block of queries, which is what every task receives at once.
QUERY_NUMBERS = 1 << 20
#: Longest vectors that give every query its first limit.
LONGEST = 4_096
#: Scores that a task holds at once.
SCORES = 1 << 22
#: Steps in which the coordinates are added up.
PARTS = 4
#: Share of two lengths' product by which sums of fractions may be off.
ROUNDING = 1e-9
#: Stands for a missing id, which comes last among ties.
NO_ID = (1 << 63) - 1

_FOUND = "query_row long, query_id long, vec_id long, score long"


def _matrix(vectors: pd.Series | list, width: int) -> np.ndarray:
    """One row for each vector, shorter ones filled up with zeros."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors, strict=True):
        row[: len(vector)] = vector
    return rows


def _squares(width: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch["vector"], width).astype(float)
            total += rows.T @ rows
        i, j = np.indices(total.shape)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "total": total.ravel()})

    return added


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all vectors below one another, longest direction first."""
    parts = vectors.select("vector").mapInPandas(_squares(width), "i int, j int, total double")
    squares = np.zeros((width, width))
    for r in parts.groupBy("i", "j").agg(F.sum("total").alias("total")).collect():
        squares[r["i"], r["j"]] = r["total"]
    return np.linalg.eigh(squares)[1][:, ::-1]


class _Block:
    """A block of queries with what every task needs to know about them."""

    def __init__(self, rows: list, rotation: np.ndarray):
        self.row = np.array([r["row"] for r in rows], np.int64)
        self.id = np.array([r["vec_id"] for r in rows], np.int64)
        self.rotation = rotation
        self.whole = _matrix([r["vector"] for r in rows], len(rotation))
        self.limit = np.full(len(rows), -np.inf)

    def search(self, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """Finds the k best of the vectors that a task reads, longest first."""

        def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            width = len(self.rotation)
            ends = np.linspace(0, width, PARTS + 1).astype(int)
            turned = self.whole @ self.rotation
            rest = _rests(turned, ends)
            limit, most, size = self.limit.copy(), max(SCORES // len(self.row), k + 1), k + 1
            best = pd.DataFrame({c: np.array([], np.int64) for c in ("query", "vec_id", "score")})
            for batch in batches:
                at = 0
                while at < len(batch):
                    block = batch.iloc[at : at + size]
                    at, size = at + size, min(2 * size, most)
                    whole = _matrix(block["vector"], width)
                    length = np.linalg.norm(whole.astype(float), axis=1)
                    near = np.flatnonzero(rest[0] * length.max() * (1 + ROUNDING) >= limit)
                    query, vector = _reaching(turned[near], rest[:, near], limit[near], whole @ self.rotation, ends)
                    query = near[query]
                    score = np.concatenate(
                        [np.einsum("ij,ij->i", self.whole[query[i : i + 65_536]], whole[vector[i : i + 65_536]]) for i in range(0, len(query), 65_536)] or [np.array([], np.int64)]
                    )
                    found = pd.DataFrame({"query": query, "vec_id": block["vec_id"].to_numpy()[vector], "score": score})
                    found = found[(self.row[query] != block["row"].to_numpy()[vector]) & (score >= limit[query])]
                    if len(found):
                        best = pd.concat([best, found]).sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
                        best = best[best.groupby("query").cumcount() < k]
                        last = best[best.groupby("query").cumcount() == k - 1]
                        limit[last["query"]] = last["score"]
            query = best["query"].to_numpy()
            yield pd.DataFrame({"query_row": self.row[query], "query_id": self.id[query], "vec_id": best["vec_id"], "score": best["score"]})

        return searched


def _rests(turned: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """What is left of each vector's length from each end on."""
    return np.stack([np.linalg.norm(turned[:, e:], axis=1) for e in ends])


def _reaching(queries: np.ndarray, rest: np.ndarray, limit: np.ndarray, vectors: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of queries and vectors whose product may reach the query's limit."""
    left = _rests(vectors, ends)
    slack = ROUNDING * np.outer(rest[0], left[0]) + ROUNDING
    places, sums = np.arange(len(vectors)), np.zeros((len(queries), len(vectors)))
    for part, (start, end) in enumerate(zip(ends, ends[1:]), 1):
        sums += queries[:, start:end] @ vectors[places, start:end].T
        reaches = sums + np.outer(rest[part], left[part, places]) + slack[:, places] >= limit[:, None]
        alive = reaches.any(axis=0)
        places, sums, reaches = places[alive], sums[:, alive], reaches[:, alive]
    query, vector = np.nonzero(reaches)
    return query, places[vector]


def largest_products(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The k vectors with the largest inner product for each query.

    ``vectors`` has vec_id and vector, an array of whole numbers; rows for which
    ``is_query`` holds are queries, compared with every row but themselves.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    vec_id, missing ids last. A query with fewer partners has fewer rows.

    Null vectors and those that hold null take no part. Vectors of different
    lengths are compared as if filled up with zeros. Repeated rows are rows of
    their own: each is a partner of the other, and each gets its own result if
    it is a query. Scores must fit in 64 bits. Other columns are ignored.
    """
    rows = vectors.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    rows = rows.select(
        F.monotonically_increasing_id().alias("row"),
        F.coalesce("vec_id", F.lit(NO_ID)).alias("vec_id"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.col("vector").cast("array<long>").alias("vector"),
        F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x.cast("double")).alias("square"),
    )
    rows = checkpointed(rows.repartitionByRange(F.desc("square"), "row").sortWithinPartitions(F.desc("square"), "row"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    rotation = _rotation(rows, width)
    longest = checkpointed(rows.orderBy(F.desc("square"), "row").limit(LONGEST))
    queries = rows.where("is_query").select("row", "vec_id", "vector").toLocalIterator()
    found = rows.sparkSession.createDataFrame([], _FOUND)
    while block := list(islice(queries, max(1, QUERY_NUMBERS // max(width, 1)))):
        block = _Block(block, rotation)
        first = longest.mapInPandas(block.search(k), _FOUND).groupBy("query_row").agg(F.min("score").alias("limit"), F.count("*").alias("n"))
        limits = {r["query_row"]: r["limit"] for r in first.where(F.col("n") == k).collect()}
        block.limit = np.array([limits.get(row, -np.inf) for row in block.row.tolist()])
        found = found.unionByName(rows.mapInPandas(block.search(k), _FOUND))
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    known = [F.when(F.col(c) != NO_ID, F.col(c)).alias(c) for c in ("query_id", "vec_id")]
    return best.select(known[0], "rank", known[1], "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every hundredth stored embedding, the ten others with the largest inner product in units of 1/1024."""
    rows = read_table(spark, base_dir, "embeddings")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = rows.where(F.col("embedding").isNotNull() & finite).select("vec_id", F.transform("embedding", lambda x: F.floor(SCALE * x.cast("double"))).alias("vector"))
    return largest_products(vectors, F.col("vec_id") % 100 == 0)
