"""Exact search for the vectors with the highest inner product, by the threshold algorithm.

Every dimension of a block of vectors becomes a sorted list.  The lists are read from
the end that suits the sign of the query; vectors met in any list are scored in
full.  What no list has shown yet cannot score more than the sum over the current
list positions, so a query stops as soon as that bound is below its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeaudit.llm.staging import table

TOP = 5
SCALE = 256
QUERIES_AT_ONCE = 4_096  # query vectors sent to the tasks together
FIRST_DEPTH = 32         # list entries read before the bound is checked again; doubles each time


def matrices(vectors: pa.ListArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Row numbers and floor(256 x) values of all-finite vectors, by number of dimensions."""
    found: dict[int, list[tuple[int, np.ndarray]]] = {}
    for row, vector in enumerate(vectors):
        if vector.is_valid:
            values = vector.values.to_numpy(zero_copy_only=False).astype(float)  # null components become NaN
            if len(values) and np.isfinite(values).all():
                found.setdefault(len(values), []).append((row, values))
    return {n: (np.array([r for r, _ in rows]), np.floor(SCALE * np.stack([v for _, v in rows])))
            for n, rows in found.items()}


class Best:
    """The ``top`` highest scores of every query so far; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, top: int):
        self.ids, self.top = ids, top
        self.query = np.zeros(0, np.int64)
        self.id, self.score = np.zeros(0, np.int64), np.zeros(0)
        self.least = np.full(len(ids), -np.inf)

    def add(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in a table of scores, one row per query of ``queries``, one column per id."""
        at, column = np.nonzero(scores >= self.least[queries, None])
        own = self.ids[queries[at]] == ids[column]
        at, column = at[~own], column[~own]
        query = np.concatenate([self.query, queries[at]])
        score, found = np.concatenate([self.score, scores[at, column]]), np.concatenate([self.id, ids[column]])
        order = np.lexsort((found, -score, query))
        query, score, found = query[order], score[order], found[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.top
        self.query, self.score, self.id = query[kept], score[kept], found[kept]
        full = rank == self.top - 1
        self.least[query[full]] = score[full]


def search(best: Best, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
    """Run the threshold algorithm for ``queries`` (their numbers: ``rows``) over one block of vectors."""
    order = np.argsort(vectors, axis=0, kind="stable")
    lists = np.take_along_axis(vectors, order, axis=0)
    up, down = queries.clip(min=0), queries.clip(max=0)
    count, depth, step = len(vectors), 0, FIRST_DEPTH
    seen = np.zeros(count, bool)
    while depth < count:
        bound = up @ lists[count - 1 - depth] + down @ lists[depth]
        going = np.flatnonzero(bound >= best.least[rows])
        if not len(going):
            return
        reach = min(count, depth + step)
        fresh = np.zeros(count, bool)
        fresh[order[depth:reach]] = fresh[order[count - reach:count - depth]] = True
        fresh = np.flatnonzero(fresh & ~seen)
        seen[fresh] = True
        for at in range(0, len(going), 512):
            some = going[at:at + 512]
            best.add(rows[some], ids[fresh], queries[some] @ vectors[fresh].T)
        depth, step = reach, 2 * step


def top_inner_products(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``top`` rows of ``vectors`` for every row where ``is_query``.

    Scores are inner products of floor(256 x) values, exact below 2**53.  A row with
    the query's own id is no candidate.  Vectors that are null, empty or hold a null or
    non-finite component take no part; vectors only meet others of as many dimensions.
    Queries are searched in blocks, each against all rows; a task hands on at most
    ``top`` rows per query.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("v"))
    found = spark.createDataFrame([], "query long, query_id long, vec_id long, score long")

    def blocks() -> Iterator[list]:
        held: list = []
        for row in rows.filter(is_query).toLocalIterator():
            held.append(row)
            if len(held) == QUERIES_AT_ONCE:
                yield held
                held = []
        if held:
            yield held

    for number, block in enumerate(blocks()):
        ids = np.array([r["vec_id"] for r in block], np.int64)
        sent = spark.sparkContext.broadcast((ids, matrices(pa.array([r["v"] for r in block], pa.list_(pa.float64())))))

        def run(batches: Iterator[pa.RecordBatch], sent=sent, first=number * QUERIES_AT_ONCE) -> Iterator[pa.RecordBatch]:
            ids, queries = sent.value
            best = Best(ids, top)
            for batch in batches:
                own = batch["vec_id"].to_numpy(zero_copy_only=False)
                for size, (at, values) in matrices(batch["v"]).items():
                    if size in queries:
                        search(best, queries[size][1], queries[size][0], own[at], values)
            yield pa.record_batch({"query": best.query + first, "query_id": ids[best.query], "vec_id": best.id,
                                   "score": best.score.astype(np.int64)})

        found = found.union(rows.filter("vec_id IS NOT NULL").mapInArrow(run, found.schema))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector among the whole ``embeddings`` table."""
    return top_inner_products(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
