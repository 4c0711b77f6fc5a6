"""Exact nearest vectors by inner product, with the threshold algorithm.

Each block of candidates keeps one sorted list per dimension.  A query reads all
lists in step from the end that favours it and scores the rows it meets; no row
still unread can score above the sum of the current list entries, so reading
stops once that sum is below the k-th best score so far.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import settled

BLOCK_CANDIDATES = 8192
BLOCK_QUERIES = 1024
# List entries read before the bound is first tested; doubled each time.
FIRST_DEPTH = 32


class SortedLists:
    """A block of vectors with its rows sorted along every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        rising = np.argsort(self.vectors, axis=0).T.astype(np.int32)
        # One list per dimension from the largest entry down, then one from the smallest up.
        self._lists = np.concatenate([rising[:, ::-1], rising])

    def top(self, query: np.ndarray, own_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than ``own_id``, ties to the smaller id."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        lists = used + len(query) * (query[used] < 0)
        scores = np.full(n, -np.inf)
        unread = self.ids != own_id
        depth, read = FIRST_DEPTH, 0
        best = -np.inf
        while True:
            met = np.zeros(n, bool)
            met[self._lists[lists, read:depth]] = True
            if not len(used) or depth >= n:
                met[:] = True  # the lists are read through
            rows = np.flatnonzero(met & unread)
            scores[rows] = self.vectors[rows] @ query
            unread[rows] = False
            if not unread.any():
                break
            if n > k:
                best = np.partition(scores, n - k)[n - k]
            bound = self.vectors[self._lists[lists, depth - 1], used] @ query[used]
            if bound < best:
                break
            read, depth = depth, min(2 * depth, n)
        if n > k:
            keep = np.flatnonzero(scores >= np.partition(scores, n - k)[n - k])
        else:
            keep = np.arange(n)
        keep = keep[scores[keep] > -np.inf]
        keep = keep[np.lexsort((self.ids[keep], -scores[keep]))][:k]
        return self.ids[keep], scores[keep]


def exact_top_k(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """The ``k`` highest inner products of each query with all other rows.

    ``vectors`` has ``vec_id`` and ``vector`` (array of whole numbers as
    doubles); ``is_query`` is a condition on its rows.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller vec_id.

    Vectors that are null or hold a null or non-finite component take no part,
    nor do rows without vec_id.  A repeated row counts once, and rows with the
    query's vec_id are not its candidates.  Vectors meet only those of their
    own length.
    """
    finite = "vec_id is not null and vector is not null and forall(vector, x -> x is not null and abs(x) < double('infinity'))"
    rows = settled(vectors.select("vec_id", "vector").where(finite).distinct()
                   .select("vec_id", "vector", F.size("vector").alias("dims"), is_query.alias("asks")))
    total, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    candidate_blocks = max(1, math.ceil(total / BLOCK_CANDIDATES))
    query_blocks = max(1, math.ceil(asking / BLOCK_QUERIES))
    place = F.xxhash64("vec_id", "vector")
    # Every block of queries meets every block of candidates.
    candidates = (rows.withColumn("c", F.pmod(place, F.lit(candidate_blocks)))
                  .withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    queries = (rows.where("asks").withColumn("q", F.pmod(place, F.lit(query_blocks)).cast("int")).withColumn("copy", place)
               .withColumn("c", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(candidate_blocks - 1).cast("long")))))

    def matrix(table: pa.Table) -> np.ndarray:
        values = table["vector"].combine_chunks()
        return values.flatten().to_numpy().reshape(len(table), -1)

    def search(asked: pa.Table, others: pa.Table) -> pa.Table:
        found = [[], [], [], []]
        if len(asked) and len(others):
            lists = SortedLists(others["vec_id"].to_numpy(), matrix(others))
            for own, copy, query in zip(asked["vec_id"].to_pylist(), asked["copy"].to_pylist(), matrix(asked)):
                ids, scores = lists.top(query, own, k)
                for column, values in zip(found, ([own] * len(ids), [copy] * len(ids), ids, scores.astype(np.int64))):
                    column.extend(values)
        return pa.table([pa.array(c, pa.int64()) for c in found], names=["query_id", "copy", "vec_id", "score"])

    best = (queries.groupBy("dims", "q", "c").cogroup(candidates.groupBy("dims", "q", "c"))
            .applyInArrow(search, "query_id long, copy long, vec_id long, score long"))
    ranks = Window.partitionBy("query_id", "copy").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
