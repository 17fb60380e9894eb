"""Exact nearest vectors by integer inner product, with pivot-table elimination.

Distances from every vector to a few pivots are tabulated.  By the triangle
inequality each pivot gives a lower bound on the distance between a query and a
candidate; the largest of them bounds their inner product from above.
Candidates are evaluated in the order of that bound until no later one can
enter the query's best ``k``, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bytes of query vectors sent to the executors at a time, and candidates evaluated between two stopping tests.
QUERY_BYTES = 8 << 20
STEP = 256
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(rows: DataFrame, vec_id: str, vector: str, scale: int) -> DataFrame:
    """``id`` and ``v``: each component x as floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are left out.
    """
    x = F.col(vector)
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (rows.filter(F.col(vec_id).isNotNull() & x.isNotNull() & F.coalesce(usable, F.lit(False)))
            .select(F.col(vec_id).cast("long").alias("id"),
                    F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("v")))


def matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """One row for each vector, filled with zeros up to the longest or to ``width``."""
    sizes = np.diff(vectors.offsets.to_numpy())
    width = max(width or 0, int(sizes.max(initial=0)))
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (x ** 2).sum(1)[:, None] + (pivots ** 2).sum(1) - 2 * x @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def best_of(query: np.ndarray, own_id: int, ids: np.ndarray, x: np.ndarray, bound: np.ndarray, k: int) -> np.ndarray:
    """Places of the query's ``k`` best candidates, best first, ties to the smaller id."""
    order = np.argsort(-bound, kind="stable")
    order = order[ids[order] != own_id]
    best, scores = order[:0], np.zeros(0, np.int64)
    for at in range(0, len(order), STEP):
        if len(best) == k and bound[order[at]] < scores[-1]:
            break
        step = order[at:at + STEP]
        best, scores = np.concatenate((best, step)), np.concatenate((scores, x[step] @ query))
        first = np.lexsort((ids[best], -scores))[:k]
        best, scores = best[first], scores[first]
    return best


def top_k(candidates: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 16, scale: int = 256,
          vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best candidates.

    A candidate with the query's own id takes no part.  Vectors of different
    lengths are compared as if the shorter ended in zeros.  Identical candidate
    rows count once, as do identical queries.  Queries go to the executors in blocks of
    bounded size, each of which reads all candidates; what comes back is at
    most ``k`` rows for each query and task.
    """
    spark = candidates.sparkSession
    asked = whole_vectors(queries, vec_id, vector, scale).distinct()
    size = asked.agg(F.coalesce(F.sum(8 * (F.size("v") + 1)), F.lit(0))).first()[0]
    rows = whole_vectors(candidates, vec_id, vector, scale)
    blocks = max(1, -(-size // QUERY_BYTES))
    found = spark.createDataFrame([], FOUND)
    for block in range(blocks):
        own = asked.filter(F.pmod(F.xxhash64("id", "v"), F.lit(blocks)) == block).toArrow()
        if own.num_rows:
            found = found.union(rows.mapInArrow(searcher(spark.sparkContext.broadcast(own), k, pivots), FOUND))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.distinct().withColumn("rank", place).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def searcher(sent, k: int, pivots: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids = sent.value.column("id").to_numpy()
        asked = sent.value.column("v").combine_chunks()
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("v"), matrix(asked).shape[1])
            ids, first = np.unique(batch.column("id").to_numpy(), return_index=True)
            if len(ids) < len(x):  # repeated ids: only whole repeated rows are the same candidate
                first = np.unique(np.column_stack((batch.column("id").to_numpy(), x)), axis=0, return_index=True)[1]
                ids = batch.column("id").to_numpy()[first]
            x = x[first]
            q = matrix(asked, x.shape[1])
            points = x[np.linspace(0, len(x) - 1, min(pivots, len(x))).astype(int)].astype(float)
            far, near = distances(q.astype(float), points), distances(x.astype(float), points)
            q2, x2 = (q ** 2).sum(1), (x ** 2).sum(1)
            rows = []
            for own_id, own, own_far, own_square in zip(query_ids, q, far, q2):
                apart = np.abs(near - own_far).max(1)
                # The margin covers the rounding of the square roots.
                bound = (own_square + x2 - apart ** 2) / 2 + 1e-9 * (own_square + x2) + 1
                best = best_of(own, own_id, ids, x, bound, k)
                rows.append((np.full(len(best), own_id), ids[best], x[best] @ own))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)],
                                             names=["query_id", "vec_id", "score"])
    return search
