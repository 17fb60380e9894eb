"""k-means over integer vectors with DataFrame expressions only.

Centroids travel as literal arrays inside the query plan.  Each round is one
scan: array functions find every vector's nearest centroid, and column sums,
added up in each task before the shuffle, give the new centroids.  Integer arithmetic
throughout makes reruns agree to the last digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.text import written
from reelstats.llm.vector_search import whole_vectors


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda s, x: s + x)


def literal(centroids: list[list[int]]) -> Column:
    """The centroids and their squared lengths as one constant array.

    Each is spelled as text that is split and cast: thousands of single literals take the planner seconds.
    """
    return F.expr("array(" + ", ".join(
        f"named_struct('at', cast(split('{','.join(map(str, c))}', ',') as array<bigint>), 'square', {sum(x * x for x in c)}L)"
        for c in centroids) + ")")


def nearest(vectors: DataFrame, centroids: list[list[int]]) -> DataFrame:
    """``id``, ``v``, the nearest ``cluster`` (of equally near ones the smallest) and its squared ``distance``.

    |v - c|^2 = |v|^2 + |c|^2 - 2vc, and |v|^2 is the same for every centroid.
    """
    def score(centroid: Column, number: Column) -> Column:
        product = total(F.zip_with("v", centroid["at"], lambda a, b: a * b))
        return F.struct((centroid["square"] - 2 * product).alias("score"), number.alias("cluster"))

    best = F.array_min(F.transform(literal(centroids), score))
    return (vectors.withColumn("best", best)
            .select("id", "v", F.col("best.cluster").alias("cluster"),
                    (F.col("best.score") + total(F.transform("v", lambda x: x * x))).alias("distance")))


def moved(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the rounded-down mean of its vectors; one without vectors stays."""
    width = len(centroids[0])
    sums = nearest(vectors, centroids).groupBy("cluster").agg(
        F.expr("count(*) AS n"), *[F.expr(f"sum(get(v, {i})) AS s{i}") for i in range(width)])
    made = {row.cluster: [row[f"s{i}"] // row.n for i in range(width)] for row in sums.collect()}
    return [made.get(number, old) for number, old in enumerate(centroids)]


def cluster(rows: DataFrame, k: int = 40, rounds: int = 5, seed: int = 2, width: int = 64, scale: int = 256,
            vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The cluster of every vector of ``width`` components, each taken as floor(scale * x).

    Returns the id, ``cluster``, its squared ``distance``, ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid``.  Other columns take no part.  Rows with a null id or vector,
    of another length, or with a null or non-finite component are left out.  The vectors whose id has the ``k``
    smallest SHA-256 values of ``seed:id`` are the first centroids; repeated
    rows count each.  With fewer than ``k`` vectors there are as many clusters
    as vectors, without any the result is empty.  Components whose squares or
    sums leave 64 bits fail the job.
    """
    vectors = written(whole_vectors(rows, vec_id, vector, scale).filter(F.size("v") == width))
    start = (vectors.withColumn("order", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256))
             .orderBy("order", "v").limit(k))
    centroids = [row.v for row in start.collect()] or [[0] * width]
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    assigned = written(nearest(vectors, centroids).drop("v"))
    sums = {r.cluster: r.sum for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("sum")).collect()}
    by_cluster = F.expr("array(" + ", ".join(f"{sums.get(number, 0)}L" for number in range(len(centroids))) + ")")
    return assigned.select(
        F.col("id").alias(vec_id), "cluster", "distance",
        F.get(by_cluster, F.col("cluster")).alias("cluster_inertia"), F.lit(sum(sums.values())).cast("long").alias("inertia"),
        F.get(literal(centroids), F.col("cluster"))["at"].alias("centroid"))
