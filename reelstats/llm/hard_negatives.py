"""Hard negatives by inner product, searched in cover trees.

For an anchor and one of its positives, a hard negative is a row of another
label that scores almost as high as the positive, and no higher.  Every block of
candidates gets a cover tree.  One more component brings all its vectors to the
same length, which turns "highest inner product" into "nearest"; so a node's
centre and covering radius bound the score of everything below it.  The
descent takes the most promising node first and skips nodes whose scores lie outside
every wanted window.  Leaves are scored exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.text import written
from reelstats.llm.vector_search import matrix

# Children of a node at most, rows of a leaf (scored in one step), and bytes of anchors sent to the executors at a time.
CHILDREN, LEAF = 24, 512
ANCHOR_BYTES = 8 << 20
# Rows whose scores give each anchor a first bound; it saves work and never changes a result.
SAMPLE_ROWS = 20_000
FOUND = "anchor_id long, target long, vec_id long, score long"


class Tree(NamedTuple):
    """Nodes in arrays: rows ``order[start:end]`` lie within ``radius`` of row ``centre``; children are ``first:last``."""

    order: np.ndarray
    start: list[int]
    end: list[int]
    centre: np.ndarray
    radius: np.ndarray
    first: list[int]
    last: list[int]


def augmented(x: np.ndarray) -> tuple[np.ndarray, float]:
    """The vectors with a component that makes them equally long, and that length squared."""
    square = (x.astype(float) ** 2).sum(1)
    most = float(square.max(initial=0))
    return np.column_stack((x, np.sqrt(most - square))), most


def spread(points: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Centres among ``points``, each point's nearest centre and its distance to it.

    The farthest point becomes the next centre until the covering radius has halved, so centres lie
    farther apart than the radius that covers their points.
    """
    chosen, owner = [0], np.zeros(len(points), int)
    near = np.linalg.norm(points - points[0], axis=1)
    enough = near.max() / 2
    while near.max() > enough and len(chosen) < CHILDREN:
        centre = int(near.argmax())
        apart = np.linalg.norm(points - points[centre], axis=1)
        closer = apart < near
        owner[closer], near[closer] = len(chosen), apart[closer]
        chosen.append(centre)
    return chosen, owner, near


def cover_tree(points: np.ndarray) -> Tree:
    order = np.arange(len(points))
    radius = np.linalg.norm(points - points[0], axis=1).max()
    start, end, centre, radii, first, last = [0], [len(points)], [0], [radius], [0], [0]
    node = 0
    while node < len(start):
        a, b = start[node], end[node]
        if b - a > LEAF and radii[node] > 0:
            rows = order[a:b]
            # The node's own centre comes first, so it is its own first child.
            rows = np.concatenate(([centre[node]], rows[rows != centre[node]]))
            chosen, owner, near = spread(points[rows])
            first[node] = len(start)
            order[a:b] = rows[np.argsort(owner, kind="stable")]
            for child, size in enumerate(np.bincount(owner, minlength=len(chosen))):
                start.append(a)
                end.append(a := a + int(size))
                centre.append(int(rows[chosen[child]]))
                radii.append(float(near[owner == child].max(initial=0)))
                first.append(0)
                last.append(0)
            last[node] = len(start)
        node += 1
    return Tree(order, start, end, np.array(centre), np.array(radii), first, last)


def search(tree: Tree, x: np.ndarray, length: float, ids: np.ndarray, wanted: np.ndarray, anchor: np.ndarray,
           windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Rows and scores of the ``k`` best ``wanted`` rows in each window of scores (both ends count)."""
    own = float(anchor.astype(float) @ anchor)
    low = np.array([w[0] for w in windows], float)
    high = np.array([w[1] for w in windows], float)
    best = [(np.zeros(0, int), np.zeros(0, np.int64)) for _ in windows]

    def offer(first: int, last: int) -> None:
        """Adds those of the nodes whose scores may lie in a window."""
        score = x[tree.centre[first:last]] @ anchor
        away = np.sqrt(np.maximum(own + length - 2.0 * score, 0))
        radius, slack = tree.radius[first:last], 1 + 1e-9 * (own + length)  # the slack covers rounding
        upper = (own + length - np.maximum(away - radius, 0) ** 2) / 2 + slack
        lower = (own + length - (away + radius) ** 2) / 2 - slack
        for child in np.flatnonzero(((upper[:, None] >= low) & (lower[:, None] <= high)).any(1)):
            heapq.heappush(todo, (-upper[child], first + int(child), lower[child]))

    todo: list[tuple[float, int, float]] = []
    offer(0, 1)
    while todo:
        upper, node, lower = heapq.heappop(todo)
        if not ((-upper >= low) & (lower <= high)).any():
            if -upper < low.min():
                break
            continue
        if tree.last[node]:
            offer(tree.first[node], tree.last[node])
            continue
        rows = tree.order[tree.start[node]:tree.end[node]]
        rows = rows[wanted[rows]]
        score = x[rows] @ anchor
        for w in np.flatnonzero((score[:, None] >= low).any(0)):
            inside = (score >= low[w]) & (score <= high[w])
            if inside.any():
                found, scores = np.concatenate((best[w][0], rows[inside])), np.concatenate((best[w][1], score[inside]))
                first = np.lexsort((ids[found], -scores))[:k]
                best[w] = found[first], scores[first]
                if len(first) == k:
                    low[w] = scores[first[-1]]
    return best


def usable_rows(rows: DataFrame, scale: int, vec_id: str, vector: str, label: str) -> DataFrame:
    x = F.col(vector)
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (rows.filter(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col(vec_id).cast("long").alias("id"), F.col(label).alias("label"),
                    F.transform(x, lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("v")))


def best_in_windows(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of every anchor and window: ``anchor_id``, ``target``, ``vec_id``, ``score`` and ``rank``.

    ``anchors`` holds ``id``, ``label``, ``v`` and ``windows`` (structs of ``target``, ``low`` and ``high``).
    They go to the executors in blocks of bounded size; each task returns at most ``k`` rows for a window
    and block of its rows.
    """
    spark = rows.sparkSession
    size = anchors.agg(F.coalesce(F.sum(8 * (F.size("v") + 3 * F.size("windows") + 2)), F.lit(0))).first()[0]
    blocks = max(1, -(-size // ANCHOR_BYTES))
    found = spark.createDataFrame([], FOUND)
    for block in range(blocks):
        some = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if some.num_rows:
            found = found.union(rows.mapInArrow(searcher(spark.sparkContext.broadcast(some), same_label, k), FOUND))
    place = F.row_number().over(Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().withColumn("rank", place).filter(F.col("rank") <= k)


def searcher(sent, same_label: bool, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = sent.value.combine_chunks().to_batches()[0]
        width = matrix(asked.column("v")).shape[1]
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch.column("v"), width)
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
            if len(np.unique(ids)) < len(ids):  # whole repeated rows are one candidate
                first = np.unique(np.column_stack((ids, np.unique(labels, return_inverse=True)[1], x)), axis=0,
                                  return_index=True)[1]
                x, ids, labels = x[first], ids[first], labels[first]
            points, length = augmented(x)
            tree = cover_tree(points)
            rows = []
            for anchor_id, label, v, windows in zip(
                    asked.column("id").to_pylist(), asked.column("label").to_pylist(),
                    matrix(asked.column("v"), x.shape[1]), asked.column("windows").to_pylist()):
                wanted = ((labels == label) == same_label) & (ids != anchor_id)
                bounds = [(w["low"], w["high"]) for w in windows]
                for window, (at, score) in zip(windows, search(tree, x, length, ids, wanted, v, bounds, k)):
                    rows.append((np.full(len(at), anchor_id), np.full(len(at), window["target"]), ids[at], score))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*rows)],
                                             names=["anchor_id", "target", "vec_id", "score"])
    return run


def mine(rows: DataFrame, anchors: DataFrame, k: int = 5, positives: int = 5, least_percent: int = 80,
         scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """The ``k`` hardest negatives of every anchor and each of its ``positives`` best rows of its own label.

    Components count as floor(scale * x); scores are integer inner products, ties go to the smaller id.
    A negative has another label and scores at least ``least_percent`` of the
    positive and at most as much.  Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component, take no
    part, nor do other columns.  Vectors of different lengths are compared as if the shorter ended in zeros.
    Identical rows count once; of several anchors with one id the smallest by label and
    vector counts.  Without anchors, positives or negatives there are no rows.
    """
    candidates = usable_rows(rows, scale, vec_id, vector, label)
    asked = (usable_rows(anchors, scale, vec_id, vector, label).groupBy("id")
             .agg(F.min(F.struct("label", "v")).alias("one")).select("id", "one.*"))

    def windows(low) -> DataFrame:
        return F.array(F.struct(F.lit(0).cast("long").alias("target"), low.cast("double").alias("low"),
                                F.lit(float("inf")).alias("high"))).alias("windows")

    lowest = F.lit(float("-inf"))
    n = candidates.count()
    if n > 2 * SAMPLE_ROWS:
        sample = candidates.sample(SAMPLE_ROWS / n, seed=0)
        floors = (best_in_windows(sample, asked.select("*", windows(lowest)), True, positives)
                  .filter(F.col("rank") == positives).select(F.col("anchor_id").alias("id"), "score"))
        first = asked.join(floors, "id", "left").select("id", "label", "v", windows(F.coalesce("score", lowest)))
    else:
        first = asked.select("*", windows(lowest))
    near = written(best_in_windows(candidates, first, True, positives)
                   .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # Positives of equal score share a window, named by that score.
    wanted = (near.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("scores"))
              .select(F.col("anchor_id").alias("id"), F.transform("scores", lambda s: F.struct(
                  s.alias("target"), F.ceil(s * least_percent / 100).cast("double").alias("low"),
                  s.cast("double").alias("high"))).alias("windows")))
    hard = best_in_windows(candidates, asked.join(wanted, "id"), False, k)
    return near.join(hard.withColumnRenamed("target", "positive_score"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
