"""Clustering and hard negatives against plain versions over all pairs."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from reelstats.llm import centroids, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, v string, id int, windows int, cluster string"


def vectors(count: int, width: int, seed: int = 1) -> list[tuple]:
    """Made-up vectors in loose groups, with repeated rows, equal vectors, and rows that take no part."""
    draw = random.Random(seed)
    centres = [[draw.uniform(-1, 1) for _ in range(width)] for _ in range(5)]
    rows = []
    for k in range(count):
        centre = draw.choice(centres)
        rows.append((k, [c + draw.gauss(0, 0.1) for c in centre], draw.randint(0, 3)))
    rows += rows[:10] + [(1000 + k, rows[k][1], 1) for k in range(10)]
    rows += [(2000, None, 1), (2001, [1.0, None] * (width // 2), 1), (2002, [math.nan] * width, 1), (2003, [math.inf] * width, 1)]
    return [(*r, "x", 1, 2, "y") for r in rows]


def whole(rows: list[tuple]) -> list[tuple]:
    usable = [r for r in rows if r[1] is not None and all(c is not None and math.isfinite(c) for c in r[1])]
    return [(r[0], [math.floor(256 * c) for c in r[1]], r[2]) for r in usable]


def stored(spark, rows):
    """A table of 32-bit components, and the rows as read from it."""
    table = spark.createDataFrame(rows, SCHEMA)
    return table, [tuple(r) for r in table.collect()]


def test_clusters_equal_those_of_plain_k_means(spark):
    table, rows = stored(spark, vectors(200, 6) + [(3000, [1.0], 1, "", 0, 0, "")])
    kept = [r for r in whole(rows) if len(r[1]) == 6]
    middles = [v for _, _, v in sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v, v) for i, v, _ in kept)][:7]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middles))

    for _ in range(3):
        groups = {}
        for _, v, _ in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        middles = [[sum(c) // len(groups[k]) for c in zip(*groups[k])] if k in groups else middles[k] for k in range(7)]
    want = sorted((i, nearest(v)[1], nearest(v)[0], middles[nearest(v)[1]]) for i, v, _ in kept)
    found = centroids.cluster(table, k=7, rounds=3, width=6).collect()
    assert sorted((r.vec_id, r.cluster, r.distance, r.centroid) for r in found) == want
    assert {r.inertia for r in found} == {sum(w[2] for w in want)}
    for row in found:
        assert row.cluster_inertia == sum(w[2] for w in want if w[1] == row.cluster)


def test_few_or_no_vectors_to_cluster(spark):
    table, _ = stored(spark, vectors(10, 4)[:3])
    assert {r.distance for r in centroids.cluster(table, width=4).collect()} == {0}
    assert centroids.cluster(table.limit(0), width=4).count() == 0


def plain_negatives(rows: list[tuple], k: int) -> list[tuple]:
    rows = sorted(set((i, tuple(v), label) for i, v, label in whole(rows)))
    found = []
    for anchor, v, label in rows:
        if anchor % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for i, w, other in rows if i != anchor)
        for positive, i, _ in [r for r in ranked if r[2] == label][:5]:
            hard = [r for r in ranked if r[2] != label and 80 * -positive <= 100 * -r[0] <= 100 * -positive][:k]
            found += [(anchor, i, rank, r[1], -positive, -r[0]) for rank, r in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("leaf", [4, 512])
def test_hard_negatives_equal_those_over_all_pairs(spark, leaf, monkeypatch):
    monkeypatch.setattr(hard_negatives, "LEAF", leaf)
    monkeypatch.setattr(hard_negatives, "SAMPLE_ROWS", 60)
    table, rows = stored(spark, vectors(300, 6, seed=4))
    found = hard_negatives.mine(table.repartition(3), table.filter("vec_id % 10 = 0"), k=3)
    want = plain_negatives(rows, 3)
    assert len(want) > 100
    assert sorted(map(tuple, found.collect())) == want


def test_a_tree_covers_its_rows():
    x = np.random.default_rng(0).integers(-50, 50, (3000, 5))
    points, length = hard_negatives.augmented(x)
    assert np.allclose((points ** 2).sum(1), length)
    tree = hard_negatives.cover_tree(points)
    assert sorted(tree.order) == list(range(3000))
    for node, (a, b) in enumerate(zip(tree.start, tree.end)):
        apart = np.linalg.norm(points[tree.order[a:b]] - points[tree.centre[node]], axis=1)
        assert apart.max() <= tree.radius[node] + 1e-6
        assert tree.last[node] or b - a <= hard_negatives.LEAF or tree.radius[node] == 0


def test_no_anchors_or_no_rows(spark):
    table, _ = stored(spark, vectors(20, 4))
    assert hard_negatives.mine(table, table.limit(0)).count() == 0
    assert hard_negatives.mine(table.limit(0), table).count() == 0
