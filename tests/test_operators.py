"""Properties of the distributed operators, checked against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelstats.operators.dense_ids import with_dense_id
from reelstats.operators.regression import ols_two_predictors
from reelstats.operators.skew import bounded_broadcast, hot_keys, placed_for_joins, row_bound_holds, salted_join
from reelstats.operators.unpivot import unpivot_years


def test_dense_ids_are_one_to_n_and_stable(spark):
    df = spark.range(0, 5000).select((F.col("id") % 997).alias("k"), (F.col("id") % 13).alias("v"))
    a = with_dense_id(df, "rid")
    b = with_dense_id(df.repartition(17), "rid")
    ids = sorted(r.rid for r in a.collect())
    assert ids == list(range(1, 5001))
    # The same rows get the same numbers however the input is partitioned.
    pa = sorted((r.rid, r.k, r.v) for r in a.collect())
    pb = sorted((r.rid, r.k, r.v) for r in b.collect())
    assert pa == pb


def test_dense_ids_with_copies_and_nulls(spark):
    df = spark.createDataFrame([(1, "a")] * 7 + [(None, None)] * 3 + [(2, None)], "k int, v string")
    out = with_dense_id(df, "rid", first=False)
    assert out.columns == ["k", "v", "rid"]
    assert sorted(r.rid for r in out.collect()) == list(range(1, 12))


def test_hot_keys_and_salted_join(spark):
    big = spark.range(0, 4000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
        F.col("id"),
    )
    small = spark.createDataFrame(
        [("hot", "H1"), ("hot", "H2")] + [(f"k{i}", f"S{i}") for i in range(40)] + [(None, "N")],
        "key string, label string",
    )
    assert hot_keys(big, "key", share=0.2, sample=1.0) == ["hot"]
    assert hot_keys(big, "key", share=0.2, sample=0.2) == ["hot"]
    for how in ("inner", "left"):
        salted = salted_join(big, small, "key", how, keys_hot=["hot"], salts=7)
        plain = big.join(small, "key", how)
        assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect())), how
    with pytest.raises(ValueError):
        salted_join(big, small, "key", "full", keys_hot=["hot"])


def test_a_side_placed_once_joins_alike(spark):
    big = spark.createDataFrame([("hot", i) for i in range(60)] + [("a", 60), ("a", 61), ("b", 62), (None, 63)], "key string, id int")
    small = spark.createDataFrame([("hot", "H1"), ("hot", "H2"), ("a", "A"), ("a", "A"), ("c", "C"), (None, "N")],
                                  "key string, label string")
    plain = sorted(map(tuple, big.join(small, "key").collect()))
    assert len(plain) == 124
    for hot in (["hot"], []):
        placed = placed_for_joins(small, "key", hot).persist()
        assert sorted(map(tuple, salted_join(big, placed, "key", keys_hot=hot).collect())) == plain, hot
        placed.unpersist()


def test_bounded_broadcast(spark):
    df = spark.range(10)
    assert row_bound_holds(df, 10) and not row_bound_holds(df, 9)
    plan = spark.range(1000).join(bounded_broadcast(df), "id")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan


def test_unpivot_keeps_blank_years_and_rejects_text(spark):
    wide = spark.createDataFrame(
        [("A", "1.5", "", None), ("B", " 2 ", "  ", "3e2")], "name string, y2000 string, y2001 string, y2002 string"
    )
    long = unpivot_years(wide, ["name"], ["y2000", "y2001", "y2002"], "v", "double").collect()
    got = sorted((r.name, r.Year, r.v) for r in long)
    assert got == [("A", 2000, 1.5), ("A", 2001, None), ("A", 2002, None),
                   ("B", 2000, 2.0), ("B", 2001, None), ("B", 2002, 300.0)]
    bad = spark.createDataFrame([("C", "n/a")], "name string, y2000 string")
    with pytest.raises(Exception, match="not a double number"):
        unpivot_years(bad, ["name"], ["y2000"], "v", "double").collect()


def test_ols_matches_numpy(spark):
    rng = np.random.default_rng(7)
    x1 = rng.integers(1_000_000, 200_000_000, 400).astype(float)
    x2 = rng.uniform(1, 10, 400).round(1)
    y = 5e6 + 1.7 * x1 - 3e6 * x2 + rng.normal(0, 1e7, 400)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for a, b, c in zip(y, x1, x2)], "y double, a double, b double")
    got = {r.term: r.coefficient for r in ols_two_predictors(df, "y", "a", "b").collect()}
    X = np.column_stack([np.ones_like(x1), x1, x2])
    want = np.linalg.lstsq(X, y, rcond=None)[0]
    for term, w in zip(["intercept", "a", "b"], want):
        assert abs(got[term] - w) <= 1e-6 * max(abs(w), 1.0), (term, got[term], w)


def test_ols_rejects_collinear_predictors(spark):
    df = spark.createDataFrame([(float(i), float(i), 2.0 * i) for i in range(10)], "y double, a double, b double")
    with pytest.raises(Exception, match="collinear"):
        ols_two_predictors(df, "y", "a", "b").collect()


def test_sizing_for_large_inputs():
    from reelstats.session import sizing_conf

    conf = sizing_conf(100 * 2**40, 20 * 2**40)
    assert conf["spark.sql.shuffle.partitions"] == "409600"
    assert conf["reelstats.film_buckets"] == "65536"
    assert sizing_conf(10**6)["spark.sql.shuffle.partitions"] == "8"
