"""Joins that stay balanced when one key holds a large share of the rows.

A sort-merge join sends every row of a key to one task, so a key holding a
third of a table stalls the whole stage.  ``salted_join`` finds such hot keys
with a map-side-combined count, spreads the big side's rows of those keys over
``salts`` sub-keys by a hash of the row, and replicates only the matching rows
of the other side once per sub-key.  Cold keys join exactly as before.

``bounded_broadcast`` broadcasts a side only after counting its rows and
finding them within a bound; otherwise the planner keeps a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SALTS = 32


def hot_keys(df: DataFrame, key: str, share: float | None = None, max_keys: int = 1000,
             sample: float = 0.01, seed: int = 17) -> list:
    """Keys holding at least ``share`` of the non-null rows (at most ``max_keys``).

    The default share is one shuffle partition's fair share, the point at
    which a key alone outweighs a partition.  Counting runs on a seeded
    ``sample`` of the rows: a key holding a share ``s`` is expected ``s`` of
    the sample, so large keys are found without aggregating every key of the
    table, and a borderline key that is missed only costs balance, never
    correctness.  At most ``max_keys`` values reach the driver; keys holding
    a share ``s`` number at most ``1/s``.
    """
    spark = df.sparkSession
    if share is None:
        share = 1.0 / max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    rows = df.where(F.col(key).isNotNull())
    if sample < 1.0:
        rows = rows.sample(withReplacement=False, fraction=sample, seed=seed)
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    hot = counts.where(F.col("_n") >= total * F.lit(share)).orderBy(F.desc("_n")).limit(max_keys)
    return [row[0] for row in hot.collect()]


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    keys_hot: list | None = None,
    salts: int = SALTS,
) -> DataFrame:
    """Equi-join on ``key`` (emitted once) with hot keys split over sub-keys.

    ``how`` is ``inner`` or ``left`` (big side preserved).  Pass ``keys_hot``
    to reuse a detection across several joins of the same big table.  ``small``
    may come from ``placed_for_joins`` with the same hot keys and ``salts``.
    """
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    hot = hot_keys(big, key) if keys_hot is None else keys_hot
    if not hot:
        return big.join(small, key, how)
    is_hot: Column = F.col(key).isin(hot)
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salts))
    big_s = big.withColumn(SALT, F.when(is_hot, spread).otherwise(F.lit(0)).cast("int"))
    small_s = small if SALT in small.columns else _fanned(small, key, hot, salts)
    return big_s.join(small_s, [key, SALT], how).drop(SALT)


def _fanned(small: DataFrame, key: str, hot: list, salts: int) -> DataFrame:
    """The rows of hot keys once per sub-key, all others once."""
    fan = F.when(F.col(key).isin(hot), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    return small.withColumn(SALT, F.explode(fan))


def placed_for_joins(small: DataFrame, key: str, keys_hot: list, salts: int = SALTS) -> DataFrame:
    """The small side of several inner ``salted_join``s, shuffled to its place once.

    Kept (``persist``), its rows stay where they are and each join moves the
    big side only.  The partition count is that of the joins' own shuffles, as
    Spark would otherwise move both sides again.  Rows without a key, which
    match nothing, are left out.
    """
    n = int(small.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = small.where(F.col(key).isNotNull())
    if not keys_hot:
        return rows.repartition(n, key)
    return _fanned(rows, key, keys_hot, salts).repartition(n, key, SALT)


def row_bound_holds(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` has at most ``max_rows`` rows.

    A plain count: partial counts per task, summed on the driver.  (A global
    ``limit`` would instead funnel up to ``max_rows`` rows per partition into
    a single task when the input turns out to be large.)
    """
    return df.count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Mark ``df`` for broadcast if its row count is within ``max_rows``."""
    return F.broadcast(df) if row_bound_holds(df, max_rows) else df
