"""Data-quality checks, each returning one row per check.

Every check is a single aggregation per table.  Foreign-key checks count the
child's rows per key first, so a key held by a large share of the rows moves
once per task, and only the per-key counts meet the parent's keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.casts import strict_bigint, strict_date


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def primary_key_check(name: str, df: DataFrame, key: str) -> DataFrame:
    """(table_name, key_column, row_count, distinct_keys, passed) for one table."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct(key).alias("distinct_keys")
    ).select(
        F.lit(name).alias("table_name"),
        F.lit(key).alias("key_column"),
        "row_count",
        "distinct_keys",
        (F.col("row_count") == F.col("distinct_keys")).alias("passed"),
    )


def audit_primary_keys(checks: list[tuple[str, DataFrame, str]]) -> DataFrame:
    return _union([primary_key_check(n, df, k) for n, df, k in checks])


def _count_unmatched(per_key: DataFrame, parent_keys: DataFrame, key: str) -> DataFrame:
    """Aggregate (``_c`` rows, ``_o`` rows whose key matches no parent key)
    from per-key counts ``(key, _n)``; null keys never match."""
    hits = parent_keys.where(F.col(key).isNotNull()).distinct().withColumn("_hit", F.lit(True))
    joined = per_key.join(hits, key, "left")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("_c"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("_o"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("_null"),
    )


def _per_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def orphan_check(child_name: str, child: DataFrame, parent_name: str, parent: DataFrame,
                 key: str) -> DataFrame:
    """Child rows whose key is null or matches no parent key; repeats count."""
    counts = _count_unmatched(_per_key(child, key), parent.select(key), key)
    return counts.select(
        F.lit(child_name).alias("child_table"),
        F.lit(parent_name).alias("parent_table"),
        F.lit(key).alias("key_column"),
        F.col("_c").alias("child_rows"),
        F.col("_o").alias("orphan_rows"),
    )


def audit_foreign_keys(checks: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    return _union([orphan_check(cn, c, pn, p, k) for cn, c, pn, p, k in checks])


def childless_check(films: DataFrame, credits: DataFrame) -> DataFrame:
    """(films, films_without_actor): film rows whose title has no credit row."""
    counts = _count_unmatched(_per_key(films, "imdb_title_id"), credits.select("imdb_title_id"),
                              "imdb_title_id")
    return counts.select(F.col("_c").alias("films"), F.col("_o").alias("films_without_actor"))


def null_key_check(parent_name: str, parent: DataFrame, bridge_name: str,
                   bridge: DataFrame) -> DataFrame:
    """Bridge rows with a null film key, and those whose film is not in ``parent``."""
    counts = _count_unmatched(_per_key(bridge, "imdb_title_id"), parent.select("imdb_title_id"),
                              "imdb_title_id")
    return counts.select(
        F.lit(parent_name).alias("parent_table"),
        F.lit(bridge_name).alias("bridge_table"),
        F.col("_null").alias("null_key_rows"),
        F.col("_o").alias("orphan_rows"),
    )


def audit_null_keys(checks: list[tuple[str, DataFrame, str, DataFrame]]) -> DataFrame:
    return _union([null_key_check(*c) for c in checks])


def cardinality_check(name: str, df: DataFrame, column: str, approx: bool = False,
                      rsd: float = 0.01) -> DataFrame:
    """Rows against distinct non-null values of a non-unique column."""
    distinct = (
        F.approx_count_distinct(column, rsd).cast("double").alias("approx_distinct")
        if approx
        else F.count_distinct(column).alias("distinct_values")
    )
    return df.agg(F.count(F.lit(1)).alias("row_count"), distinct).select(
        F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "row_count",
        "approx_distinct" if approx else "distinct_values",
    )


def audit_cardinality(checks: list[tuple[str, DataFrame, str]], approx: bool = False) -> DataFrame:
    return _union([cardinality_check(n, df, c, approx) for n, df, c in checks])


def cast_check(name: str, df: DataFrame, column: str, target: str) -> DataFrame:
    """(non_null, failed) for converting ``column`` to ``target``.

    Dates must be exactly ``YYYY-MM-DD`` naming a real day; text integers an
    optional minus and digits within 64 bits; doubles truncate.
    """
    c = F.col(column)
    if target == "date":
        converted = strict_date(c)
    elif df.schema[column].dataType.simpleString() == "string":
        converted = strict_bigint(c)
    else:
        converted = c.try_cast("long")
    return df.agg(
        F.count(c).alias("non_null"),
        F.count_if(c.isNotNull() & converted.isNull()).alias("failed"),
    ).select(
        F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit(target).alias("target_type"), "non_null", "failed",
    )


def weighted_cast_check(name: str, people: DataFrame, weights: DataFrame, column: str) -> DataFrame:
    """As ``cast_check`` for a double column of a credit table, computed from
    per-person credit counts (``imdb_name_id``, ``_n``) joined to the people,
    so the credits are never multiplied out."""
    joined = people.select("imdb_name_id", column).join(weights, "imdb_name_id")
    c = F.col(column)
    converted = c.try_cast("long")
    return joined.agg(
        F.coalesce(F.sum(F.when(c.isNotNull(), F.col("_n"))), F.lit(0)).cast("long").alias("non_null"),
        F.coalesce(F.sum(F.when(c.isNotNull() & converted.isNull(), F.col("_n"))), F.lit(0))
        .cast("long").alias("failed"),
    ).select(
        F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
        F.lit("bigint").alias("target_type"), "non_null", "failed",
    )
