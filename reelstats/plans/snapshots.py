"""Differences between two stored versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_snapshots(older: DataFrame, newer: DataFrame, key: str) -> DataFrame:
    """Rows added, removed and changed between two versions, for every column and for the whole row (``*``).

    Rows of one key are matched by number: with m older and n newer rows, the
    surplus is added or removed, and of the others each value that both
    versions hold is unchanged, as often as both hold it.  Nulls are equal.
    Only counts of distinct values for each key are compared, never rows with rows.
    """
    columns = [c for c in older.columns if c != key]
    both = (older.select("*", F.lit(1).alias("_old"), F.lit(0).alias("_new"))
            .unionByName(newer.select("*", F.lit(0).alias("_old"), F.lit(1).alias("_new"))))

    def counted(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.sum("_old").alias("m"), F.sum("_new").alias("n"))

    less = F.coalesce(F.sum(F.least("m", "n")), F.lit(0))
    surplus = counted(both, key).agg(
        F.coalesce(F.sum(F.greatest(F.col("n") - F.col("m"), F.lit(0))), F.lit(0)).alias("added"),
        F.coalesce(F.sum(F.greatest(F.col("m") - F.col("n"), F.lit(0))), F.lit(0)).alias("removed"),
        less.alias("kept")).first()
    values = F.explode(F.array(
        F.struct(F.lit("*").alias("column_name"), F.sha2(F.to_json(F.struct(*columns)), 256).alias("value")),
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_cell")
    shared = (counted(both.select(key, "_old", "_new", values).select(key, "_old", "_new", "_cell.*"), key, "column_name", "value")
              .groupBy("column_name").agg(less.alias("shared")))
    every = older.sparkSession.createDataFrame([("*",), *[(c,) for c in columns]], "column_name string")
    return every.join(shared, "column_name", "left").select(
        "column_name", F.lit(surplus.added).cast("long").alias("added"), F.lit(surplus.removed).cast("long").alias("removed"),
        (F.lit(surplus.kept) - F.coalesce("shared", F.lit(0))).cast("long").alias("changed"))
