"""Dense surrogate keys 1..N without funnelling the table through one task.

``row_number() OVER ()`` needs a window with no partition, which Spark runs in
a single task.  Instead rows are spread over hash buckets of their order
columns, numbered inside each bucket, and shifted by the running total of the
sizes of the buckets before them.  Only one row per bucket (its size) is
broadcast.

Every step is deterministic, so a recomputed partition, or the second read of
the buckets that the sizes need, yields exactly the same numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_id_bucket"
_RANK = "_id_rank"
_OFFSET = "_id_offset"


def with_dense_id(
    df: DataFrame,
    id_col: str,
    order_cols: list[str] | None = None,
    buckets: int | None = None,
    first: bool = True,
) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..N, each number used once.

    ``order_cols`` (all columns by default) choose the bucket and the order
    inside it; rows equal on all of them are interchangeable.  The id goes
    first unless ``first`` is false.
    """
    spark = df.sparkSession
    order = list(order_cols or df.columns)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One shuffle by bucket feeds both the numbering and the bucket sizes.  It names no
    # partition count, so adaptive execution merges the partitions of a small table.
    keyed = df.withColumn(_BUCKET, F.pmod(F.xxhash64(*order), F.lit(n))).repartition(_BUCKET)
    ranked = keyed.withColumn(
        _RANK, F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*order))
    )
    sizes = keyed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_size"))
    # At most ``n`` rows: a running total over the bucket sizes.
    offsets = sizes.select(
        _BUCKET,
        F.coalesce(
            F.sum("_size").over(Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    numbered = ranked.join(F.broadcast(offsets), _BUCKET).withColumn(
        id_col, (F.col(_OFFSET) + F.col(_RANK)).cast("long")
    )
    cols = [id_col] + list(df.columns) if first else list(df.columns) + [id_col]
    return numbered.select(*cols)
