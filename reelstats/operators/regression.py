"""Ordinary least squares with two predictors, as one Spark aggregation.

The fit uses population covariances, which Spark accumulates with a
numerically stable streaming update and merges across partitions, so the
coefficients come from a single distributed pass and a closed-form 2x2 solve.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ols_two_predictors(df: DataFrame, y: str, x1: str, x2: str) -> DataFrame:
    """Rows (term, coefficient) for ``y = b0 + b1*x1 + b2*x2``.

    Fails if there are fewer than three rows or the predictors are collinear.
    """
    yd, a, b = (F.col(c).cast("double") for c in (y, x1, x2))
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(yd).alias("my"), F.avg(a).alias("ma"), F.avg(b).alias("mb"),
        F.var_pop(a).alias("saa"), F.var_pop(b).alias("sbb"),
        F.covar_pop(a, b).alias("sab"),
        F.covar_pop(a, yd).alias("say"), F.covar_pop(b, yd).alias("sby"),
    )
    det = F.col("saa") * F.col("sbb") - F.col("sab") * F.col("sab")
    scale = F.col("saa") * F.col("sbb")
    singular = (F.col("n") < 3) | (scale <= 0) | (det <= F.lit(1e-12) * scale)
    b1 = (F.col("say") * F.col("sbb") - F.col("sby") * F.col("sab")) / det
    b2 = (F.col("sby") * F.col("saa") - F.col("say") * F.col("sab")) / det
    solved = stats.select(
        F.when(singular, F.raise_error(F.lit(
            f"cannot fit {y} on {x1} and {x2}: fewer than three rows or collinear predictors"
        )).cast("double")).alias("_check"),
        b1.alias("b1"), b2.alias("b2"), "my", "ma", "mb",
    ).where(F.col("_check").isNull())
    coefficients = solved.select(
        (F.col("my") - F.col("b1") * F.col("ma") - F.col("b2") * F.col("mb")).alias("intercept"),
        F.col("b1").alias(x1),
        F.col("b2").alias(x2),
    )
    return coefficients.unpivot([], ["intercept", x1, x2], "term", "coefficient")
