"""What drives film profit: correlations, principal actors and a linear fit.

Profit is worldwide gross minus budget, and only films whose budget and gross
are both in dollars take part, since no currency is converted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.operators.regression import ols_two_predictors
from reelstats.plans.cross import safe_corr

DOLLAR = "$"


def dollar_profits(clean: DataFrame) -> DataFrame:
    """(imdb_title_id, budget, profit) of films budgeted and grossing in dollars."""
    return clean.where(
        (F.col("budget_currency") == DOLLAR) & (F.col("worlwide_gross_income_currency") == DOLLAR)
    ).select(
        "imdb_title_id", "budget",
        (F.col("worlwide_gross_income") - F.col("budget")).alias("profit"),
    )


def profit_training_rows(clean: DataFrame, ratings: DataFrame) -> DataFrame:
    """Dollar films joined to their rating rows, with budget and mean vote known."""
    return dollar_profits(clean).join(
        ratings.select("imdb_title_id", "mean_vote"), "imdb_title_id"
    ).where(F.col("budget").isNotNull() & F.col("mean_vote").isNotNull())


def profit_rating_correlation(clean: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row: pairs, correlations among profit, mean vote and budget, mean profit."""
    return profit_training_rows(clean, ratings).agg(
        F.count(F.lit(1)).alias("pairs"),
        safe_corr("profit", "mean_vote").alias("corr_profit_vote"),
        safe_corr("budget", "mean_vote").alias("corr_budget_vote"),
        safe_corr("profit", "budget").alias("corr_profit_budget"),
        F.avg("profit").alias("avg_profit"),
    )


def profit_drivers(clean: DataFrame, ratings: DataFrame) -> DataFrame:
    """Least-squares coefficients of profit on budget and mean vote."""
    return ols_two_predictors(profit_training_rows(clean, ratings), "profit", "budget", "mean_vote")


def principal_actors(principals: DataFrame) -> DataFrame:
    """Distinct (imdb_title_id, imdb_name_id) of each film's first-billed
    actor or actress credits (ties at the smallest ordering all count).

    A film has a handful of credits, so the window per title is small; it
    shuffles by title, which the later joins on title reuse.
    """
    cast = principals.where(
        F.col("category").isin("actor", "actress") & F.col("imdb_name_id").isNotNull()
    ).select("imdb_title_id", "ordering", "imdb_name_id")
    first = cast.withColumn(
        "_first", F.min("ordering").over(Window.partitionBy("imdb_title_id"))
    )
    return first.where(F.col("ordering") == F.col("_first")).select(
        "imdb_title_id", "imdb_name_id"
    ).distinct()


def actor_profit_summary(principals: DataFrame, clean: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per principal actor: films, mean profit and mean vote of dollar films."""
    joined = (
        principal_actors(principals)
        .join(dollar_profits(clean), "imdb_title_id")
        .join(ratings.select("imdb_title_id", "mean_vote"), "imdb_title_id")
    )
    return joined.groupBy("imdb_name_id").agg(
        F.count_distinct("imdb_title_id").alias("films"),
        F.avg("profit").alias("avg_profit"),
        F.avg("mean_vote").alias("avg_mean_vote"),
    )
