"""Trial runs of the cleaning jobs on all their rows.

A cleaning job stops at the first value it can't convert.  The trial run
finds all such rows beforehand and cleans the others.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.money import LEADING_MONEY, malformed
from reelstats.plans import clean, model
from reelstats.plans.layers import Layers
from reelstats.sources import catalog

TRIALS = "trials"
RESULTS = "job string, rows_read bigint, skipped bigint, rejected bigint, cleaned bigint"


class Trial(NamedTuple):
    """A cleaning job: its input, the columns it requires, what fails it, and the job itself."""

    rows: DataFrame
    required: list[str]
    failures: dict[str, Column]
    clean: Callable[[DataFrame], DataFrame]


def beyond_integer(column: str) -> Column:
    """Whether a year is no 64-bit integer; NaN counts as greater than any number."""
    return ~((F.col(column) >= -2.0 ** 63) & (F.col(column) < 2.0 ** 63))


def trials(layers: Layers) -> dict[str, Trial]:
    money = Trial(layers.movies, ["usa_gross_income", "worlwide_gross_income"], {
        "budget": malformed(F.col("budget")),
        "usa_gross_income": malformed(F.col("usa_gross_income")),
        "worlwide_gross_income": malformed(F.col("worlwide_gross_income"), LEADING_MONEY),
    }, clean.clean_money)
    years = ["birth_year", "death_year"]
    return {"clean_money": money, **{
        f"clean_{role}s": Trial(layers.role(role), years, {y: beyond_integer(y) for y in years},
                                lambda rows, role=role: clean.clean_role(rows, role))
        for role in model.ROLES}}


def judged(trial: Trial) -> DataFrame:
    """The job's input with its ``outcome`` (skipped, rejected or cleaned) and the ``reason`` of a rejection."""
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in trial.required])
    bad = F.concat_ws(", ", *[F.when(failed, F.lit(column)) for column, failed in trial.failures.items()])
    return (trial.rows.withColumn("reason", F.when(~missing & (bad != ""), F.concat(F.lit("not convertible: "), bad)))
            .withColumn("outcome", F.when(missing, "skipped").when(F.col("reason").isNotNull(), "rejected")
                        .otherwise("cleaned")))


def run_trial(spark: SparkSession, job: str, trial: Trial) -> tuple[str, int, int, int, int]:
    """Store ``trials.<job>`` (cleaned rows) and ``trials.<job>_rejected`` (rows as read, with the reason).

    The input is worked out once, with every row's outcome; both tables are then made from what was stored.
    """
    rows = catalog.publish_table(spark, judged(trial), f"{TRIALS}.{job}_input")
    catalog.publish_table(spark, trial.clean(rows.where("outcome = 'cleaned'")), f"{TRIALS}.{job}")
    catalog.publish_table(spark, rows.where("outcome = 'rejected'").drop("outcome"), f"{TRIALS}.{job}_rejected")
    counts = {r.outcome: r["count"] for r in rows.groupBy("outcome").count().collect()}
    skipped, rejected, cleaned = (counts.get(outcome, 0) for outcome in ("skipped", "rejected", "cleaned"))
    return job, skipped + rejected + cleaned, skipped, rejected, cleaned


def cleaning_dry_run(layers: Layers) -> DataFrame:
    """Rows read, skipped, rejected and cleaned by each cleaning job, without touching its real table."""
    spark = layers.spark
    return spark.createDataFrame([run_trial(spark, job, trial) for job, trial in trials(layers).items()], RESULTS)
