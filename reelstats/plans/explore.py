"""Exploratory listings over the staging tables: filter, then sort.

Bounds are strict (``70 < duration < 120``).  Text sorts by code point, and
nulls come first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def films_mid_length(movies: DataFrame, low: int = 70, high: int = 120) -> DataFrame:
    """Films strictly between ``low`` and ``high`` minutes, by publication text."""
    d = F.col("duration")
    return movies.where((d > low) & (d < high)).orderBy(F.col("date_published").asc_nulls_first())


def people_divorced(people: DataFrame, low: int = 0, high: int = 4) -> DataFrame:
    """People with strictly between ``low`` and ``high`` divorces, by name."""
    d = F.col("divorces")
    return people.where((d > low) & (d < high)).orderBy(F.col("name").asc_nulls_first())


def ratings_mid_range(ratings: DataFrame, low: float = 4.0, high: float = 6.0) -> DataFrame:
    """Rating rows with mean vote strictly inside (low, high), by total votes."""
    v = F.col("mean_vote")
    return ratings.where((v > low) & (v < high)).orderBy(F.col("total_votes").asc_nulls_first())


def dialogue_writers(principals: DataFrame, job: str = "dialogue") -> DataFrame:
    """Writer credits whose job is exactly ``job``, by title id."""
    return principals.where(
        (F.col("category") == "writer") & (F.col("job") == job)
    ).orderBy(F.col("imdb_title_id").asc_nulls_first())
