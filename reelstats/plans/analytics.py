"""Aggregate reports over the cleaned films, credits and ratings.

Genre and language are grouped as whole text (``Drama, History`` is its own
group).  Budgets are averaged as stored, mixing currencies.  Where a report
joins a film to its credits only to test membership or take a maximum, the
credit side is reduced to distinct title ids first, so a film credited to
many people is not multiplied through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _first(df: DataFrame, col: str, n: int | None, *ties: str) -> DataFrame:
    """Rows in ``col`` order (nulls first), ties broken by ``ties``; first ``n``."""
    ordered = df.orderBy(*[F.col(c).asc_nulls_first() for c in (col, *ties)])
    return ordered.limit(n) if n is not None else ordered


def in_currency(clean: DataFrame, currency: str | None) -> DataFrame:
    """Films whose budget is in ``currency`` (all films when None).

    Budgets are stored as delivered, in many currencies; averaging them
    together mixes units, so reports can be restricted to one currency.
    """
    return clean if currency is None else clean.where(F.col("budget_currency") == currency)


def budget_by_language(clean: DataFrame, min_avg: float = 1_000_000, n: int | None = 12,
                       currency: str | None = None) -> DataFrame:
    """Mean budget per language above ``min_avg``; the text ``None`` is excluded."""
    grouped = (
        in_currency(clean, currency).where(F.col("language") != "None")
        .groupBy("language")
        .agg(F.avg("budget").alias("avg_budget"))
        .where(F.col("avg_budget") > min_avg)
    )
    return _first(grouped, "language", n)


def longest_by_genre(clean: DataFrame, actors_clean: DataFrame, min_max: int = 80,
                     n: int | None = 12) -> DataFrame:
    """Longest running time per genre among films with a cleaned actor credit."""
    credited = actors_clean.select("imdb_title_id")
    grouped = (
        clean.join(credited, "imdb_title_id", "left_semi")
        .groupBy("genre")
        .agg(F.max("duration").alias("max_duration"))
        .where(F.col("max_duration") > min_max)
    )
    return _first(grouped, "genre", n)


def metascore_by_year(clean: DataFrame, writers_clean: DataFrame, n: int | None = 12) -> DataFrame:
    """Mean metascore per year, each film weighted by its cleaned writer rows.

    Writer rows are counted per title before the join, so the join moves one
    row per film instead of one per credit.
    """
    weights = writers_clean.groupBy("imdb_title_id").agg(F.count(F.lit(1)).alias("_w"))
    joined = clean.where(F.col("metascore").isNotNull()).join(weights, "imdb_title_id")
    grouped = joined.groupBy("year").agg(
        (F.sum(F.col("metascore") * F.col("_w")) / F.sum("_w")).alias("avg_metascore")
    )
    return _first(grouped, "year", n)


def gross_vs_budget_by_genre(clean: DataFrame, min_gross: float = 60000, n: int | None = 12,
                             gross_name: str = "avg_usa_gross_income",
                             currency: str | None = None) -> DataFrame:
    """Mean US gross and mean budget per genre where the mean gross exceeds ``min_gross``."""
    grouped = (
        in_currency(clean, currency).groupBy("genre")
        .agg(F.avg("usa_gross_income").alias(gross_name), F.avg("budget").alias("avg_budget"))
        .where(F.col(gross_name) > min_gross)
    )
    return _first(grouped, "genre", n)


def low_votes_by_title(ratings: DataFrame, min_non_us: float = 1000, n: int | None = 12) -> DataFrame:
    """Per title, the summed one-to-five-star votes of rows with many non-US votes."""
    low = sum((F.col(f"votes_{i}") for i in range(2, 6)), F.col("votes_1"))
    grouped = (
        ratings.where(F.col("non_us_voters_votes") > min_non_us)
        .groupBy("imdb_title_id")
        .agg(F.sum(low).alias("total_votes"))
    )
    return grouped.limit(n) if n is not None else grouped


def best_ratings_by_writer(ratings: DataFrame, writers_clean: DataFrame,
                           n: int | None = 12) -> DataFrame:
    """Highest US and non-US voter ratings per writer name (namesakes merge).

    Ratings are first reduced to their per-title maxima, which the maximum
    per name does not change.
    """
    per_title = ratings.groupBy("imdb_title_id").agg(
        F.max("us_voters_rating").alias("_us"), F.max("non_us_voters_rating").alias("_non_us")
    )
    pairs = writers_clean.select("imdb_title_id", "name")
    grouped = pairs.join(per_title, "imdb_title_id").groupBy("name").agg(
        F.max("_us").alias("max_us_rating"), F.max("_non_us").alias("max_non_us_rating")
    )
    return grouped.limit(n) if n is not None else grouped


def critic_reviews_above_avg(clean: DataFrame, writers_clean: DataFrame,
                             n: int | None = 12) -> DataFrame:
    """Distinct (year, critic reviews) above the mean user-review count."""
    threshold = clean.agg(F.avg("reviews_from_users")).scalar()
    credited = writers_clean.select("imdb_title_id")
    pairs = (
        clean.where(F.col("reviews_from_critics") > threshold)
        .join(credited, "imdb_title_id", "left_semi")
        .select("year", "reviews_from_critics")
        .distinct()
    )
    ordered = pairs.orderBy(F.col("year").asc_nulls_first(), F.col("reviews_from_critics").asc_nulls_first())
    return ordered.limit(n) if n is not None else ordered


def _genre_gross(clean: DataFrame) -> DataFrame:
    return clean.groupBy("genre").agg(
        F.avg("usa_gross_income").alias("avg_usa_gross_income"), F.avg("budget").alias("avg_budget")
    )


def genres_below_avg_budget(clean: DataFrame, n: int | None = 12,
                            currency: str | None = None) -> DataFrame:
    """Genres whose mean US gross is below the mean budget of all cleaned films."""
    clean = in_currency(clean, currency)
    threshold = clean.agg(F.avg("budget")).scalar()
    grouped = _genre_gross(clean).where(F.col("avg_usa_gross_income") < threshold)
    return _first(grouped, "genre", n)


def genres_above_avg_budget(clean: DataFrame) -> DataFrame:
    """Genres whose mean US gross exceeds the mean budget of all cleaned films."""
    threshold = clean.agg(F.avg("budget")).scalar()
    return _genre_gross(clean).where(F.col("avg_usa_gross_income") > threshold).select(
        "genre", "avg_usa_gross_income"
    )


def titles_above_avg_vote(clean: DataFrame, ratings: DataFrame, n: int | None = 15) -> DataFrame:
    """Cleaned films whose average vote exceeds the mean vote of all rating rows."""
    threshold = ratings.agg(F.avg("mean_vote")).scalar()
    rows = clean.where(F.col("avg_votes") > threshold).select("imdb_title_id", "title", "avg_votes")
    return _first(rows, "title", n, "imdb_title_id", "avg_votes")


def genres_rated_lower_in_us(clean: DataFrame, ratings: DataFrame, n: int | None = 15,
                             against: str = "own") -> DataFrame:
    """Per genre, mean duration and voter ratings where US voters rate lower.

    ``against="own"`` compares a genre's US mean with its own non-US mean;
    ``against="highest"`` compares it with the highest non-US mean of any
    genre.
    """
    if against not in ("own", "highest"):
        raise ValueError("against must be 'own' or 'highest'")
    joined = clean.select("imdb_title_id", "genre", "duration").join(
        ratings.select("imdb_title_id", "non_us_voters_rating", "us_voters_rating"), "imdb_title_id"
    )
    per_genre = joined.groupBy("genre").agg(
        F.avg("duration").alias("avg_duration"),
        F.avg("non_us_voters_rating").alias("non_us_rating_avg"),
        F.avg("us_voters_rating").alias("us_rating_avg"),
    )
    bound = (
        F.col("non_us_rating_avg") if against == "own"
        else per_genre.agg(F.max("non_us_rating_avg")).scalar()
    )
    return _first(per_genre.where(F.col("us_rating_avg") < bound), "genre", n)
