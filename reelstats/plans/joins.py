"""Film-to-credit and film-to-rating lookups that return a handful of rows.

Each takes the modeled tables and returns any ``n`` qualifying rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.sources.schemas import MOVIES

_MOVIE_COLUMNS = [f.name for f in MOVIES.fields]
_DROPPED = {"production_company", "actors"}


def _movie_part(with_id: bool) -> list[str]:
    cols = [c for c in _MOVIE_COLUMNS if c not in _DROPPED and c != "imdb_title_id"]
    return (["imdb_title_id"] if with_id else []) + cols


def _role_part(role_table: DataFrame) -> list[str]:
    return [c for c in role_table.columns if c != "imdb_title_id"]


def popular_in_year(movies: DataFrame, ratings: DataFrame, year: int = 1965,
                    min_votes: int = 3000, n: int = 12) -> DataFrame:
    """Films of ``year`` with more than ``min_votes`` votes, with their ratings."""
    return (
        movies.where(F.col("year") == year)
        .join(ratings.where(F.col("total_votes") > min_votes), "imdb_title_id")
        .limit(n)
    )


def top_rated_in_genre(movies: DataFrame, ratings: DataFrame, genre: str = "Horror",
                       min_mean: float = 8.0, n: int = 5) -> DataFrame:
    """Films whose whole genre text is ``genre`` with mean vote above ``min_mean``."""
    return (
        movies.where(F.col("genre") == genre)
        .join(ratings.where(F.col("mean_vote") > min_mean), "imdb_title_id")
        .limit(n)
    )


def actors_using_birth_name(movies: DataFrame, actors: DataFrame, n: int = 5) -> DataFrame:
    """Film and actor rows where the actor's name equals the birth name."""
    same = actors.where(F.col("birth_name") == F.col("name"))
    return movies.join(same, "imdb_title_id").select(
        *_movie_part(True), *_role_part(actors)
    ).limit(n)


def recent_directors_no_death(movies: DataFrame, directors: DataFrame, after: int = 2015,
                              n: int = 5) -> DataFrame:
    """Recent films left-joined by director name to director credits, keeping
    rows with no death year: living directors and films matching no one.

    The left join followed by the null test equals the union of the films
    joined to directors without a death year and the films matching no
    director at all, padded with nulls.  Filtering the director side before
    the join keeps the name fan-out small.
    """
    recent = movies.where(F.col("year") > after)
    role_cols = _role_part(directors)
    dirs = directors.drop("imdb_title_id")
    living = dirs.where(F.col("death_year").isNull())
    matched = recent.join(living, recent["director"] == living["name"]).select(
        *[recent[c] for c in _movie_part(False)], *[living[c] for c in role_cols]
    )
    # One row for each name: a director of many films would otherwise meet in one task.
    names = dirs.select(F.col("name").alias("_name")).distinct()
    unmatched = recent.join(names, recent["director"] == names["_name"], "left_anti").select(
        *_movie_part(False),
        *[F.lit(None).cast(dirs.schema[c].dataType).alias(c) for c in role_cols],
    )
    return matched.unionByName(unmatched).limit(n)


def us_writers_birth_name(movies: DataFrame, writers: DataFrame, country: str = "USA",
                          n: int = 5) -> DataFrame:
    """Writer credits on films whose raw country is exactly ``country``, where
    the writer's name equals the birth name.  Writers are kept per credit
    (a right join from films to credits); the country test rejects credits
    of unknown films, so an inner join gives the same rows.
    """
    films = movies.where(F.col("country") == country)
    same = writers.where(F.col("birth_name") == F.col("name"))
    return films.join(same, "imdb_title_id").select(
        *_movie_part(True), *_role_part(writers)
    ).limit(n)


def writers_liked_abroad(writers: DataFrame, ratings: DataFrame, min_rating: float = 5.0,
                         n: int = 5) -> DataFrame:
    """Writer credits on films rated above ``min_rating`` by non-US voters."""
    return writers.join(
        ratings.where(F.col("non_us_voters_rating") > min_rating), "imdb_title_id"
    ).limit(n)
