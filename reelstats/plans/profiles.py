"""Complete records: one per film, one per person, and ratings by audience.

Listings and ratings arrive again with newer figures, side by side with the old
ones.  A profile keeps the latest of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.operators.skew import salted_join
from reelstats.sources.schemas import MOVIES, RATING_GROUPS, RATINGS

TITLE = "imdb_title_id"
CREDITS = "array<struct<ordering:bigint,category:string,imdb_name_id:string,name:string>>"


def latest(rows: DataFrame, votes: str, columns: list[str]) -> DataFrame:
    """The row of each title with the most ``votes``, of equal ones the greatest by ``columns`` in order.

    One aggregation: every task keeps one row for each title before the
    shuffle, so a title repeated many times moves once for each task.
    """
    best = F.max(F.struct(F.col(votes).alias("_most"), *[c for c in columns if c != TITLE]))
    return rows.groupBy(TITLE).agg(best.alias("_row")).select(*[c if c == TITLE else f"_row.{c}" for c in columns])


def latest_listings(movies: DataFrame) -> DataFrame:
    return latest(movies, "votes", MOVIES.fieldNames())


def latest_votes(ratings: DataFrame) -> DataFrame:
    # Later columns can't change these two: they only decide between rows that agree on both.
    return latest(ratings, "total_votes", [TITLE, "weighted_average_vote", "total_votes", "mean_vote"]).drop(
        "weighted_average_vote")


def names_by_id(people: DataFrame) -> DataFrame:
    return people.groupBy("imdb_name_id").agg(F.max("name").alias("name"))


def film_profiles(movies: DataFrame, ratings: DataFrame, principals: DataFrame, people: DataFrame,
                  keys_hot: list | None = None) -> DataFrame:
    """One row per title: its latest listing, latest votes and distinct credits with the people's names.

    ``credits`` is sorted by ordering, category and person id, and empty for a
    title without any.  Everything is grouped and joined by title, so each
    table is shuffled once; people credited very often are split over several tasks.
    """
    named = salted_join(principals.select(TITLE, "ordering", "category", "imdb_name_id"), names_by_id(people),
                        "imdb_name_id", "left", keys_hot=keys_hot)
    credits = named.groupBy(TITLE).agg(F.sort_array(F.collect_set(
        F.struct("ordering", "category", "imdb_name_id", "name"))).cast(CREDITS).alias("credits"))
    return (latest_listings(movies).join(latest_votes(ratings), TITLE, "left").join(credits, TITLE, "left")
            .withColumn("credits", F.coalesce("credits", F.array().cast(CREDITS))))


def listed(text: str):
    """The parts of comma-joined text without outer spaces; empty parts are left out."""
    return F.filter(F.transform(F.split(text, ","), lambda part: F.trim(part)), lambda part: part != "")


def person_careers(movies: DataFrame, ratings: DataFrame, principals: DataFrame, people: DataFrame) -> DataFrame:
    """One row per person: films by role, active years, mean rating of the films and the titles they are known for.

    Only titles with a listing count as films; the figures come from the
    latest listing and ratings.  A person credited on very many films is summed up in
    every task first, so no task gathers that person's credits.
    """
    films = latest_listings(movies).select(TITLE, "title", "year").join(
        latest_votes(ratings).select(TITLE, "mean_vote"), TITLE, "left")
    credits = principals.select(TITLE, "imdb_name_id", "category").where("imdb_name_id IS NOT NULL").distinct()
    by_film = credits.join(films, TITLE)
    roles = (by_film.groupBy("imdb_name_id", "category").agg(F.count(F.lit(1)).alias("films"))
             .groupBy("imdb_name_id").agg(F.sort_array(F.collect_list(F.struct("category", "films"))).alias("roles")))
    figures = (by_film.select("imdb_name_id", TITLE, "year", "mean_vote").distinct().groupBy("imdb_name_id").agg(
        F.count(F.lit(1)).alias("films"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.avg("mean_vote").alias("avg_mean_vote")))
    known = (people.select("imdb_name_id", F.explode(listed("known_for_titles")).alias(TITLE)).distinct()
             .join(films.select(TITLE, "title"), TITLE, "left")
             .groupBy("imdb_name_id").agg(F.sort_array(F.collect_list(F.struct(TITLE, "title"))).alias("known_for")))
    person = "imdb_name_id"
    return (names_by_id(people).join(figures, person, "left").join(roles, person, "left").join(known, person, "left")
            .select(person, "name", F.coalesce("films", F.lit(0)).cast("long").alias("films"), "first_year", "last_year",
                    "avg_mean_vote", F.coalesce("roles", F.array().cast("array<struct<category:string,films:bigint>>")).alias("roles"),
                    F.coalesce("known_for", F.array().cast("array<struct<imdb_title_id:string,title:string>>")).alias("known_for")))


def genre_ratings_by_audience(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """How each age and gender group rates each genre: films, votes and the mean vote weighted by votes.

    A film counts for a group that cast votes on it, in each of its genres.
    """
    genres = latest_listings(movies).select(TITLE, F.explode(F.array_distinct(listed("genre"))).alias("genre"))
    groups = F.explode(F.array(*[
        F.struct(F.lit(g).alias("audience"), F.col(f"{g}_avg_vote").alias("vote"), F.col(f"{g}_votes").alias("votes"))
        for g in RATING_GROUPS])).alias("g")
    cast = latest(ratings, "total_votes", RATINGS.fieldNames()).select(TITLE, groups).select(TITLE, "g.*")
    return (genres.join(cast.where("vote IS NOT NULL AND votes > 0"), TITLE).groupBy("genre", "audience").agg(
        F.count(F.lit(1)).alias("films"), F.sum("votes").alias("votes"),
        (F.sum(F.col("vote") * F.col("votes")) / F.sum("votes")).alias("avg_vote")))
