"""Runnable jobs: each takes a Spark session and the folder holding the raw
Parquet tables (``movies.parquet``, ``ratings.parquet``, ...) and returns a
DataFrame.  Jobs that store tables write them to the session's catalog and
return what they stored.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.countries import raw_primary_is
from reelstats.plans import analytics as A
from reelstats.plans import audit_suite as S
from reelstats.plans import (clean, credited_names, cross, explore, joins, key_discovery, profiles, profit, refresh,
                             rehearsal)
from reelstats.plans.layers import Layers
from reelstats.sources import catalog
from reelstats.sources.raw import RawTables
from reelstats.sources.schemas import MOVIES
from reelstats.streaming import merge, view_updates


def _layers(spark: SparkSession, root: str) -> Layers:
    return Layers(RawTables(spark, root))


# Staging listings

def films_mid_length(spark: SparkSession, root: str) -> DataFrame:
    return explore.films_mid_length(RawTables(spark, root).movies)


def people_divorced(spark: SparkSession, root: str) -> DataFrame:
    return explore.people_divorced(RawTables(spark, root).person_names)


def ratings_mid_range(spark: SparkSession, root: str) -> DataFrame:
    return explore.ratings_mid_range(RawTables(spark, root).ratings)


def dialogue_writers(spark: SparkSession, root: str) -> DataFrame:
    return explore.dialogue_writers(RawTables(spark, root).title_principals)


# Modeled tables

def model_movies(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).movies


def model_ratings(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).ratings


def model_actors(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).actors


def model_directors(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).directors


def model_writers(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).writers


def bridge_actors(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).bridge("actor")


def bridge_directors(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).bridge("director")


def bridge_writers(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).bridge("writer")


def unpivot_gdp(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).gdp_long


def unpivot_population(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).population_long


def model_countries(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).countries


def model_gdp(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).gdp


def model_population(spark: SparkSession, root: str) -> DataFrame:
    return _layers(spark, root).population


# Cleaning jobs: each stores its table and returns the stored rows.

def _store(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return catalog.publish_table(spark, df, f"{refresh.MODELED}.{name}",
                                 bucket_by=refresh.film_buckets(spark))


def clean_money(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, _layers(spark, root).movies_clean, "movies_clean")


def clean_countries(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, _layers(spark, root).movies_geo, "movies_geo")


def clean_actors(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, _layers(spark, root).actors_clean, "actors_clean")


def clean_directors(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, _layers(spark, root).directors_clean, "directors_clean")


def clean_writers(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, _layers(spark, root).writers_clean, "writers_clean")


def clean_preview(spark: SparkSession, root: str) -> DataFrame:
    return _store(spark, clean.clean_preview(_layers(spark, root).movies_clean), "movies_geo_preview")


def cleaning_dry_run(spark: SparkSession, root: str) -> DataFrame:
    return rehearsal.cleaning_dry_run(_layers(spark, root))


# Complete records

def film_profiles(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return profiles.film_profiles(raw.movies, raw.ratings, raw.title_principals, raw.person_names)


def person_careers(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return profiles.person_careers(raw.movies, raw.ratings, raw.title_principals, raw.person_names)


def genre_ratings_by_audience(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return profiles.genre_ratings_by_audience(raw.movies, raw.ratings)


def link_credited_names(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return credited_names.link_credited_names(raw.movies, raw.person_names, raw.title_principals)


# Joins that return a few rows

def popular_in_year(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return joins.popular_in_year(layers.movies, layers.ratings)


def top_rated_in_genre(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return joins.top_rated_in_genre(layers.movies, layers.ratings)


def actors_using_birth_name(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    people = layers.people.where(F.col("birth_name") == F.col("name"))
    return joins.actors_using_birth_name(layers.movies, layers.role("actor", people))


def recent_directors_no_death(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return joins.recent_directors_no_death(layers.movies, layers.directors)


def us_writers_birth_name(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    people = layers.people.where(F.col("birth_name") == F.col("name"))
    return joins.us_writers_birth_name(layers.movies, layers.role("writer", people))


def writers_liked_abroad(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return joins.writers_liked_abroad(layers.writers, layers.ratings)


# Aggregate reports

def budget_by_language(spark: SparkSession, root: str) -> DataFrame:
    return A.budget_by_language(_layers(spark, root).movies_clean)


def longest_by_genre(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return A.longest_by_genre(layers.movies_clean, layers.actors_clean)


def metascore_by_year(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return A.metascore_by_year(layers.movies_clean, layers.writers_clean)


def gross_vs_budget_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return A.gross_vs_budget_by_genre(_layers(spark, root).movies_clean)


def low_votes_by_title(spark: SparkSession, root: str) -> DataFrame:
    return A.low_votes_by_title(_layers(spark, root).ratings)


def best_ratings_by_writer(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return A.best_ratings_by_writer(layers.ratings, layers.writers_clean)


def critic_reviews_above_avg(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return A.critic_reviews_above_avg(layers.movies_clean, layers.writers_clean)


def genres_below_avg_budget(spark: SparkSession, root: str) -> DataFrame:
    return A.genres_below_avg_budget(_layers(spark, root).movies_clean)


def titles_above_avg_vote(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return A.titles_above_avg_vote(layers.movies_clean, layers.ratings)


def genres_rated_lower_in_us(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return A.genres_rated_lower_in_us(layers.movies_clean, layers.ratings)


# Film and indicator reports

def _country_films(spark: SparkSession, root: str, country: str) -> Layers:
    """Layers whose film tables hold only films whose primary country is
    ``country``.  The test on the raw text is pushed to the Parquet scan and
    commutes with deduplication and cleaning, which work row by row."""
    return Layers(RawTables(spark, root), movie_filter=raw_primary_is(F.col("country"), country))


def gdp_vs_budget(spark: SparkSession, root: str) -> DataFrame:
    layers = _country_films(spark, root, "Mexico")
    return cross.gdp_vs_budget(layers.movies_geo, layers.gdp_long, layers.country_pairs)


def population_vs_vote(spark: SparkSession, root: str) -> DataFrame:
    layers = _country_films(spark, root, "United States")
    return cross.population_vs_vote(layers.movies_geo, layers.population_long,
                                     layers.country_pairs, layers.ratings)


def gdp_vs_duration(spark: SparkSession, root: str) -> DataFrame:
    layers = _country_films(spark, root, "United States")
    return cross.gdp_vs_duration(layers.movies_geo, layers.gdp_long, layers.country_pairs)


def flops_by_country_year(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return cross.flops_by_country_year(layers.movies_geo, layers.gdp_long, layers.country_pairs)


def gdp_vs_rating_gap(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return cross.gdp_vs_rating_gap(layers.movies_geo, layers.gdp_long, layers.country_pairs,
                                   layers.ratings)


def gdp_duration_correlation(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return cross.gdp_duration_correlation(layers.movies_geo, layers.gdp_long,
                                          layers.country_pairs)


def films_per_capita(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return cross.films_per_capita(layers.movies_geo, layers.population_long, layers.country_pairs)


def budget_share_of_gdp(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return cross.budget_share_of_gdp(layers.movies_geo, layers.gdp_long, layers.country_pairs)


def film_country_economics(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return cross.film_country_economics(layers.raw.movies, layers.gdp_long, layers.population_long)


def suggest_country_aliases(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return cross.suggest_country_aliases(raw.movies, raw.gdp_wide)


def profit_rating_correlation(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return profit.profit_rating_correlation(layers.movies_clean, layers.ratings)


def actor_profit_summary(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return profit.actor_profit_summary(layers.raw.title_principals, layers.movies_clean, layers.ratings)


def profit_drivers(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return profit.profit_drivers(layers.movies_clean, layers.ratings)


# Quality checks

def audit_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return S.primary_keys(layers, layers.raw)


def audit_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return S.foreign_keys(layers, layers.raw)


def audit_childless(spark: SparkSession, root: str) -> DataFrame:
    return S.childless(_layers(spark, root))


def audit_null_keys(spark: SparkSession, root: str) -> DataFrame:
    return S.null_keys(_layers(spark, root))


def audit_cardinality(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return S.cardinality(layers, layers.raw)


def audit_cardinality_approx(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return S.cardinality(layers, layers.raw, approx=True)


def audit_casts(spark: SparkSession, root: str) -> DataFrame:
    layers = _layers(spark, root)
    return S.casts(layers, layers.raw)


def audit_country_matches(spark: SparkSession, root: str) -> DataFrame:
    return S.countries_matched(_layers(spark, root))


def discover_keys(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables(spark, root)
    return key_discovery.discover_keys(
        {name: getattr(raw, name) for name in ("movies", "ratings", "person_names", "title_principals")})


def audit_report(spark: SparkSession, root: str) -> DataFrame:
    return refresh.audit_report(spark, root)


# Storing jobs and views

def ingest_staging(spark: SparkSession, root: str) -> DataFrame:
    return refresh.ingest_staging(spark, root)


def refresh_film_tables(spark: SparkSession, root: str) -> DataFrame:
    return refresh.refresh_film_tables(spark, root)


def refresh_indicator_tables(spark: SparkSession, root: str) -> DataFrame:
    return refresh.refresh_indicator_tables(spark, root)


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    return refresh.publish_views(spark, root)


def v_avg_income_versus_budget(spark: SparkSession, root: str) -> DataFrame:
    return refresh.publish_view(spark, root, "v_avg_income_versus_budget")


def v_max_ratings_per_writer(spark: SparkSession, root: str) -> DataFrame:
    return refresh.publish_view(spark, root, "v_max_ratings_per_writer")


def v_avg_gross_income_per_genre_greater_than_avg_budget(spark: SparkSession, root: str) -> DataFrame:
    return refresh.publish_view(spark, root, "v_avg_gross_income_per_genre_greater_than_avg_budget")


def v_avg_gdp_to_budget(spark: SparkSession, root: str) -> DataFrame:
    return refresh.publish_view(spark, root, "v_avg_gdp_to_budget")


def v_avg_population_to_vote(spark: SparkSession, root: str) -> DataFrame:
    return refresh.publish_view(spark, root, "v_avg_population_to_vote")


def v_avg_gdp_to_duration(spark: SparkSession, root: str) -> DataFrame:
    return refresh.publish_view(spark, root, "v_avg_gdp_to_duration")


# Streaming

def merge_movie_drops(spark: SparkSession, root: str) -> DataFrame:
    """Merge the movie rows of ``root`` into the table ``modeled.movies`` and return it.

    The table is the merged rows themselves, partitioned by ``merge_bucket``: a run writes new rows only.

    ``movies.parquet`` may be a file or a folder of part files, on any file
    system.  The stream's progress and its merged rows live under the session's
    work folder, keyed by the source folder, so a rerun resumes instead of
    starting over.  The last letter stands as a pattern because a stream lists
    a single file only through one.
    """
    key = hashlib.sha1(root.encode()).hexdigest()[:16]
    base = f"{catalog.work_dir(spark)}/movie_merge/{key}"
    merged = merge.merge_movie_drops(
        spark, f"{root}/movies.parque[t]", f"{base}/table", f"{base}/checkpoint", MOVIES)
    if merged.isEmpty():  # nothing is stored yet that the table could point at
        return catalog.publish_table(spark, merged, f"{refresh.MODELED}.movies")
    return catalog.attach_table(spark, f"{refresh.MODELED}.movies", f"{base}/table").select(*MOVIES.names)


def update_views(spark: SparkSession, root: str) -> DataFrame:
    """Bring the six reporting views up to date with the film rows of ``root`` not seen before, and list their rows.

    Only new rows are worked on; the indicator tables are read as they are.  Progress is kept as for ``merge_movie_drops``.
    """
    layers = _layers(spark, root)
    folder = f"{catalog.work_dir(spark)}/view_updates/{hashlib.sha1(root.encode()).hexdigest()[:16]}"
    updates = view_updates.ViewUpdates(spark, folder, layers.gdp_long, layers.population_long, layers.country_pairs)
    return view_updates.update_views(
        updates, {name: f"{root}/{name}.parque[t]" for name in view_updates.STREAMED})
