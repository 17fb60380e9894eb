"""The full set of quality checks over one model of the data.

``layers`` is anything exposing the modeled tables by name: ``Layers`` built
from raw tables, or ``StoredLayers`` reading the stored catalog tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.plans import quality as Q
from reelstats.plans.cross import country_matches
from reelstats.plans.model import role_credits


def primary_keys(layers, raw) -> DataFrame:
    return Q.audit_primary_keys([
        ("movies", raw.movies, "imdb_title_id"),
        ("ratings", raw.ratings, "imdb_title_id"),
        ("person_names", raw.person_names, "imdb_name_id"),
        ("model_movies", layers.movies, "imdb_title_id"),
        ("model_ratings", layers.ratings, "imdb_title_id"),
        ("clean_money", layers.movies_clean, "imdb_title_id"),
        ("clean_countries", layers.movies_geo, "imdb_title_id"),
        ("model_actors", layers.actors, "actor_name_id"),
        ("clean_actors", layers.actors_clean, "actor_name_id"),
        ("model_directors", layers.directors, "director_name_id"),
        ("clean_directors", layers.directors_clean, "director_name_id"),
        ("model_writers", layers.writers, "writer_name_id"),
        ("clean_writers", layers.writers_clean, "writer_name_id"),
        ("model_countries", layers.countries, "country_id"),
        ("model_gdp", layers.gdp, "gdp_id"),
        ("model_population", layers.population, "pop_id"),
    ])


def foreign_keys(layers, raw) -> DataFrame:
    return Q.audit_foreign_keys([
        ("ratings", raw.ratings, "movies", raw.movies, "imdb_title_id"),
        ("title_principals", raw.title_principals, "movies", raw.movies, "imdb_title_id"),
        ("title_principals", raw.title_principals, "person_names", raw.person_names, "imdb_name_id"),
        ("clean_actors", layers.actors_clean, "bridge_actors", layers.bridge("actor"), "imdb_title_id"),
        ("clean_directors", layers.directors_clean, "bridge_directors", layers.bridge("director"),
         "imdb_title_id"),
        ("clean_writers", layers.writers_clean, "bridge_writers", layers.bridge("writer"), "imdb_title_id"),
        ("model_gdp", layers.gdp, "model_countries", layers.countries, "country_id"),
        ("model_population", layers.population, "model_countries", layers.countries, "country_id"),
    ])


def childless(layers) -> DataFrame:
    return Q.childless_check(layers.movies, layers.actors)


def null_keys(layers) -> DataFrame:
    checks = []
    for parent_name, parent in (("clean_money", layers.movies_clean), ("clean_countries", layers.movies_geo)):
        for role in ("actor", "director", "writer"):
            checks.append((parent_name, parent, f"bridge_{role}s", layers.bridge(role)))
    return Q.audit_null_keys(checks)


def cardinality(layers, raw, approx: bool = False) -> DataFrame:
    return Q.audit_cardinality([
        ("title_principals", raw.title_principals, "imdb_title_id"),
        ("title_principals", raw.title_principals, "imdb_name_id"),
        ("bridge_actors", layers.bridge("actor"), "imdb_name_id"),
    ], approx=approx)


def casts(layers, raw) -> DataFrame:
    """The eight intended conversions.  The actor years are counted from
    per-person actor-credit counts, which give the same totals as the actor
    table without multiplying credits out."""
    weights = (
        role_credits(raw.title_principals, "actor")
        .groupBy("imdb_name_id").agg(F.count(F.lit(1)).alias("_n"))
    )
    frames = [
        Q.cast_check("person_names", raw.person_names, "date_of_birth", "date"),
        Q.cast_check("person_names", raw.person_names, "date_of_death", "date"),
        Q.cast_check("model_movies", layers.movies, "date_published", "date"),
        Q.cast_check("model_movies", layers.movies, "budget", "bigint"),
        Q.cast_check("model_movies", layers.movies, "usa_gross_income", "bigint"),
        Q.cast_check("model_movies", layers.movies, "worlwide_gross_income", "bigint"),
        Q.weighted_cast_check("model_actors", raw.person_names, weights, "birth_year"),
        Q.weighted_cast_check("model_actors", raw.person_names, weights, "death_year"),
    ]
    return reduce(lambda a, b: a.unionByName(b), frames)


def countries_matched(layers) -> DataFrame:
    return country_matches(layers.movies_geo, layers.countries)


def combined_report(layers, raw) -> DataFrame:
    """All checks in one table: check, subject, detail, observed, problems, passed.

    ``observed`` is the number of rows examined and ``problems`` the number
    that failed the check (repeated keys, orphans, failed conversions, films
    without actors, unmatched countries).
    """
    text = F.col
    pk = primary_keys(layers, raw).select(
        F.lit("primary_key").alias("check"), text("table_name").alias("subject"),
        text("key_column").alias("detail"), F.col("row_count").alias("observed"),
        (F.col("row_count") - F.col("distinct_keys")).alias("problems"),
    )
    fk = foreign_keys(layers, raw).select(
        F.lit("foreign_key").alias("check"), text("child_table").alias("subject"),
        F.concat_ws(" -> ", "key_column", "parent_table").alias("detail"),
        F.col("child_rows").alias("observed"), F.col("orphan_rows").alias("problems"),
    )
    sizes = reduce(lambda a, b: a.union(b), [
        layers.bridge(role).agg(F.count(F.lit(1)).alias("bridge_rows"))
        .select(F.lit(f"bridge_{role}s").alias("bridge_table"), "bridge_rows")
        for role in ("actor", "writer", "director")])
    nk = null_keys(layers).join(sizes, "bridge_table").select(
        F.lit("bridge_orphans").alias("check"), text("bridge_table").alias("subject"),
        F.concat_ws(" -> ", F.lit("imdb_title_id"), "parent_table").alias("detail"),
        F.col("bridge_rows").alias("observed"), F.col("orphan_rows").alias("problems"),
    )
    ch = childless(layers).select(
        F.lit("childless").alias("check"), F.lit("model_movies").alias("subject"),
        F.lit("films without an actor credit").alias("detail"),
        F.col("films").alias("observed"), F.col("films_without_actor").alias("problems"),
    )
    card = cardinality(layers, raw).select(
        F.lit("cardinality").alias("check"), text("table_name").alias("subject"),
        text("column_name").alias("detail"), F.col("row_count").alias("observed"),
        (F.col("row_count") - F.col("distinct_values")).alias("problems"),
    )
    ca = casts(layers, raw).select(
        F.lit("cast").alias("check"), text("table_name").alias("subject"),
        F.concat_ws(" as ", "column_name", "target_type").alias("detail"),
        F.col("non_null").alias("observed"), F.col("failed").alias("problems"),
    )
    cm = countries_matched(layers).agg(
        F.count(F.lit(1)).alias("observed"), F.count_if(~F.col("matched")).alias("problems")
    ).select(
        F.lit("country_match").alias("check"), F.lit("clean_countries").alias("subject"),
        F.lit("primary countries without an indicator row").alias("detail"),
        "observed", "problems",
    )
    parts = [pk, fk, nk, ch, card, ca, cm]
    report = reduce(lambda a, b: a.unionByName(b), parts)
    # Repeats are expected in cardinality checks; elsewhere any problem fails.
    passed = F.when(F.col("check") == "cardinality", F.lit(True)).otherwise(F.col("problems") == 0)
    return report.select(
        "check", "subject", "detail", F.col("observed").cast("long").alias("observed"),
        F.col("problems").cast("long").alias("problems"), passed.alias("passed"),
    )
