"""Cleaning jobs: money text to currency and amount, country lists to a
primary country, and float years to integers in the credit tables.

All three are single narrow stages (scan, filter, project): no shuffle and no
Python worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions import countries as C
from reelstats.functions import money as M
from reelstats.functions.casts import truncated_bigint
from reelstats.plans.model import PERSON_COLUMNS, role_id_column

CLEAN_MOVIE_COLUMNS = [
    "imdb_title_id", "title", "original_title", "year", "genre", "duration", "country",
    "language", "director", "writer", "production_company", "actors", "description",
    "avg_votes", "votes", "budget_currency", "budget", "usa_gross_income",
    "worlwide_gross_income_currency", "worlwide_gross_income", "metascore",
    "reviews_from_users", "reviews_from_critics",
]

GEO_MOVIE_COLUMNS = (
    CLEAN_MOVIE_COLUMNS[:7] + ["other_countries"] + CLEAN_MOVIE_COLUMNS[7:]
)


def clean_money(movies: DataFrame, on_error: str = "fail") -> DataFrame:
    """Films with both grosses, money split into currency and integer amount.

    ``budget`` and ``usa_gross_income`` must be exactly a currency token, one
    space and digits; ``worlwide_gross_income`` uses its first two tokens.
    Anything malformed fails the job, or becomes null with
    ``on_error="null"``.  Amounts are never converted between currencies.
    """
    kept = movies.where(
        F.col("usa_gross_income").isNotNull() & F.col("worlwide_gross_income").isNotNull()
    )
    budget = F.col("budget")
    world = F.col("worlwide_gross_income")
    return kept.select(
        "imdb_title_id", "title", "original_title", "year", "genre", "duration", "country",
        "language", "director", "writer", "production_company", "actors", "description",
        F.col("avg_vote").alias("avg_votes"),
        "votes",
        M.strict_currency(budget, on_error).alias("budget_currency"),
        M.strict_amount(budget, "budget", on_error).alias("budget"),
        M.strict_amount(F.col("usa_gross_income"), "usa_gross_income", on_error).alias("usa_gross_income"),
        M.leading_currency(world).alias("worlwide_gross_income_currency"),
        M.leading_amount(world, "worlwide_gross_income", on_error).alias("worlwide_gross_income"),
        "metascore", "reviews_from_users", "reviews_from_critics",
    )


def clean_countries(movies_clean: DataFrame, aliases: dict[str, str] = C.COUNTRY_ALIASES) -> DataFrame:
    """Primary country standardised, the rest in ``other_countries``.

    Rows and all other columns are unchanged.
    """
    raw = F.col("country")
    replaced = {
        "country": C.primary_country(raw, aliases).alias("country"),
        "other_countries": C.other_countries(raw, aliases).alias("other_countries"),
    }
    return movies_clean.select(*[replaced.get(c, F.col(c)) for c in GEO_MOVIE_COLUMNS])


def clean_role(role_table: DataFrame, role: str) -> DataFrame:
    """Credits of people with both years known, the years as integers.

    ``date_of_birth`` and ``spouses_with_children`` are dropped; only actors
    keep ``characters``.
    """
    kept = role_table.where(F.col("birth_year").isNotNull() & F.col("death_year").isNotNull())
    drop = {"date_of_birth", "spouses_with_children"}
    person = [c for c in PERSON_COLUMNS if c not in drop]
    id_col = role_id_column(role)
    tail = (
        ["imdb_title_id", "category", "characters", "reason_of_death", id_col]
        if role == "actor"
        else ["imdb_title_id", "category", "reason_of_death", id_col]
    )
    cast = {
        "birth_year": truncated_bigint(F.col("birth_year")).alias("birth_year"),
        "death_year": truncated_bigint(F.col("death_year")).alias("death_year"),
    }
    return kept.select(*[cast.get(c, F.col(c)) for c in person + tail])


PREVIEW_ROWS = 50


def clean_preview(movies_clean: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Trial run of the country cleaning on at most ``rows`` films with a country."""
    sample = movies_clean.where(F.col("country").isNotNull()).limit(rows)
    return clean_countries(sample)
