"""Modelling jobs: deduplicated films and ratings, credit tables, bridges,
and the country dimension with its GDP and population facts.

Each function maps DataFrames to a DataFrame; reading and storing happen in
``reelstats.plans.refresh`` and ``reelstats.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.ids import ROW_REF, pair_id
from reelstats.operators.dense_ids import with_dense_id
from reelstats.operators.skew import SALT, bounded_broadcast, salted_join
from reelstats.operators.unpivot import unpivot_years
from reelstats.sources.schemas import YEAR_COLUMNS

ROLES = ("actor", "director", "writer")

# Person columns carried into a credit table, in output order.
PERSON_COLUMNS = [
    "name", "birth_name", "height", "bio", "birth_details", "birth_year",
    "date_of_birth", "place_of_birth", "death_details", "death_year", "spouses",
    "divorces", "spouses_with_children", "children", "known_for_titles",
]
CREDIT_COLUMNS = ["imdb_title_id", "category", "characters"]


def role_id_column(role: str) -> str:
    return f"{role}_name_id"


def model_movies(movies: DataFrame) -> DataFrame:
    """Whole-row repeats removed; rows sharing only a title id all remain.

    Spark removes copies inside each map task before the shuffle, so even a
    row repeated millions of times moves once per task.
    """
    return movies.distinct()


def model_ratings(ratings: DataFrame) -> DataFrame:
    """Whole-row repeats removed, as for films."""
    return ratings.distinct()


def role_credits(principals: DataFrame, role: str) -> DataFrame:
    """Credits whose category is exactly ``role`` (``actress`` is not ``actor``)."""
    return principals.where(F.col("category") == role)


def model_role(
    people: DataFrame,
    principals: DataFrame,
    role: str,
    keys_hot: list | None = None,
    reason_source: str = "date_of_death",
) -> DataFrame:
    """People joined to their credits of one role, one row per matching pair.

    The film exports hold causes of death in ``date_of_death``, so that text
    is carried as ``reason_of_death``; for exports whose ``reason_of_death``
    column holds the causes, pass ``reason_source="reason_of_death"``.

    Every row gets a text id, derived from the two source rows' positions
    when both inputs carry ``_row_ref`` (see ``reelstats.functions.ids``) and
    random otherwise.  The join splits people credited far more often than
    others (a narrator credited on a tenth of all films) over several tasks.
    ``people`` may have been placed for several such joins (see ``placed_for_joins``).
    """
    by_position = ROW_REF in people.columns and ROW_REF in principals.columns

    def refs(alias: str) -> list:
        return [F.col(ROW_REF).alias(alias)] if by_position else []

    credits = role_credits(principals, role).select(
        "imdb_name_id", "imdb_title_id", "category", "characters", *refs("_credit_ref")
    )
    persons = people.select(
        "imdb_name_id", F.col(reason_source).alias("_reason"), *PERSON_COLUMNS, *refs("_person_ref"),
        *[c for c in people.columns if c == SALT],
    )
    joined = salted_join(credits, persons, "imdb_name_id", "inner", keys_hot=keys_hot)
    id_col = role_id_column(role)
    tail = (
        ["reason_of_death", id_col] if role == "actor" else [id_col, "reason_of_death"]
    )
    # Ids from the source positions of the credit and the person when both
    # are known (stable under recomputation); otherwise random UUIDs.
    ids = pair_id(F.col("_credit_ref"), F.col("_person_ref")) if by_position else F.expr("uuid()")
    return joined.select(
        *PERSON_COLUMNS,
        *CREDIT_COLUMNS,
        F.col("_reason").alias("reason_of_death"),
        ids.alias(id_col),
    ).select(*PERSON_COLUMNS, *CREDIT_COLUMNS, *tail)


def bridge(principals: DataFrame, role: str) -> DataFrame:
    """Film-to-person pairs of one role; actors also keep ``characters``."""
    cols = ["imdb_title_id", "imdb_name_id"] + (["characters"] if role == "actor" else [])
    return role_credits(principals, role).select(*cols)


INDICATOR_IDS = ["Country_Name", "Country_Code", "Indicator_Name", "Indicator_Code"]


def normalized_indicator_headers(wide: DataFrame) -> DataFrame:
    """Rename the four id columns to the long tables' spelling."""
    wanted = {c.lower(): c for c in INDICATOR_IDS}
    renames = {c: wanted[c.lower().replace(" ", "_")] for c in wide.columns
               if c.lower().replace(" ", "_") in wanted}
    return wide.withColumnsRenamed(renames)


def unpivot_gdp(gdp_wide: DataFrame) -> DataFrame:
    """One row per country and year with GDP as a double (blank -> null)."""
    wide = normalized_indicator_headers(gdp_wide)
    return unpivot_years(wide, INDICATOR_IDS, list(YEAR_COLUMNS), "GDP", "double")


def unpivot_population(population_wide: DataFrame) -> DataFrame:
    """One row per country and year with population as a bigint (blank -> null)."""
    wide = normalized_indicator_headers(population_wide)
    return unpivot_years(wide, INDICATOR_IDS, list(YEAR_COLUMNS), "Population", "long")


def country_pairs(gdp_long: DataFrame) -> DataFrame:
    """Distinct (country_name, country_code) of the GDP table."""
    return gdp_long.select(
        F.col("Country_Name").alias("country_name"),
        F.col("Country_Code").alias("country_code"),
    ).distinct()


def model_countries(gdp_long: DataFrame) -> DataFrame:
    """Distinct country names and codes of the GDP table, numbered 1..N in
    name and code order."""
    return with_dense_id(country_pairs(gdp_long), "country_id", first=False)


def _model_fact(long: DataFrame, countries: DataFrame, value_in: str, value_out: str,
                id_col: str) -> DataFrame:
    dim = bounded_broadcast(countries.select("country_name", "country_id"))
    facts = long.join(dim, long["Country_Name"] == dim["country_name"]).select(
        "country_id",
        F.col("Indicator_Name").alias("indicator_name"),
        F.col("Year").alias("year"),
        F.col(value_in).alias(value_out),
    )
    return with_dense_id(facts, id_col)


def model_gdp(gdp_long: DataFrame, countries: DataFrame) -> DataFrame:
    """GDP facts keyed by country id, with a dense ``gdp_id``; blanks kept."""
    return _model_fact(gdp_long, countries, "GDP", "gdp", "gdp_id")


def model_population(population_long: DataFrame, countries: DataFrame) -> DataFrame:
    """Population facts of countries in the dimension, with a dense ``pop_id``."""
    return _model_fact(population_long, countries, "Population", "population", "pop_id")
