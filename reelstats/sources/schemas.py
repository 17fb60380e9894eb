"""Declared schemas of the six raw tables the jobs receive.

Column names follow the source headers, including the misspelled
``worlwide_gross_income``.  Every column is nullable.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

FIRST_YEAR = 1960
LAST_YEAR = 2018
YEARS = tuple(range(FIRST_YEAR, LAST_YEAR + 1))
YEAR_COLUMNS = tuple(f"y{y}" for y in YEARS)


def _struct(spec: str) -> StructType:
    """Build a StructType from ``name type`` pairs separated by commas."""
    types = {"string": StringType(), "bigint": LongType(), "double": DoubleType()}
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


MOVIES = _struct(
    "imdb_title_id string, title string, original_title string, year bigint, "
    "date_published string, genre string, duration bigint, country string, "
    "language string, director string, writer string, production_company string, "
    "actors string, description string, avg_vote double, votes bigint, "
    "budget string, usa_gross_income string, worlwide_gross_income string, "
    "metascore double, reviews_from_users double, reviews_from_critics double"
)

RATING_GROUPS = (
    "allgenders_0age allgenders_18age allgenders_30age allgenders_45age "
    "males_allages males_0age males_18age males_30age males_45age "
    "females_allages females_0age females_18age females_30age females_45age"
).split()

RATINGS = _struct(
    "imdb_title_id string, weighted_average_vote double, total_votes bigint, "
    "mean_vote double, median_vote double, "
    + ", ".join(f"votes_{i} bigint" for i in range(10, 0, -1))
    + ", "
    + ", ".join(f"{g}_avg_vote double, {g}_votes double" for g in RATING_GROUPS)
    + ", top1000_voters_rating double, top1000_voters_votes double"
    + ", us_voters_rating double, us_voters_votes double"
    + ", non_us_voters_rating double, non_us_voters_votes double"
)

PERSON_NAMES = _struct(
    "imdb_name_id string, name string, birth_name string, height double, bio string, "
    "birth_details string, birth_year double, date_of_birth string, "
    "place_of_birth string, death_details string, death_year double, "
    "date_of_death string, place_of_death string, reason_of_death string, "
    "spouses bigint, divorces bigint, spouses_with_children bigint, children string, "
    "primary_profession string, known_for_titles string"
)

TITLE_PRINCIPALS = _struct(
    "imdb_title_id string, ordering bigint, imdb_name_id string, category string, "
    "job string, characters string"
)

_INDICATOR_IDS = "country_name string, country_code string, indicator_name string, indicator_code string"

GDP_WIDE = _struct(_INDICATOR_IDS + ", " + ", ".join(f"{c} string" for c in YEAR_COLUMNS))
POPULATION_WIDE = GDP_WIDE

RAW_TABLES: dict[str, StructType] = {
    "movies": MOVIES,
    "ratings": RATINGS,
    "person_names": PERSON_NAMES,
    "title_principals": TITLE_PRINCIPALS,
    "gdp_wide": GDP_WIDE,
    "population_wide": POPULATION_WIDE,
}
