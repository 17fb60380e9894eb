"""The modeled and cleaned tables as lazily built DataFrames.

``Layers`` derives every table of the film and indicator model from one set of
raw tables, building each plan once and sharing it between the reports that
read it.  Nothing is computed until a report runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.ids import ROW_REF
from reelstats.operators.skew import hot_keys, placed_for_joins
from reelstats.plans import clean, model
from reelstats.sources.raw import RawTables


class Layers:
    """All tables over ``raw``.  ``movie_filter``, a predicate on raw movie
    columns, restricts every film table to matching rows; it must be a row
    test, which commutes with deduplication and the row-by-row cleaning."""

    def __init__(self, raw: RawTables, movie_filter: Column | None = None):
        self.raw = raw
        self.movie_filter = movie_filter

    @property
    def spark(self):
        return self.raw.spark

    # films and ratings
    @cached_property
    def movies(self) -> DataFrame:
        raw = self.raw.movies
        return model.model_movies(raw if self.movie_filter is None else raw.where(self.movie_filter))

    @cached_property
    def ratings(self) -> DataFrame:
        return model.model_ratings(self.raw.ratings)

    @cached_property
    def movies_clean(self) -> DataFrame:
        return clean.clean_money(self.movies)

    @cached_property
    def movies_geo(self) -> DataFrame:
        return clean.clean_countries(self.movies_clean)

    # credits
    @cached_property
    def keys_hot(self) -> list:
        """Person ids credited so often that a join on them needs splitting."""
        return hot_keys(self.raw.title_principals, "imdb_name_id")

    @property
    def people(self) -> DataFrame:
        """People with their source positions, from which credit ids derive."""
        return self.raw.with_positions("person_names")

    def placed_people(self) -> DataFrame:
        """``people`` shuffled once for the joins of all roles, if the caller keeps (``persist``) them."""
        people = self.people.select("imdb_name_id", "date_of_death", *model.PERSON_COLUMNS, ROW_REF)
        return placed_for_joins(people, "imdb_name_id", self.keys_hot)

    def role(self, role: str, people: DataFrame | None = None) -> DataFrame:
        """The credit table of one role; ``people`` (derived from ``self.people``)
        may pre-filter the people side."""
        people = self.people if people is None else people
        principals = self.raw.with_positions("title_principals")
        return model.model_role(people, principals, role, self.keys_hot)

    def role_clean(self, role: str) -> DataFrame:
        """The cleaned credit table; people without both years are dropped
        before the join, which the cleaning would do after it."""
        known = self.people.where(
            F.col("birth_year").isNotNull() & F.col("death_year").isNotNull()
        )
        return clean.clean_role(self.role(role, known), role)

    @cached_property
    def actors(self) -> DataFrame:
        return self.role("actor")

    @cached_property
    def directors(self) -> DataFrame:
        return self.role("director")

    @cached_property
    def writers(self) -> DataFrame:
        return self.role("writer")

    @cached_property
    def actors_clean(self) -> DataFrame:
        return self.role_clean("actor")

    @cached_property
    def directors_clean(self) -> DataFrame:
        return self.role_clean("director")

    @cached_property
    def writers_clean(self) -> DataFrame:
        return self.role_clean("writer")

    def bridge(self, role: str) -> DataFrame:
        return model.bridge(self.raw.title_principals, role)

    # indicators
    @cached_property
    def gdp_long(self) -> DataFrame:
        return model.unpivot_gdp(self.raw.gdp_wide)

    @cached_property
    def population_long(self) -> DataFrame:
        return model.unpivot_population(self.raw.population_wide)

    @cached_property
    def country_pairs(self) -> DataFrame:
        """The dimension's (country_name, country_code) rows, without ids."""
        return model.country_pairs(self.gdp_long)

    @cached_property
    def countries(self) -> DataFrame:
        return model.model_countries(self.gdp_long)

    @cached_property
    def gdp(self) -> DataFrame:
        return model.model_gdp(self.gdp_long, self.countries)

    @cached_property
    def population(self) -> DataFrame:
        return model.model_population(self.population_long, self.countries)
