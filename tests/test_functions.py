"""Edge rows for the cleaning expressions and jobs.

All rows here are invented for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from reelstats.functions import casts, countries, money
from reelstats.plans import clean, model
from reelstats.sources.schemas import MOVIES, PERSON_NAMES, TITLE_PRINCIPALS


def _movies(spark, rows):
    base = {f.name: None for f in MOVIES.fields}
    full = []
    for i, r in enumerate(rows):
        d = dict(base, imdb_title_id=f"tt{i:07d}", title=f"Film {i}")
        d.update(r)
        full.append(Row(**d))
    return spark.createDataFrame(full, MOVIES)


def test_money_split(spark):
    df = _movies(spark, [
        dict(budget="$ 500", usa_gross_income="$ 70", worlwide_gross_income="$ 900"),
        dict(budget="GBP 3000000000", usa_gross_income="$ 1", worlwide_gross_income="INR 8"),
        dict(budget=None, usa_gross_income="EUR 4", worlwide_gross_income="$ 5"),
        dict(budget="$ 1", usa_gross_income="$ 2", worlwide_gross_income="$ 3 est"),
        dict(budget="$ 1", usa_gross_income=None, worlwide_gross_income="$ 3"),
        dict(budget="$ 1", usa_gross_income="$ 2", worlwide_gross_income=None),
    ])
    out = clean.clean_money(df).orderBy("imdb_title_id").collect()
    got = [(r.budget_currency, r.budget, r.usa_gross_income, r.worlwide_gross_income_currency,
            r.worlwide_gross_income) for r in out]
    assert got == [
        ("$", 500, 70, "$", 900),
        ("GBP", 3000000000, 1, "INR", 8),
        (None, None, 4, "$", 5),
        ("$", 1, 2, "$", 3),
    ]
    assert clean.clean_money(df).columns == clean.CLEAN_MOVIE_COLUMNS


@pytest.mark.parametrize("bad", ["$500", "$ 1,000", "$ 5 est", "$ x"])
def test_malformed_budget_fails(spark, bad):
    df = _movies(spark, [dict(budget=bad, usa_gross_income="$ 2", worlwide_gross_income="$ 3")])
    with pytest.raises(Exception, match="malformed money"):
        clean.clean_money(df).collect()


def test_malformed_money_on_dropped_row_is_ignored(spark):
    df = _movies(spark, [dict(budget="$500", usa_gross_income=None, worlwide_gross_income="$ 3")])
    assert clean.clean_money(df).count() == 0


def test_country_split(spark):
    cases = [
        ("USA", "United States", None),
        ("Peru, UK, USA", "Peru", "United Kingdom, United States"),
        ("Ukraine", "Ukraine", None),
        ("usa", "usa", None),
        ("UK,USA", "UK,USA", None),
        ("USA ", "USA ", None),
        ("", "", None),
        (None, None, None),
        ("USA, ", "United States", None),
        ("France, , UK", "France", ", United Kingdom"),
    ]
    df = spark.createDataFrame([(i, c) for i, (c, _, _) in enumerate(cases)], "i int, country string")
    out = df.select(
        "i",
        countries.primary_country(F.col("country")).alias("p"),
        countries.other_countries(F.col("country")).alias("o"),
    ).orderBy("i").collect()
    assert [(r.p, r.o) for r in out] == [(p, o) for _, p, o in cases]


def test_raw_primary_predicate_matches_exact_test(spark):
    values = ["USA", "USA, UK", "United States", "United States, France", "usa", "USAX",
              "UK, USA", None, "", "Mexico", "Mexico, USA", "Mexicoo"]
    df = spark.createDataFrame([(v,) for v in values], "country string")
    for target in ("United States", "Mexico", "United Kingdom", "USA"):
        exact = countries.primary_country(F.col("country")) == target
        fast = countries.raw_primary_is(F.col("country"), target)
        rows = df.select(F.coalesce(exact, F.lit(False)).alias("a"),
                         F.coalesce(fast, F.lit(False)).alias("b")).collect()
        assert all(r.a == r.b for r in rows), target


def test_clean_countries_keeps_rows_and_columns(spark):
    df = _movies(spark, [dict(country=c, usa_gross_income="$ 1", worlwide_gross_income="$ 1")
                         for c in ["USA", None, "", "Peru, UK"]])
    geo = clean.clean_countries(clean.clean_money(df))
    assert geo.count() == 4
    assert geo.columns == clean.GEO_MOVIE_COLUMNS


def test_strict_casts(spark):
    df = spark.createDataFrame(
        [("1931-02-03",), ("1931",), ("illness",), (None,), ("1931-02-30",), ("31-02-1931",)], "v string"
    )
    got = [r[0] for r in df.select(casts.strict_date(F.col("v"))).collect()]
    assert [g is not None for g in got] == [True, False, False, False, False, False]
    ints = spark.createDataFrame(
        [("12",), ("-3",), ("$ 5",), ("1.0",), (" 7",), ("99999999999999999999",), (None,)], "v string"
    )
    got = [r[0] for r in ints.select(casts.strict_bigint(F.col("v"))).collect()]
    assert got == [12, -3, None, None, None, None, None]


def _people(spark, rows):
    base = {f.name: None for f in PERSON_NAMES.fields}
    return spark.createDataFrame([Row(**dict(base, **r)) for r in rows], PERSON_NAMES)


def _credits(spark, rows):
    base = {f.name: None for f in TITLE_PRINCIPALS.fields}
    return spark.createDataFrame([Row(**dict(base, **r)) for r in rows], TITLE_PRINCIPALS)


def test_role_table_and_cleaning(spark):
    people = _people(spark, [
        dict(imdb_name_id="nm1", name="A", birth_year=1901.0, death_year=1980.9, date_of_death="illness"),
        dict(imdb_name_id="nm2", name="B", birth_year=1950.0, death_year=None),
        dict(imdb_name_id="nm3", name="C", birth_year=None, death_year=2000.0),
    ])
    credits = _credits(spark, [
        dict(imdb_title_id="tt1", ordering=1, imdb_name_id="nm1", category="actor"),
        dict(imdb_title_id="tt2", ordering=1, imdb_name_id="nm1", category="actor"),
        dict(imdb_title_id="tt2", ordering=1, imdb_name_id="nm1", category="actor"),
        dict(imdb_title_id="tt3", ordering=2, imdb_name_id="nm2", category="actress"),
        dict(imdb_title_id="tt3", ordering=3, imdb_name_id="nm3", category="actor"),
        dict(imdb_title_id="tt4", ordering=1, imdb_name_id=None, category="actor"),
    ])
    actors = model.model_role(people, credits, "actor")
    rows = actors.collect()
    assert len(rows) == 4
    assert len({r.actor_name_id for r in rows}) == 4
    assert {r.reason_of_death for r in rows if r.name == "A"} == {"illness"}
    cleaned = clean.clean_role(actors, "actor").collect()
    assert sorted((r.imdb_title_id, r.birth_year, r.death_year) for r in cleaned) == [
        ("tt1", 1901, 1980), ("tt2", 1901, 1980), ("tt2", 1901, 1980)]
    directors = clean.clean_role(model.model_role(people, credits, "director"), "director")
    assert "characters" not in directors.columns
    assert directors.columns[-2:] == ["reason_of_death", "director_name_id"]


def test_salted_role_join_equals_plain_join(spark):
    people = _people(spark, [dict(imdb_name_id=f"nm{i}", name=f"P{i}") for i in range(5)]
                     + [dict(imdb_name_id="nm0", name="P0 again")])
    credits = _credits(spark, [
        dict(imdb_title_id=f"tt{j}", ordering=1, imdb_name_id="nm0" if j % 3 else f"nm{j % 5}",
             category="actor") for j in range(60)])
    salted = model.model_role(people, credits, "actor", keys_hot=["nm0"]).drop("actor_name_id")
    plain = model.model_role(people, credits, "actor", keys_hot=[]).drop("actor_name_id")
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))


def test_malformed_money_can_become_null(spark):
    df = _movies(spark, [
        dict(budget="$500", usa_gross_income="$ 2", worlwide_gross_income="$ x"),
        dict(budget="$ 5", usa_gross_income="$ 2", worlwide_gross_income="$ 3"),
    ])
    rows = clean.clean_money(df, on_error="null").orderBy("imdb_title_id").collect()
    assert [(r.budget_currency, r.budget, r.worlwide_gross_income) for r in rows] == [
        (None, None, None), ("$", 5, 3)]


def test_reason_of_death_source_is_a_parameter(spark):
    people = _people(spark, [dict(imdb_name_id="nm1", name="A", date_of_death="1990-01-01",
                                  reason_of_death="illness")])
    credits = _credits(spark, [dict(imdb_title_id="tt1", ordering=1, imdb_name_id="nm1",
                                    category="writer")])
    default = model.model_role(people, credits, "writer").first()
    chosen = model.model_role(people, credits, "writer", reason_source="reason_of_death").first()
    assert default.reason_of_death == "1990-01-01" and chosen.reason_of_death == "illness"


def test_report_options(spark, medium_root):
    from reelstats.plans import analytics as A
    from reelstats.plans.layers import Layers
    from reelstats.sources.raw import RawTables

    layers = Layers(RawTables(spark, medium_root))
    dollars = A.budget_by_language(layers.movies_clean, n=None, currency="$").collect()
    everything = A.budget_by_language(layers.movies_clean, n=None).collect()
    assert dollars and len(dollars) <= len(everything)
    own = A.genres_rated_lower_in_us(layers.movies_clean, layers.ratings, n=None).count()
    highest = A.genres_rated_lower_in_us(layers.movies_clean, layers.ratings, n=None,
                                         against="highest").count()
    assert highest >= own
