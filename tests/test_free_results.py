"""Reports whose rows are not fixed one by one: any n qualifying rows,
generated ids, previews and approximate counts.  Their rows (ids dropped)
must be a sub-multiset of every row that qualifies, with the required count.
"""

from __future__ import annotations

import os
from collections import Counter

import pytest

from compare import duckdb_rows, normalized
from conftest import data_dir
from reelstats import jobs
from reelstats.plans.sql import qualifying_queries

QUALIFYING = qualifying_queries()
ID_COLUMNS = {"actor_name_id", "director_name_id", "writer_name_id"}
# Reports returning all qualifying rows (ids aside) rather than any n of them.
WHOLE = {"model_actors", "model_directors", "model_writers", "clean_actors", "clean_directors",
         "clean_writers"}
LIMITS = {"clean_preview": 50, "actors_using_birth_name": 5, "us_writers_birth_name": 5,
          "recent_directors_no_death": 5, "low_votes_by_title": 12, "best_ratings_by_writer": 12,
          "writers_liked_abroad": 5}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(set(QUALIFYING) - {"audit_cardinality_approx"}))
def test_rows_qualify(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    df = getattr(jobs, name)(spark, root)
    ids = [c for c in df.columns if c in ID_COLUMNS]
    rows = df.collect()
    for c in ids:
        values = [r[c] for r in rows]
        assert None not in values and len(set(values)) == len(values), c
    kept = df.drop(*ids)
    cols, allowed = duckdb_rows(root, QUALIFYING[name])
    assert kept.columns == cols
    got = normalized([tuple(r[c] for c in kept.columns) for r in rows])
    pool = normalized(allowed)
    assert not (got - pool), list((got - pool).elements())[:3]
    if name in WHOLE:
        assert got == pool
    else:
        assert sum(got.values()) == min(LIMITS[name], sum(pool.values()))


def test_surrogate_ids_are_dense_and_consistent(spark, medium_root):
    countries = jobs.model_countries(spark, medium_root)
    gdp = jobs.model_gdp(spark, medium_root)
    population = jobs.model_population(spark, medium_root)
    for df, col in ((countries, "country_id"), (gdp, "gdp_id"), (population, "pop_id")):
        ids = sorted(r[0] for r in df.select(col).collect())
        assert ids == list(range(1, len(ids) + 1)), col
    # Mapping ids back to names gives the unpivoted values.
    named = gdp.join(countries, "country_id").select("country_name", "year", "gdp")
    long = jobs.unpivot_gdp(spark, medium_root).select("Country_Name", "Year", "GDP")
    assert Counter(map(tuple, named.collect())) == Counter(map(tuple, long.collect()))
    named_pop = population.join(countries, "country_id").select("country_name", "year", "population")
    long_pop = jobs.unpivot_population(spark, medium_root).join(
        countries.select(countries.country_name.alias("Country_Name")), "Country_Name", "left_semi"
    ).select("Country_Name", "Year", "Population")
    assert Counter(map(tuple, named_pop.collect())) == Counter(map(tuple, long_pop.collect()))


def test_hot_person_split_gives_the_same_credits(spark, medium_root):
    from reelstats.plans import model
    from reelstats.sources.raw import RawTables

    raw = RawTables(spark, medium_root)
    hot = model.model_role(raw.person_names, raw.title_principals, "actor", keys_hot=["nm0000077"])
    plain = model.model_role(raw.person_names, raw.title_principals, "actor", keys_hot=[])
    a = Counter(map(tuple, hot.drop("actor_name_id").collect()))
    b = Counter(map(tuple, plain.drop("actor_name_id").collect()))
    assert a == b and sum(a.values()) > 0


def test_credit_ids_are_stable_across_runs(spark, odd_root):
    first = {tuple(r) for r in jobs.model_writers(spark, odd_root).collect()}
    second = {tuple(r) for r in jobs.model_writers(spark, odd_root).collect()}
    assert first == second
    ids = [r.writer_name_id for r in jobs.model_writers(spark, odd_root).collect()]
    assert len(ids) == len(set(ids)) and all(len(i) == 36 for i in ids)
    # The cleaned table keeps the ids of the rows it keeps.
    cleaned = {r.writer_name_id for r in jobs.clean_writers(spark, odd_root).collect()}
    assert cleaned and cleaned <= set(ids)
