"""Physical-plan properties: no Python evaluation, no needless shuffles,
filters pushed to the scan, and no single-task window over a fact table."""

from __future__ import annotations

from reelstats import jobs
from reelstats.plans import clean, refresh
from reelstats.plans.layers import Layers
from reelstats.sources.raw import RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_anywhere(spark, medium_root):
    for name in ("clean_money", "clean_countries", "gdp_vs_duration", "profit_drivers",
                 "audit_casts", "actor_profit_summary", "model_gdp"):
        df = getattr(jobs, name)(spark, medium_root) if not name.startswith("clean_") else None
        if df is None:
            layers = Layers(RawTables(spark, medium_root))
            df = layers.movies_geo if name == "clean_countries" else layers.movies_clean
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_cleaning_stages_do_not_shuffle(spark, medium_root):
    movies = spark.read.parquet(f"{medium_root}/movies.parquet")
    narrow = clean.clean_countries(clean.clean_money(movies))
    assert "Exchange" not in _plan(narrow)
    people = spark.read.parquet(f"{medium_root}/person_names.parquet")
    fake_role = people.selectExpr(
        "name", "birth_name", "height", "bio", "birth_details", "birth_year", "date_of_birth",
        "place_of_birth", "death_details", "death_year", "spouses", "divorces",
        "spouses_with_children", "children", "known_for_titles", "'tt1' AS imdb_title_id",
        "'actor' AS category", "NULL AS characters", "date_of_death AS reason_of_death",
        "imdb_name_id AS actor_name_id")
    assert "Exchange" not in _plan(clean.clean_role(fake_role, "actor"))


def test_country_filter_reaches_the_scan(spark, medium_root):
    plan = _plan(jobs.gdp_vs_budget(spark, medium_root))
    scans = [line for line in plan.splitlines() if "movies.parquet" in line and "PushedFilters" in line]
    assert scans and all("StringStartsWith(country,Mexico, )" in line for line in scans)


def test_indicator_side_is_broadcast(spark, medium_root):
    plan = _plan(jobs.gdp_vs_duration(spark, medium_root))
    assert "BroadcastHashJoin" in plan


def test_fact_ids_use_partitioned_windows(spark, medium_root):
    plan = _plan(jobs.model_gdp(spark, medium_root))
    numbering = [line for line in plan.splitlines() if "row_number()" in line]
    assert numbering and all("partitionBy" not in line or "_id_bucket" in line for line in numbering)
    assert all("_id_bucket" in line for line in numbering)


def test_role_tables_share_one_shuffle_of_people(spark, small_root, monkeypatch):
    """Once people are in place, each role's join shuffles its credits only, with and without hot people."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for hot in (["nm0000077"], []):
            monkeypatch.setattr(Layers, "keys_hot", hot)
            plans = {}

            def put(name, df):
                plans[name] = _plan(df)
                return df

            refresh._build_film_tables(Layers(RawTables(spark, small_root)), put)
            for name in ("actors", "directors", "writers"):
                assert plans[name].split("InMemoryRelation")[0].count("Exchange") == 1, plans[name]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
