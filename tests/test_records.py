"""Records, trial runs, inferred types, keys and versions on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import os
import tempfile
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelstats.plans import inference, profiles, rehearsal
from reelstats.plans.key_discovery import discover_keys
from reelstats.plans.snapshots import compare_snapshots
from reelstats.sources.schemas import MOVIES, PERSON_NAMES, RATINGS, TITLE_PRINCIPALS
from test_worked_examples import table


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_profiles_take_the_latest_rows_in_any_order(spark):
    films = [{"imdb_title_id": "tt1", "title": "Old", "votes": 10}, {"imdb_title_id": "tt1", "title": "New", "votes": 20},
             {"imdb_title_id": "tt1", "title": "New", "votes": 20, "original_title": "Nouveau"},
             {"imdb_title_id": "tt2", "title": "Unrated"}]
    ratings = [{"imdb_title_id": "tt1", "total_votes": 5, "mean_vote": 9.0},
               {"imdb_title_id": "tt1", "total_votes": 7, "mean_vote": 6.0}, {"imdb_title_id": "tt9", "total_votes": 1}]
    credits = [{"imdb_title_id": "tt1", "ordering": 2, "category": "writer", "imdb_name_id": "nm1"},
               {"imdb_title_id": "tt1", "ordering": 1, "category": "actor", "imdb_name_id": "nm2"},
               {"imdb_title_id": "tt1", "ordering": 1, "category": "actor"}]
    people = [{"imdb_name_id": "nm1", "name": "Ann"}, {"imdb_name_id": "nm1", "name": "Anna"}]
    results = []
    for order in (1, -1):
        made = [table(spark, schema, (rows * 2)[::order]) for schema, rows in
                ((MOVIES, films), (RATINGS, ratings), (TITLE_PRINCIPALS, credits), (PERSON_NAMES, people))]
        results.append(profiles.film_profiles(*made, keys_hot=["nm1"]).orderBy("imdb_title_id").collect())
    assert results[0] == results[1]
    first, second = results[0]
    assert (first.original_title, first.votes, first.total_votes, first.mean_vote) == ("Nouveau", 20, 7, 6.0)
    assert [tuple(c) for c in first.credits] == [
        (1, "actor", None, None), (1, "actor", "nm2", None), (2, "writer", "nm1", "Anna")]
    assert second.credits == [] and second.total_votes is None


# Made-up money texts, by what the trial run must do with them.
FINE = [("$ 1", "$ 2", None), ("$ 1", "INR 2 or so", "EUR 3")]
BAD = [("5", "$ 2", None), ("$ 1", " 5", None), ("$ 1", "$ 2", "$  3"), ("$ 1", "$ 99999999999999999999", None), ("$ 1 ", "$ 2", None)]


def test_trial_run_sets_bad_rows_aside(spark):
    films = [{"imdb_title_id": f"tt{k}", "usa_gross_income": us, "worlwide_gross_income": world, "budget": budget}
             for k, (us, world, budget) in enumerate([*FINE, *BAD, (None, "x", "y"), ("x", None, None)])]
    trial = rehearsal.Trial(table(spark, MOVIES, films), *rehearsal.trials(_NoCredits(spark))["clean_money"][1:])
    assert rehearsal.run_trial(spark, "money_example", trial) == ("money_example", 9, 2, 5, 2)
    assert spark.table("trials.money_example").count() == 2
    reasons = {r.imdb_title_id: r.reason for r in spark.table("trials.money_example_rejected").collect()}
    assert len(reasons) == 5 and reasons["tt4"] == "not convertible: budget"


class _NoCredits:
    """Layers without any rows."""

    def __init__(self, spark):
        self.movies = table(spark, MOVIES, [])
        self.people = spark.createDataFrame([], "birth_year double, death_year double")

    def role(self, role):
        return self.people


@pytest.mark.parametrize("year, fails", [(float("nan"), True), (float("inf"), True), (-1e19, True), (1931.0, False)])
def test_years_beyond_integers(spark, year, fails):
    rows = spark.createDataFrame([(year,)], "birth_year double")
    assert rows.select(rehearsal.beyond_integer("birth_year")).first()[0] is fails


def test_one_deviating_value_decides_the_type(spark):
    root = folder()
    os.mkdir(f"{root}/t.csv")
    columns = {"whole": "12", "wide": "1", "point": "1", "named": "1.5e3", "text": "1", "empty": "", "blank": '" "', "flag": "true"}
    last = {"whole": "-7", "wide": "9223372036854775808", "point": "2.0", "named": "-Infinity", "text": "1d", "empty": "",
            "blank": "3", "flag": "false"}
    for part, row in enumerate([columns] * 3 + [last]):
        with open(f"{root}/t.csv/part-{part}.csv", "w") as out:
            out.write(",".join(row) + "\n" + ",".join(row.values()) + "\n")
    found = {r.column_name: (r.inferred_type, r.filled) for r in inference.ingest_inferred_types(spark, root, ["t"]).collect()}
    assert found == {"whole": ("bigint", 4), "wide": ("double", 4), "point": ("double", 4), "named": ("double", 4),
                     "text": ("string", 4), "empty": ("string", 0), "blank": ("bigint", 1), "flag": ("string", 4)}
    stored = spark.table("inferred.t")
    assert stored.columns == list(columns) and stored.count() == 4
    assert stored.agg(F.sum("whole"), F.count("blank")).first()[:] == (29, 1)


def plain_keys(tables: dict[str, pd.DataFrame]) -> set[tuple]:
    """Every column and pair counted, and every column compared with every key."""
    found, single = set(), []
    for name, rows in tables.items():
        rows = rows.drop_duplicates()
        columns = [c for c in rows if rows[c].dtype != "float64"]
        alone = [c for c in columns if rows[c].nunique() >= 0.95 * len(rows)]
        single += [(name, c) for c in alone]
        found |= {("key", name, c, None, None, rows[c].nunique(), len(rows)) for c in alone}
        for pair in combinations([c for c in columns if c not in alone], 2):
            count = len(rows[list(pair)].dropna().drop_duplicates())
            if count >= 0.95 * len(rows):
                found.add(("key", name, ",".join(pair), None, None, count, len(rows)))
    for name, rows in tables.items():
        rows = rows.drop_duplicates()
        for column in [c for c in rows if rows[c].dtype != "float64"]:
            for parent, key in single:
                values = rows[column].dropna()
                matched = values.isin(tables[parent][key].dropna()).sum()
                if parent != name and values.dtype == tables[parent][key].dtype and len(values) and matched >= 0.9 * len(values):
                    found.add(("reference", name, column, parent, key, matched, len(values)))
    return found


def test_keys_equal_those_found_by_counting_everything(spark):
    films = pd.DataFrame({"id": [f"t{k}" for k in range(100)], "genre": ["a", "b"] * 50, "votes": range(100, 200),
                          "score": [k / 7 for k in range(100)]})
    credits = pd.DataFrame({"film": [f"t{k // 3}" for k in range(270)], "place": [k % 3 for k in range(270)],
                            "role": ["x", None, "y"] * 90})
    tables = {"films": pd.concat([films, films[:30]]), "credits": credits}
    made = {name: spark.createDataFrame(rows.astype(object).where(rows.notna(), None), schema) for (name, rows), schema in zip(
        tables.items(), ("id string, genre string, votes long, score double", "film string, place long, role string"))}
    want = plain_keys(tables)
    assert {("key", "credits", "film,place", None, None, 270, 270), ("reference", "credits", "film", "films", "id", 270, 270)} <= want
    assert {tuple(r) for r in discover_keys(made).collect()} == want


def test_versions_are_compared_with_respect_to_repeats(spark):
    schema = "id string, a string, b long"
    older = spark.createDataFrame([("1", "x", 1), ("1", "x", 1), ("2", "y", None), ("3", "gone", 3)], schema)
    newer = spark.createDataFrame([("1", "x", 1), ("1", "x", 2), ("1", "x", 3), ("2", "z", None), ("4", None, 4)], schema)
    found = {r.column_name: (r.added, r.removed, r.changed) for r in compare_snapshots(older, newer, "id").collect()}
    assert found == {"a": (2, 1, 1), "b": (2, 1, 1), "*": (2, 1, 2)}
    assert {r.changed for r in compare_snapshots(older, older, "id").collect()} == {0}
