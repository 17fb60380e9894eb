"""Small invented tables with results worked out by hand."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelstats import jobs
from reelstats.functions import casts, money
from reelstats.operators.dense_ids import with_dense_id
from reelstats.operators.unpivot import unpivot_years
from reelstats.plans import refresh
from reelstats.sources import catalog, raw
from reelstats.sources.schemas import MOVIES, RATINGS


def folder() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture(scope="module")
def films(spark):
    root = folder()
    films = [
        {"imdb_title_id": "tt1", "title": "Old Favourite", "year": 1965, "votes": 3001, "genre": "Horror", "avg_vote": 8.1},
        {"imdb_title_id": "tt2", "title": "Too Few Votes", "year": 1965, "votes": 3000, "genre": "Horror", "avg_vote": 8.0},
        {"imdb_title_id": "tt3", "title": "Later Favourite", "year": 1966, "votes": 9000, "genre": "Drama, Horror", "avg_vote": 9.0},
    ]
    table(spark, MOVIES, films).write.parquet(f"{root}/movies.parquet")
    ratings = [{"imdb_title_id": f["imdb_title_id"], "mean_vote": f["avg_vote"], "total_votes": f["votes"]} for f in films]
    table(spark, RATINGS, ratings).write.parquet(f"{root}/ratings.parquet")
    return root


@pytest.mark.parametrize("report", ["popular_in_year", "top_rated_in_genre"])
def test_only_the_first_film_qualifies(spark, films, report):
    assert [r["title"] for r in getattr(jobs, report)(spark, films).collect()] == ["Old Favourite"]


def test_movie_merge_reads_part_files_as_they_arrive(spark):
    root = "file://" + folder()
    first = table(spark, MOVIES, [{"imdb_title_id": f"tt{k % 7}", "year": 1950 + k % 7} for k in range(20)])
    first.repartition(3).write.parquet(f"{root}/movies.parquet")
    assert jobs.merge_movie_drops(spark, root).count() == 7
    table(spark, MOVIES, [{"imdb_title_id": "tt1", "year": 1951}, {"imdb_title_id": "tt9"}]).write.mode("append").parquet(
        f"{root}/movies.parquet")
    jobs.merge_movie_drops(spark, root)
    assert sorted(r[0] for r in spark.table("modeled.movies").select("imdb_title_id").collect()) == [
        *(f"tt{k}" for k in range(7)), "tt9"]


def test_film_tables_are_bucketed_only_when_asked(spark):
    assert refresh.film_buckets(spark) is None
    spark.conf.set("reelstats.film_buckets", "96")
    assert refresh.film_buckets(spark) == ("imdb_title_id", 96)
    spark.conf.unset("reelstats.film_buckets")


def test_a_new_version_takes_over_the_entry(spark):
    catalog.publish_table(spark, spark.range(3), "modeled.versions")
    assert catalog.publish_table(spark, spark.range(5), "modeled.versions").count() == 5
    wider = spark.range(2).withColumn("more", F.lit("x"))
    assert catalog.publish_table(spark, wider, "modeled.versions").columns == ["id", "more"]


@pytest.mark.parametrize("cell, value", [("\t", None), (" ", None), ("", None), (None, None), (" 1.5e3", 1500.0)])
def test_blank_cells_are_null(spark, cell, value):
    wide = spark.createDataFrame([("Utopia", cell)], "country string, y1960 string")
    assert unpivot_years(wide, ["country"], ["y1960"], "GDP", "double").first()["GDP"] == value


@pytest.mark.parametrize("cell", ["NaN", "12d", "Infinity", "1,5"])
def test_cells_that_are_no_numbers_fail(spark, cell):
    wide = spark.createDataFrame([("Utopia", cell)], "country string, y1960 string")
    with pytest.raises(Exception, match="not a double number"):
        unpivot_years(wide, ["country"], ["y1960"], "GDP", "double").collect()


@pytest.mark.parametrize("text", ["$ 5\n", " 5", "$  5", "$ 5 6"])
def test_malformed_money_fails(spark, text):
    rows = spark.createDataFrame([(text,)], "budget string")
    with pytest.raises(Exception, match="malformed money"):
        rows.select(money.strict_amount(F.col("budget"), "budget")).collect()


def test_a_line_break_after_digits_is_no_number(spark):
    rows = spark.createDataFrame([("12\n",), ("12",)], "v string")
    assert [r[0] for r in rows.select(casts.strict_bigint(F.col("v"))).collect()] == [None, 12]


def test_small_tables_are_numbered_in_few_tasks(spark):
    spark.conf.set("spark.sql.shuffle.partitions", "2000")
    numbered = with_dense_id(spark.range(250).withColumnRenamed("id", "country"), "country_id")
    assert sorted(r[0] for r in numbered.select("country_id").collect()) == list(range(1, 251))
    assert numbered.rdd.getNumPartitions() < 100
    spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_csv_headers(spark):
    path = folder()
    schema = spark.createDataFrame([], "country_name string, y1960 string").schema
    for name, header in (("spaced", "Country Name,y1960"), ("reordered", "y1960,country_name")):
        with open(os.path.join(path, f"{name}.csv"), "w") as out:
            out.write(f"{header}\nUtopia,5\n")
    for read in (raw.read_csv_declared, raw.read_csv_jagged):
        assert read(spark, f"{path}/spaced.csv", schema).first().asDict() == {"country_name": "Utopia", "y1960": "5"}
        with pytest.raises(ValueError, match="reordered"):
            read(spark, f"{path}/reordered.csv", schema)
