"""Stored tables, refresh jobs and views: replace semantics and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest

from reelstats import jobs
from reelstats.plans import analytics as A
from reelstats.plans import refresh
from reelstats.sources import catalog
from reelstats.sources.raw import SchemaMismatch, read_csv_declared, read_csv_jagged, read_csv_text
from reelstats.sources.schemas import TITLE_PRINCIPALS


def _counts(df):
    return {r[0]: r[1] for r in df.collect()}


def test_publish_keeps_old_versions_and_swaps(spark):
    first = catalog.publish_table(spark, spark.range(3), "scratchns.t")
    assert first.count() == 3
    loc1 = spark.sql("DESCRIBE TABLE EXTENDED scratchns.t").where("col_name = 'Location'").first()[1]
    second = catalog.publish_table(spark, spark.range(5), "scratchns.t")
    assert second.count() == 5
    loc2 = spark.sql("DESCRIBE TABLE EXTENDED scratchns.t").where("col_name = 'Location'").first()[1]
    assert loc1 != loc2
    assert spark.read.parquet(loc1).count() == 3


def test_ingest_staging_twice_and_schema_check(spark, small_root):
    a = _counts(refresh.ingest_staging(spark, small_root))
    b = _counts(refresh.ingest_staging(spark, small_root))
    assert a == b and len(a) == 6
    assert a["movies"] == spark.read.parquet(os.path.join(small_root, "movies.parquet")).count()
    # A folder whose movies table has lost a column fails, naming the table,
    # and leaves the stored staging table as it was.
    broken = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("ratings", "person_names", "title_principals", "gdp_wide", "population_wide"):
        os.symlink(os.path.join(small_root, f"{name}.parquet"), os.path.join(broken, f"{name}.parquet"))
    spark.read.parquet(os.path.join(small_root, "movies.parquet")).drop("votes").write.parquet(
        os.path.join(broken, "movies.parquet"))
    with pytest.raises(SchemaMismatch, match="movies"):
        refresh.ingest_staging(spark, broken)
    assert spark.table("staging.movies").count() == a["movies"]


def test_refreshes_are_repeatable_and_views_follow_tables(spark, small_root):
    films1 = _counts(refresh.refresh_film_tables(spark, small_root))
    films2 = _counts(refresh.refresh_film_tables(spark, small_root, dumps=False))
    assert films1 == films2 and len(films1) == 13
    ind1 = _counts(refresh.refresh_indicator_tables(spark, small_root))
    ind2 = _counts(refresh.refresh_indicator_tables(spark, small_root))
    assert ind1 == ind2 and ind1["indicators.gdp_long"] == 59 * 249
    views = _counts(refresh.publish_views(spark, small_root))
    assert len(views) == 6
    clean = spark.table("modeled.movies_clean")
    expected = A.gross_vs_budget_by_genre(clean, n=None).count()
    assert views["v_avg_income_versus_budget"] == expected
    direct = jobs.v_avg_gdp_to_duration(spark, small_root).count()
    assert views["v_avg_gdp_to_duration"] == direct
    snapshots = os.path.join(catalog.work_dir(spark), "snapshots")
    assert os.listdir(snapshots)


def test_csv_readers(spark, scratch_dir):
    folder = tempfile.mkdtemp(prefix="csv-", dir=scratch_dir)
    path = os.path.join(folder, "principals.csv")
    # Invented rows: a doubled quote inside a quoted field, and a short row.
    with open(path, "w") as f:
        f.write("imdb_title_id,ordering,imdb_name_id,category,job,characters\n")
        f.write('tt0000001,1,nm0000001,actor,,"[""say """"hi"""", ok""]"\n')
        f.write("tt0000002,2,nm0000002,writer\n")
    rows = read_csv_jagged(spark, path, TITLE_PRINCIPALS).orderBy("ordering").collect()
    assert rows[0].characters == '["say ""hi"", ok"]'
    assert rows[1].category == "writer" and rows[1].job is None and rows[1].characters is None
    with pytest.raises(Exception):  # the second row lacks fields
        read_csv_text(spark, path).collect()
    long_row = os.path.join(folder, "long.csv")
    with open(long_row, "w") as f:
        f.write("imdb_title_id,ordering,imdb_name_id,category,job,characters\n")
        f.write("tt1,1,nm1,actor,x,y,extra\n")
    with pytest.raises(Exception, match="more fields"):
        read_csv_jagged(spark, long_row, TITLE_PRINCIPALS).collect()
    with pytest.raises(Exception):
        read_csv_declared(spark, long_row.replace("long", "missing"), TITLE_PRINCIPALS).collect()


def test_bucketed_film_tables_join_without_shuffle(spark, small_root):
    spark.conf.set("reelstats.film_buckets", "8")
    refresh.refresh_film_tables(spark, small_root, dumps=False)
    spark.conf.unset("reelstats.film_buckets")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = spark.table("modeled.ratings").join(spark.table("modeled.writers_clean"), "imdb_title_id")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == spark.table("modeled.ratings").join(
            spark.table("modeled.writers_clean").select("imdb_title_id"), "imdb_title_id").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
