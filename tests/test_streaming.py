"""Merging movie drops: final table, restarts and replayed batches."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from reelstats import jobs
from reelstats.sources import catalog
from reelstats.sources.schemas import MOVIES
from reelstats.streaming import merge


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_drops_merge_to_distinct_rows_and_resume(spark, odd_root):
    movies = spark.read.parquet(os.path.join(odd_root, "movies.parquet"))
    expected = _rows(movies.distinct())
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    drops = os.path.join(work, "drops")
    parts = movies.randomSplit([0.4, 0.3, 0.3], seed=3)
    # The first two drops arrive, the job runs, then the third (which repeats
    # some earlier rows) arrives and the job is started again.
    parts[0].write.parquet(os.path.join(drops, "a"))
    parts[1].union(parts[0].limit(20)).write.parquet(os.path.join(drops, "b"))
    target, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    src = os.path.join(drops, "*")
    first = merge.merge_movie_drops(spark, src, target, ckpt, MOVIES, max_files_per_batch=1)
    assert _rows(first) == _rows(parts[0].union(parts[1]).distinct())
    parts[2].union(parts[1].limit(15)).write.parquet(os.path.join(drops, "c"))
    final = merge.merge_movie_drops(spark, src, target, ckpt, MOVIES, max_files_per_batch=1)
    assert _rows(final) == expected
    # Running again finds nothing new.
    again = merge.merge_movie_drops(spark, src, target, ckpt, MOVIES)
    assert _rows(again) == expected


def test_a_new_row_is_all_that_a_run_writes(spark, odd_root):
    movies = spark.read.parquet(os.path.join(odd_root, "movies.parquet"))
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = os.path.join(root, "movies.parquet")
    movies.limit(0).write.parquet(source)
    assert jobs.merge_movie_drops(spark, root).count() == 0
    movies.write.mode("append").parquet(source)
    assert _rows(jobs.merge_movie_drops(spark, root)) == _rows(movies.distinct())
    before = set(spark.table("modeled.movies").inputFiles())
    added = movies.limit(1).withColumn("title", F.lit("A title made up for the test"))
    added.write.mode("append").parquet(source)
    assert _rows(jobs.merge_movie_drops(spark, root)) == _rows(movies.union(added).distinct())
    after = set(spark.table("modeled.movies").inputFiles())
    assert before < after and len(after - before) == 1
    # A refresh may replace the table with a version of its own, and a merge bring it back.
    catalog.publish_table(spark, movies, "modeled.movies")
    assert spark.table("modeled.movies").columns == MOVIES.names
    assert jobs.merge_movie_drops(spark, root).count() == movies.distinct().count() + 1


def test_replayed_batch_adds_nothing(spark, odd_root):
    movies = spark.read.parquet(os.path.join(odd_root, "movies.parquet"))
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    merge.merge_batch(spark, movies, target, "imdb_title_id")
    merge.merge_batch(spark, movies, target, "imdb_title_id")
    assert _rows(merge.merged_table(spark, target, MOVIES)) == _rows(movies.distinct())


def test_batch_reads_only_the_buckets_it_touches(spark, odd_root):
    movies = spark.read.parquet(os.path.join(odd_root, "movies.parquet"))
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "table")
    merge.merge_batch(spark, movies, target, "imdb_title_id", buckets=16)
    one = movies.limit(1)
    stored = merge.stored_rows(spark, target, MOVIES)
    plan = merge.new_rows(one, stored, "imdb_title_id", 16)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(merge_bucket" in plan or "merge_bucket IN" in plan
    assert merge.new_rows(one, stored, "imdb_title_id", 16).count() == 0
