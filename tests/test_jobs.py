"""Job-level properties: idempotent deduplication, the preview, the report."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from reelstats import jobs
from reelstats.plans import clean, model


def _bag(df):
    return Counter(map(tuple, df.collect()))


def test_deduplication_is_idempotent(spark, odd_root):
    once = jobs.model_movies(spark, odd_root)
    assert _bag(model.model_movies(once)) == _bag(once)
    ratings = jobs.model_ratings(spark, odd_root)
    assert _bag(model.model_ratings(ratings)) == _bag(ratings)
    raw = spark.read.parquet(f"{odd_root}/movies.parquet")
    assert once.count() < raw.count()


def test_preview_takes_all_rows_when_fewer_than_fifty(spark, odd_root):
    geo = jobs.model_movies(spark, odd_root)
    few = clean.clean_money(geo).where(F.col("year") < 1980)
    available = few.where(F.col("country").isNotNull())
    preview = clean.clean_preview(few)
    n = available.count()
    assert preview.count() == min(50, n)
    assert preview.where(F.col("country").isNull()).count() == 0
    assert not (_bag(preview) - _bag(clean.clean_countries(available)))


def test_combined_report_flags_planted_defects(spark, odd_root):
    report = jobs.audit_report(spark, odd_root)
    rows = report.collect()
    kinds = {r.check for r in rows}
    assert kinds == {"primary_key", "foreign_key", "bridge_orphans", "childless", "cardinality",
                     "cast", "country_match"}
    by = {(r.check, r.subject, r.detail): r for r in rows}
    # The raw movies repeat whole rows, so their title ids are not unique.
    assert not by[("primary_key", "movies", "imdb_title_id")].passed
    # Generated credit ids are unique.
    assert by[("primary_key", "model_actors", "actor_name_id")].passed
    # Some credits name people missing from person_names.
    assert by[("foreign_key", "title_principals", "imdb_name_id -> person_names")].problems > 0
    # Bare years fail the date conversion.
    assert by[("cast", "model_movies", "date_published as date")].problems > 0
    assert spark.table("quality.audit_report").count() == len(rows)
