"""A CSV delivery reaches the reports, or changes nothing."""

from __future__ import annotations

import os
import tempfile

import pytest

from reelstats.plans import refresh
from reelstats.sources.raw import RawTables, SchemaMismatch, write_csv
from reelstats.sources.schemas import RAW_TABLES


def deliver(spark, root: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in RAW_TABLES:
        write_csv(getattr(RawTables(spark, root), name), f"{folder}/{name}.csv", rows_per_file=60)
    return folder


def stored_counts(spark, names) -> dict[str, int]:
    return {name: spark.table(name).count() for name in names}


def test_a_delivery_reaches_all_tables_and_views(spark, small_root):
    folder = deliver(spark, small_root)
    assert len([f for f in os.listdir(f"{folder}/movies.csv") if f.endswith(".csv")]) > 1
    counts = {r.table_name: r.row_count for r in refresh.refresh_from_delivery(spark, folder).collect()}
    assert len(counts) == 30
    for name in RAW_TABLES:
        staged, given = spark.table(f"staging.{name}"), getattr(RawTables(spark, small_root), name)
        assert counts[f"staging.{name}"] == given.count()
        assert staged.exceptAll(given).count() == 0
    direct = {r.table_name: r.row_count for part in (refresh.refresh_film_tables(spark, small_root, dumps=False),
                                                     refresh.refresh_indicator_tables(spark, small_root))
              for r in part.collect()}
    assert {name: counts[name] for name in direct} == direct
    views = {r.view_name: r.row_count for r in refresh.publish_views(spark, small_root).collect()}
    assert {name: counts[name] for name in views} == views

    # One part file with two columns exchanged, among good ones, stops the whole delivery.
    before = {name: spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Location'").first()[1] for name in direct}
    good = spark.read.text(f"{folder}/ratings.csv").first()[0].split(",")
    with open(f"{folder}/ratings.csv/part-99999-late.csv", "w") as late:
        late.write(",".join([good[1], good[0], *good[2:]]) + "\n")
    with pytest.raises(SchemaMismatch, match="ratings.csv"):
        refresh.refresh_from_delivery(spark, folder)
    assert before == {name: spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Location'").first()[1]
                      for name in direct}


def test_a_bad_row_leaves_the_previous_release(spark, small_root):
    """The money text is made up; it only fails when the cleaned tables are built, after staging was written."""
    folder = deliver(spark, small_root)
    refresh.refresh_from_delivery(spark, folder)
    films = spark.table("staging.movies").count()
    names = RAW_TABLES["movies"].fieldNames()
    bad = {"imdb_title_id": "tt1", "title": "x", "usa_gross_income": "many dollars", "worlwide_gross_income": "$ 5"}
    with open(f"{folder}/movies.csv/part-99999-late.csv", "w") as late:
        late.write(",".join(names) + "\n" + ",".join(bad.get(n, "") for n in names) + "\n")
    with pytest.raises(Exception, match="malformed money"):
        refresh.refresh_from_delivery(spark, folder)
    assert spark.table("staging.movies").count() == films
