"""The reporting views after each drop equal those built anew from all rows so far."""

from __future__ import annotations

import os
import tempfile

import pytest

from compare import assert_same_rows, duckdb_rows
from reelstats import jobs
from reelstats.plans.layers import Layers
from reelstats.plans.sql import reference_queries
from reelstats.sources.raw import RawTables
from reelstats.streaming import view_updates


def dropped(spark, odd_root, drops):
    """A folder of tables, and for each drop the function that adds its share of every film table."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("gdp_wide", "population_wide"):
        os.symlink(os.path.join(odd_root, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    shares = {}
    for name in view_updates.STREAMED:
        rows = spark.read.parquet(os.path.join(odd_root, f"{name}.parquet"))
        shares[name] = rows.randomSplit([1.0] * drops, seed=len(name))

    def add(k):
        for name, parts in shares.items():
            # Each drop also repeats some rows of the first one.
            rows = parts[k].unionByName(parts[0].limit(25))
            rows.coalesce(1).write.mode("append").parquet(os.path.join(root, f"{name}.parquet"))
    return root, add


def check(root, df):
    columns, rows = duckdb_rows(root, reference_queries()["update_views"])
    assert len(rows) > 50
    assert_same_rows(df.columns, df.collect(), columns, rows)


def test_views_are_right_after_every_drop_and_stop(spark, odd_root, monkeypatch):
    root, add = dropped(spark, odd_root, 2)
    add(0)
    check(root, jobs.update_views(spark, root))
    add(1)
    record = view_updates.ViewUpdates._record
    attempts = []

    def stop(self, batch_id, made, attempt):
        attempts.append((self, batch_id))
        made.write.parquet(f"{self.folder}/figures/attempt={attempt}")
        raise RuntimeError("stopped before the ledger was written")
    monkeypatch.setattr(view_updates.ViewUpdates, "_record", stop)
    with pytest.raises(Exception, match="stopped before"):
        jobs.update_views(spark, root)
    monkeypatch.setattr(view_updates.ViewUpdates, "_record", record)
    check(root, jobs.update_views(spark, root))
    # The same batch handed over again is known and left out.
    updates, batch_id = attempts[0]
    updates.add(spark.createDataFrame([], "table string"), batch_id)
    check(root, view_updates.view_rows(spark))


def test_views_exist_before_the_first_drop(spark, odd_root):
    layers = Layers(RawTables(spark, odd_root))
    updates = view_updates.ViewUpdates(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), layers.gdp_long,
                                       layers.population_long, layers.country_pairs)
    updates.publish()
    assert view_updates.view_rows(spark).count() == 0
