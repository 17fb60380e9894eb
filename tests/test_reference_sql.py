"""Every deterministic report equals its DuckDB reference query."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, duckdb_rows
from conftest import data_dir
from reelstats import jobs
from reelstats.plans.sql import reference_queries

QUERIES = reference_queries()
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, name, folder):
    root = os.path.join(data_dir(), folder)
    duck_cols, duck_rows = duckdb_rows(root, QUERIES[name])
    df = getattr(jobs, name)(spark, root)
    assert_same_rows(df.columns, df.collect(), duck_cols, duck_rows)


def test_reports_are_not_empty(spark, medium_root):
    for name in ("budget_by_language", "gdp_vs_duration", "metascore_by_year", "longest_by_genre"):
        assert getattr(jobs, name)(spark, medium_root).count() > 0, name
