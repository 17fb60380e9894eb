"""Listings and yearly reports come in the order they promise."""

from __future__ import annotations

import pytest

from reelstats import jobs


@pytest.mark.parametrize("report, column", [
    ("films_mid_length", "date_published"), ("people_divorced", "name"), ("ratings_mid_range", "total_votes"),
    ("dialogue_writers", "imdb_title_id"), ("gdp_vs_budget", "year"), ("population_vs_vote", "year"), ("gdp_vs_duration", "year"),
])
def test_rows_are_sorted(spark, medium_root, report, column):
    values = [r[column] for r in getattr(jobs, report)(spark, medium_root).collect()]
    assert len(set(values)) > 1
    known = [v for v in values if v is not None]
    assert known == sorted(known)
    assert None not in values[:len(known)] or None not in values[-len(known):]
