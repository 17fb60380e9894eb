"""The command-line runner."""

from __future__ import annotations

import os
import tempfile

from reelstats.__main__ import available_jobs, main


def test_every_job_is_runnable_by_name():
    names = set(available_jobs())
    assert {"gdp_vs_duration", "refresh_film_tables", "merge_movie_drops", "audit_report"} <= names
    assert not any(n.startswith("_") for n in names)


def test_runner_writes_a_result(spark, small_root, capsys):
    main(["budget_by_language", small_root, "--rows", "3"])
    assert "avg_budget" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "result")
    main(["gdp_vs_duration", small_root, "--output", out])
    assert spark.read.parquet(out).columns == ["avg_duration", "year", "avg_gdp"]
