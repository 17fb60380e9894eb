"""Run one job from the command line.

    python -m reelstats gdp_vs_duration /data/films
    python -m reelstats refresh_film_tables /data/films --master local[8]
    python -m reelstats budget_by_language /data/films --output /data/out/budget_by_language

Without ``--output`` the first rows are printed; with it the result is written
as Parquet to a new folder.
"""

from __future__ import annotations

import argparse
import inspect

from reelstats import jobs
from reelstats.session import build_session


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="reelstats", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("root", help="folder holding the raw Parquet tables")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--output", default=None, help="write the result as Parquet here")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = registry[args.job](spark, args.root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
