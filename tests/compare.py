"""Row comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ("movies", "ratings", "person_names", "title_principals", "gdp_wide", "population_wide")


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.isdir(path):
            path += "/*.parquet"
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dict):  # a struct
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def normalized(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same_rows(spark_cols, spark_rows, duck_cols, duck_rows, digits: int = 10):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    a = normalized([tuple(r) for r in spark_rows], digits)
    b = normalized(duck_rows, digits)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_duck = list((b - a).elements())[:5]
        raise AssertionError(
            f"{sum((a - b).values())} rows only in Spark, e.g. {only_spark}; "
            f"{sum((b - a).values())} only in DuckDB, e.g. {only_duck}"
        )
