"""Finds the columns that identify rows, and the columns that refer to them.

Sketches of distinct values, all taken in one scan of a table, rule out most
columns and pairs; the rest are counted exactly.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.sources import catalog

# Binary logarithm of the sketches' size, and how far an estimate must miss the mark to rule a column out: ten standard errors.
SKETCH_SIZE, MARGIN = 14, 0.08
FINDINGS = ("kind string, table_name string, column_names string, parent_table string, parent_column string, "
            "matched bigint, total bigint")


def digest(columns: tuple[str, ...]) -> Column:
    """One short value for the values of one or two columns; null if one of them is null.

    SHA-256 over each value with its length keeps different values apart.
    """
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[part for t in texts for part in (F.char_length(t).cast("string"), F.lit(":"), t)]), 256))


def digests(rows: DataFrame, groups: list[tuple[str, ...]]) -> DataFrame:
    """``columns`` (joined by commas), ``value`` and its number of rows ``n``, for every group of columns."""
    cells = F.explode(F.array(*[F.struct(F.lit(",".join(g)).alias("columns"), digest(g).alias("value")) for g in groups]))
    return (rows.select(cells.alias("cell")).select("cell.*").where("value IS NOT NULL")
            .groupBy("columns", "value").agg(F.count(F.lit(1)).alias("n")))


def keys_of(rows: DataFrame, total: int, groups: list[tuple[str, ...]], share: float) -> dict[tuple[str, ...], int]:
    """The groups whose distinct values number at least ``share`` of all rows, with that number."""
    if not groups:
        return {}
    sketches = rows.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(
        F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in g]), F.xxhash64(*g)), SKETCH_SIZE)) for g in groups]).first()
    left = [g for g, about in zip(groups, sketches) if about >= share * total * (1 - MARGIN)]
    if not left:
        return {}
    exact = {r.columns: r["count"] for r in digests(rows, left).groupBy("columns").count().collect()}
    return {g: exact[",".join(g)] for g in left if exact.get(",".join(g), 0) >= share * total}


def discover_keys(tables: dict[str, DataFrame], key_share: float = 0.95, match_share: float = 0.9) -> DataFrame:
    """Keys of one or two columns and references between tables, found from the values alone.

    Whole-row repeats and columns of type double take no part.  A key's
    distinct values number at least ``key_share`` of the rows, and no column of a
    two-column key is a key alone.  A reference finds its value in a key of another
    table, of the same type, in at least ``match_share`` of the rows where it isn't null.
    Values are compared by digest, counted in every task first, so a value
    that fills a third of a column is one row for each task.
    """
    found, keys, values = [], [], []
    spark = next(iter(tables.values())).sparkSession
    for name, table in tables.items():
        rows = catalog.kept(table.distinct())
        columns = [f.name for f in rows.schema if f.dataType.typeName() != "double"]
        total = rows.count()
        if not total or not columns:
            continue
        single = keys_of(rows, total, [(c,) for c in columns], key_share)
        pairs = [p for p in combinations(columns, 2) if not {(p[0],), (p[1],)} & set(single)]
        for group, matched in {**single, **keys_of(rows, total, pairs, key_share)}.items():
            found.append(("key", name, ",".join(group), None, None, matched, total))
        keys += [(name, c) for c, in single]
        types = {f.name: f.dataType.simpleString() for f in rows.schema}
        values.append(digests(rows, [(c,) for c in columns]).select(
            F.lit(name).alias("table"), F.col("columns").alias("column"), "value", "n",
            F.element_at(F.create_map(*[F.lit(x) for item in types.items() for x in item]), F.col("columns")).alias("type")))
    if not keys:
        return spark.createDataFrame(found, FINDINGS)
    cells = reduce(DataFrame.unionByName, values)
    is_key = F.struct("table", "column").isin([F.struct(F.lit(t), F.lit(c)) for t, c in keys])
    parents = cells.where(is_key).select(
        F.col("table").alias("parent_table"), F.col("column").alias("parent_column"), "value", "type")
    matched = (cells.join(parents, ["value", "type"]).where("table <> parent_table")
               .groupBy("table", "column", "parent_table", "parent_column").agg(F.sum("n").alias("matched")))
    totals = cells.groupBy("table", "column").agg(F.sum("n").alias("total"))
    references = matched.join(totals, ["table", "column"]).where(F.col("matched") >= match_share * F.col("total"))
    return spark.createDataFrame(found, FINDINGS).unionByName(references.select(
        F.lit("reference").alias("kind"), F.col("table").alias("table_name"), F.col("column").alias("column_names"),
        "parent_table", "parent_column", "matched", "total"))
