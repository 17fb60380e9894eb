"""Tables from deliveries without declared types.

A column gets the narrowest type that holds all its values: 64-bit integer,
double, or text.  The type needed so far merges by taking the wider one, so a single scan
with one running maximum for each column finds the types of a table of any size.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.casts import SIGNED_DIGITS
from reelstats.sources import catalog
from reelstats.sources.raw import read_csv_text

INFERRED = "inferred"
TYPES = ("bigint", "double", "string")
NUMBER = r"^(-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|-?Infinity)\z"


def _quoted(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _filled(value: Column) -> Column:
    return value.rlike(r"[^\s]")


def type_needed(value: Column) -> Column:
    """The place in ``TYPES`` of the narrowest type for one value; null if it isn't filled."""
    return F.when(_filled(value), F.when(value.rlike(SIGNED_DIGITS) & value.try_cast("long").isNotNull(), 0)
                  .when(value.rlike(NUMBER), 1).otherwise(2))


def inferred_types(text: DataFrame) -> list[tuple[str, str, int]]:
    """Name, type and number of filled values of every column of a table read as text."""
    columns = [_quoted(c) for c in text.columns]
    row = text.agg(*[F.max(type_needed(c)) for c in columns], *[F.count(type_needed(c)) for c in columns]).first()
    width = len(columns)
    return [(name, TYPES[2 if row[k] is None else row[k]], row[width + k]) for k, name in enumerate(text.columns)]


def typed(text: DataFrame, types: list[tuple[str, str, int]]) -> DataFrame:
    """The columns cast to their types; unfilled values of number columns become null."""
    return text.select(*[
        _quoted(name) if kind == "string" else F.when(_filled(_quoted(name)), _quoted(name).cast(kind)).alias(name)
        for name, kind, _ in types])


def ingest_inferred_types(spark: SparkSession, csv_root: str, names: list[str]) -> DataFrame:
    """Load ``<csv_root>/<name>.csv`` into ``inferred.<name>`` with types found from all values.

    Returns the type and the number of filled values of every column.
    """
    found = []
    for name in names:
        text = read_csv_text(spark, os.path.join(csv_root, f"{name}.csv"))
        types = inferred_types(text)
        catalog.publish_table(spark, typed(text, types), f"{INFERRED}.{name}")
        found += [(name, *column) for column in types]
    return spark.createDataFrame(found, "table_name string, column_name string, inferred_type string, filled bigint")
