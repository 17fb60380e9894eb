"""Readers for the raw film and indicator tables.

Parquet exports are read with their own schema and checked against the
declared one.  CSV deliveries are read with a declared schema, with short rows
padded, or as text.
"""

from __future__ import annotations

import csv
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelstats.functions.ids import with_row_ref
from reelstats.sources.schemas import RAW_TABLES


class SchemaMismatch(ValueError):
    """A table's columns or types differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def check_schema(name: str, actual: StructType, declared: StructType) -> None:
    """Raise SchemaMismatch naming the table if names or types differ."""
    got = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        missing = [c for c in want if c not in got]
        extra = [c for c in got if c not in want]
        raise SchemaMismatch(
            f"table {name!r} does not match its declared schema: "
            f"missing or retyped {missing}, unexpected {extra}"
        )


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read one raw Parquet table from ``root``; check it against its schema."""
    df = spark.read.parquet(table_path(root, name))
    if check and name in RAW_TABLES:
        check_schema(name, df.schema, RAW_TABLES[name])
    return df


class RawTables:
    """Lazy access to the raw tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]

    def with_positions(self, name: str) -> DataFrame:
        """The table with each row's source position as ``_row_ref``."""
        key = f"{name}+ref"
        if key not in self._cache:
            self._cache[key] = with_row_ref(getattr(self, name))
        return self._cache[key]


class LoadedTables(RawTables):
    """The raw tables as given DataFrames, each a plain scan of stored files."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        self.spark = spark
        self._cache = dict(frames)


# CSV readers.  The exports double their quotes ("say ""hi"", ok"), so the
# escape character must be the quote itself.  An unquoted empty field is a
# null and a quoted empty field ("") an empty string; the null marker below
# only has to differ from the empty string for Spark to keep the two apart.
NULL_MARKER = "\\N"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Load CSV with a header row, every value as text.

    All part files must have the same header.
    """
    header = spark.read.csv(path, header=True, escape='"').columns
    schema = StructType([StructField(name, StringType()) for name in header])
    check_headers(spark, path, schema)
    return _read_csv(spark, path, schema, "FAILFAST")


def _headers(spark: SparkSession, path: str) -> DataFrame:
    """The distinct first lines of the part files of a delivery, each with one file that has it.

    One scan of the files as plain lines; every task keeps one line for each file.  Within a task rows are numbered as read,
    and a file's first block holds its first line.
    """
    lines = spark.read.text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"))
    first = lines.where("block = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    return first.groupBy("header").agg(F.min("file").alias("file"))


def check_headers(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise SchemaMismatch unless every part file names the declared columns in order.

    Case, and spaces instead of underscores (``Country Name``), don't matter.
    """
    declared = _plain(schema.fieldNames())
    for row in _headers(spark, path).toLocalIterator():
        header = next(csv.reader([row["header"]]), [])
        if _plain(header) != declared:
            raise SchemaMismatch(f"header of {row['file']} is {header}, not {schema.fieldNames()}")


def _plain(names: list[str]) -> list[str]:
    return [name.strip().replace(" ", "_").lower() for name in names]


def _read_csv(spark: SparkSession, path: str, schema: StructType, mode: str) -> DataFrame:
    """Quoted fields may hold line breaks, so one task reads each part file whole; deliveries
    written by ``write_csv`` have part files of bounded size."""
    return spark.read.schema(schema).csv(
        path, header=True, escape='"', mode=mode, multiLine=True, nullValue=NULL_MARKER)


def read_csv_declared(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load CSV against a declared schema.

    The header of every part file must name the declared columns in order,
    and any malformed row fails the read.
    """
    check_headers(spark, path, schema)
    return _read_csv(spark, path, schema, "FAILFAST")


_SPARE = "_spare_field"


def read_csv_jagged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load CSV whose rows may lack trailing fields; those fields become null.

    Fields are read as text with one spare column so that a row with too many
    fields is detected (and fails the job) instead of being silently cut.
    Values are then cast to the declared types; a value that does not convert
    fails the job.
    """
    check_headers(spark, path, schema)
    text_schema = StructType(
        [StructField(f.name, StringType(), True) for f in schema.fields]
        + [StructField(_SPARE, StringType(), True)]
    )
    raw = _read_csv(spark, path, text_schema, "PERMISSIVE")
    guard = F.when(
        F.col(_SPARE).isNotNull(),
        F.raise_error(F.lit(f"row with more fields than declared in {path}")),
    )
    cols: list[Column] = []
    for i, f in enumerate(schema.fields):
        c = F.col(f.name).cast(f.dataType)
        if i == 0:
            c = F.coalesce(guard.cast(f.dataType), c)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 500_000) -> None:
    """Write CSV in the delivery format: header, doubled quotes, values untrimmed, part files of bounded size."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("maxRecordsPerFile", rows_per_file)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
