"""Row ids derived from where the rows were read.

A credit row of a role table is one pair of a credit row and a person row.
Hashing the two source positions (file path and row index inside the file)
gives each pair an id that is unique, needs no shuffle, and is the same every
time the rows are recomputed, so a retried task or a rerun produces the same
ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_REF = "_row_ref"


def source_row_ref() -> Column:
    """``<file path>:<row index>`` of a row; valid directly on a file scan."""
    return F.concat_ws(
        ":", F.col("_metadata.file_path"), F.col("_metadata.row_index").cast("string")
    )


def with_row_ref(scan: DataFrame) -> DataFrame:
    """Add the source position of every row as ``_row_ref``."""
    return scan.select("*", source_row_ref().alias(ROW_REF))


def pair_id(left: Column, right: Column) -> Column:
    """A UUID-shaped text id from the md5 of two row references."""
    h = F.md5(F.concat_ws("|", left, right))
    parts = [(1, 8), (9, 4), (13, 4), (17, 4), (21, 12)]
    return F.concat_ws("-", *[F.substring(h, start, length) for start, length in parts])
