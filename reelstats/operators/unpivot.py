"""Wide annual series (one column per year) to long rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
# Numbers written in digits; words and suffixes that a cast would take are not numbers here.
WHOLE = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def unpivot_years(
    wide: DataFrame,
    id_cols: list[str],
    year_cols: list[str],
    value_name: str,
    value_type: str,
    year_name: str = "Year",
) -> DataFrame:
    """One row per input row and year column, blank years kept as null.

    Year column names are a letter prefix and the year (``y1960``).  A cell
    that is empty, only whitespace or null becomes null; any other cell must
    convert to ``value_type`` or the job fails.  This is a single narrow
    ``Expand``: no shuffle.
    """
    long = wide.unpivot(id_cols, year_cols, "_year_col", "_cell")
    cell = F.btrim(F.col("_cell"), F.lit(BLANKS))
    value = F.when(cell.isNull() | (cell == ""), F.lit(None).cast(value_type)).otherwise(
        _strict_cast(cell, value_type)
    )
    year = F.regexp_extract(F.col("_year_col"), r"([0-9]+)$", 1).cast("long")
    return long.select(*id_cols, year.alias(year_name), value.alias(value_name))


def _strict_cast(cell, value_type: str):
    pattern = DECIMAL if value_type in ("double", "float") or value_type.startswith("decimal") else WHOLE
    converted = F.when(cell.rlike(pattern), cell.try_cast(value_type))
    return F.when(converted.isNotNull(), converted).otherwise(
        F.raise_error(F.concat(F.lit(f"not a {value_type} number: "), cell)).cast(value_type)
    )
