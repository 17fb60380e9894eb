"""Strict conversions used by the cleaning and audit jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SIGNED_DIGITS = r"^-?[0-9]+\z"


def strict_date(value: Column) -> Column:
    """Date from exactly ``YYYY-MM-DD`` naming a real day, else null."""
    return F.when(value.rlike(ISO_DATE), F.try_to_date(value, "yyyy-MM-dd"))


def strict_bigint(value: Column) -> Column:
    """64-bit integer from an optional minus and digits, else null."""
    return F.when(value.rlike(SIGNED_DIGITS), value.try_cast("long"))


def truncated_bigint(value: Column) -> Column:
    """Whole part of a double as a 64-bit integer (1980.9 gives 1980)."""
    return value.cast("long")
