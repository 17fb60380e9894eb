"""Money text such as ``$ 2500000`` or ``INR 9000000``, split into parts.

All expressions are native Spark columns, so the parsing runs inside
whole-stage code generation with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A currency token without spaces, one space, and a whole amount of digits.
STRICT_MONEY = r"^[^ ]+ [0-9]+\z"
# The same, with anything after another space.
LEADING_MONEY = r"(?s)^[^ ]+ [0-9]+( .*)?\z"


def _fail(column_name: str, value: Column, on_error: str = "fail") -> Column:
    """What a malformed value becomes: a job failure, or null with ``on_error="null"``."""
    if on_error == "null":
        return F.lit(None)
    if on_error != "fail":
        raise ValueError("on_error must be 'fail' or 'null'")
    return F.raise_error(F.concat(F.lit(f"malformed money in {column_name}: "), value))


def _parts(value: Column) -> Column:
    return F.split(value, " ")


def strict_currency(value: Column, on_error: str = "fail") -> Column:
    """Currency token of exactly-two-token money text; null stays null.

    With ``on_error="null"`` a malformed value has no currency either.
    """
    token = F.get(_parts(value), 0)
    return token if on_error == "fail" else F.when(value.rlike(STRICT_MONEY), token)


def strict_amount(value: Column, column_name: str, on_error: str = "fail") -> Column:
    """Integer amount of exactly-two-token money text; anything else fails."""
    return (
        F.when(value.isNull(), F.lit(None).cast("long"))
        .when(value.rlike(STRICT_MONEY), F.get(_parts(value), 1).cast("long"))
        .otherwise(_fail(column_name, value, on_error).cast("long"))
    )


def leading_currency(value: Column) -> Column:
    """First space-separated token of money text."""
    return F.get(_parts(value), 0)


def leading_amount(value: Column, column_name: str, on_error: str = "fail") -> Column:
    """Second space-separated token as an integer; further tokens are ignored.

    An empty currency, or a missing or non-digit second token, fails.
    """
    return (
        F.when(value.isNull(), F.lit(None).cast("long"))
        .when(value.rlike(LEADING_MONEY), F.get(_parts(value), 1).cast("long"))
        .otherwise(_fail(column_name, value, on_error).cast("long"))
    )


def malformed(value: Column, pattern: str = STRICT_MONEY) -> Column:
    """Whether non-null money text would fail the conversion, also because its amount exceeds 64 bits."""
    amount = F.when(value.rlike(pattern), F.get(_parts(value), 1).try_cast("long"))
    return value.isNotNull() & amount.isNull()
