"""Country lists as text (``Peru, UK, USA``): standardise and split them.

Film listings spell some countries differently from the indicator tables.  The
aliases below map film spellings to indicator spellings; matching is on whole
list elements and is case-sensitive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Film spelling -> indicator spelling.
COUNTRY_ALIASES = {"USA": "United States", "UK": "United Kingdom"}

# Film spelling -> spelling of the indicator tables, for every country that differs and has indicators.
INDICATOR_SPELLINGS = {
    "USA": "United States",
    "UK": "United Kingdom",
    "South Korea": "Korea, Rep.",
    "Russia": "Russian Federation",
    "Turkey": "Turkiye",
    "Hong Kong": "Hong Kong SAR, China",
    "Iran": "Iran, Islamic Rep.",
    "Egypt": "Egypt, Arab Rep.",
    "Czech Republic": "Czechia",
}

LIST_SEPARATOR = ", "


def _quoted(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def _alias(x: Column, aliases: dict[str, str]) -> Column:
    if not aliases:
        return x
    items = list(aliases.items())
    first_from, first_to = items[0]
    expr = F.when(x == first_from, F.lit(first_to))
    for src, dst in items[1:]:
        expr = expr.when(x == src, F.lit(dst))
    return expr.otherwise(x)


def standardised_list(value: Column, aliases: dict[str, str] = COUNTRY_ALIASES,
                      sep: str = LIST_SEPARATOR) -> Column:
    """Split on ``sep`` and replace every element that equals an alias key."""
    return F.transform(F.split(value, _quoted(sep)), lambda x: _alias(x, aliases))


def primary_country(value: Column, aliases: dict[str, str] = COUNTRY_ALIASES,
                    sep: str = LIST_SEPARATOR) -> Column:
    """The first element of the standardised list; null stays null."""
    first = F.get(F.split(value, _quoted(sep)), 0)
    return _alias(first, aliases)


def other_countries(value: Column, aliases: dict[str, str] = COUNTRY_ALIASES,
                    sep: str = LIST_SEPARATOR) -> Column:
    """The remaining standardised elements joined by ``sep``; null if none."""
    items = standardised_list(value, aliases, sep)
    rest = F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0)))
    return F.nullif(F.array_join(rest, sep), F.lit(""))


def raw_primary_is(value: Column, target: str, aliases: dict[str, str] = COUNTRY_ALIASES,
                   sep: str = LIST_SEPARATOR) -> Column:
    """A predicate on the raw text equivalent to ``primary_country == target``.

    It only uses equality and prefix tests, which the Parquet reader can use
    to skip data, so callers add it beside the exact predicate.
    """
    spellings = [src for src, dst in aliases.items() if dst == target]
    if target not in aliases:
        spellings.append(target)
    if not spellings:
        return F.lit(False)
    tests = [(value == s) | value.startswith(s + sep) for s in spellings]
    return reduce(lambda a, b: a | b, tests)


def country_keys(value: Column, spellings: dict[str, str] = INDICATOR_SPELLINGS) -> Column:
    """All countries of a comma-joined list, renamed and in lower case, without outer spaces or repeats.

    Spellings match in any case; spaces after the commas may be missing.
    """
    lower = {src.lower(): dst.lower() for src, dst in spellings.items()}
    parts = F.transform(F.split(value, ","), lambda part: _alias(F.lower(F.trim(part)), lower))
    return F.array_distinct(F.filter(parts, lambda part: part != ""))
