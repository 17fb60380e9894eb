"""Reference SQL (DuckDB dialect) stating what each deterministic report returns.

Each ``<report>.sql`` file beside this module is one SELECT over the raw
tables, which must be registered as views under their own names
(``movies``, ``ratings``, ``person_names``, ``title_principals``,
``gdp_wide``, ``population_wide``).  The shared modelling and cleaning steps
are the common table expressions in ``_model.sql``, placed in front of every
query.  Tests run both sides over the same files and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_queries() -> dict[str, str]:
    """Report name -> complete DuckDB query."""
    prelude = _text("_model").strip().rstrip(",")
    out = {}
    for path in sorted(_HERE.glob("*.sql")):
        if path.stem.startswith("_"):
            continue
        out[path.stem] = f"WITH {prelude}\n{path.read_text().strip().rstrip(';')}"
    return out


def qualifying_queries() -> dict[str, str]:
    """Report name -> DuckDB query of every row the report may return.

    For reports that return any ``n`` qualifying rows, or carry generated
    ids, the report's rows (ids dropped) must form a sub-multiset of these.
    """
    prelude = _text("_model").strip().rstrip(",")
    out = {}
    for path in sorted((_HERE / "qualifying").glob("*.sql")):
        out[path.stem] = f"WITH {prelude}\n{path.read_text().strip().rstrip(';')}"
    return out
