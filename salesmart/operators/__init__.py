"""Relational operators: staging, marts, reports, checks and feed handling.

Each operator is a pure function from DataFrames to a DataFrame. Beside them,
``sql/`` holds plain SQL over the raw tables that states what several of them
return; the test suite runs it on DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files(__package__) / "sql"
# Reference SQL of the single-step queries lives beside them in plans/sql.
_STEP_SQL = resources.files("salesmart.plans") / "sql"
# Common table expressions every reference query may use, in order.
_SHARED = ("staged_tables", "sales_monthly_totals", "quality_checks", "feed_tables")


def reference_sql(name: str) -> str:
    """Self-contained SQL (DuckDB dialect) computing the named result.

    The raw tables must be visible under their own names. Staged tables and
    the two marts are defined as common table expressions in front of the
    query, so the text runs as one statement.
    """
    prefix = "".join((_SQL / f"{part}.sql").read_text() for part in _SHARED)
    body = _SQL / f"{name}.sql"
    if not body.is_file():
        body = _STEP_SQL / f"{name}.sql"
    return prefix + body.read_text()


def reference_sql_names() -> list[str]:
    return sorted(
        p.name[:-4]
        for folder in (_SQL, _STEP_SQL)
        for p in folder.iterdir()
        if p.name.endswith(".sql") and p.name[:-4] not in _SHARED
    )
