"""Reference SQL that states what a query returns, for checking the Spark plans.

Each ``<query>.sql`` file sits beside the module that implements the query and
is written for DuckDB over the stored and landed tables registered as views
under their table names. Tests run both and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql_files() -> dict[str, Path]:
    """Every reference SQL file in the package, by query name."""
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    """The reference SQL of query ``name``."""
    return reference_sql_files()[name].read_text()
