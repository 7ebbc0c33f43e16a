"""DuckDB SQL stating what each table query returns, one file per query.

The files read the corpus tables as views named ``doc_lines``, ``doc_records`` and
``documents``; the test suite runs them beside the Spark queries and compares rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_names() -> list[str]:
    """Names of the queries that have SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def sql_text(name: str) -> str:
    """The SQL for query ``name``."""
    return (_HERE / f"{name}.sql").read_text()
