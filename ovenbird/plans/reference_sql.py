"""DuckDB SQL that states what some reports return, used to test them.

Each ``sql/<name>.sql`` file (beside the plans, or beside the streaming jobs for
streaming queries) reads tables registered as views under their table names
(``raw_readings``, ``customers`` ...) and computes the same rows as the Spark
query of that name.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIRS = [Path(__file__).with_name("sql"), Path(__file__).parents[1] / "streaming" / "sql"]


def _files() -> dict[str, Path]:
    return {p.stem: p for d in _SQL_DIRS for p in d.glob("*.sql")}


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(_files())


def text(name: str) -> str:
    """The reference SQL of one query."""
    return _files()[name].read_text()
