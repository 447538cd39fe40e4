"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each text lives next to the code of its job, as ``<job name>.sql``, and reads
views named after the input tables. Tests run the text against DuckDB and
compare it with the Spark job on the same tables.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = [_PACKAGE / "operators", _PACKAGE / "plans"]


def reference_sql(name: str) -> str:
    """The SQL text of one job, by job name."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted({p.stem for folder in _FOLDERS for p in folder.glob("*.sql")})
