"""Reference SQL (DuckDB dialect) stating what a query returns.

Each file in ``sql/`` is named after the query it describes and reads the
tables as views of the same names.  The SQL is a second, independent
statement of the result, used to test the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files(__package__).joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}


ORACLES: dict[str, str] = _load()
