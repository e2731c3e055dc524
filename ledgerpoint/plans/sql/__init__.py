"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``<name>.sql`` file reads the tables under their own names and is used
by the test suite to check the Spark plan of the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` from this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
