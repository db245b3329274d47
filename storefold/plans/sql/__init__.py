"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` file selects from the landed tables, registered as views
under their table names, and from the model CTEs in ``models.sql``. Tests run
it with DuckDB and compare the result with the Spark query of the same name.
"""

from __future__ import annotations

from importlib import resources

MODELS_FILE = "models.sql"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def query_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and p.name != MODELS_FILE)


def query(name: str) -> str:
    """Full DuckDB SQL of one query: the shared model CTEs, then its final select."""
    return _read(MODELS_FILE).rstrip().rstrip(",") + "\n" + _read(f"{name}.sql")


def all_queries() -> dict[str, str]:
    return {name: query(name) for name in query_names()}
