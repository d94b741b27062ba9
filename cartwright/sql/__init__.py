"""DuckDB statements of what the warehouse queries return.

Each ``<query>.sql`` file states one query over the raw tables registered as
views under their own names; ``models.sql`` holds the shared staging and mart
definitions as a ``WITH`` chain placed in front of every query. They serve as
independent checks of the Spark jobs: the tests run both and compare.
"""

from __future__ import annotations

from importlib import resources

MODELS_FILE = "models.sql"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text(encoding="utf-8")


def query_sql(name: str) -> str:
    """Full DuckDB SQL of one query: the model definitions, then its statement."""
    return _read(MODELS_FILE).rstrip().rstrip(",") + "\n" + _read(f"{name}.sql")


def duckdb_queries() -> dict[str, str]:
    """All available statements, keyed by query name."""
    names = sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name != MODELS_FILE
    )
    return {name: query_sql(name) for name in names}
