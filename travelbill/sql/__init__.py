"""Plain SQL statements of what some billing queries return.

Each ``<name>.sql`` file states, over the billing tables registered as views
under their own names, the result of the query of the same name. They are
written for DuckDB and serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all bundled statements."""
    return sorted(
        entry.name[: -len(".sql")]
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
