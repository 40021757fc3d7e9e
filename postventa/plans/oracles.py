"""DuckDB formulations of the reports, kept beside the Spark code as an
independent statement of what each report returns. Tests run them over the same
Parquet tables and compare results with the Spark jobs."""

from __future__ import annotations

from importlib import resources


def oracle_sql(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` in this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of all stored SQL formulations."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
