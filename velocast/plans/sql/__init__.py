"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each ``<name>.sql`` file is one query over views named after the input tables.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all reference queries in this folder."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
