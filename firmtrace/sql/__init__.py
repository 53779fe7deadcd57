"""DuckDB statements of what some jobs return, kept beside the jobs as their tests.

Each file computes one job's result over the input tables registered as
views under their own names.  Jobs that depend on HTML5 entity decoding
have no statement here, since DuckDB has no such decoder.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
