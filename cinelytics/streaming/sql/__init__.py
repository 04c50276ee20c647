"""DuckDB reference SQL for the streaming jobs: each one's result once every row has arrived."""

from __future__ import annotations

from cinelytics.plans import sql as _sql


def names() -> list[str]:
    """Names of the streaming jobs that have reference SQL."""
    return _sql.names(__name__)


def load(name: str) -> str:
    """The reference SQL text for streaming job ``name``."""
    return _sql.load(name, __name__)
