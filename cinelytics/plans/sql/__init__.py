"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

Each ``NAME.sql`` file computes what the job ``NAME`` returns, over views
named after the service's tables (``ratings``, ``movies``, ``tags``,
``rating_files``, ``movie_files``).  The test suite runs both and compares
the rows.
"""

from __future__ import annotations

from importlib import resources


def names(package: str = __name__) -> list[str]:
    """Names of the jobs that have reference SQL in ``package``."""
    return sorted(p.name[:-4] for p in resources.files(package).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str, package: str = __name__) -> str:
    """The reference SQL text for job ``name`` in ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
