"""Every job with reference SQL returns the same rows as DuckDB does.

Runs on the regular tables and on the odd copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import pytest

from cinelytics.plans import catalog, ingest, sql
from tests.compare import assert_same_rows, duckdb_rows

MODULES = (catalog, ingest)
JOBS = {name: getattr(mod, name) for name in sql.names() for mod in MODULES if hasattr(mod, name)}


def test_every_reference_sql_has_a_job():
    assert sorted(JOBS) == sql.names()


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    expected = duckdb_rows(data_dir, sql.load(name))
    assert_same_rows(JOBS[name](spark, data_dir), expected)
