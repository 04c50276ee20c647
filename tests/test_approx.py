"""Approximate aggregates stay within their stated bounds of the exact values."""

from __future__ import annotations

import numpy as np
import pytest

from cinelytics.plans import catalog
from tests.compare import duckdb_rows


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_support_percentile_rank_error(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = catalog.approx_support_percentile(spark, d).first().percentile
    counts = np.sort(duckdb_rows(d, "SELECT count(rating) AS n FROM ratings GROUP BY movie_id").n.to_numpy())
    n = len(counts)
    ranks = np.nonzero(counts == got)[0]
    assert len(ranks) and np.min(np.abs(ranks - 0.7 * (n - 1))) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_raters_within_five_percent_and_exact_when_small(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = catalog.approx_distinct_raters(spark, d).toPandas().set_index("movie_id").n_users_est
    exact = duckdb_rows(d, "SELECT movie_id, count(DISTINCT user_id) AS n FROM ratings GROUP BY movie_id") \
        .set_index("movie_id").n
    assert sorted(got.index) == sorted(exact.index)
    got = got.loc[exact.index]
    small = exact <= 100
    assert (got[small] == exact[small]).all()
    assert (np.abs(got - exact) <= 0.05 * exact).all()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ratings_profile_within_two_percent(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = catalog.approx_ratings_profile(spark, d).first()
    exact = duckdb_rows(d, "SELECT count(*) AS r, count(DISTINCT user_id) AS u, count(DISTINCT movie_id) AS m, "
                           "max(rating) AS x FROM ratings").iloc[0]
    assert got.n_rows == exact.r and got.max_rating == exact.x
    assert abs(got.n_users_est - exact.u) <= 0.02 * exact.u
    assert abs(got.n_movies_est - exact.m) <= 0.02 * exact.m


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_movie_median_rank_error(spark, request, folder):
    d = request.getfixturevalue(folder)
    got = catalog.approx_movie_median(spark, d).toPandas().set_index("movie_id")
    rows = duckdb_rows(d, "SELECT movie_id, rating FROM ratings WHERE rating IS NOT NULL")
    groups = {k: np.sort(g.rating.to_numpy()) for k, g in rows.groupby("movie_id")}
    expected = {k for k, v in groups.items() if len(v) > 30}
    assert set(got.index) == expected
    for k, row in got.iterrows():
        vals = groups[k]
        n = len(vals)
        assert row.n_ratings == n
        ranks = np.nonzero(vals == row.median_est)[0]
        assert len(ranks) and np.min(np.abs(ranks - 0.5 * (n - 1))) <= 0.01 * n + 1
