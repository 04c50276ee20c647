"""Ratings joined with their films."""

from __future__ import annotations

from cinelytics.operators import cowatch


def test_ratings_are_not_sorted_to_meet_a_large_catalogue(spark, monkeypatch, capsys):
    monkeypatch.setattr(cowatch, "LARGE_CATALOGUE", 2)
    ratings = spark.range(20).selectExpr("id as user_id", "id % 5 as movie_id", "3.5D as rating",
                                         "timestamp'2020-01-01' as rated_at", "timestamp'2020-01-02' as loaded_at")
    movies = spark.range(4).selectExpr("id as movie_id", "concat('t', id) as title", "'Drama' as genres")
    joined = cowatch.ratings_with_movies(ratings, movies)
    joined.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted((r.user_id, r.title) for r in joined.collect()) == [(u, f"t{u % 5}") for u in range(20) if u % 5 < 4]
