"""A small hand-made catalogue and ratings log with known answers.

It has a repeated rating, gaps in the ids, a rated film missing from the
catalogue, an unrated film, a shared title, a comma in a title, and one genre
name contained in another.  The data is made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinelytics.operators import cowatch, genres, indexing, stats
from cinelytics.sources import csv_files

RATINGS = """userId,movieId,rating
1,1,4.0
1,1,5.0
1,2,3.0
2,1,4.0
2,2,2.0
2,3,5.0
10,2,4.0
10,3,3.5
10,4,0.5
10,99,1.0
"""

MOVIES = """movieId,title,genres
1,Alpha (2001),Action|Comedy
2,"Beta, The (2002)",Comedy|Musical
3,Gamma (2003),Drama|Music
4,Gamma (2003),Drama
5,Unseen (2005),(no genres listed)
"""


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    (folder / "ratings.csv").write_text(RATINGS)
    (folder / "movies.csv").write_text(MOVIES)
    ratings = csv_files.read_ratings_csv(spark, str(folder / "ratings.csv"))
    movies = csv_files.read_movies_csv(spark, str(folder / "movies.csv"))
    return ratings, movies


def test_reads_quoted_titles(golden):
    _, movies = golden
    titles = {r.movie_id: r.title for r in movies.collect()}
    assert titles[2] == "Beta, The (2002)"
    assert len(titles) == 5


def test_dedupe_and_distribution(golden):
    ratings, _ = golden
    deduped = {(r.user_id, r.movie_id): r.rating for r in stats.dedupe_ratings(ratings).collect()}
    assert len(deduped) == 9 and deduped[(1, 1)] == 5.0
    dist = {r.rating: r.perc_total for r in stats.rating_distribution(ratings).collect()}
    assert dist == {4.0: 30.0, 5.0: 20.0, 0.5: 10.0, 1.0: 10.0, 2.0: 10.0, 3.0: 10.0, 3.5: 10.0}


def test_vocabulary_stats_and_prior(golden):
    ratings, movies = golden
    vocab = sorted(r.genre for r in genres.genre_vocabulary(movies).collect())
    assert vocab == ["(no genres listed)", "Action", "Comedy", "Drama", "Music", "Musical"]
    per_film = {r.movie_id: (r.n_ratings, r.mean_rating) for r in stats.movie_stats(ratings).collect()}
    assert per_film[1] == (3, pytest.approx(13 / 3)) and per_film[2] == (3, 3.0)
    assert per_film[3] == (2, 4.25) and per_film[4] == (1, 0.5) and per_film[99] == (1, 1.0)
    assert stats.global_mean(ratings).first().global_mean == pytest.approx(3.2)
    pct = stats.support_percentile(stats.movie_stats(ratings)).first().percentile
    assert pct == pytest.approx(2.8)
    prof = stats.ratings_profile(ratings).first()
    assert (prof.n_rows, prof.n_users, prof.n_movies, prof.max_rating) == (10, 3, 5, 5.0)


@pytest.mark.parametrize("seed,expected", [
    ("Alpha (2001)", [("Alpha (2001)", 5, 100.0), ("Beta, The (2002)", 3, 60.0), ("Gamma (2003)", 1, 20.0)]),
    ("Gamma (2003)", [("Gamma (2003)", 5, 100.0), ("Beta, The (2002)", 3, 60.0), ("Alpha (2001)", 1, 20.0)]),
])
def test_also_watched(golden, seed, expected):
    ratings, movies = golden
    got = [(r.title, r.n_rows, r.perc_who_watched) for r in cowatch.also_watched(ratings, movies, seed).collect()]
    assert got == expected


def test_ratings_with_movies_drops_uncatalogued(golden):
    ratings, movies = golden
    assert cowatch.ratings_with_movies(
        ratings.withColumn("loaded_at", F.col("rated_at")), movies).count() == 9


def test_dense_indexes(golden):
    ratings, _ = golden
    users = {r.user_id: r.user_idx for r in indexing.user_index(ratings).collect()}
    films = {r.movie_id: r.movie_idx for r in indexing.movie_index(ratings).collect()}
    assert users == {1: 0, 2: 1, 10: 2}
    assert films == {1: 0, 2: 1, 3: 2, 4: 3, 99: 4}


def test_csv_round_trip_keeps_commas_and_quotes(spark, golden, tmp_path):
    _, movies = golden
    odd = spark.createDataFrame([(7, 'Say "Hi", Again (2010)', "Comedy")], "movie_id long, title string, genres string")
    both = movies.unionByName(odd)
    out = str(tmp_path / "movies_out")
    csv_files.write_csv(both.select(F.col("movie_id").alias("movieId"), "title", "genres"), out)
    back = csv_files.read_movies_csv(spark, out)
    assert sorted(back.collect()) == sorted(both.collect())


def test_csv_round_trip_keeps_any_text(spark, tmp_path):
    texts = [None, "", " ", ' "', "a\\", "\\\"", "line\nbreak\r\nmore\r", " outer ", "x,y", "\u4e2d\U0001F600", "null", '""', "#c"]
    rows = spark.createDataFrame([(1, k, t, k) for k, t in enumerate(texts)],
                                 "userId long, movieId long, tag string, timestamp long")
    csv_files.write_csv(rows, str(tmp_path / "tags"))
    back = csv_files.read_tags_csv(spark, str(tmp_path / "tags")).orderBy("movie_id").collect()
    assert [r.tag for r in back] == texts


def test_tags_are_read_unchanged(spark, tmp_path):
    # Made-up tag lines with spaces, case variants and a quoted comma.
    path = tmp_path / "tags.csv"
    path.write_text('userId,movieId,tag,timestamp\n1,2,"  Twist Ending ",100\n1,2,twist ending,101\n3,4,"a, b",102\n')
    tags = [r.tag for r in csv_files.read_tags_csv(spark, str(path)).orderBy("tagged_at").collect()]
    assert tags == ["  Twist Ending ", "twist ending", "a, b"]
