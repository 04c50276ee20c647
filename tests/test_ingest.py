"""Upload parsing, quarantine, first-delivery rule and rerun safety."""

from __future__ import annotations

import datetime as dt

import pytest

from cinelytics.operators import upserts
from cinelytics.plans import ingest
from cinelytics.sources import storage, tables

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)
T1 = dt.datetime(2025, 1, 3, 12, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame(rows, tables.UPLOAD_LINES_SCHEMA)


def test_ingest_loads_each_file_once_and_reruns_add_nothing(spark, tmp_path):
    first = [("a.csv", T0, 1, "userId,movieId,rating,timestamp"),
             ("a.csv", T0, 2, "1,10,4.0,1000000000"),
             ("a.csv", T0, 3, "bad line")]
    again = [("a.csv", T1, 1, "userId,movieId,rating,timestamp"),
             ("a.csv", T1, 2, "1,10,4.0,1000000000"),
             ("a.csv", T1, 3, "bad line")]
    other = [("b.csv", T1, 1, "2,20,2.0,1000000000")]
    out = str(tmp_path / "ingest")
    rows = ingest.ingest_rating_files(spark, _lines(spark, first + again), out)
    assert rows.count() == 1
    assert rows.first().loaded_at == T0
    rows = ingest.ingest_rating_files(spark, _lines(spark, first + again), out)
    assert rows.count() == 1
    rows = ingest.ingest_rating_files(spark, _lines(spark, first + again + other), out)
    assert rows.count() == 2
    assert ingest.committed_quarantine(spark, out).count() == 1


class Stopped(Exception):
    """Stands for a run that is killed."""


@pytest.mark.parametrize("table", ["rows", "quarantine", "loaded_files"])
@pytest.mark.parametrize("moment", ["while writing", "before the move"])
def test_run_stopped_at_any_table_is_made_good(spark, tmp_path, monkeypatch, table, moment):
    lines = _lines(spark, [("a.csv", T0, 1, "1,10,4.0,1000000000"), ("a.csv", T0, 2, "bad line")])
    out = str(tmp_path / "ingest")
    publish_folder = storage.publish_folder

    def stop(session, path, write):
        if f"/{table}/" not in path:
            return publish_folder(session, path, write)

        def killed(staging):
            if moment == "while writing":  # task files without the marker of a finished write
                spark.range(3).write.parquet(f"{staging}/_temporary/0")
            else:
                write(staging)
            raise Stopped

        return publish_folder(session, path, killed)

    monkeypatch.setattr(storage, "publish_folder", stop)
    with pytest.raises(Stopped):
        ingest.ingest_rating_files(spark, lines, out)
    monkeypatch.undo()
    for _ in range(2):
        assert ingest.ingest_rating_files(spark, lines, out).count() == 1
        assert ingest.committed_quarantine(spark, out).count() == 1


def test_later_catalogue_delivery_counts(spark, tmp_path):
    out = str(tmp_path / "films")
    first = [("m.csv", T0, 1, "1,Old (2000),Drama")]
    assert ingest.ingest_movie_files(spark, _lines(spark, first), out).count() == 1
    rows = ingest.ingest_movie_files(spark, _lines(spark, [*first, ("m.csv", T1, 1, "1,New (2000),Drama")]), out)
    assert sorted(r.title for r in rows.collect()) == ["New (2000)", "Old (2000)"]


def test_new_uploads_reach_the_merged_tables(spark, tmp_path):
    data, out = str(tmp_path / "data"), str(tmp_path / "out")
    spark.createDataFrame([(1, 10, 3.0, T0, T0)], tables.RATINGS_SCHEMA).write.parquet(f"{data}/ratings.parquet")
    spark.createDataFrame([(10, "Film", "Drama")], tables.MOVIES_SCHEMA).write.parquet(f"{data}/movies.parquet")
    for k, (rating_line, film_line) in enumerate([("1,10,4.0,1000000000", "10,Second,Drama"),
                                                  ("2,10,5.0,1000000000", "10,Third,Drama")]):
        when = [T0, T1][k]
        _lines(spark, [(f"r{k}", when, 1, rating_line)]).write.mode("append").parquet(f"{data}/rating_files.parquet")
        _lines(spark, [("m", when, 1, film_line)]).write.mode("append").parquet(f"{data}/movie_files.parquet")
        ingest.nightly_refresh(spark, data, out, m=0)
        assert ingest.ratings_upsert(spark, data, out).count() == k + 1
        assert [r.title for r in ingest.catalogue_upsert(spark, data, out).collect()] == [["Second", "Third"][k]]
        chart = ingest.nightly_refresh(spark, data, out, m=0).collect()
        assert [(r.title, r.n_ratings) for r in chart] == [(["Second", "Third"][k], k + 1)]


def test_merge_ratings_keeps_highest_and_latest(spark):
    log = spark.createDataFrame([
        (1, 10, 3.0, T0, T0), (1, 10, None, T1, T1), (2, 20, None, T0, T0)],
        tables.RATINGS_SCHEMA)
    ups = spark.createDataFrame([(1, 10, 2.0, T0, T1), (3, 30, 5.0, T0, T1)],
                                tables.RATINGS_SCHEMA)
    merged = {(r.user_id, r.movie_id): r for r in upserts.merge_ratings(log, ups).collect()}
    assert merged[(1, 10)].rating == 3.0 and merged[(1, 10)].rated_at == T1
    assert merged[(2, 20)].rating is None
    assert merged[(3, 30)].rating == 5.0
    again = upserts.merge_ratings(upserts.merge_ratings(log, ups), ups)
    assert sorted(again.collect()) == sorted(upserts.merge_ratings(log, ups).collect())


def test_merge_catalogue_newest_version_wins(spark):
    cat = spark.createDataFrame([(1, "Old", "Drama"), (2, None, None)], tables.MOVIES_SCHEMA)
    ups = spark.createDataFrame(
        [(1, "New", "Comedy", T0, "m.csv", 5), (1, "Newer", "War", T1, "n.csv", 2),
         (1, "Same delivery, earlier line", "X", T1, "n.csv", 1), (3, "Added", "Horror", T0, "m.csv", 1)],
        "movie_id long, title string, genres string, received_at timestamp, file_name string, line_no int")
    merged = {r.movie_id: r for r in upserts.merge_catalogue(cat, ups).collect()}
    assert merged[1].title == "Newer" and merged[1].genres == "War"
    assert merged[2].title is None
    assert merged[3].title == "Added"
    assert sorted(merged) == [1, 2, 3]


def test_nightly_refresh_rerun_gives_the_same_chart(spark, tmp_path, sf0001):
    out = str(tmp_path / "nightly")
    first = ingest.nightly_refresh(spark, sf0001, out).collect()
    second = ingest.nightly_refresh(spark, sf0001, out).collect()
    assert first == second
    assert [r["rank"] for r in first] == list(range(1, len(first) + 1))
