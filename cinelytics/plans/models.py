"""Model jobs: truncated SVD, dot-product and neural embeddings.

Every job reads the ratings log (and the catalogue where titles are
needed), labels rows with the seeded hash split, fits on the train rows and
returns a DataFrame.  Jobs that persist a model write it under the shared
checkpoint folder unless given a location.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators import svd
from cinelytics.operators.indexing import movie_index, user_index
from cinelytics.sources import storage, tables

FIT_EPOCHS = 10
UPDATE_EPOCHS = 3  # of a saved model, after its ratings have changed


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.ratings_log(spark, data_dir)


def svd_spectrum(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` largest singular values of the zero-filled train matrix."""
    return svd.spectrum(svd.fit_svd(_ratings(spark, data_dir), k), k)


def svd_factors(spark: SparkSession, data_dir: str, k: int = 5,
                model_dir: str | None = None) -> DataFrame:
    """Rank-``k`` user and film factor tables, saved with the id dictionaries and spectrum."""
    ratings = _ratings(spark, data_dir)
    model = svd.fit_svd(ratings, k)
    out = f"{model_dir or storage.fresh_dir(spark, 'svd-model')}/svd"
    tables_of = {"factors": svd.factor_table(model), "singular_values": svd.spectrum(model, k),
                 "users": user_index(ratings), "movies": movie_index(ratings)}

    def write(folder: str) -> None:
        for name, table in tables_of.items():
            table.write.parquet(f"{folder}/{name}")

    storage.publish_folder(spark, out, write)
    return spark.read.parquet(f"{out}/factors").select("kind", "id", "vec")


def svd_test_scores(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Rank-``k`` reconstruction score of every held-out pair next to its rating."""
    ratings = _ratings(spark, data_dir)
    model = svd.fit_svd(ratings, k)
    return svd.score_pairs(model, svd.test_cells(ratings)).select(
        "user_id", "movie_id", "rating", "score")


def svd_rank_sweep(spark: SparkSession, data_dir: str, ranks=svd.SWEEP_RANKS) -> DataFrame:
    """Held-out RMSE of the rank-k reconstruction for each rank of ``ranks``."""
    ratings = _ratings(spark, data_dir)
    dims = ratings.agg(F.countDistinct("user_id").alias("u"),
                       F.countDistinct("movie_id").alias("m")).first()
    kept = svd.sweep_ranks(int(dims["u"]), int(dims["m"]), ranks)
    if not kept:
        return spark.createDataFrame([], "k int, n_cells bigint, rmse double")
    model = svd.fit_svd(ratings, max(kept))
    return svd.rank_sweep(model, svd.test_cells(ratings), kept)


def svd_rank1_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each film's loading on the leading singular direction."""
    return svd.rank1_loadings(svd.fit_svd(_ratings(spark, data_dir), 1))


def _titled(recs: DataFrame, movies: DataFrame) -> DataFrame:
    return recs.join(movies.select("movie_id", "title"), "movie_id")


def svd_recommendations(spark: SparkSession, data_dir: str, user_id: int = 1,
                        k: int = 5, n: int = 10) -> DataFrame:
    """Ten best-scored catalogued films for one user by the rank-``k`` SVD."""
    ratings = _ratings(spark, data_dir)
    movies = tables.movies(spark, data_dir)
    model = svd.fit_svd(ratings, k)
    users = (svd.train_cells(ratings).filter(F.col("user_id") == F.lit(user_id))
             .select("user_id").distinct())
    recs = svd.recommend(model, movies, users, n)
    return _titled(recs, movies).select("rank", "movie_id", "title", "score")


def recommend_for_users(spark: SparkSession, data_dir: str, k: int = 5, n: int = 10) -> DataFrame:
    """Top ``n`` catalogued films for every user with a train cell; rated films included."""
    ratings = _ratings(spark, data_dir)
    movies = tables.movies(spark, data_dir)
    model = svd.fit_svd(ratings, k)
    users = svd.train_cells(ratings).select("user_id").distinct()
    recs = svd.recommend(model, movies, users, n)
    return _titled(recs, movies).select("user_id", "rank", "movie_id", "title", "score")


def recommend_unseen(spark: SparkSession, data_dir: str, k: int = 5, n: int = 10) -> DataFrame:
    """Top ``n`` catalogued films per user, leaving out every film the user has a row for."""
    ratings = _ratings(spark, data_dir)
    movies = tables.movies(spark, data_dir)
    model = svd.fit_svd(ratings, k)
    users = svd.train_cells(ratings).select("user_id").distinct()
    seen = ratings.join(movies.select("movie_id"), "movie_id", "left_semi") \
        .select("user_id", "movie_id")
    recs = svd.recommend(model, movies, users, n, seen=seen)
    return _titled(recs, movies).select("user_id", "rank", "movie_id", "title", "score")


# Embedding models -----------------------------------------------------------

def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    from cinelytics.operators import splits

    return (splits.validation_split(_ratings(spark, data_dir))
            .filter(F.col("rating").isNotNull()))


def _rows(labelled: DataFrame, split: str) -> DataFrame:
    return labelled.filter(F.col("split") == split).select("user_id", "movie_id", "rating")


def evaluate(model, fit_rows: DataFrame, test_rows: DataFrame) -> DataFrame:
    """Held-out metrics of rounded predictions, with the fit-mean baseline on the same rows.

    Test rows whose user or film has no vector are counted in
    ``n_unscored`` and left out of every metric.
    """
    from cinelytics.operators import embeddings

    mean = fit_rows.agg(F.avg("rating").alias("_mean"))
    scored = embeddings.predict(model, test_rows, rounded=True).crossJoin(F.broadcast(mean))
    p, y = F.col("prediction"), F.col("rating")
    on = p.isNotNull()
    mse = F.avg((y - p) ** 2)
    return scored.agg(
        F.count(p).alias("n_scored"),
        (F.count(F.lit(1)) - F.count(p)).alias("n_unscored"),
        F.avg(F.abs(y - p)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        (F.lit(1.0) - F.try_divide(mse, F.var_pop(F.when(on, y)))).alias("r2"),
        F.sqrt(F.avg(F.when(on, (y - F.col("_mean")) ** 2))).alias("baseline_rmse"))


def _fit(spark: SparkSession, data_dir: str, kind: str, with_validation: bool = False, start=None):
    from cinelytics.operators import embeddings

    labelled = _labelled(spark, data_dir)
    fit_rows = _rows(labelled, "train")
    validation = _rows(labelled, "validation") if with_validation else None
    model = embeddings.fit_embeddings(fit_rows, kind, validation=validation, start=start,
                                      epochs=UPDATE_EPOCHS if start else FIT_EPOCHS)
    return model, labelled, fit_rows


def fit_dot_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Width-5 user and film vectors whose dot product approximates the rating."""
    from cinelytics.operators import embeddings

    model, _, _ = _fit(spark, data_dir, "dot")
    return embeddings.vector_table(model)


def _fit_and_save(spark: SparkSession, data_dir: str, kind: str, model_dir: str, start=None):
    """Fit with the validation rows watched, and save vectors, dictionaries, layers and history."""
    from cinelytics.sources import model_store

    model, labelled, fit_rows = _fit(spark, data_dir, kind, with_validation=True, start=start)
    model_store.save_model(spark, model, model_dir)
    return model_store.load_model(spark, model_dir, kind), labelled, fit_rows


def fit_neural_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """The 128-32-1 dense layers of the neural model; the whole model is saved alongside."""
    out = model_dir or storage.fresh_dir(spark, "neural-model")
    _fit_and_save(spark, data_dir, "neural", out)
    return spark.read.parquet(f"{out}/neural/layers").orderBy("layer")


def dot_model_evaluation(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save the dot model and report held-out metrics."""
    model, labelled, fit_rows = _fit_and_save(spark, data_dir, "dot", model_dir or storage.fresh_dir(spark, "dot-model"))
    return evaluate(model, fit_rows, _rows(labelled, "test"))


def neural_model_evaluation(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit and save the neural model and report held-out metrics."""
    model, labelled, fit_rows = _fit_and_save(spark, data_dir, "neural",
                                              model_dir or storage.fresh_dir(spark, "neural-model"))
    return evaluate(model, fit_rows, _rows(labelled, "test"))


def als_dot_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the dot model by ALS at rank 5 and report held-out metrics."""
    from cinelytics.operators import embeddings

    labelled = _labelled(spark, data_dir)
    fit_rows = _rows(labelled, "train")
    model = embeddings.fit_als(fit_rows)
    return evaluate(model, fit_rows, _rows(labelled, "test"))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded dot-model predictions for every held-out row, null for unseen ids."""
    from cinelytics.operators import embeddings

    model, labelled, _ = _fit(spark, data_dir, "dot")
    return embeddings.predict(model, _rows(labelled, "test"), rounded=True) \
        .select("user_id", "movie_id", "rating", "prediction")


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-pass losses and exact-match shares of the dot and the neural model."""
    from cinelytics.operators import embeddings

    frames = []
    for kind in ("dot", "neural"):
        model, _, _ = _fit(spark, data_dir, kind, with_validation=True)
        frames.append(embeddings.history_frame(spark, model))
    return frames[0].unionByName(frames[1])


def dot_model_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ``n`` catalogued films for every fitted user by the dot-product score."""
    from cinelytics.operators import topn

    model, _, _ = _fit(spark, data_dir, "dot")
    movies = tables.movies(spark, data_dir)
    ids, vecs = topn.catalogue_vectors(model.movies, movies)
    recs = topn.top_n_by_dot(model.users, ids, vecs, model.users.select("user_id"), n)
    return (recs.join(movies.select("movie_id", "title"), "movie_id")
            .select("user_id", "rank", "movie_id", "title", "score"))


def _content(ratings: DataFrame) -> str:
    """A short name for the rows of a ratings table, the same in any order."""
    row = ratings.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*ratings.columns).cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr(tuple(map(str, row))).encode()).hexdigest()[:12]


def _model_folder(spark: SparkSession, data_dir: str) -> str:
    """Where models of a data folder live by default, with one folder for each state of its ratings."""
    return f"{storage.shared_root(spark)}/models/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


def _load_or_fit(spark: SparkSession, data_dir: str, kind: str, model_dir: str | None) -> DataFrame:
    from cinelytics.operators import embeddings
    from cinelytics.sources import model_store

    start = None
    if model_dir is None:
        folder = _model_folder(spark, data_dir)
        model_dir = f"{folder}/{_content(_ratings(spark, data_dir))}"
        if not model_store.is_saved(spark, model_dir, kind):
            earlier = [d for d in storage.newest_first(spark, folder) if model_store.is_saved(spark, d, kind)]
            start = model_store.load_model(spark, earlier[0], kind) if earlier else None
    if not model_store.is_saved(spark, model_dir, kind):
        _fit_and_save(spark, data_dir, kind, model_dir, start)
    model = model_store.load_model(spark, model_dir, kind)
    return (embeddings.predict(model, _rows(_labelled(spark, data_dir), "test"), rounded=True)
            .select("user_id", "movie_id", "rating", "prediction"))


def model_load_or_fit(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score held-out rows with a saved dot model, fitting and saving it first if absent.

    Without ``model_dir`` the model lives under the shared checkpoint folder, in
    a location named by ``data_dir`` and the content of its ratings.  A rerun on
    the same ratings loads it; after a change, training goes on from the latest
    saved vectors for ``UPDATE_EPOCHS`` passes.
    """
    return _load_or_fit(spark, data_dir, "dot", model_dir)


def neural_model_load_or_fit(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score held-out rows with a saved neural model, fitting, updating and saving it as the dot model."""
    return _load_or_fit(spark, data_dir, "neural", model_dir)


def approx_svd_spectrum(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Approximate ``k`` largest singular values of the train matrix, by randomized block Krylov."""
    values = svd.randomized_spectrum(_ratings(spark, data_dir), k)
    values += [0.0] * (k - len(values))  # a matrix of lower rank has no further values
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)],
                                 "rank int, singular_value double")


def new_user_recommendations(spark: SparkSession, data_dir: str, model_dir: str | None = None, k: int = 5,
                             n: int = 10) -> DataFrame:
    """Top ``n`` catalogued films for people known only from uploads, by the saved SVD film factors.

    A new user's ratings times the film factors give the vector that the model
    would have for them, so nothing is fitted again once a model is saved: in
    ``model_dir`` or, without it, in the folder of ``data_dir`` and its ratings.
    """
    from cinelytics.operators import topn
    from cinelytics.sources import uploads

    out = model_dir or f"{_model_folder(spark, data_dir)}/{_content(_ratings(spark, data_dir))}/rank-{k}"
    saved = f"{out}/svd/factors"
    factors = spark.read.parquet(saved) if storage.exists(spark, saved) else svd_factors(spark, data_dir, k, out)
    films = factors.filter(F.col("kind") == "movie").select(F.col("id").alias("movie_id"), "vec")
    rated = (uploads.ratings_csv_rows(tables.rating_files(spark, data_dir))
             .join(_ratings(spark, data_dir).select("user_id").distinct(), "user_id", "left_anti")
             .groupBy("user_id", "movie_id").agg(F.max("rating").alias("rating")))
    people = svd.project_users(rated, films)
    movies = tables.movies(spark, data_dir)
    recs = topn.top_n_by_dot(people, *topn.catalogue_vectors(films, movies), people.select("user_id"), n)
    return _titled(recs, movies).select("user_id", "rank", "movie_id", "title", "score")


def recommender_comparison(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 5,
                           n: int = 10) -> DataFrame:
    """Hit rate, precision and recall of the popularity chart, the SVD and the dot model on held-out ratings.

    All three learn from the same rows and list films that the user has not
    rated there.  The lists are written to ``lists`` in ``out_dir``.
    """
    from cinelytics.operators import charts, comparison, embeddings, topn

    labelled = storage.cut_lineage(_labelled(spark, data_dir).select("user_id", "movie_id", "rating", "split"))
    fit_rows = _rows(labelled, "train")
    movies = tables.movies(spark, data_dir)
    held = storage.cut_lineage(comparison.held_out_films(fit_rows, _rows(labelled, "test"), movies))
    users = held.select("user_id").distinct()
    seen = fit_rows.select("user_id", "movie_id").join(users, "user_id", "left_semi")

    # The chart is the same for everybody: one factor, 1 for each user and the score for each film.
    chart = (users.select("user_id", F.array(F.lit(1.0)).alias("vec")),
             charts.weighted_scores(fit_rows).select("movie_id", F.array("weighted_score").alias("vec")))
    by_svd = svd.fit_svd(fit_rows, k, svd.cells_of(fit_rows))
    by_dot = embeddings.fit_embeddings(fit_rows, "dot")
    vectors = {"popularity": chart, "svd": (by_svd.user_factors, by_svd.movie_factors),
               "dot": (by_dot.users.select("user_id", "vec"), by_dot.movies.select("movie_id", "vec"))}

    def write(folder: str) -> None:
        for method, (people, films) in vectors.items():
            listed = topn.top_n_by_dot(people, *topn.catalogue_vectors(films, movies), users, n, seen)
            listed.write.parquet(f"{folder}/method={method}")

    lists = storage.publish_folder(spark, f"{out_dir or storage.fresh_dir(spark, 'comparison')}/lists", write)
    return comparison.hit_metrics(spark.read.parquet(lists), held, list(vectors), n)
