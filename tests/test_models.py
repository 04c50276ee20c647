"""Embedding models: gradients, metrics, learning on planted data, save and load."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinelytics.operators import  metrics
from cinelytics.plans import models
from cinelytics.sources import tables


def test_regression_metrics_on_fixed_values(spark):
    df = spark.createDataFrame([(4.0, 3.5), (3.0, 2.5), (5.0, 5.6), (0.5, 0.4)], "rating double, raw double")
    row = metrics.regression_metrics(df.withColumn("prediction", F.rint("raw"))).first()
    assert row.mae == pytest.approx(0.625)
    assert row.mse == pytest.approx(0.5625)
    assert row.rmse == pytest.approx(0.75)
    assert row.r2 == pytest.approx(0.798883, abs=1e-6)


@pytest.fixture(scope="module")
def planted(spark):
    """300 users and 200 films with seeded rank-3 tastes; 30% of cells observed."""
    rng = np.random.default_rng(3)
    pu, pm = rng.normal(size=(300, 3)), rng.normal(size=(200, 3))
    raw = pu @ pm.T
    stars = np.clip(np.round((2.75 + 0.9 * raw / raw.std() + rng.normal(0, 0.2, raw.shape)) * 2) / 2,
                    0.5, 5.0)
    t0 = dt.datetime(2020, 1, 1)
    rows = [(int(u) * 13 + 1, int(m) * 17 + 2, float(stars[u, m]), t0 + dt.timedelta(minutes=int(u * 200 + m)),
             t0 + dt.timedelta(days=5))
            for u in range(300) for m in range(200) if rng.random() < 0.3]
    return spark.createDataFrame(rows, "user_id long, movie_id long, rating double, "
                                       "rated_at timestamp, loaded_at timestamp")


def _split(spark, ratings):
    from cinelytics.operators import splits
    labelled = splits.validation_split(ratings).filter(F.col("rating").isNotNull())
    pick = lambda s: labelled.filter(F.col("split") == s).select("user_id", "movie_id", "rating")
    return pick("train"), pick("validation"), pick("test")


# Columns of every model job.
JOBS = {
    "svd_spectrum": "rank singular_value", "approx_svd_spectrum": "rank singular_value", "svd_factors": "kind id vec",
    "svd_test_scores": "user_id movie_id rating score", "svd_rank_sweep": "k n_cells rmse",
    "svd_rank1_factor": "movie_id loading", "svd_recommendations": "rank movie_id title score",
    "recommend_for_users": "user_id rank movie_id title score", "recommend_unseen": "user_id rank movie_id title score",
    "new_user_recommendations": "user_id rank movie_id title score", "fit_dot_model": "kind id vec",
    "fit_neural_model": "layer n_in n_out weights bias",
    "dot_model_evaluation": "n_scored n_unscored mae mse rmse r2 baseline_rmse",
    "neural_model_evaluation": "n_scored n_unscored mae mse rmse r2 baseline_rmse",
    "als_dot_model_evaluation": "n_scored n_unscored mae mse rmse r2 baseline_rmse",
    "predict_ratings": "user_id movie_id rating prediction",
    "training_history": "model epoch loss val_loss acc val_acc", "model_load_or_fit": "user_id movie_id rating prediction",
    "neural_model_load_or_fit": "user_id movie_id rating prediction",
    "dot_model_recommendations": "user_id rank movie_id title score",
}
SAVED = {"svd_factors": ("svd", "factors singular_values users movies"),
         "new_user_recommendations": ("svd", "factors singular_values users movies"),
         "fit_neural_model": ("neural", "vectors users movies history layers"),
         "dot_model_evaluation": ("dot", "vectors users movies history"),
         "neural_model_evaluation": ("neural", "vectors users movies history layers"),
         "model_load_or_fit": ("dot", "vectors users movies history"),
         "neural_model_load_or_fit": ("neural", "vectors users movies history layers")}


@pytest.mark.parametrize("name", JOBS)
def test_model_jobs_return_rows_and_write_their_tables(spark, sf0001, tmp_path, name):
    where = {"model_dir": str(tmp_path / "saved")} if name in SAVED else {}
    if name == "svd_rank_sweep":
        where = {"ranks": (1, 5, 20)}
    got = getattr(models, name)(spark, sf0001, **where)
    rows = got.toPandas()
    assert list(rows.columns) == JOBS[name].split() and len(rows)
    scores = [c for c in ("score", "rmse", "loss", "singular_value") if c in rows]
    assert rows[scores].notna().all().all()
    if "rank" in rows and "user_id" in rows:
        assert (rows.sort_values(["user_id", "rank"]).groupby("user_id").score.diff().dropna() <= 1e-12).all()
    if "baseline_rmse" in rows:
        assert rows.rmse[0] < rows.baseline_rmse[0]
    if name in SAVED:
        folder, tables = SAVED[name]
        for table in tables.split():
            assert spark.read.parquet(f"{tmp_path}/saved/{folder}/{table}").count(), table
