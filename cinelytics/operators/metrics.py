"""Regression error metrics and mean-based baselines.

All four metrics come from one aggregate pass: MAE, MSE, RMSE and
``R² = 1 - SSres/SStot``, where ``SStot/n`` is the population variance of the
labels; R² is null when the labels do not vary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions import round_half_even
from cinelytics.operators.splits import train_test_split


def metric_columns(label: str | Column, prediction: str | Column) -> list[Column]:
    """Aggregate columns ``n, mae, mse, rmse, r2`` for use inside ``agg``."""
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    err = y - p
    mse = F.avg(err * err)
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        (F.lit(1.0) - F.try_divide(mse, F.var_pop(y))).alias("r2"),
    ]


def regression_metrics(preds: DataFrame, label: str = "rating",
                       prediction: str = "prediction") -> DataFrame:
    """One row of ``n, mae, mse, rmse, r2`` over the rows of ``preds``."""
    return preds.agg(*metric_columns(label, prediction))


def baseline_metrics(ratings: DataFrame) -> DataFrame:
    """Errors of the train-mean and film-mean predictors on the test rows.

    'train_mean' predicts the mean train rating; 'movie_mean' the film's mean
    train rating, falling back to the train mean.  Each is scored raw and
    rounded to whole stars, giving four rows from a single pass over the
    test rows.
    """
    labelled = train_test_split(ratings).filter(F.col("rating").isNotNull())
    train = labelled.filter(F.col("split") == "train")
    test = labelled.filter(F.col("split") == "test")
    overall = train.agg(F.avg("rating").alias("_train_mean"))
    per_film = train.groupBy("movie_id").agg(F.avg("rating").alias("_film_mean"))
    scored = (test.join(per_film, "movie_id", "left")
              .crossJoin(F.broadcast(overall))
              .select("rating",
                      F.col("_train_mean").alias("train_mean"),
                      F.coalesce("_film_mean", "_train_mean").alias("movie_mean")))
    variants = F.explode(F.array(
        *[F.struct(F.lit(name).alias("predictor"), F.lit(rounded).alias("rounded"),
                   (round_half_even(name) if rounded else F.col(name)).alias("prediction"))
          for name in ("train_mean", "movie_mean") for rounded in (False, True)]))
    return (scored.select("rating", variants.alias("_v"))
            .select("rating", "_v.predictor", "_v.rounded", "_v.prediction")
            .groupBy("predictor", "rounded")
            .agg(*metric_columns("rating", "prediction")))
