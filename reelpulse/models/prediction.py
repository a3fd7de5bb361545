"""Rating prediction, evaluated on a time-based train/test split."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.models import HeldOutError
from reelpulse.models.factors import fit_factors, usable_ratings
from reelpulse.operators.lookup import lookup_join
from reelpulse.operators.sizing import group_by_high_cardinality
from reelpulse.scratch import materialize
from reelpulse.settings import RATING_VALUES


def predict_later_ratings(
    ratings: DataFrame, cutoff: datetime, *, sweeps: int = 1, taste_count: int = 0
) -> tuple[DataFrame, HeldOutError]:
    """Train on the ratings before `cutoff` and predict each user-movie pair rated at or after it.

    The RMSE is compared with a baseline that predicts the movie's training mean. One iteration
    with bias terms only gives most of the gain. Latent factors (`taste_count`) add a little more,
    but need about six iterations (`sweeps`) to converge.
    """
    valid_ratings = usable_ratings(ratings)
    training = valid_ratings.where(F.col("event_time") < F.lit(cutoff))
    model = fit_factors(training, sweeps=sweeps, taste_count=taste_count)
    test_pairs = materialize(
        group_by_high_cardinality(
            valid_ratings.where(F.col("event_time") >= F.lit(cutoff)),
            "user_id",
            "movie_id",
        ).agg(
            F.count("*").alias("test_count"),
            F.avg("rating").alias("actual_mean"),
            F.var_pop("rating").alias("actual_variance"),
        )
    )
    clamped = F.greatest(
        F.lit(RATING_VALUES[0]), F.least(F.lit(RATING_VALUES[-1]), "prediction")
    )
    predictions = materialize(
        model.predict(test_pairs).withColumn("predicted_rating", clamped)
    )

    movie_mean = (F.col("rating_sum") / F.col("rating_count")).alias("movie_mean")
    movie_means = model.movies.select("movie_id", movie_mean)
    errors = lookup_join(predictions, movie_means, ["movie_id"], "left").agg(
        _root_mean_squared_error(F.col("predicted_rating")),
        _root_mean_squared_error(F.coalesce("movie_mean", F.lit(model.mean))),
    )
    columns = ("user_id", "movie_id", "test_count", "actual_mean", "predicted_rating")
    return predictions.select(*columns), HeldOutError(
        "root mean squared error", *errors.first()
    )


def _root_mean_squared_error(prediction: Column) -> Column:
    """Compute the RMSE over individual test rows from each pair's count, mean and variance."""
    pair_mse = (F.col("actual_mean") - prediction) ** 2 + F.col("actual_variance")
    return F.sqrt(
        F.try_divide(F.sum(pair_mse * F.col("test_count")), F.sum("test_count"))
    )
