"""Daily anomaly scores relative to each movie's baseline rating volume and star distribution.

Both scores are likelihood-ratio statistics. Each is divided by the movie's overdispersion on
typical days, so they can be summed and compared across high- and low-volume movies. A typical
day's sum is at most about 5, and a sum above 40 is almost never due to chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.days import utc_day
from reelpulse.operators.audience import star_counts
from reelpulse.operators.lookup import lookup_join
from reelpulse.operators.ranking import with_row_index
from reelpulse.operators.records import filter_non_null_time_and_column
from reelpulse.operators.sizing import group_by_high_cardinality, task_count
from reelpulse.scratch import materialize, write_scratch_table
from reelpulse.settings import RATING_VALUES

# Prior weight, in ratings, for smoothing a movie's star distribution toward the global one.
_MIX_PRIOR = 10
# When fitting the baseline, clip daily counts at this many standard deviations above expectation.
_OUTLIER_DEVIATIONS = 3
_REFITS = 3
_DAYS_AFTER_LAST = 7
# Upper quartiles of the null distributions: chi-squared with one and four degrees of freedom.
_UPPER_QUARTILES = {"volume_score": 1.323, "mix_score": 5.385}


def anomaly_scores(ratings: DataFrame) -> DataFrame:
    """Return expected values and anomaly scores for each movie and UTC day it is active.

    A movie is active from its first rating until a week after its last. Days with zero ratings are
    scored too, unless no movie was rated that day. The expected count is the movie's own rate times
    that day's service-wide activity, so a busy weekend is not an anomaly. The rate and star
    distribution are fitted on clipped counts so that spikes do not inflate their own baseline.
    All per-movie processing runs on daily aggregates.
    """
    movie_window = Window.partitionBy("movie_id")
    count = F.col("rating_count")
    stars = [F.col(f"stars_{star}") for star in RATING_VALUES]
    daily = materialize(_daily_lifetime_counts(ratings))
    # Weight all active movies equally so that one popular movie barely affects daily activity.
    day_stats = write_scratch_table(
        daily.groupBy("day").agg(
            F.avg(count / F.col("plain_rate")).alias("activity"),
            *(F.sum(n).alias(f"all_{star}") for star, n in zip(RATING_VALUES, stars)),
        )
    )
    totals = day_stats.rows.agg(
        *(F.sum(f"all_{star}") for star in RATING_VALUES)
    ).first()
    global_counts = [total or 1 for total in totals]

    expected = F.col("expected_count")
    clipped_count = F.least(
        count, expected + _OUTLIER_DEVIATIONS * F.sqrt(expected) + 1
    )
    day_share = F.col("activity") / F.sum("activity").over(movie_window)
    fitted = lookup_join(daily, day_stats.select("day", "activity"), ["day"])
    fitted = fitted.repartition(task_count(daily), "movie_id")
    for fit_count in (count, *[clipped_count] * _REFITS):
        total = F.sum(fit_count).over(movie_window)
        fitted = fitted.withColumn("expected_count", total * day_share)

    # Leave-one-out: exclude the day being scored from its baseline star distribution.
    clipped_stars = [n * clipped_count / F.greatest(count, F.lit(1)) for n in stars]
    priors = [_MIX_PRIOR * total / sum(global_counts) for total in global_counts]
    fitted = fitted.withColumns(
        {
            f"usual_{star}": F.sum(clipped).over(movie_window) - clipped + prior
            for star, clipped, prior in zip(RATING_VALUES, clipped_stars, priors)
        }
    )
    baseline_counts = [F.col(f"usual_{star}") for star in RATING_VALUES]
    star_probs = [n / sum(baseline_counts) for n in baseline_counts]
    n_rated = sum(stars)
    scored = fitted.select(
        "day",
        "movie_id",
        count,
        expected,
        F.try_divide(
            sum(star * n for star, n in zip(RATING_VALUES, stars)), n_rated
        ).alias("rating_mean"),
        sum(star * p for star, p in zip(RATING_VALUES, star_probs)).alias(
            "expected_mean"
        ),
        _poisson_deviance(count, expected).alias("volume_score"),
        sum(_poisson_deviance(n, p * n_rated) for n, p in zip(stars, star_probs)).alias(
            "mix_score"
        ),
    )
    for name, chi2_quartile in _UPPER_QUARTILES.items():
        dispersion = F.percentile(name, 0.75).over(movie_window) / chi2_quartile
        scored = scored.withColumn(
            name, F.col(name) / F.greatest(dispersion, F.lit(1.0))
        )
    return scored.withColumn(
        "anomaly_score", F.col("volume_score") + F.col("mix_score")
    )


def _daily_lifetime_counts(ratings: DataFrame) -> DataFrame:
    """Return zero-filled counts for each movie's active days, with their mean as `plain_rate`."""
    dated = filter_non_null_time_and_column(ratings, "movie_id").withColumn(
        "day", utc_day("event_time")
    )
    by_day = group_by_high_cardinality(dated, "day", "movie_id")
    counts = materialize(by_day.agg(F.count("*").alias("rating_count"), *star_counts()))
    calendar = write_scratch_table(
        with_row_index(counts.select("day").distinct(), "day_no", ["day"])
    )
    day_count = calendar.rows.count()
    n_partitions = task_count(counts.select("movie_id").distinct(), expansion=day_count)
    active_end = F.least(F.col("day_no") + _DAYS_AFTER_LAST + 1, F.lit(day_count))
    next_rated_day = F.lead("day_no").over(
        Window.partitionBy("movie_id").orderBy("day_no")
    )
    range_end = F.coalesce(next_rated_day, active_end) - 1
    by_movie = lookup_join(counts, calendar, ["day"]).repartition(
        n_partitions, "movie_id"
    )
    day_ranges = by_movie.withColumn("days", F.sequence("day_no", range_end))
    exploded = day_ranges.select(
        *counts.columns[1:], F.posexplode("days").alias("idle", "day_no")
    )
    fill_exprs = {
        name: F.col(name) * (F.col("idle") == 0).cast("int")
        for name in counts.columns[2:]
    }
    rate = F.avg("rating_count").over(Window.partitionBy("movie_id"))
    filled = exploded.withColumns(fill_exprs).withColumn("plain_rate", rate)
    return lookup_join(filled, calendar, ["day_no"]).drop("day_no", "idle")


def _poisson_deviance(observed: Column, expected: Column) -> Column:
    """Return the Poisson deviance: 0 when the counts match, increasing as they diverge."""
    log_term = F.when(observed > 0, observed * F.log(observed / expected)).otherwise(
        0.0
    )
    return F.greatest(2 * (log_term - observed + expected), F.lit(0.0))
