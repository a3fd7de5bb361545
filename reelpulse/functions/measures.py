"""Aggregates and predicates for ratings.

Three measures are additive across groups, so any count or mean can be derived from partial totals:
`rating_count` (all rows), `rated_count` (rows with a non-null rating) and `rating_sum`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelpulse.settings import RATING_VALUES, AlertRule

TOTAL_COLUMNS = ("rating_count", "rated_count", "rating_sum")


def total_aggregates() -> list[Column]:
    """Return aggregate expressions that compute the three totals from raw ratings."""
    return [
        F.count("*").alias("rating_count"),
        F.count("rating").alias("rated_count"),
        F.sum("rating").alias("rating_sum"),
    ]


def sum_partial_totals() -> list[Column]:
    """Return aggregate expressions that sum partial totals."""
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def mean_of_totals() -> Column:
    """Compute the mean of the non-null ratings from the totals, or null if there are none."""
    return F.try_divide("rating_sum", "rated_count").alias("rating_mean")


def is_valid_rating() -> Column:
    """Check whether `rating` is within the valid range."""
    return F.col("rating").between(RATING_VALUES[0], RATING_VALUES[-1])


def meets_rule(rule: AlertRule) -> Column:
    """Check `rating_count` and `rating_mean` against an alert rule. A null mean never matches."""
    mean = F.col("rating_mean")
    condition = (F.col("rating_count") >= rule.min_count) & mean.isNotNull()
    if rule.min_mean is not None:
        condition &= mean >= rule.min_mean
    if rule.max_mean is not None:
        condition &= mean <= rule.max_mean
    return condition
