"""Tests comparing approximate distinct counts with exact counts."""

import numpy as np
import pytest

from reelpulse.plans import audience, audience_sql, summaries, summaries_sql
from tests.comparison import assert_same_rows, data_folder, run_sql, to_arrow


@pytest.fixture(params=["given", "odd"])
def data_dir(request, odd_dir):
    return data_folder("sf0.01") if request.param == "given" else odd_dir


def pair_estimated_and_exact(result_df, exact_sql, data_dir, approx_columns):
    """Assert the exact columns match and return [estimated, exact] arrays per approximate column."""
    tables = (to_arrow(result_df), run_sql(exact_sql, data_dir))
    assert_same_rows(*(table.drop_columns(approx_columns) for table in tables))
    sort_keys = [
        (name, "ascending") for name in result_df.columns if name not in approx_columns
    ]
    return [
        [table.sort_by(sort_keys)[name].to_numpy() for table in tables]
        for name in approx_columns
    ]


def test_approx_distinct_ratings_and_users_per_movie_are_within_tolerance(
    spark, data_dir
):
    result_df = summaries.summary_approx_distinct(spark, data_dir)
    columns = ["unique_rating_count", "unique_user_count"]
    exact_sql = summaries_sql.EXACT_DISTINCT_COUNTS
    for estimate, exact in pair_estimated_and_exact(
        result_df, exact_sql, data_dir, columns
    ):
        error = np.abs(estimate - exact)
        assert np.all(error <= np.maximum(0.15 * exact, 1))
        assert np.array_equal(estimate == 0, exact == 0)


def test_approx_active_users_and_movies_are_within_tolerance(spark, data_dir):
    result_df = audience.active_raters_approx(spark, data_dir)
    columns = ["user_count", "movie_count"]
    exact_sql = audience_sql.EXACT_ACTIVITY
    for estimate, exact in pair_estimated_and_exact(
        result_df, exact_sql, data_dir, columns
    ):
        assert np.all(np.abs(estimate - exact) <= np.maximum(0.05 * exact, 2))
