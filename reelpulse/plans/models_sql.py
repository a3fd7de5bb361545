"""DuckDB reference queries for the model plans, covering only model-independent output."""

from reelpulse.plans.shared_sql import (
    ARCHIVE,
    DATED_ARCHIVE,
    WINDOW_START,
    final_watermark,
)

_VALID_RATINGS = f"""(
    SELECT * FROM {ARCHIVE}
    WHERE movie_id IS NOT NULL AND user_id <> '' AND rating BETWEEN 1 AND 5)"""

_BIAS_ITERATION_CTES = ",".join(
    f"""
movies_{iteration} AS MATERIALIZED (
    SELECT movie_id, sum(rating - overall - shift) / (count(*) + 10) AS shift
    FROM r JOIN users_{iteration - 1} USING (user_id) GROUP BY movie_id),
users_{iteration} AS MATERIALIZED (
    SELECT user_id, sum(rating - overall - shift) / (count(*) + 5) AS shift
    FROM r JOIN movies_{iteration} USING (movie_id) GROUP BY user_id)"""
    for iteration in range(1, 11)
)

MOVIE_BIAS_FIT = f"""
WITH r AS MATERIALIZED (SELECT *, avg(rating) OVER () AS overall FROM {_VALID_RATINGS}),
users_0 AS (SELECT DISTINCT user_id, 0 AS shift FROM r),
{_BIAS_ITERATION_CTES}
SELECT movie_id, count(*) AS rating_count, avg(rating) AS rating_mean,
       overall + shift AS adjusted_mean
FROM r JOIN movies_10 USING (movie_id) GROUP BY movie_id, overall, shift
"""

# The test set for `rating_prediction`, with a baseline prediction for each row.
PREDICTION_TEST_ROWS = f"""
WITH training AS (SELECT * FROM {_VALID_RATINGS} WHERE event_time < TIMESTAMP '2023-11-01')
SELECT user_id, movie_id, rating, coalesce(mean, (SELECT avg(rating) FROM training)) AS baseline
FROM {_VALID_RATINGS}
LEFT JOIN (SELECT movie_id, avg(rating) AS mean FROM training GROUP BY movie_id) USING (movie_id)
WHERE event_time >= TIMESTAMP '2023-11-01'
"""

# Expected output of `rating_prediction`, excluding the prediction.
PREDICTION_TARGETS = f"""
SELECT user_id, movie_id, count(*) AS test_count, avg(rating) AS actual_mean
FROM ({PREDICTION_TEST_ROWS}) GROUP BY ALL
"""

# The (day, movie) rows scored by `learned_anomaly_scores`.
SCORED_DAYS = f"""
SELECT event_time::DATE AS day, movie_id, count(*) AS rating_count FROM {DATED_ARCHIVE} GROUP BY ALL
"""

# Expected output of `rating_volume_forecast`, excluding the forecast.
FORECAST_TARGETS = f"""
WITH r AS (
    SELECT movie_id, {WINDOW_START} AS own_window,
           (floor(epoch({final_watermark(ARCHIVE)}) / 2592000)::BIGINT - 1) * 2592000 AS target
    FROM {DATED_ARCHIVE})
SELECT movie_id, target AS window_start,
       count(*) FILTER (own_window = target - 2592000) AS previous_count,
       count(*) FILTER (own_window = target) AS actual_count
FROM r GROUP BY movie_id, target HAVING min(own_window) < target
"""


def _club_recommendations_sql(period_filter: str, max_neighbours: int) -> str:
    """Build a query for each member's top ten unrated movies, ranked by item-neighbour scores."""
    return f"""(
    WITH seen AS (
        SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience
        FROM (SELECT DISTINCT user_id, movie_id FROM club_ratings
              WHERE movie_id IS NOT NULL AND user_id <> '' AND {period_filter})),
    links AS (
        SELECT a.movie_id, b.movie_id AS other, count(*) * 1000000000 // (a.audience + 10) AS votes,
               count(*) / (a.audience + b.audience - count(*)) AS similarity
        FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
        GROUP BY a.movie_id, b.movie_id, a.audience, b.audience HAVING count(*) >= 3),
    nearest AS (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other) AS place
        FROM links QUALIFY place <= {max_neighbours}),
    totals AS (
        SELECT user_id, other AS movie_id, sum(votes) AS votes
        FROM seen JOIN nearest USING (movie_id) GROUP BY user_id, other),
    chart AS (
        SELECT movie_id, min(title) AS title, count(DISTINCT user_id) AS audience
        FROM movies LEFT JOIN seen USING (movie_id) WHERE movie_id IS NOT NULL GROUP BY movie_id),
    offers AS (
        SELECT *, coalesce(votes, 0) / 1e9 AS score
        FROM (SELECT * FROM (SELECT DISTINCT user_id FROM seen), chart)
        LEFT JOIN totals USING (user_id, movie_id) ANTI JOIN seen USING (user_id, movie_id))
    SELECT user_id,
           row_number() OVER (
               PARTITION BY user_id ORDER BY score DESC, audience DESC, movie_id
           )::INTEGER AS position,
           movie_id, title, score
    FROM offers QUALIFY position <= 10)"""


_TRAINING_PERIOD_FILTER = "epoch(event_time) < epoch(TIMESTAMP '2023-11-01')"

CLUB_RECOMMENDATIONS = f"SELECT * FROM {_club_recommendations_sql('true', 20)}"

RECOMMENDATION_BACKTEST = f"""
SELECT method, count(DISTINCT user_id) AS user_count, count(*) AS pick_count,
       count(is_hit) AS hit_count, count(DISTINCT movie_id) AS movie_count
FROM (SELECT *, 'neighbours' AS method FROM {_club_recommendations_sql(_TRAINING_PERIOD_FILTER, 20)}
      UNION ALL SELECT *, 'chart' FROM {_club_recommendations_sql(_TRAINING_PERIOD_FILTER, 0)})
LEFT JOIN (SELECT DISTINCT user_id, movie_id, true AS is_hit FROM club_ratings
           WHERE NOT {_TRAINING_PERIOD_FILTER}) USING (user_id, movie_id)
GROUP BY method
"""
