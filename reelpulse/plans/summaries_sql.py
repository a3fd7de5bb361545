"""Expected results of the summary plans, as DuckDB SQL queries."""

from reelpulse.plans import shared_sql as sql
from reelpulse.plans.shared_sql import (
    ARCHIVE,
    DATED_ARCHIVE,
    FEED_RATINGS,
    WINDOW_START,
)

_MOVIE_TITLES = sql.movie_titles("movies")
_WINDOWED_RATINGS = f"(SELECT *, {WINDOW_START} AS window_start FROM {DATED_ARCHIVE})"

RATING_SUMMARY_BACKFILL = (
    f"SELECT * FROM {sql.join_titles(sql.window_totals(ARCHIVE), 'movies')}"
)

TOP_MOVIES_PER_WINDOW = f"""
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, movie_id)::INTEGER
           AS position,
       movie_id, title, count(*) AS rating_count, avg(rating) AS rating_mean,
       count(*) / sum(count(*)) OVER (PARTITION BY window_start) AS share
FROM {_WINDOWED_RATINGS} JOIN {_MOVIE_TITLES} USING (movie_id)
GROUP BY window_start, movie_id, title QUALIFY position <= 10
"""

RELEASE_DECADE_SUMMARY = f"""
SELECT window_start, decade, count(DISTINCT movie_id) AS movie_count, count(*) AS rating_count,
       avg(rating) AS rating_mean
FROM {_WINDOWED_RATINGS}
JOIN (SELECT movie_id, (floor(min(release_year) / 10) * 10)::INTEGER AS decade
      FROM movies GROUP BY movie_id) USING (movie_id)
GROUP BY ALL
"""

DAILY_TOTALS_MERGE = f"""
SELECT event_time::DATE AS day, movie_id, count(*) AS rating_count, count(rating) AS rated_count,
       sum(rating)::BIGINT AS rating_sum, max(delivery_no) AS last_delivery_no
FROM {DATED_ARCHIVE} GROUP BY ALL
"""

_REVISIONS = f"""(
    SELECT t.delivery_no, window_start, movie_id, count(*) AS rating_count,
           sum(rating)::BIGINT AS rating_sum, count(DISTINCT rating) AS unique_rating_count
    FROM (SELECT DISTINCT delivery_no, window_start, movie_id FROM {_WINDOWED_RATINGS}) t
    JOIN {_WINDOWED_RATINGS} r USING (window_start, movie_id)
    WHERE r.delivery_no <= t.delivery_no GROUP BY ALL)"""

SUMMARY_CHANGELOG = f"""
SELECT delivery_no, window_start, movie_id, title, rating_count, rating_sum, unique_rating_count
FROM {_REVISIONS} JOIN {_MOVIE_TITLES} USING (movie_id)
"""

SUMMARY_CATALOG_SWITCH = f"""
SELECT window_start, movie_id, title, rating_count, rating_sum, unique_rating_count
FROM {_REVISIONS}
JOIN (SELECT *, true AS is_old FROM {_MOVIE_TITLES}
      UNION ALL SELECT *, false FROM {sql.movie_titles(sql.CATALOG_FILE)}) USING (movie_id)
WHERE is_old = (delivery_no <= 4)
QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY window_start, movie_id)
"""

_DISTINCT_RATINGS = (
    f"(SELECT DISTINCT event_time, movie_id, user_id, rating FROM {FEED_RATINGS})"
)
STREAM_DEDUP_SUMMARY = f"""
SELECT window_start, movie_id, rating_count, rating_sum FROM {sql.window_totals(_DISTINCT_RATINGS)}
"""

STREAM_LEADERBOARD = f"""
SELECT row_number() OVER (ORDER BY rating_mean DESC, rating_count DESC, movie_id)::INTEGER
           AS position,
       movie_id, title, rating_count, rating_mean
FROM (SELECT movie_id, count(*) AS rating_count, sum(rating)::DOUBLE / count(*) AS rating_mean
      FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY movie_id HAVING count(*) >= 70)
JOIN {_MOVIE_TITLES} USING (movie_id) QUALIFY position <= 50
"""

# The exact counts that `summary_approx_distinct` approximates.
EXACT_DISTINCT_COUNTS = f"""
SELECT window_start, movie_id, count(*) AS rating_count,
       count(DISTINCT rating) AS unique_rating_count,
       count(DISTINCT nullif(user_id, '')) AS unique_user_count
FROM {_WINDOWED_RATINGS} GROUP BY ALL
"""
