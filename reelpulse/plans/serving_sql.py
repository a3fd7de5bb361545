"""DuckDB reference queries for the serving-table plans."""

from reelpulse.plans.audience_sql import HOSTILE_RATER_GROUPS
from reelpulse.plans.shared_sql import (
    ARCHIVE,
    CATALOG_FILE,
    report,
    movie_titles,
    window_totals,
)
from reelpulse.plans.summaries_sql import RATING_SUMMARY_BACKFILL, SUMMARY_CHANGELOG

_RECOMPUTED_SUMMARY = f"(SELECT * REPLACE (movie_id::VARCHAR AS movie_id) FROM ({RATING_SUMMARY_BACKFILL}))"
_STORED_SUMMARY = """(
    SELECT window_start, movie_id, title, rating_count::BIGINT AS rating_count,
           rating_sum::BIGINT AS rating_sum, unique_rating_count::BIGINT AS unique_rating_count
    FROM movie_ratings)"""

LATEST_WINDOWS_REPORT = f"SELECT * FROM {report('movie_ratings')}"

SERVING_MOVIE_TOTALS = """
SELECT movie_id, first(title ORDER BY window_start DESC) AS title, count(*) AS window_count,
       sum(m.rating_count)::BIGINT AS rating_count, sum(m.rating_sum)::BIGINT AS rating_sum,
       sum(m.rating_sum) / nullif(sum(m.rating_count), 0) AS rating_mean,
       min(window_start) AS first_window, max(window_start) AS last_window,
       first(window_start ORDER BY m.rating_count DESC, window_start) AS peak_window
FROM movie_ratings m GROUP BY movie_id
"""

SERVING_WINDOW_TREND = f"""
WITH s AS (SELECT *, rating_sum / nullif(rating_count, 0) AS rating_mean FROM {_STORED_SUMMARY})
SELECT s.window_start, s.movie_id, s.rating_count, s.rating_mean,
       coalesce(p.rating_count, 0) AS previous_count, p.rating_mean AS previous_mean,
       s.rating_count - previous_count AS count_change,
       sum(s.rating_count) OVER (PARTITION BY s.movie_id ORDER BY s.window_start)::BIGINT
           AS running_count
FROM s LEFT JOIN s p ON p.movie_id = s.movie_id AND p.window_start = s.window_start - 2592000
"""

SERVING_TABLE_RECONCILE = f"""
WITH f AS {_RECOMPUTED_SUMMARY}, s AS {_STORED_SUMMARY}
SELECT window_start, movie_id,
       CASE WHEN s.rating_count IS NULL THEN 'missing' WHEN f.rating_count IS NULL THEN 'extra'
            ELSE 'differs' END AS status,
       s.rating_count AS stored_count, s.rating_sum AS stored_sum,
       f.rating_count AS fresh_count, f.rating_sum AS fresh_sum
FROM f FULL JOIN s USING (window_start, movie_id)
WHERE window_start IN (SELECT window_start FROM f INTERSECT SELECT window_start FROM s)
  AND (f.title IS DISTINCT FROM s.title OR f.rating_count IS DISTINCT FROM s.rating_count
       OR f.rating_sum IS DISTINCT FROM s.rating_sum
       OR f.unique_rating_count IS DISTINCT FROM s.unique_rating_count)
"""

SERVING_TABLE_UPSERT = f"""
WITH f AS {_RECOMPUTED_SUMMARY}, s AS {_STORED_SUMMARY}
SELECT *, 'inserted' AS action FROM f ANTI JOIN s USING (window_start, movie_id)
UNION ALL SELECT *, 'replaced' FROM f SEMI JOIN s USING (window_start, movie_id)
UNION ALL SELECT *, 'kept' FROM s ANTI JOIN f USING (window_start, movie_id)
"""

SERVING_TABLE_APPEND = f"""
SELECT f.*,
       CASE WHEN s.title IS NOT NULL THEN 'key_exists'
            WHEN f.title IS NULL THEN 'null_title'
            WHEN length(f.title) > 128 THEN 'long_title'
            WHEN f.rating_sum IS NULL THEN 'null_sum'
            WHEN try_cast(f.rating_count AS INTEGER) IS NULL
              OR try_cast(f.rating_sum AS INTEGER) IS NULL THEN 'overflow'
            ELSE 'appended' END AS outcome
FROM {_RECOMPUTED_SUMMARY} f LEFT JOIN movie_ratings s USING (window_start, movie_id)
"""

SERVING_TITLE_REFRESH = f"""
SELECT s.* REPLACE (coalesce(t.title, s.title) AS title),
       coalesce(t.title <> s.title, false) AS retitled
FROM {_STORED_SUMMARY} s LEFT JOIN {movie_titles(CATALOG_FILE)} t ON t.movie_id::VARCHAR = s.movie_id
"""

SUMMARY_DATABASE_ROUND_TRIP = f"SELECT * FROM {_RECOMPUTED_SUMMARY}"

SERVING_TABLE_COMPACT = f"""
SELECT * EXCLUDE (delivery_no), delivery_no FROM ({SUMMARY_CHANGELOG})
QUALIFY delivery_no = max(delivery_no) OVER (PARTITION BY window_start, movie_id)
"""

DATABASE_REPORT_REFRESH = f"""
WITH refreshes AS (
    SELECT delivery_no, row_number() OVER (ORDER BY delivery_no)::INTEGER AS refresh_no
    FROM ratings GROUP BY delivery_no UNION ALL SELECT NULL, 0),
versions AS (
    SELECT *, 0 AS written FROM {_STORED_SUMMARY} UNION ALL
    SELECT * EXCLUDE (delivery_no) REPLACE (movie_id::VARCHAR AS movie_id)
    FROM ({SUMMARY_CHANGELOG}) JOIN refreshes USING (delivery_no)),
states AS MATERIALIZED (
    SELECT * FROM versions JOIN refreshes ON written <= refresh_no
    QUALIFY written = max(written) OVER (PARTITION BY refresh_no, window_start, movie_id))
SELECT refresh_no, lines.*
FROM refreshes r, LATERAL {report("(FROM states WHERE refresh_no = r.refresh_no)")} lines
"""

_NON_BANNED_RATINGS = f"""(
    FROM {ARCHIVE}
    ANTI JOIN (FROM ({HOSTILE_RATER_GROUPS}) WHERE attack_count >= 2) USING (user_id))"""
BANNED_USER_PURGE = f"""
SELECT window_start, movie_id, title, coalesce(rest.rating_count, 0) AS rating_count,
       rest.rating_sum, coalesce(rest.unique_rating_count, 0) AS unique_rating_count,
       served.rating_count - coalesce(rest.rating_count, 0) AS removed_count,
       CASE WHEN removed_count = 0 THEN 'kept' WHEN rest.rating_count IS NULL THEN 'deleted'
            ELSE 'corrected' END AS action
FROM ({RATING_SUMMARY_BACKFILL}) served
LEFT JOIN {window_totals(_NON_BANNED_RATINGS)} rest USING (window_start, movie_id)
"""
