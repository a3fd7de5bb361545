"""DuckDB reference queries for the application plans."""

from reelpulse.plans import shared_sql as sql
from reelpulse.plans.shared_sql import CATALOG_FILE, FEED_RATINGS

SUMMARY_JOB_EARLY = (
    f"SELECT * FROM {sql.join_titles(sql.window_totals(FEED_RATINGS), CATALOG_FILE)}"
)

_CLOSED_TOTALS = sql.window_totals(FEED_RATINGS, closed_by=FEED_RATINGS)
SUMMARY_JOB_FINAL = f"SELECT * FROM {sql.join_titles(_CLOSED_TOTALS, CATALOG_FILE)}"

_VALID_RATINGS = f"""(
    SELECT * FROM {FEED_RATINGS}
    WHERE event_time <= appended_at AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5)"""
SUMMARY_FINAL_VALIDATED = f"""
SELECT * FROM {sql.join_titles(sql.window_totals(_VALID_RATINGS, closed_by=_VALID_RATINGS), CATALOG_FILE)}
"""

_RATINGS_SINCE_DEPLOYMENT = (
    f"(SELECT * FROM {FEED_RATINGS} WHERE appended_at >= TIMESTAMP '2023-07-01')"
)
SUMMARY_FROM_FEED_END = f"""
SELECT * FROM {sql.join_titles(sql.window_totals(_RATINGS_SINCE_DEPLOYMENT), CATALOG_FILE)}
"""

_CLOSED_DAILY_STATS = sql.closed_window_stats(FEED_RATINGS, 1)
ALERT_JOB_FREQUENT = f"""
SELECT *
FROM {sql.alert_lines(_CLOSED_DAILY_STATS, "rating_count >= 2 AND rating_mean >= 2", CATALOG_FILE)}
"""

_CLOSED_30_DAY_STATS = sql.closed_window_stats(FEED_RATINGS, 30)
ALERT_JOB_QUIET = f"""
SELECT *
FROM {sql.alert_lines(_CLOSED_30_DAY_STATS, "rating_count >= 70 AND rating_mean >= 4", CATALOG_FILE)}
"""

FULL_JOB = f"""
SELECT 'summary' AS output, * FROM ({SUMMARY_JOB_EARLY})
UNION ALL BY NAME
SELECT 'alert' AS output, value FROM ({ALERT_JOB_FREQUENT})
"""

FEED_TO_DATABASE_REPORT = f"""
SELECT * REPLACE (movie_id::VARCHAR AS movie_id) FROM {sql.report(f"({SUMMARY_JOB_EARLY})")}
"""
