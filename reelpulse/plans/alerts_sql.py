"""DuckDB reference queries for the alert plans."""

from reelpulse.plans import shared_sql as sql
from reelpulse.plans.shared_sql import ARCHIVE, DATED_ARCHIVE, STORED_CATALOG

_WEEKLY_HIGH_RATING_ALERTS = f"""(
    SELECT * FROM {sql.window_stats(ARCHIVE, 7)} WHERE rating_count >= 20 AND rating_mean >= 4)"""

_ALL_WINDOW_STATS = " UNION ALL ".join(
    f"SELECT {days} AS window_days, * FROM {sql.window_stats(ARCHIVE, days)}"
    for days in (1, 7, 30)
)

SLIDING_RATING_STATS = f"SELECT * FROM {sql.window_stats(ARCHIVE, 7)}"

ALERT_BACKFILL = f"""
SELECT window_start, window_end, movie_id, title, year, rating_count, rating_mean
FROM {sql.window_stats(ARCHIVE, 30)} JOIN {STORED_CATALOG} USING (movie_id)
WHERE rating_count >= 70 AND rating_mean >= 4
"""

_QUOTED_TITLE = r"""
CASE WHEN regexp_matches(title, '[,"\r\n]') THEN '"' || replace(title, '"', '""') || '"'
     ELSE coalesce(title, '') END"""
_DAILY_STATS = sql.window_stats(ARCHIVE, 1)
ALERT_LINES_QUOTED = f"""
SELECT *
FROM {sql.alert_lines(_DAILY_STATS, "rating_count >= 2 AND rating_mean >= 2", "movies", _QUOTED_TITLE)}
"""

ALERT_THRESHOLD_SWEEP = f"""
WITH s AS (SELECT * FROM ({_ALL_WINDOW_STATS}) SEMI JOIN movies USING (movie_id)),
rules AS (
    SELECT *, unnest([2, 3, 4]) AS min_mean
    FROM (SELECT *, unnest([2, 20, 70]) AS min_count
          FROM (SELECT unnest([1, 7, 30]) AS window_days)))
SELECT r.window_days, min_count, min_mean, count(movie_id) AS alert_count,
       count(DISTINCT movie_id) AS movie_count
FROM rules r LEFT JOIN s
  ON s.window_days = r.window_days AND rating_count >= min_count AND rating_mean >= min_mean
GROUP BY ALL
"""

WINDOW_COUNT_QUANTILES = f"""
SELECT window_days, percent, pair_count, rating_count
FROM (SELECT *, unnest([50, 90, 99]) AS percent FROM (
    SELECT window_days, rating_count, count(*) OVER (PARTITION BY window_days) AS pair_count,
           row_number() OVER (PARTITION BY window_days ORDER BY rating_count) AS place
    FROM ({_ALL_WINDOW_STATS})))
WHERE place = (pair_count * percent + 99) // 100
"""

ALERT_EPISODES = f"""
SELECT movie_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
       count(*) AS window_count, max(rating_count) AS peak_count,
       first(window_start ORDER BY rating_count DESC, window_start) AS peak_start
FROM (SELECT *, epoch(window_start) / 86400
                - row_number() OVER (PARTITION BY movie_id ORDER BY window_start) AS episode
      FROM {_WEEKLY_HIGH_RATING_ALERTS})
GROUP BY movie_id, episode
"""

ALERTED_RATINGS = f"""
SELECT event_time, movie_id, user_id, rating, count(*) AS alert_count,
       min(window_start) AS first_window_start
FROM (SELECT *, row_number() OVER () AS row_no FROM {ARCHIVE})
JOIN {_WEEKLY_HIGH_RATING_ALERTS} USING (movie_id)
WHERE event_time >= window_start AND event_time < window_end
GROUP BY row_no, event_time, movie_id, user_id, rating
"""

VOLUME_SPIKE_ALERTS = f"""
WITH d AS (SELECT event_time::DATE AS day, movie_id, count(*) AS n, avg(rating) AS mean
           FROM {DATED_ARCHIVE} GROUP BY ALL)
SELECT d.day, d.movie_id, d.n AS rating_count, coalesce(sum(p.n), 0)::BIGINT AS baseline_count,
       d.mean AS rating_mean
FROM d LEFT JOIN d p ON p.movie_id = d.movie_id AND p.day BETWEEN d.day - 30 AND d.day - 1
WHERE d.n >= 10 GROUP BY ALL HAVING 6 * d.n >= baseline_count
"""

LOW_RATING_ALERTS = f"""
SELECT window_start, window_end, movie_id, title, rating_count, rating_mean
FROM {sql.closed_window_stats(ARCHIVE, 7)} JOIN {sql.movie_titles("movies")} USING (movie_id)
WHERE rating_count >= 20 AND rating_mean <= 2
"""

USER_BURST_ALERTS = f"""
SELECT event_time::DATE AS day, user_id, count(*) AS rating_count,
       count(DISTINCT movie_id) AS movie_count, avg(rating) AS rating_mean
FROM {ARCHIVE}
WHERE user_id <> '' AND day + INTERVAL 1 DAY <= {sql.final_watermark(ARCHIVE)}
GROUP BY ALL HAVING count(*) >= 10
"""

PROVISIONAL_ALERTS = f"""
WITH so_far AS (
    SELECT window_start, window_end, movie_id, delivery_no,
           sum(count(*)) OVER w::BIGINT AS rating_count,
           sum(sum(rating)) OVER w / sum(count(rating)) OVER w AS rating_mean
    FROM {sql.explode_sliding_windows(DATED_ARCHIVE, 7)}
    GROUP BY window_start, window_end, movie_id, delivery_no
    WINDOW w AS (PARTITION BY window_start, movie_id ORDER BY delivery_no)),
judged AS (SELECT *, coalesce(rating_count >= 20 AND rating_mean >= 4, false) AS holds FROM so_far)
SELECT window_start, window_end, movie_id, rating_count, rating_mean,
       delivery_no AS first_delivery_no, arg_max(holds, delivery_no) OVER w AS confirmed
FROM judged WINDOW w AS (PARTITION BY window_start, movie_id)
QUALIFY delivery_no = min(delivery_no) FILTER (holds) OVER w
"""
