"""DuckDB reference queries for the feed plans."""

from reelpulse.plans.shared_sql import ARCHIVE, DATA_LINES, FEED_RATINGS, feed_lines

RATING_RECORDS_PARSE = f"""
SELECT partition_no, record_offset, event_time, movie_id, user_id, rating FROM {FEED_RATINGS}
"""

RATING_RECORDS_QUARANTINE = f"""
SELECT partition_no, record_offset,
       CASE WHEN coalesce(value, '') = '' THEN 'empty'
            WHEN event_time IS NULL THEN 'bad_date'
            WHEN event_time > appended_at THEN 'future_date'
            WHEN movie_id IS NULL THEN 'bad_movie'
            WHEN rating IS NULL THEN 'bad_rating'
            WHEN rating NOT BETWEEN 1 AND 5 THEN 'out_of_range' END AS reason,
       value
FROM {FEED_RATINGS} WHERE reason IS NOT NULL
"""

RATINGS_REPUBLISH = f"""
SELECT coalesce(strftime(event_time, '%Y-%m-%d'), '') AS key,
       concat(key, ',', movie_id, ',', user_id, ',', rating) AS value
FROM {ARCHIVE}
"""

FEED_OFFSET_GAPS = f"""
SELECT partition_no, lag(record_offset) OVER w + 1 AS first_missing,
       record_offset - 1 AS last_missing, last_missing - first_missing + 1 AS missing_count,
       lag(appended_at) OVER w AS previous_at, appended_at AS next_at
FROM {feed_lines("rating_records")}
WINDOW w AS (PARTITION BY partition_no ORDER BY record_offset)
QUALIFY missing_count > 0
"""

PUBLISH_RECONCILE = f"""
WITH sent AS (SELECT *, count(*) OVER (PARTITION BY value) AS in_files FROM {DATA_LINES}),
received AS (SELECT value, count(*) AS in_feed FROM {feed_lines("rating_records")} GROUP BY value)
SELECT file_name, count(value) AS line_count,
       count(value) FILTER (in_feed IS NULL) AS missing_count,
       count(value) FILTER (in_feed > in_files) AS surplus_count
FROM (SELECT DISTINCT file_name FROM rating_lines)
LEFT JOIN sent USING (file_name) LEFT JOIN received USING (value)
GROUP BY file_name
"""

STREAM_CURRENT_RATINGS = f"""
SELECT user_id, movie_id, event_time, rating,
       count(*) OVER (PARTITION BY user_id, movie_id) AS version_count
FROM {ARCHIVE}
WHERE event_time IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND user_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY event_time DESC, delivery_no DESC, rating DESC) = 1
"""

ALERT_FEED_READ = (
    f"SELECT partition_no, record_offset, value FROM {feed_lines('alert_records')}"
)

ALERT_FEED_PARSE = rf"""
SELECT value,
       try_cast(f[1] AS TIMESTAMP) AS window_start, try_cast(f[2] AS TIMESTAMP) AS window_end,
       array_to_string(f[3:-3], ',') AS title, try_cast(f[-2] AS BIGINT) AS rating_count,
       try_cast(f[-1] AS DOUBLE) AS rating_mean, copies
FROM (SELECT value, string_split(value, ',') AS f, count(*) AS copies
      FROM {feed_lines("alert_records")} GROUP BY value)
WHERE len(f) >= 5
  AND strftime(window_start, '%Y-%m-%d %H:%M:%S') = f[1]
  AND strftime(window_end, '%Y-%m-%d %H:%M:%S') = f[2]
  AND regexp_full_match(f[-2], '[0-9]{{1,18}}') AND regexp_full_match(f[-1], '[0-9]+\.[0-9]+')
"""

ALERT_FEED_DIGEST = f"""
SELECT date_trunc('month', window_end)::DATE AS month, title, count(*) AS alert_count,
       min(window_end) AS first_end, max(window_end) AS last_end,
       max(rating_count) AS peak_count, max(rating_mean) AS peak_mean
FROM ({ALERT_FEED_PARSE}) GROUP BY ALL
"""

ALERT_FEED_RESOLVE = f"""
SELECT value, a.window_start, a.title, coalesce(candidates, 0) AS candidate_count, m.movie_id,
       s.window_start AS served_start, s.rating_count::BIGINT AS served_count,
       s.rating_sum::BIGINT AS served_sum
FROM ({ALERT_FEED_PARSE}) a
LEFT JOIN (SELECT title, count(DISTINCT movies.movie_id) AS candidates,
                  if(candidates = 1, min(movies.movie_id), NULL) AS movie_id
           FROM movies GROUP BY title) m USING (title)
LEFT JOIN movie_ratings s
       ON s.movie_id = m.movie_id::VARCHAR AND s.window_start <= epoch(a.window_start) - 2592000
QUALIFY row_number() OVER (PARTITION BY value ORDER BY served_start DESC) = 1
"""
