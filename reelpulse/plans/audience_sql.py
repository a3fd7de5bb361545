"""DuckDB reference queries for the audience plans."""

from reelpulse.plans.shared_sql import (
    ARCHIVE,
    DATED_ARCHIVE,
    explode_sliding_windows,
    final_watermark,
    movie_titles,
)

MONTHLY_AUDIENCE_SUMMARY = f"""
WITH r AS (SELECT date_trunc('month', event_time)::DATE AS month, movie_id, rating,
                  nullif(user_id, '') AS rater FROM {DATED_ARCHIVE})
SELECT month, movie_id, title, count(*) AS rating_count, avg(rating) AS rating_mean,
       count(DISTINCT rater) AS user_count,
       count(DISTINCT rater) FILTER (month = first_month) AS new_user_count
FROM (SELECT *, min(month) OVER (PARTITION BY movie_id, rater) AS first_month FROM r)
JOIN {movie_titles("movies")} USING (movie_id) GROUP BY ALL
"""

MOVIE_RATING_DISTRIBUTION = """
SELECT movie_id, count(*) FILTER (stars = 1) AS stars_1, count(*) FILTER (stars = 2) AS stars_2,
       count(*) FILTER (stars = 3) AS stars_3, count(*) FILTER (stars = 4) AS stars_4,
       count(*) FILTER (stars = 5) AS stars_5, count(*) - count(stars) AS other_count,
       avg(stars) AS rating_mean, median(stars) AS rating_median, stddev_pop(stars) AS rating_stddev
FROM (SELECT movie_id, if(rating BETWEEN 1 AND 5, rating, NULL) AS stars FROM ratings)
WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

USER_RATING_PROFILE = f"""
SELECT user_id, count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count,
       count(DISTINCT day) AS day_count, min(day) AS first_day, max(day) AS last_day,
       max(that_day) AS peak_day_count, avg(rating) AS rating_mean,
       count(*) FILTER (rating IN (1, 5)) AS extreme_count
FROM (SELECT *, event_time::DATE AS day, count(*) OVER (PARTITION BY user_id, day) AS that_day
      FROM {DATED_ARCHIVE} WHERE user_id <> '')
GROUP BY user_id
"""

SIMILAR_MOVIES = """
WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience
    FROM (SELECT DISTINCT user_id, movie_id FROM ratings
          WHERE movie_id IS NOT NULL AND user_id <> '')),
neighbours AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_users,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.audience, b.audience HAVING count(*) >= 3)
SELECT movie_id,
       row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id)::INTEGER
           AS position,
       other_movie_id, shared_users, similarity
FROM neighbours QUALIFY position <= 10
"""

HOSTILE_RATER_GROUPS = f"""
WITH RECURSIVE took_part AS (
    SELECT DISTINCT user_id, attack
    FROM (SELECT *, movie_id || '/' || event_time::DATE AS attack FROM {DATED_ARCHIVE}
          WINDOW w AS (PARTITION BY attack)
          QUALIFY count(*) OVER w >= 10 AND avg(rating) OVER w <= 2)
    WHERE rating <= 2 AND user_id <> ''),
linked AS (SELECT DISTINCT a.attack, b.attack AS other
           FROM took_part a JOIN took_part b USING (user_id)),
reached AS (
    SELECT attack, min(user_id) AS member FROM took_part GROUP BY attack
    UNION SELECT other, member FROM reached JOIN linked USING (attack))
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       count(*) AS attack_count
FROM took_part
JOIN (SELECT attack, min(member) AS group_id FROM reached GROUP BY attack) USING (attack)
GROUP BY user_id, group_id
"""

# Exact counts for validating the estimates from `active_raters_approx`.
EXACT_ACTIVITY = f"""
SELECT window_start, window_end, count(*) AS rating_count,
       count(DISTINCT nullif(user_id, '')) AS user_count, count(DISTINCT movie_id) AS movie_count
FROM {explode_sliding_windows(ARCHIVE, 30)} GROUP BY ALL
"""

USER_RATING_SESSIONS = f"""
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 7 DAY AS session_end,
       count(*) AS rating_count, count(DISTINCT movie_id) AS movie_count, avg(rating) AS rating_mean
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS session
      FROM (SELECT *, event_time - INTERVAL 7 DAY
                      > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS opens
            FROM {ARCHIVE} WHERE event_time IS NOT NULL AND user_id <> ''))
GROUP BY user_id, session HAVING session_end <= {final_watermark(ARCHIVE)}
"""
