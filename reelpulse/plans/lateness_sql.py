"""DuckDB reference queries for the late-data plans."""

from reelpulse.plans import shared_sql as sql
from reelpulse.plans.shared_sql import ARCHIVE, WINDOW_END, WINDOW_START

_WATERMARKED_RATINGS = sql.with_watermark(ARCHIVE)

WATERMARK_PROGRESS = f"""
SELECT delivery_no, count(*) AS row_count, max(event_time) AS max_event_time, watermark,
       count(*) FILTER (event_time < watermark) AS behind_count,
       count(*) FILTER ({WINDOW_END} <= watermark) AS late_count
FROM {_WATERMARKED_RATINGS} GROUP BY delivery_no, watermark
"""

WATERMARK_DELAY_SWEEP = f"""
SELECT window_days, delay_days, count(event_time) AS row_count,
       count(*) FILTER (
           (floor(epoch(event_time) / (window_days * 86400)) + 1) * window_days * 86400
           <= epoch(watermark) + (1 - delay_days) * 86400) AS late_count,
       late_count / nullif(row_count, 0) AS late_share
FROM (SELECT *, unnest([0, 1, 3, 7, 30, 90]) AS delay_days
      FROM (SELECT unnest([1, 30]) AS window_days))
LEFT JOIN {_WATERMARKED_RATINGS} ON true
GROUP BY window_days, delay_days
"""

LATE_RATING_CORRECTIONS = f"""
SELECT {WINDOW_START} AS window_start, movie_id,
       count(*) FILTER (NOT is_late) AS final_count,
       sum(rating) FILTER (NOT is_late)::BIGINT AS final_sum,
       count(*) AS corrected_count, sum(rating)::BIGINT AS corrected_sum
FROM (SELECT *, coalesce({WINDOW_END} <= watermark, false) AS is_late FROM {_WATERMARKED_RATINGS})
WHERE event_time IS NOT NULL AND movie_id IS NOT NULL
GROUP BY ALL HAVING bool_or(is_late)
"""

SUMMARY_FINAL_LATE_DROP = f"""
SELECT * FROM {sql.window_totals(sql.on_time_ratings(ARCHIVE), closed_by=ARCHIVE)}
"""

SUMMARY_EARLY_WITH_EXPIRY = (
    f"SELECT * FROM {sql.window_totals(sql.on_time_ratings(ARCHIVE))}"
)

ALERTS_LATE_DROP = f"""
SELECT * FROM {sql.closed_window_stats(ARCHIVE, 30, by_delivery=True)}
WHERE rating_count >= 70 AND rating_mean >= 4
"""
