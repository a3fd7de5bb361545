"""Explicit schemas as DDL strings. The library never uses schema inference."""

RATINGS = "event_time timestamp, movie_id bigint, user_id string, rating int"

CATALOG = "movie_id bigint, year int, title string"

# Feed records, uniquely identified by partition and offset.
FEED_RECORDS = (
    "partition_no bigint, record_offset bigint, appended_at timestamp, "
    "record_key binary, record_value binary"
)
RECORD_POSITION = ("partition_no", "record_offset")

# Totals per movie and window. `window_start` is in Unix epoch seconds.
SUMMARY_KEY = ("window_start", "movie_id")
SUMMARY_MEASURES = ("rating_count", "rating_sum", "unique_rating_count")
_MEASURES = ", ".join(f"{name} bigint" for name in SUMMARY_MEASURES)
WINDOW_TOTALS = f"window_start bigint, movie_id bigint, {_MEASURES}"
SUMMARY = f"window_start bigint, movie_id bigint, title string, {_MEASURES}"

# Totals per movie and day, additive across batches.
DAILY_TOTALS = "day date, movie_id bigint, rating_count bigint, rated_count bigint, rating_sum bigint"

# The summary as served to applications, with the movie ID as a decimal string.
SERVING = f"window_start bigint, movie_id string, title string, {_MEASURES}"

_ALERT_KEY = "window_start timestamp, window_end timestamp, movie_id bigint"
ALERTS = f"{_ALERT_KEY}, rating_count bigint, rating_mean double"
TITLED_ALERTS = f"{_ALERT_KEY}, title string, rating_count bigint, rating_mean double"
