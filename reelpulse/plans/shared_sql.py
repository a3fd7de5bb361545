"""Shared SQL fragments for the DuckDB reference queries that define each plan's expected output.

The queries favour readability over performance and share no logic with the Spark code.
Fragments that represent relations are parenthesized subqueries. Timestamps are timezone-naive UTC.
"""

from __future__ import annotations

WINDOW_START = "(floor(epoch(event_time) / 2592000)::BIGINT * 2592000)"
WINDOW_END = f"make_timestamp(({WINDOW_START} + 2592000) * 1000000)"

_CSV_FIELD = r'("(?:\\"|[^"])*"|[^,]*)'


def parse_integer(expr: str, data_type: str) -> str:
    """Cast a string expression to an integer, or to null if it is invalid."""
    pattern = r"'\s*[+-]?[0-9]+\s*'"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN try_cast({expr} AS {data_type}) END"


def parse_ratings(lines: str) -> str:
    """Add the rating columns parsed from the `value` column of `lines`."""
    return f"""(
    SELECT * EXCLUDE (f),
           CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN try_cast(f[1] AS DATE)::TIMESTAMP END AS event_time,
           {parse_integer("f[2]", "BIGINT")} AS movie_id,
           f[3] AS user_id,
           {parse_integer("f[4]", "INTEGER")} AS rating
    FROM (SELECT *, string_split(value, ',') AS f FROM {lines}))"""


def with_watermark(ratings: str) -> str:
    """Add the `watermark` in effect when each rating's delivery arrived."""
    return f"""(
    SELECT * FROM {ratings} JOIN (
        SELECT delivery_no, max(max(event_time)) OVER (
                   ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
               ) - INTERVAL 1 DAY AS watermark
        FROM {ratings} GROUP BY delivery_no) USING (delivery_no))"""


def on_time_ratings(ratings: str) -> str:
    """Select the ratings whose 30-day window was still open when their delivery arrived."""
    return f"""(
    SELECT * FROM {with_watermark(ratings)} WHERE watermark IS NULL OR {WINDOW_END} > watermark)"""


def final_watermark(ratings: str) -> str:
    """Compute the watermark after all ratings have been processed."""
    return f"(SELECT max(event_time) - INTERVAL 1 DAY FROM {ratings})"


def window_totals(ratings: str, closed_by: str | None = None) -> str:
    """Aggregate ratings by movie and 30-day window.

    If `closed_by` is given, include only windows closed by that relation's final watermark.
    """
    window_filter = (
        f"{WINDOW_END} <= {final_watermark(closed_by)}" if closed_by else "true"
    )
    return f"""(
    SELECT {WINDOW_START} AS window_start, movie_id, count(*) AS rating_count,
           sum(rating)::BIGINT AS rating_sum, count(DISTINCT rating) AS unique_rating_count
    FROM {ratings}
    WHERE event_time IS NOT NULL AND movie_id IS NOT NULL AND {window_filter}
    GROUP BY ALL)"""


def movie_titles(catalog: str) -> str:
    """Select the lexicographically smallest title for each movie."""
    return f"(SELECT movie_id, min(title) AS title FROM {catalog} GROUP BY movie_id)"


def join_titles(totals: str, catalog: str) -> str:
    """Join titles to the totals, dropping movies that are not in the catalog."""
    return f"""(
    SELECT window_start, movie_id, title, rating_count, rating_sum, unique_rating_count
    FROM {totals} JOIN {movie_titles(catalog)} USING (movie_id))"""


def explode_sliding_windows(ratings: str, window_days: int) -> str:
    """Explode each rating with an event time into one row per sliding window containing it."""
    return f"""(
    SELECT *, window_start + INTERVAL {window_days} DAY AS window_end FROM (
        SELECT *, event_time::DATE - to_days(unnest(range({window_days}))::INTEGER) AS window_start
        FROM {ratings} WHERE event_time IS NOT NULL))"""


def window_stats(ratings: str, window_days: int, predicate: str = "true") -> str:
    """Compute the count and mean of ratings matching `predicate` per movie and sliding window."""
    return f"""(
    SELECT window_start, window_end, movie_id, count(*) AS rating_count,
           sum(rating)::DOUBLE / count(rating) AS rating_mean
    FROM {explode_sliding_windows(ratings, window_days)}
    WHERE movie_id IS NOT NULL AND ({predicate})
    GROUP BY ALL)"""


def closed_window_stats(
    ratings: str, window_days: int, by_delivery: bool = False
) -> str:
    """Compute `window_stats` for closed windows.

    If `by_delivery` is set, exclude rows that arrived after the window closed.
    """
    is_closed = f"window_end <= {final_watermark(ratings)}"
    if not by_delivery:
        return window_stats(ratings, window_days, is_closed)
    is_on_time = "(watermark IS NULL OR window_end > watermark)"
    return window_stats(
        with_watermark(ratings), window_days, f"{is_closed} AND {is_on_time}"
    )


def alert_lines(
    stats: str, threshold_filter: str, catalog: str, title_expr: str = "title"
) -> str:
    """Format one alert line per matching catalog row for each window that meets the thresholds."""
    return f"""(
    SELECT window_start || ',' || window_end || ',' || {title_expr} || ',' || rating_count || ','
           || rating_mean AS value
    FROM {stats} JOIN {catalog} USING (movie_id) WHERE {threshold_filter})"""


def report(serving_rows: str) -> str:
    """Format the latest 50 serving-table rows as report lines."""
    window_start_ts = "make_timestamp(window_start * 1000000)"
    return f"""(
    SELECT row_number() OVER (
               ORDER BY window_start DESC, {parse_integer("movie_id::VARCHAR", "HUGEINT")} NULLS LAST,
                        movie_id)::INTEGER AS position,
           window_start, movie_id,
           concat_ws(' ' || chr(9) || ' ',
               upper(strftime({window_start_ts}, '%Y-%B-%-d') || ' - '
                     || strftime({window_start_ts} + INTERVAL 30 DAY, '%Y-%B-%-d')),
               coalesce(title, 'null') || '(' || movie_id || ')',
               rating_count, coalesce(rating_sum::VARCHAR, 'null'), unique_rating_count) AS line
    FROM {serving_rows} QUALIFY position <= 50)"""


def feed_lines(records: str) -> str:
    """Select feed records with their `value` decoded as text."""
    return f"""(
    SELECT partition_no, record_offset, make_timestamp(epoch_us(appended_at)) AS appended_at,
           decode(record_value) AS value
    FROM {records})"""


ARCHIVE = "(SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time) FROM ratings)"

DATED_ARCHIVE = (
    f"(SELECT * FROM {ARCHIVE} WHERE event_time IS NOT NULL AND movie_id IS NOT NULL)"
)

FEED_RATINGS = parse_ratings(feed_lines("rating_records"))

DATA_LINES = """(
    SELECT file_name, line_text AS value FROM rating_lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name))"""

STORED_CATALOG = "(SELECT movie_id, release_year AS year, title FROM movies)"

CATALOG_FILE = rf"""(
    SELECT {parse_integer("f[1]", "BIGINT")} AS movie_id, {parse_integer("f[2]", "INTEGER")} AS year,
           nullif(f[3], '') AS title
    FROM (
        SELECT list_transform([m.a, m.b, m.c], lambda field:
                   if(field LIKE '"%"', replace(field[2:-2], '\"', '"'), field)) AS f
        FROM (
            SELECT regexp_extract(line_text, '^{_CSV_FIELD}(?:,{_CSV_FIELD})?(?:,{_CSV_FIELD})?',
                                  ['a', 'b', 'c']) AS m
            FROM movie_lines WHERE regexp_matches(line_text, '\S'))))"""
