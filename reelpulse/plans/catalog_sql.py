"""DuckDB reference queries for the catalog plans."""

from reelpulse.plans.shared_sql import (
    ARCHIVE,
    CATALOG_FILE,
    STORED_CATALOG,
    parse_integer,
)

MOVIE_CATALOG_LOAD = f"SELECT * FROM {CATALOG_FILE}"

MOVIE_CATALOG_FULL_TITLES = rf"""
SELECT {parse_integer("f[1]", "BIGINT")} AS movie_id, {parse_integer("f[2]", "INTEGER")} AS year,
       nullif(array_to_string(f[3:], ','), '') AS title
FROM (SELECT string_split(line_text, ',') AS f FROM movie_lines
      WHERE regexp_matches(line_text, '\S'))
"""

_DEDUPLICATE_BY_MOVIE = """
WHERE movie_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title NULLS LAST, year NULLS LAST) = 1
"""

MOVIE_CATALOG_MERGE = f"""
WITH s AS (SELECT * FROM {STORED_CATALOG} {_DEDUPLICATE_BY_MOVIE}),
e AS (SELECT * FROM {CATALOG_FILE} {_DEDUPLICATE_BY_MOVIE})
SELECT coalesce(e.movie_id, s.movie_id) AS movie_id,
       if(e.movie_id IS NULL, s.year, e.year) AS year,
       if(e.movie_id IS NULL, s.title, e.title) AS title,
       CASE WHEN s.movie_id IS NULL THEN 'inserted'
            WHEN e.movie_id IS NULL THEN 'absent'
            WHEN s.year IS DISTINCT FROM e.year OR s.title IS DISTINCT FROM e.title THEN 'updated'
            ELSE 'unchanged' END AS action
FROM s FULL JOIN e ON s.movie_id = e.movie_id
"""

UNKNOWN_MOVIE_RATINGS = f"""
SELECT movie_id, count(*) AS rating_count, count(DISTINCT nullif(user_id, '')) AS user_count,
       min(event_time)::DATE AS first_day, max(event_time)::DATE AS last_day
FROM {ARCHIVE} r WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
GROUP BY movie_id
"""

CATALOG_AUDIT = """
WITH findings AS (
    SELECT movie_id, 'repeated_id' AS problem FROM movies
    QUALIFY count(*) OVER (PARTITION BY movie_id) > 1
    UNION ALL SELECT movie_id, 'null_title' FROM movies WHERE title IS NULL
    UNION ALL SELECT movie_id, 'long_title' FROM movies WHERE length(title) > 128
    UNION ALL SELECT movie_id, 'comma_in_title' FROM movies WHERE contains(title, ','))
SELECT movie_id, problem, count(*) AS catalog_rows,
       (SELECT count(*) FROM ratings r WHERE r.movie_id = f.movie_id) AS rating_count
FROM findings f WHERE movie_id IS NOT NULL GROUP BY movie_id, problem
"""
