"""DuckDB SQL equivalents of the queries in ``streams``, computing their final results over the full log."""

from watchmill.plans.common_sql import (
    ERRORS,
    LEVELS,
    PLAY_GAPS,
    PLAYS,
    RECORDS,
    WAREHOUSE,
)

STREAM_ERROR_COUNTS = f"""
WITH {ERRORS}
SELECT code, count(*) AS error_count, min(file_date) AS first_date, max(file_date) AS last_date
FROM errors
GROUP BY code"""

STREAM_503_ALERTS = f"""
WITH {LEVELS}
SELECT time_bucket(INTERVAL 10 MINUTE, logged_at) AS window_start, count(*) AS valid_lines,
       count(*) FILTER (level = 'ERROR' AND contains(message, '503')) AS lines_503,
       100 * lines_503 / valid_lines AS pct_503
FROM levels
WHERE file_date - logged_at::DATE IN (0, 1)
GROUP BY window_start
HAVING lines_503 >= 3 AND 5 * lines_503 >= valid_lines"""

STREAM_FAILED_STARTS = f"""
WITH {ERRORS}, {PLAYS}
SELECT p.line_id, p.user_id, movie_id, count(*) AS error_count,
       min(date_diff('second', started, error_time)) AS first_error_seconds
FROM plays p JOIN errors e ON e.user_id = p.user_id AND error_time BETWEEN started AND started + INTERVAL 120 SECOND
WHERE p.file_date - started::DATE IN (0, 1) AND e.file_date - error_time::DATE IN (0, 1)
GROUP BY ALL"""

STREAM_WAREHOUSE_INGEST = f"""
WITH {WAREHOUSE}
SELECT * EXCLUDE (file_date) FROM warehouse"""

STREAM_GENRE_WATCH_TIME = f"""
WITH {PLAYS}, {RECORDS},
windowed AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, started) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM plays WHERE started IS NOT NULL)
SELECT window_start, genre, count(*) AS plays, sum(duration_watched)::BIGINT AS total_minutes
FROM (SELECT windowed.*, unnest(string_split(genres, '|')) AS genre FROM windowed JOIN records ON movie_id = id)
GROUP BY ALL"""

STREAM_PLAY_DEDUP = f"""
WITH {PLAYS}
SELECT user_id, movie_id, duration_watched, "timestamp", min(file_date) AS first_file_date FROM plays GROUP BY ALL"""

STREAM_BINGE_COUNTS = f"""
WITH {PLAY_GAPS}
SELECT user_id, count(*) AS binge_count, max("timestamp") AS last_binge_timestamp
FROM play_gaps
WHERE is_binge
GROUP BY user_id"""

STREAM_USER_VISITS = f"""
WITH {PLAYS},
on_time AS (
    SELECT user_id, line_id, started, greatest(duration_watched, 0)::HUGEINT AS counted,
           epoch(started)::BIGINT + 60 * counted AS ended
    FROM plays WHERE file_date - started::DATE IN (0, 1)),
compared AS (
    SELECT *, max(ended) OVER (
        PARTITION BY user_id ORDER BY started, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM on_time),
numbered AS (
    SELECT *, count(*) FILTER (epoch(started)::BIGINT >= latest + 20 * 60) OVER (
        PARTITION BY user_id ORDER BY started, line_id) AS visit
    FROM compared)
SELECT user_id, min(started) AS visit_start, make_timestamp(TRY_CAST(max(ended) * 1000000 AS BIGINT)) AS visit_end,
       count(*) AS plays, TRY_CAST(sum(counted) AS BIGINT) AS watched_minutes
FROM numbered
GROUP BY user_id, visit"""
