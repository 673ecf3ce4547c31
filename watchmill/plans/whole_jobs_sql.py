"""DuckDB SQL equivalents of the queries in ``whole_jobs``."""

from watchmill.plans.common_sql import (
    ERRORS,
    PLAY_GAPS,
    PLAYS,
    RECORDS,
    WAREHOUSE,
    price,
)

LOG_ERROR_REPORT = f"""
WITH {ERRORS}
SELECT code, count(*) AS error_count, code || ',' || count(*) AS output_line FROM errors GROUP BY code"""

CATALOGUE_CLEAN = f"""
WITH {RECORDS}
SELECT id, title, coalesce(genres, '-Unknown-') AS genres, {price("DOUBLE")} AS subscription_price,
       release_date, country
FROM records"""

GENRE_WATCH_TIME = f"""
WITH {PLAYS}, {RECORDS}
SELECT genre, sum(duration_watched)::BIGINT AS total_minutes, total_minutes / 60 AS total_hours,
       (row_number() OVER (ORDER BY total_minutes DESC, genre))::INT AS "position"
FROM (SELECT duration_watched, unnest(string_split(genres, '|')) AS genre FROM plays JOIN records ON movie_id = id)
GROUP BY genre"""

TOP_BINGE_USERS = f"""
WITH {PLAY_GAPS}
SELECT (row_number() OVER (ORDER BY binge_count DESC, user_id))::INT AS "position", user_id, binge_count
FROM (SELECT user_id, count(*) AS binge_count FROM play_gaps WHERE is_binge GROUP BY user_id)
ORDER BY 1 LIMIT 10"""

WAREHOUSE_BUILD = f"""
WITH {WAREHOUSE}
SELECT * EXCLUDE (line_id, file_date) FROM warehouse"""

RUN_JOB_BY_NUMBER = f"""
SELECT '1' AS argument, 'log_error_report' AS job, 'done' AS status, 0 AS exit_code, count(*) AS result_rows
FROM ({LOG_ERROR_REPORT})
UNION ALL SELECT '2', 'catalogue_clean', 'done', 0, count(*) FROM ({CATALOGUE_CLEAN})
UNION ALL SELECT '3', 'genre_watch_time', 'done', 0, count(*) FROM ({GENRE_WATCH_TIME})
UNION ALL SELECT '4', 'top_binge_users', 'done', 0, count(*) FROM ({TOP_BINGE_USERS})
UNION ALL SELECT '5', 'warehouse_build', 'done', 0, count(*) FROM ({WAREHOUSE_BUILD})
UNION ALL SELECT '6', NULL, 'unknown_job', 0, NULL
UNION ALL SELECT '', NULL, 'usage', 1, NULL"""
