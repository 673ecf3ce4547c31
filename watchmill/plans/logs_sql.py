"""DuckDB reference SQL for the ``logs`` queries."""

from watchmill.plans.common_sql import ERRORS, LEVELS, PLAYS

VALID_LOG_LINES = f"""
WITH {LEVELS}
SELECT line_id, file_date, line FROM levels"""

LOG_LEVEL_MESSAGES = f"""
WITH {LEVELS}
SELECT line_id, level, message FROM levels"""

ERRORS_503 = f"""
WITH {LEVELS}
SELECT line_id, message FROM levels WHERE level = 'ERROR' AND contains(message, '503')"""

LOG_HEALTH_TOTALS = f"""
WITH {ERRORS}
SELECT raw_lines, valid_lines, raw_lines - valid_lines AS discarded_lines, error_lines, lines_503,
       100 * lines_503 / nullif(valid_lines, 0) AS pct_503
FROM (
    SELECT (SELECT count(*) FROM server_logs) AS raw_lines,
           (SELECT count(*) FROM levels) AS valid_lines,
           (SELECT count(*) FROM errors) AS error_lines,
           (SELECT count(*) FROM errors WHERE mentions_503) AS lines_503)"""

ERROR_COUNTS_BY_CODE = f"""
WITH {ERRORS}
SELECT code, count(*) AS error_count FROM errors GROUP BY code"""

PLAYS_PARSE = f"""
WITH {PLAYS}
SELECT line_id, user_id, movie_id, duration_watched, "timestamp" FROM plays"""

LOG_QUARANTINE = f"""
WITH {PLAYS}
SELECT line_id, line,
       CASE WHEN NOT starts_with(line, '[INFO]') THEN 'bad_prefix'
            WHEN f IS NULL THEN 'no_message'
            WHEN len(f) < 3 OR NOT starts_with(f[3], 'Play:Movie_') THEN 'not_a_play'
            WHEN len(f) <> 4 THEN 'field_count'
            WHEN user_id IS NULL THEN 'bad_user'
            WHEN movie_id IS NULL THEN 'bad_movie'
            ELSE 'bad_duration' END AS reason
FROM play_fields
WHERE NOT starts_with(line, '[ERROR]') AND line_id NOT IN (SELECT line_id FROM plays)"""

LOG_DELIVERY_AUDIT = f"""
WITH {LEVELS},
numbered AS (
    SELECT line_id, logged_at, row_number() OVER (PARTITION BY line ORDER BY file_date, line_id) AS nth FROM levels)
SELECT file_date, count(*) AS raw_lines, count(nth) AS valid_lines,
       count(*) FILTER (nth > 1) AS repeated_lines,
       count(nth) - count(logged_at) AS untimed_lines,
       count(*) FILTER (logged_at::DATE < file_date) AS late_lines,
       count(*) FILTER (logged_at::DATE > file_date) AS future_lines
FROM server_logs LEFT JOIN numbered USING (line_id)
GROUP BY file_date"""

LOG_LINE_SHAPES = """
SELECT regexp_replace(line, '[0-9]+', '#', 'g') AS shape, count(*) AS line_count,
       min(file_date) AS first_date, max(file_date) AS last_date, min(line_id) AS example_line_id
FROM server_logs
GROUP BY shape"""

ERROR_RATE_HOURLY = f"""
WITH {ERRORS}
SELECT date_trunc('hour', logged_at) AS hour_start, count(*) AS valid_lines, count(code) AS error_lines,
       count(*) FILTER (code = '500') AS code_500,
       count(*) FILTER (code = '502') AS code_502,
       count(*) FILTER (code = '503') AS code_503,
       error_lines - code_500 - code_502 - code_503 AS other_codes,
       100 * error_lines / valid_lines AS error_pct
FROM levels LEFT JOIN errors USING (line_id)
WHERE logged_at IS NOT NULL
GROUP BY hour_start"""

ERROR_EVENTS = f"""
WITH {ERRORS}
SELECT line_id, error_time, user_id, code, mentions_503 FROM errors"""

ERROR_INCIDENTS = f"""
WITH {ERRORS},
timed AS (SELECT *, date_trunc('hour', error_time) AS h FROM errors WHERE error_time IS NOT NULL),
compared AS (
    SELECT h, count(*) AS n,
           sum(count(*)) OVER (
               ORDER BY h RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS day_before
    FROM timed GROUP BY h),
hot AS (
    SELECT h, h - to_hours(row_number() OVER (ORDER BY h)) AS run
    FROM compared WHERE n >= 5 AND 24 * n > 3 * coalesce(day_before, 0)),
during AS (SELECT *, count(*) OVER (PARTITION BY run, code) AS with_code FROM timed JOIN hot USING (h))
SELECT min(h) AS start_hour, count(DISTINCT h)::INT AS hours, count(*) AS error_count,
       count(DISTINCT user_id) AS affected_users, first(code ORDER BY with_code DESC, code) AS top_code
FROM during
GROUP BY run"""

ERRORS_DURING_PLAYS = f"""
WITH {ERRORS}, {PLAYS},
hits AS (
    SELECT movie_id, count(e.line_id) AS n
    FROM plays p LEFT JOIN errors e
      ON e.user_id = p.user_id AND error_time >= started AND error_time < started + to_minutes(duration_watched)
    WHERE started IS NOT NULL
    GROUP BY p.line_id, movie_id)
SELECT movie_id, count(*) AS plays, count(*) FILTER (n > 0) AS hit_plays, sum(n)::BIGINT AS error_hits,
       hit_plays / count(*) AS hit_share
FROM hits
GROUP BY movie_id"""

ERROR_RECOVERY_TIME = f"""
WITH {ERRORS}, {PLAYS},
starts AS (SELECT user_id, started, min(movie_id) AS movie_id FROM plays WHERE started IS NOT NULL GROUP BY ALL),
known AS (SELECT * FROM errors WHERE user_id IS NOT NULL AND error_time IS NOT NULL)
SELECT line_id, e.user_id, error_time, code, movie_id AS next_movie_id,
       date_diff('second', error_time, started) AS wait_seconds
FROM known e ASOF LEFT JOIN starts s ON e.user_id = s.user_id AND error_time <= started"""
