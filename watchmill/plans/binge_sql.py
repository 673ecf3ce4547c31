"""DuckDB reference SQL for the ``binge`` queries."""

from watchmill.plans import common_sql
from watchmill.plans.common_sql import GENRES, HISTORY

_GAPS = f"""{HISTORY},
gaps AS MATERIALIZED (
    SELECT *, row_number() OVER w AS place, lag(movie_id) OVER w AS prev_movie_id,
           date_diff('second', lag(started) OVER w, started) - 60 * lag(duration_watched) OVER w AS gap,
           coalesce(gap > 0 AND gap < 1200, false) AS is_binge
    FROM history
    WINDOW w AS (PARTITION BY user_id ORDER BY start_time, movie_id, duration_watched))"""

_TRANSITIONS = f"""{_GAPS},
steps AS MATERIALIZED (
    SELECT prev_movie_id AS source, movie_id AS target, count(*) AS n,
           sum(count(*)) OVER (PARTITION BY prev_movie_id) AS from_source
    FROM gaps
    WHERE is_binge AND prev_movie_id <> movie_id
    GROUP BY prev_movie_id, movie_id)"""

PLAY_GAPS = f"""
WITH {common_sql.PLAY_GAPS}
SELECT line_id, user_id, movie_id, duration_watched, "timestamp", prev_timestamp, end_time_seconds,
       prev_end_time, diff_minutes, is_binge
FROM play_gaps"""

OVERLAPPING_PLAYS = f"""
WITH {common_sql.PLAY_GAPS}
SELECT line_id, user_id, "timestamp", prev_timestamp, diff_minutes FROM play_gaps WHERE diff_minutes < 0"""

BINGE_COUNT_BY_USER = f"""
WITH {common_sql.PLAY_GAPS}
SELECT user_id, count(*) AS binge_count FROM play_gaps WHERE is_binge GROUP BY user_id"""

USER_PLAY_TIMELINE = f"""
WITH {common_sql.PLAY_GAPS}
SELECT user_id, "position", "timestamp", duration_watched, diff_minutes, is_binge,
       coalesce(diff_minutes < 0, false) AS is_overlap
FROM play_gaps
WHERE user_id = 999"""

BINGE_SESSIONS = f"""
WITH {_GAPS},
numbered AS (SELECT *, count(*) FILTER (NOT is_binge) OVER (PARTITION BY user_id ORDER BY place) AS run FROM gaps)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY run) AS session_no,
       arg_min(start_time, place) AS start_time, arg_min(movie_id, place) AS first_movie_id, count(*) AS plays,
       count(DISTINCT movie_id) AS movie_count, sum(duration_watched)::BIGINT AS watched_minutes,
       (sum(gap) FILTER (is_binge))::BIGINT AS idle_seconds
FROM numbered
GROUP BY user_id, run
HAVING count(*) > 1"""

BINGE_RATE_BY_GENRE = f"""
WITH {_GAPS}, {GENRES},
followed AS (SELECT movie_id, lead(is_binge) OVER (PARTITION BY user_id ORDER BY place) AS continued FROM gaps)
SELECT coalesce(genre, '-Unknown-') AS genre, count(*) AS plays, count(*) FILTER (continued) AS continued_plays,
       continued_plays / plays AS continue_rate
FROM followed LEFT JOIN genres USING (movie_id)
GROUP BY 1"""

BINGE_RATE_AFTER_ERRORS = f"""
WITH {common_sql.PLAY_GAPS}, {common_sql.ERRORS},
followed AS (SELECT *, lead(is_binge) OVER (PARTITION BY user_id ORDER BY "position") AS continued FROM play_gaps),
disturbed AS (
    SELECT continued, first(code ORDER BY error_time, code) AS code
    FROM followed p LEFT JOIN errors e
      ON e.user_id = p.user_id AND error_time >= started AND epoch(error_time) < end_time_seconds
    WHERE started IS NOT NULL
    GROUP BY p.line_id, continued)
SELECT code, count(*) AS plays, count(*) FILTER (continued) AS continued_plays, continued_plays / plays AS continue_rate
FROM disturbed
GROUP BY code"""

BINGE_THRESHOLD_SWEEP = f"WITH {_GAPS}" + " UNION ALL ".join(
    f"""
SELECT {threshold} AS limit_minutes, count(*) AS binge_plays, count(DISTINCT user_id) AS binge_users,
       count(*) / (SELECT nullif(count(gap), 0) FROM gaps) AS binge_share
FROM gaps WHERE gap > 0 AND gap < {threshold} * 60"""
    for threshold in (5, 10, 15, 20, 30, 45, 60)
)

OVERLAPPING_PLAYS_BY_USER = f"""
WITH {_GAPS}
SELECT user_id, count(*) AS plays, count(*) FILTER (gap < 0) AS overlapping_plays,
       overlapping_plays / plays AS overlap_share, min(gap) / 60 AS worst_gap_minutes
FROM gaps
GROUP BY user_id
HAVING overlapping_plays > 0"""

NEXT_MOVIE_TRANSITIONS = f"""
WITH {_TRANSITIONS}
SELECT source AS movie_id, (row_number() OVER (PARTITION BY source ORDER BY n DESC, target))::INT AS "position",
       target AS next_movie_id, n AS step_count, n / from_source AS step_share
FROM steps
QUALIFY "position" <= 3"""

_SCORES = ",".join(
    f"""
scores_{i + 1} AS MATERIALIZED (
    SELECT nodes.*,
           (0.15 + 0.85 * (SELECT coalesce(sum(score), 0) FROM scores_{i} WHERE steps_out = 0)) / node_count
           + 0.85 * coalesce(received, 0) AS score
    FROM nodes LEFT JOIN (
        SELECT target, sum(score * n / from_source) AS received
        FROM steps JOIN scores_{i} ON source = movie_id GROUP BY target) ON target = movie_id)"""
    for i in range(20)
)

MOVIE_PAGERANK = f"""
WITH {_TRANSITIONS},
nodes AS MATERIALIZED (
    SELECT movie_id, sum(n_in)::BIGINT AS steps_in, sum(n_out)::BIGINT AS steps_out, count(*) OVER () AS node_count
    FROM (SELECT target AS movie_id, n AS n_in, 0 AS n_out FROM steps UNION ALL SELECT source, 0, n FROM steps)
    GROUP BY movie_id),
scores_0 AS (SELECT *, 1 / node_count AS score FROM nodes), {_SCORES}
SELECT movie_id, steps_in, steps_out, score FROM scores_20"""

BINGE_MOVIE_GROUPS = f"""
WITH RECURSIVE {_TRANSITIONS},
strong AS (SELECT source, target FROM steps WHERE n >= 3 AND 5 * n >= from_source),
links AS (SELECT source, target FROM strong UNION SELECT target, source FROM strong),
joined(movie_id, other) AS (
    SELECT source, source FROM links
    UNION
    SELECT movie_id, target FROM joined JOIN links ON other = source)
SELECT movie_id, min(other) AS group_id, count(*) AS group_size FROM joined GROUP BY movie_id"""

BINGE_REACH_FROM_TOP_MOVIE = f"""
WITH RECURSIVE {_TRANSITIONS},
reached(movie_id, hops, via_movie_id) USING KEY (movie_id) AS (
    (SELECT movie_id, 0, NULL::BIGINT FROM play_history GROUP BY movie_id ORDER BY count(*) DESC, movie_id LIMIT 1)
    UNION ALL
    (SELECT target, min(hops) + 1, min(source)
     FROM reached JOIN steps ON movie_id = source
     WHERE target NOT IN (SELECT movie_id FROM recurring.reached)
     GROUP BY target))
SELECT * FROM reached"""

PLAY_DRIFT_REPORT = f"""
WITH {_GAPS}, {common_sql.PLAY_GAPS},
features AS (SELECT unnest(['movie', 'duration', 'hour', 'weekday', 'gap']) AS feature, unnest(range(1, 6)) AS n),
counts AS (
    SELECT feature, [movie_id, duration_watched, hour(started), isodow(started), gap][n] AS value,
           count(*) FILTER (archived) AS a, count(*) FILTER (NOT archived) AS l
    FROM features LEFT JOIN (
        SELECT true AS archived, movie_id, duration_watched, started, gap FROM gaps
        UNION ALL
        SELECT false, movie_id, duration_watched, started, epoch(started)::BIGINT - prev_end_time FROM play_gaps
    ) ON true
    GROUP BY ALL),
shares AS (
    SELECT feature, a / nullif(sum(a) OVER w, 0) - l / nullif(sum(l) OVER w, 0) AS here,
           sum(a) OVER up / nullif(sum(a) OVER w, 0) - sum(l) OVER up / nullif(sum(l) OVER w, 0) AS so_far
    FROM counts WHERE value IS NOT NULL
    WINDOW w AS (PARTITION BY feature), up AS (PARTITION BY feature ORDER BY value))
SELECT feature,
       sum(if(value IS NULL, 0, a))::BIGINT AS archive_values, sum(if(value IS NULL, 0, l))::BIGINT AS log_values,
       sum(if(value IS NULL, a, 0))::BIGINT AS archive_missing, sum(if(value IS NULL, l, 0))::BIGINT AS log_missing,
       (SELECT if(c.feature = 'movie', sum(abs(here)) / 2, max(abs(so_far))) FROM shares s WHERE s.feature = c.feature)
           AS distance
FROM counts c
GROUP BY feature"""
