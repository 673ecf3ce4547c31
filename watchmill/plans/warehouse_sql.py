"""DuckDB SQL equivalents of the queries in ``warehouse``."""

from watchmill.plans.catalogue_sql import CATALOGUE_UPSERT
from watchmill.plans.common_sql import (
    HISTORY,
    PLAYS,
    RECORDS,
    WAREHOUSE,
    partition_year_sql,
)

ENRICHED_PLAYS = f"""
WITH {WAREHOUSE}
SELECT * EXCLUDE (line_id, file_date, "year") FROM warehouse"""

PLAY_JOIN_RECONCILIATION = f"""
WITH {WAREHOUSE}
SELECT info_lines, parsed AS plays, info_lines - parsed AS rejected_lines, catalogue_rows,
       parsed - paired AS unmatched_plays, joined_rows, joined_rows - paired AS surplus_rows
FROM (
    SELECT (SELECT count(*) FROM server_logs WHERE starts_with(line, '[INFO]')) AS info_lines,
           (SELECT count(*) FROM plays) AS parsed,
           (SELECT count(*) FROM records) AS catalogue_rows,
           count(DISTINCT line_id) AS paired, count(*) AS joined_rows
    FROM warehouse)"""

CATALOGUE_JOIN_AUDIT = """
WITH counted AS (
    SELECT movie_id, count(*) FILTER (origin = 'play') AS plays,
           count(*) FILTER (origin = 'row') AS catalogue_rows,
           count(*) FILTER (origin = 'distinct') AS distinct_rows
    FROM (
        SELECT movie_id, 'play' AS origin FROM play_history
        UNION ALL SELECT id, 'row' FROM movies
        UNION ALL SELECT id, 'distinct' FROM (SELECT DISTINCT * FROM movies))
    WHERE movie_id IS NOT NULL
    GROUP BY movie_id)
SELECT *, plays * catalogue_rows AS joined_rows,
       CASE WHEN catalogue_rows = 0 THEN 'unlisted' WHEN distinct_rows > 1 THEN 'conflicting'
            WHEN catalogue_rows > 1 THEN 'repeated' WHEN plays = 0 THEN 'unwatched' ELSE 'ok' END AS status
FROM counted"""

PLAY_QUALITY_PROFILE = f"""
WITH {HISTORY},
marked AS (
    SELECT *, row_number() OVER same_row AS nth,
           count(*) OVER (PARTITION BY user_id, start_time) > count(*) OVER same_row AS shares_start
    FROM history
    WINDOW same_row AS (PARTITION BY user_id, start_time, movie_id, duration_watched))""" + " UNION ALL ".join(
    f"""
SELECT '{issue}' AS fault, count(*) AS row_count, count(DISTINCT user_id) AS user_count,
       coalesce(sum(duration_watched), 0)::BIGINT AS total_minutes
FROM marked WHERE {condition}"""
    for issue, condition in {
        "repeated": "nth > 1",
        "bad_time": "started IS NULL",
        "negative_duration": "duration_watched < 0",
        "zero_duration": "duration_watched = 0",
        "same_start": "shares_start",
    }.items()
)

WAREHOUSE_PRUNED_READ = f"""
WITH {WAREHOUSE}
SELECT * EXCLUDE (line_id, file_date) FROM warehouse WHERE "year" = 2025 AND country = 'ES'"""

WAREHOUSE_INCREMENTAL_LOAD = f"""
WITH {WAREHOUSE}
SELECT strftime(file_date, '%Y-%m') AS load_month, "year", country, count(*) AS row_count,
       sum(duration_watched)::BIGINT AS total_minutes
FROM warehouse
GROUP BY ALL"""

WAREHOUSE_YEAR_REFRESH = f"""
WITH {RECORDS},
filed AS (SELECT *, {partition_year_sql("start_time")} AS "year" FROM play_history)
SELECT "year", nullif(country, '') AS country, count(*) AS row_count, count(DISTINCT movie_id) AS movie_count,
       sum(duration_watched)::BIGINT AS total_minutes
FROM (
    SELECT filed.*, country FROM filed JOIN movies ON movie_id = id WHERE "year" IS DISTINCT FROM 2025
    UNION ALL
    SELECT filed.*, country FROM filed JOIN records ON movie_id = id WHERE "year" = 2025)
GROUP BY 1, 2"""

WAREHOUSE_ACCOUNT_ERASURE = f"""
WITH {HISTORY}, {PLAYS},
stored AS (
    SELECT user_id, duration_watched, {partition_year_sql("start_time")} AS "year", nullif(country, '') AS country,
           user_id IN (SELECT user_id FROM plays UNION SELECT user_id FROM timed WHERE "day" >= '2025-02-01') AS stays
    FROM play_history JOIN movies ON movie_id = id)
SELECT "year", country, count(*) FILTER (NOT stays) AS erased_rows,
       count(DISTINCT user_id) FILTER (NOT stays) AS erased_users, count(*) FILTER (stays) AS row_count,
       coalesce(sum(duration_watched) FILTER (stays), 0)::BIGINT AS total_minutes
FROM stored
GROUP BY ALL"""

VIEWING_MART_BUILD = f"""
WITH {HISTORY}, {PLAYS}, merged AS MATERIALIZED ({CATALOGUE_UPSERT}),
facts AS (
    SELECT movie_id, duration_watched,
           CASE WHEN action IS NULL THEN 0 WHEN action = 'updated' AND started >= '2025-11-01' THEN 2 ELSE 1 END AS v
    FROM (FROM history UNION ALL BY NAME FROM plays) LEFT JOIN merged ON id = movie_id),
versions AS (
    SELECT *, if(action = 'updated', 2, 1) AS version FROM merged
    UNION ALL BY NAME (
        SELECT DISTINCT ON (id) *, 1 AS version FROM movies WHERE id IN (SELECT id FROM merged WHERE action = 'updated')
        ORDER BY id, title, genres, subscription_price, release_date, country)
    UNION ALL BY NAME SELECT DISTINCT movie_id AS id, 0 AS version FROM facts WHERE v = 0)
SELECT id AS movie_id, version, row_number() OVER (ORDER BY id, version) AS movie_key, title, genres,
       subscription_price, release_date, country, count(v) AS plays,
       coalesce(sum(duration_watched), 0)::BIGINT AS total_minutes
FROM versions LEFT JOIN facts ON facts.movie_id = id AND v = version
GROUP BY id, version, title, genres, subscription_price, release_date, country"""
