"""DuckDB SQL equivalents of the queries in ``watch_time``."""

from watchmill.plans.common_sql import (
    HISTORY,
    partition_year_sql,
    price,
    parse_timestamp_sql,
)
from watchmill.plans.whole_jobs_sql import GENRE_WATCH_TIME

_SPANS = f"""{HISTORY},
spans AS (SELECT *, started + to_minutes(duration_watched) AS ended FROM timed WHERE duration_watched > 0),
changes AS (
    SELECT user_id, started AS instant, 1 AS change FROM spans
    UNION ALL SELECT user_id, ended, -1 FROM spans)"""

TOP_GENRES = f"""
SELECT genre, total_minutes FROM ({GENRE_WATCH_TIME}) WHERE "position" <= 10"""

GENRE_MONTHLY_TREND = f"""
WITH {HISTORY},
monthly AS (
    SELECT date_trunc('month', started) AS first_day, genre, sum(duration_watched)::BIGINT AS watched
    FROM (SELECT timed.*, unnest(string_split(genres, '|')) AS genre FROM timed JOIN movies ON movie_id = id)
    GROUP BY ALL)
SELECT strftime(m.first_day, '%Y-%m') AS "month", m.genre, m.watched AS total_minutes,
       m.watched / nullif(sum(m.watched) OVER (PARTITION BY m.first_day), 0) AS month_share,
       m.watched - earlier.watched AS change_minutes,
       (sum(m.watched) OVER (PARTITION BY m.genre ORDER BY m.first_day))::BIGINT AS running_minutes
FROM monthly m
LEFT JOIN monthly earlier ON earlier.genre = m.genre AND earlier.first_day + INTERVAL 1 MONTH = m.first_day"""

WATCH_TIME_ROLLUP = f"""
SELECT ['year_country', 'year', 'country', 'total'][grouping("year", country) + 1] AS grain, "year", country,
       count(*) AS plays, count(DISTINCT user_id) AS viewers, sum(duration_watched)::BIGINT AS total_minutes
FROM (
    SELECT user_id, duration_watched, {partition_year_sql("start_time")} AS "year", nullif(country, '') AS country
    FROM play_history JOIN movies ON movie_id = id)
GROUP BY CUBE ("year", country)
HAVING count(*) > 0"""

TOP_MOVIES_BY_YEAR_COUNTRY = f"""
WITH watched AS (
    SELECT {partition_year_sql("start_time")} AS "year", country, movie_id,
           sum(duration_watched)::BIGINT AS total_minutes, count(DISTINCT user_id) AS viewers
    FROM play_history JOIN (SELECT DISTINCT id, nullif(country, '') AS country FROM movies) ON movie_id = id
    GROUP BY ALL)
SELECT "year", country,
       (row_number() OVER (PARTITION BY "year", country ORDER BY total_minutes DESC, movie_id))::INT AS "position",
       movie_id, title, total_minutes, viewers
FROM watched JOIN (SELECT id, min(title) AS title FROM movies GROUP BY id) ON movie_id = id
QUALIFY "position" <= 10"""

WATCH_TIME_BY_PRICE = f"""
WITH prices AS (SELECT id, min({price("DECIMAL(10, 2)")}) AS price FROM movies WHERE id IS NOT NULL GROUP BY id)
SELECT price, count(DISTINCT id) AS movie_count, count(movie_id) AS plays, count(DISTINCT user_id) AS viewers,
       coalesce(sum(duration_watched), 0)::BIGINT AS total_minutes
FROM prices LEFT JOIN play_history ON movie_id = id
GROUP BY price"""

WATCH_TIME_BY_RELEASE_AGE = f"""
WITH {HISTORY},
releases AS (SELECT id, min({parse_timestamp_sql("(release_date || ' 00:00:00')")})::DATE AS released FROM movies GROUP BY id)
SELECT strftime("day", '%Y-%m') AS "month",
       CASE WHEN released IS NULL THEN 'unknown' WHEN "day" < released THEN 'before_release'
            WHEN "day" - released <= 29 THEN 'first_month' WHEN "day" - released <= 364 THEN 'first_year'
            ELSE 'back_catalogue' END AS age_band,
       count(*) AS plays, count(DISTINCT movie_id) AS movie_count, sum(duration_watched)::BIGINT AS total_minutes
FROM timed LEFT JOIN releases ON movie_id = id
GROUP BY ALL"""

NET_WATCH_TIME = f"""
WITH {_SPANS},
loads AS (
    SELECT user_id, sum(sum(change)) OVER w AS running, date_diff('second', instant, lead(instant) OVER w) AS lasts
    FROM changes
    GROUP BY user_id, instant
    WINDOW w AS (PARTITION BY user_id ORDER BY instant))
SELECT user_id, sum(running * lasts)::BIGINT AS gross_seconds,
       (sum(lasts) FILTER (running > 0))::BIGINT AS net_seconds, max(running)::BIGINT AS peak_streams
FROM loads
GROUP BY user_id"""

PEAK_CONCURRENT_PLAYS = f"""
WITH {_SPANS},
loads AS (SELECT *, sum(change) OVER (ORDER BY instant) AS running FROM changes)
SELECT instant::DATE AS "day", count(*) AS started_plays, max(running)::BIGINT AS peak_plays,
       first(instant ORDER BY running DESC, instant) AS peak_time
FROM loads
WHERE change = 1
GROUP BY 1"""

REVENUE_ALLOCATION = f"""
WITH {HISTORY},
prices AS (SELECT id, (100 * min({price("DECIMAL(10, 2)")}))::HUGEINT AS cents FROM movies GROUP BY id),
viewing AS (
    SELECT user_id, strftime("day", '%Y-%m') AS "month", movie_id, sum(duration_watched) AS minutes
    FROM (SELECT DISTINCT * FROM timed WHERE duration_watched > 0) GROUP BY ALL),
claims AS (
    SELECT *, greatest(max(cents) OVER bill, 0) AS fee, sum(minutes) OVER bill AS all_minutes
    FROM viewing LEFT JOIN prices ON id = movie_id WINDOW bill AS (PARTITION BY user_id, "month")),
shares AS (
    SELECT *, fee * minutes // all_minutes AS whole,
           row_number() OVER (bill ORDER BY fee * minutes % all_minutes DESC, movie_id)
               <= fee - sum(whole) OVER bill AS gets_a_cent
    FROM claims WINDOW bill AS (PARTITION BY user_id, "month"))
SELECT "month", movie_id, count(*) AS viewers, sum(minutes)::BIGINT AS total_minutes,
       (sum(whole + gets_a_cent::INT)::BIGINT * 0.01)::DECIMAL(20, 2) AS revenue
FROM shares
GROUP BY ALL"""
