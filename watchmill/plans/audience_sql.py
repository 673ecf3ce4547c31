"""DuckDB reference SQL for the ``audience`` queries, with exact baselines for the approximate ones."""

from string import ascii_lowercase, ascii_uppercase

from watchmill.plans.common_sql import (
    GENRES,
    HISTORY,
    LEVELS,
    PLAYS,
    RECORDS,
    parse_integer_sql,
)

USER_VIEWING_PROFILE = f"""
WITH {HISTORY}, {GENRES},
streaks AS (
    SELECT user_id, count(*) AS streak
    FROM (SELECT DISTINCT user_id, "day",
                 "day" - (dense_rank() OVER (PARTITION BY user_id ORDER BY "day"))::INT AS run FROM timed)
    GROUP BY user_id, run),
tastes AS (
    SELECT user_id, genre, sum(duration_watched) AS watched FROM history JOIN genres USING (movie_id) GROUP BY ALL)
SELECT user_id, count(*) AS plays, count(DISTINCT movie_id) AS movie_count,
       sum(duration_watched)::BIGINT AS total_minutes,
       count(DISTINCT started::DATE)::INT AS active_days, max(started::DATE) AS last_day,
       (SELECT coalesce(max(streak), 0)::INT FROM streaks s WHERE s.user_id = h.user_id) AS longest_streak,
       (SELECT first(genre ORDER BY watched DESC, genre) FROM tastes t WHERE t.user_id = h.user_id)
           AS favourite_genre
FROM history h
GROUP BY user_id"""

ACTIVE_USERS_ROLLING = f"""
WITH {HISTORY},
active AS (SELECT DISTINCT user_id, "day" AS active_day FROM timed)
SELECT "day", count(DISTINCT user_id) FILTER (active_day = "day") AS daily_users,
       count(DISTINCT user_id) FILTER (active_day > "day" - 7) AS weekly_users,
       count(DISTINCT user_id) AS monthly_users, daily_users / monthly_users AS stickiness
FROM (SELECT DISTINCT "day" FROM timed) JOIN active ON active_day BETWEEN "day" - 29 AND "day"
GROUP BY 1"""

COHORT_RETENTION = f"""
WITH {HISTORY},
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY began) AS cohort_users
    FROM (SELECT user_id, date_trunc('month', min(started)) AS began FROM timed GROUP BY user_id))
SELECT strftime(began, '%Y-%m') AS cohort_month, date_diff('month', began, started)::INT AS months_since,
       count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM timed JOIN cohorts USING (user_id)
GROUP BY 1, 2, cohort_users"""

ACTIVITY_TO_PLAY_FUNNEL = f"""
WITH {LEVELS}, {PLAYS},
labelled AS (
    SELECT logged_at, [x FOR x IN f IF starts_with(x, 'User:')][1] AS user_field,
           [split_part(x, ':', 1) FOR x IN f IF split_part(x, ':', 1) IN ('Login', 'Search', 'Preview')][1] AS activity
    FROM (SELECT *, string_split(message, '|') AS f FROM levels WHERE starts_with(line, '[INFO]'))),
waits AS (
    SELECT logged_at, activity, date_diff('second', logged_at, started) AS wait
    FROM (SELECT *, {parse_integer_sql("substr(user_field, 6)")} AS user_id FROM labelled) a
    ASOF LEFT JOIN plays p ON p.user_id = a.user_id AND started >= logged_at
    WHERE activity IS NOT NULL AND a.user_id IS NOT NULL AND logged_at IS NOT NULL)
SELECT logged_at::DATE AS "day", activity, count(*) AS events, count(*) FILTER (wait <= 1800) AS converted,
       avg(wait) FILTER (wait <= 1800) AS mean_wait_seconds, converted / events AS conversion_rate
FROM waits
GROUP BY 1, 2"""

TRENDING_MOVIES_WEEKLY = f"""
WITH {HISTORY},
weekly AS (
    SELECT date_trunc('week', started)::DATE AS week_start, movie_id, count(DISTINCT user_id) AS viewers
    FROM timed GROUP BY ALL),
gains AS (
    SELECT w.*, coalesce(earlier.viewers, 0) AS previous_viewers, w.viewers - previous_viewers AS gain
    FROM weekly w LEFT JOIN weekly earlier ON earlier.movie_id = w.movie_id AND earlier.week_start = w.week_start - 7)
SELECT week_start, (row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, movie_id))::INT AS "position",
       movie_id, viewers, previous_viewers, gain
FROM gains
WHERE gain > 0
QUALIFY "position" <= 10"""

CO_WATCHED_MOVIES = """
WITH seen AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience
    FROM (SELECT DISTINCT user_id, movie_id FROM play_history)),
pairs AS (
    SELECT a.movie_id, b.movie_id AS other_movie_id, count(*) AS shared_viewers,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM seen a JOIN seen b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY a.movie_id, b.movie_id, a.audience, b.audience
    HAVING count(*) >= 3)
SELECT movie_id,
       (row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, other_movie_id))::INT AS "position",
       other_movie_id, shared_viewers, similarity
FROM pairs
QUALIFY "position" <= 5"""

FREQUENT_GENRE_SETS = f"""
WITH RECURSIVE {HISTORY}, {GENRES},
kinds AS MATERIALIZED (
    SELECT items, count(*) AS n, sum(count(*)) OVER () AS all_baskets
    FROM (SELECT list_sort(list(DISTINCT genre)) AS items
          FROM timed JOIN genres USING (movie_id) GROUP BY user_id, "day")
    GROUP BY items),
frequent(chosen, baskets, support) AS (
    SELECT []::VARCHAR[], 0::BIGINT, 1::DOUBLE
    UNION ALL
    SELECT list_append(chosen, genre), sum(n)::BIGINT, sum(n) / all_baskets
    FROM (SELECT chosen, n, all_baskets, unnest(items) AS genre FROM frequent JOIN kinds ON list_has_all(items, chosen))
    WHERE len(chosen) = 0 OR genre > chosen[-1]
    GROUP BY chosen, genre, all_baskets
    HAVING 100 * sum(n) >= all_baskets)
SELECT array_to_string(chosen, '|') AS genre_set, len(chosen)::INT AS set_size, baskets, support
FROM frequent
WHERE len(chosen) > 0"""

EXACT_VIEWERS_BY_GENRE = f"""
WITH {HISTORY}, {GENRES}
SELECT genre, coalesce("month", 'all') AS period, count(DISTINCT user_id) AS viewers
FROM (SELECT *, strftime("day", '%Y-%m') AS "month" FROM timed JOIN genres USING (movie_id))
GROUP BY genre, ROLLUP ("month")"""

EXACT_GENRE_AUDIENCE_OVERLAP = f"""
WITH {GENRES},
audiences AS (SELECT genre, list(DISTINCT user_id) AS users FROM play_history JOIN genres USING (movie_id) GROUP BY 1)
SELECT a.genre AS genre_a, b.genre AS genre_b, list_unique(a.users || b.users) AS union_viewers,
       len(list_intersect(a.users, b.users)) AS shared_viewers
FROM audiences a JOIN audiences b ON a.genre < b.genre"""

SORTED_DURATIONS = """
SELECT movie_id, list(duration_watched ORDER BY duration_watched) AS durations FROM play_history GROUP BY 1"""

EXACT_PLAY_COUNTS = f"""
WITH {PLAYS}
SELECT 'user' AS kind, user_id AS id, count(*) AS plays FROM plays GROUP BY user_id
UNION ALL
SELECT 'movie', movie_id, count(*) FROM plays GROUP BY movie_id"""


def _words(expr: str) -> str:
    lowercase_expr = f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"regexp_extract_all({lowercase_expr}, '[a-z0-9[:^ascii:]]+')"


SEARCH_DEMAND_REPORT = f"""
WITH {LEVELS}, {PLAYS}, {RECORDS},
searches AS (
    SELECT {_words("substr(array_to_string(string_split(line, '|')[3:], '|'), 8)")} AS words,
           [f FOR f IN string_split(message, '|') IF starts_with(f, 'User:')][1] AS user_field
    FROM levels WHERE starts_with(line, '[INFO]') AND starts_with(split_part(line, '|', 3), 'Search:')),
terms AS (
    SELECT words, count(*) AS searches, count(DISTINCT {parse_integer_sql("substr(user_field, 6)")}) AS searchers
    FROM searches WHERE len(words) > 0 GROUP BY words),
titles AS MATERIALIZED (
    SELECT id, {_words("title")} AS title_words, (SELECT count(*) FROM plays WHERE movie_id = id) AS n
    FROM records WHERE id IS NOT NULL)
SELECT array_to_string(words, ' ') AS term, searches, searchers, count(DISTINCT id) AS matching_movies,
       first(id ORDER BY n DESC, id) AS top_movie_id
FROM terms LEFT JOIN titles ON list_has_all(title_words, words)
GROUP BY ALL"""
