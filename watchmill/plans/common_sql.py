"""Shared DuckDB expressions and CTEs for the reference SQL."""


def parse_integer_sql(expr: str) -> str:
    """Build SQL that parses optionally signed ASCII digits as BIGINT, or null if invalid or out of range."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a timestamp, yielding null unless it round-trips to the input string."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    round_trips = f"length({expr}) = 19 AND {expr} >= '0001' AND strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr}"
    return f"CASE WHEN {round_trips} THEN {parsed} END"


def partition_year_sql(expr: str) -> str:
    """Build SQL that extracts the year from a string starting with a valid date, or a bare year or year-month."""
    template = rf"regexp_extract({expr}, '(?s)^\s*(\d{{4}})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\s*$', {{}})"
    year, month, day = (template.replace("{}", str(group)) for group in (1, 2, 3))
    date_expr = f"{year} || '-' || coalesce(nullif({month}, ''), '1') || '-' || coalesce(nullif({day}, ''), '1')"
    return f"CASE WHEN {year} <> '' THEN year(TRY_CAST({date_expr} AS DATE))::INT END"


def price(sql_type: str) -> str:
    """Build SQL that strips dollar signs and padding from ``subscription_price`` and casts it to ``sql_type``."""
    cleaned = (
        r"regexp_replace(replace(subscription_price, '$', ''), '^\s+|\s+$', '', 'g')"
    )
    number_pattern = r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'"
    return f"CASE WHEN regexp_full_match({cleaned}, {number_pattern}) THEN TRY_CAST({cleaned} AS {sql_type}) END"


LEVELS = f"""
levels AS (
    SELECT *, {parse_timestamp_sql("split_part(message, '|', 1)")} AS logged_at
    FROM (
        SELECT *, translate(split_part(line, ' ', 1), '[]', '') AS level,
               CASE WHEN contains(line, ' ') THEN substr(line, strpos(line, ' ') + 1) END AS message
        FROM server_logs
        WHERE starts_with(line, '[INFO]') OR starts_with(line, '[ERROR]')))"""

ERRORS = f"""{LEVELS},
errors AS (
    SELECT line_id, file_date, logged_at AS error_time, {parse_integer_sql("substr(user_field, 6)")} AS user_id,
           coalesce(replace(code_field, 'Code:', ''), 'UNKNOWN') AS code,
           coalesce(contains(message, '503'), false) AS mentions_503
    FROM (
        SELECT *, [f FOR f IN string_split(message, '|') IF starts_with(f, 'User:')][1] AS user_field,
               [f FOR f IN string_split(message, '|') IF starts_with(f, 'Code:')][1] AS code_field
        FROM levels
        WHERE level = 'ERROR'))"""

PLAYS = f"""
play_fields AS (
    SELECT *, {parse_integer_sql("replace(f[2], 'User:', '')")} AS user_id,
           {parse_integer_sql("replace(f[3], 'Play:Movie_', '')")} AS movie_id,
           {parse_integer_sql("replace(f[4], 'Dur:', '')")} AS duration_watched
    FROM (
        SELECT *, CASE WHEN contains(line, ' ')
                       THEN string_split(rtrim(substr(line, strpos(line, ' ') + 1), '|'), '|') END AS f
        FROM server_logs)),
plays AS (
    SELECT line_id, file_date, user_id, movie_id, duration_watched, f[1] AS "timestamp",
           {parse_timestamp_sql("f[1]")} AS started
    FROM play_fields
    WHERE starts_with(line, '[INFO]') AND len(f) = 4 AND starts_with(f[3], 'Play:Movie_')
      AND user_id IS NOT NULL AND movie_id IS NOT NULL AND duration_watched IS NOT NULL)"""

PLAY_GAPS = f"""{PLAYS},
play_gaps AS (
    SELECT *, (epoch(started)::BIGINT - prev_end_time) / 60 AS diff_minutes,
           coalesce(diff_minutes > 0 AND diff_minutes < 20, false) AS is_binge
    FROM (
        SELECT *, lag("timestamp") OVER w AS prev_timestamp, lag(end_time_seconds) OVER w AS prev_end_time,
               row_number() OVER w AS "position"
        FROM (SELECT *, epoch(started)::BIGINT + 60 * duration_watched AS end_time_seconds FROM plays)
        WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", movie_id, duration_watched, line_id)))"""

RECORDS = rf"""
csv_fields AS (
    SELECT line_id, line,
           [nullif(CASE WHEN starts_with(x, '"')
                        THEN replace(regexp_extract(x, '^"((?:\\"|[^"])*)', 1), '\"', '"') ELSE x END, '')
            FOR x IN regexp_extract_all(',' || line, ',("(?:\\"|[^"])*"?|[^,]*)', 1)] AS f
    FROM movies_csv),
records AS (
    SELECT line_id, {parse_integer_sql("f[1]")} AS id, f[2] AS title, f[3] AS genres, f[4] AS subscription_price,
           f[5] AS release_date, f[6] AS country
    FROM csv_fields
    WHERE len(f) = 6 AND (f[1] IS NULL OR id IS NOT NULL))"""

WAREHOUSE = f"""{PLAYS}, {RECORDS},
warehouse AS (
    SELECT p.line_id, file_date, user_id, movie_id, duration_watched, "timestamp", id, title, genres,
           subscription_price, release_date, {partition_year_sql('"timestamp"')} AS "year", country
    FROM plays p JOIN records ON movie_id = id)"""

HISTORY = f"""
history AS (SELECT *, {parse_timestamp_sql("start_time")} AS started FROM play_history),
timed AS (SELECT *, started::DATE AS "day" FROM history WHERE started IS NOT NULL)"""

GENRES = """
genres AS (
    SELECT DISTINCT movie_id, genre
    FROM (SELECT id AS movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
    WHERE genre <> '' AND movie_id IS NOT NULL)"""
