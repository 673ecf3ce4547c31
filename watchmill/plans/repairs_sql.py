"""DuckDB reference SQL for the ``repairs`` queries."""

from watchmill.plans.common_sql import HISTORY, PLAYS, RECORDS, parse_integer_sql
from watchmill.plans.logs_sql import LOG_QUARANTINE


def _extract_labelled_integer_sql(label: str) -> str:
    values = f"[trim(trim(f)[{len(label) + 1}:]) FOR f IN fields[2:] IF starts_with(lower(trim(f)), '{label}')]"
    return f"CASE WHEN len({values}) = 1 THEN {parse_integer_sql(f'{values}[1]')} END"


LOG_SALVAGE = rf"""
WITH pieces AS (
    SELECT line_id, reason, unnest(string_split(
        regexp_replace(line, '(?i)\[(INFO|ERROR|WARN|DEBUG)\]', chr(10) || '\0', 'g'), chr(10))) AS piece
    FROM ({LOG_QUARANTINE}))
SELECT line_id, reason, {_extract_labelled_integer_sql("user:")} AS user_id, {_extract_labelled_integer_sql("play:movie_")} AS movie_id,
       {_extract_labelled_integer_sql("dur:")} AS duration_watched,
       trim(split_part(substr(piece, strpos(piece, ' ') + 1), '|', 1)) AS "timestamp"
FROM (SELECT *, string_split(piece, '|') AS fields FROM pieces WHERE piece ILIKE '[INFO]% %')
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND duration_watched IS NOT NULL"""

PLAY_TIME_REPAIR = rf"""
WITH {HISTORY}
SELECT user_id, movie_id, duration_watched, start_time AS "timestamp",
       strftime(coalesce(
           try_strptime(regexp_replace(trim(start_time), '(\.\d+)?Z?$', ''),
                        ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%d/%m/%Y %H:%M:%S']),
           make_timestamp(1000000 * TRY_CAST(regexp_extract(start_time, '^ *(\d{{10}}) *$', 1) AS BIGINT))
       ), '%Y-%m-%d %H:%M:%S') AS repaired_timestamp
FROM history
WHERE started IS NULL"""

CATALOGUE_SPELLINGS = f"""
WITH {RECORDS}
SELECT field, spelling, count(*) AS uses,
       trim(first(spelling) OVER (PARTITION BY field, lower(trim(spelling)) ORDER BY uses DESC, spelling)) AS standard
FROM (
    SELECT 'genres' AS field, unnest(string_split(genres, '|')) AS spelling FROM records
    UNION ALL SELECT 'country', country FROM records)
WHERE trim(spelling) <> ''
GROUP BY field, spelling"""

GENRE_WATCH_TIME_CORRECTED = f"""
WITH {PLAYS}, {RECORDS},
credited AS (
    SELECT standard, duration_watched,
           row_number() OVER (PARTITION BY standard, user_id, movie_id, duration_watched, "timestamp") AS nth
    FROM (SELECT plays.*, unnest(string_split(genres, '|')) AS piece FROM plays JOIN records ON movie_id = id)
    LEFT JOIN ({CATALOGUE_SPELLINGS}) ON field = 'genres' AND spelling = piece)
SELECT coalesce(standard, '') AS genre, sum(duration_watched)::BIGINT AS counted_minutes,
       sum(CASE WHEN nth = 1 AND duration_watched > 0 THEN duration_watched ELSE 0 END)::BIGINT AS corrected_minutes,
       100 * (counted_minutes - corrected_minutes) / nullif(corrected_minutes, 0) AS overstated_pct
FROM credited
GROUP BY standard"""
