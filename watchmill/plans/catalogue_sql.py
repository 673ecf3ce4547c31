"""DuckDB reference SQL for the ``catalogue`` queries."""

from watchmill.plans.common_sql import RECORDS, price

_PRICED = f"""{RECORDS},
priced AS (SELECT * EXCLUDE (line_id) REPLACE ({price("DOUBLE")} AS subscription_price) FROM records)"""

CATALOGUE_CSV_LOAD = f"""
WITH {RECORDS}
SELECT * FROM records"""

CATALOGUE_CSV_QUARANTINE = f"""
WITH {RECORDS}
SELECT line_id, line,
       CASE WHEN len(f) < 6 THEN 'too_few_fields' WHEN len(f) > 6 THEN 'too_many_fields' ELSE 'bad_id' END AS reason
FROM csv_fields
WHERE replace(line, ' ', '') <> '' AND line <> 'id,title,genres,subscription_price,release_date,country'
  AND line_id NOT IN (SELECT line_id FROM records)"""

CATALOGUE_NULL_PROFILE = f"WITH {_PRICED}" + " UNION ALL ".join(
    f"""
SELECT '{column}' AS column_name, (SELECT count(*) FROM records WHERE {column} IS NULL) AS raw_nulls,
       count(*) - count({column}) AS clean_nulls, count(*) AS total_rows
FROM priced"""
    for column in (
        "id",
        "title",
        "genres",
        "subscription_price",
        "release_date",
        "country",
    )
)

CATALOGUE_DUPLICATE_PROFILE = f"""
WITH {_PRICED},
different AS (SELECT DISTINCT * FROM priced),
conflicts AS (SELECT id FROM different WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
SELECT count(*) AS total_rows, (SELECT count(*) FROM different) AS unique_rows,
       count(*) - (SELECT count(*) FROM different) AS duplicate_rows,
       (SELECT count(*) FROM conflicts) AS conflicting_ids
FROM priced"""

MOVIES_DISTINCT = f"""
WITH {_PRICED}
SELECT DISTINCT * FROM priced"""

PRICE_SUM_EXACT_VS_FLOAT = f"""
SELECT country, count(*) AS movie_rows, count({price("DOUBLE")}) AS priced_rows,
       sum({price("DECIMAL(10, 2)")})::DECIMAL(20, 2) AS exact_sum, sum({price("DOUBLE")}) AS float_sum
FROM movies
GROUP BY country"""

CATALOGUE_RELISTED_TITLES = """
WITH listings AS (
    SELECT DISTINCT release_date, id,
           trim(regexp_replace(
               translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' +', ' ', 'g'), ' ')
           AS title_key
    FROM movies
    WHERE id IS NOT NULL AND release_date IS NOT NULL AND title_key <> '')
SELECT title_key, release_date, id, min(id) OVER film AS first_id, count(*) OVER film AS group_ids
FROM listings
WINDOW film AS (PARTITION BY title_key, release_date)
QUALIFY group_ids > 1"""

CATALOGUE_UPSERT = f"""
WITH {RECORDS},
old_rows AS (
    SELECT * FROM movies WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY title NULLS LAST, genres NULLS LAST, subscription_price NULLS LAST,
                                 release_date NULLS LAST, country NULLS LAST) = 1),
new_rows AS (
    SELECT * EXCLUDE (line_id) FROM records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1)
SELECT *, CASE WHEN id NOT IN (SELECT id FROM old_rows) THEN 'inserted'
               WHEN id IN (SELECT id FROM (FROM old_rows INTERSECT FROM new_rows)) THEN 'unchanged'
               ELSE 'updated' END AS action
FROM new_rows
UNION ALL
SELECT *, 'retained' FROM old_rows WHERE id NOT IN (SELECT id FROM new_rows)"""

CATALOGUE_VALUE_PROFILE = f"""
WITH {RECORDS},
counted AS (
    SELECT column_name, value, count(*) AS n
    FROM (UNPIVOT (SELECT * EXCLUDE (line_id) REPLACE (id::VARCHAR AS id) FROM records)
          ON COLUMNS(*) INTO NAME column_name VALUE value)
    GROUP BY ALL)
SELECT column_name, sum(n)::BIGINT AS filled_rows, count(*) AS distinct_values,
       coalesce(sum(n) FILTER (value LIKE ' %' OR value LIKE '% '), 0)::BIGINT AS padded_rows,
       max(length(value))::INT AS max_length, first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_rows
FROM counted
GROUP BY column_name"""

CATALOGUE_CHANGES = f"""
WITH merged AS ({CATALOGUE_UPSERT}),
least_stored AS (
    SELECT DISTINCT ON (id) * FROM movies ORDER BY id, title, genres, subscription_price, release_date, country)
""" + " UNION ALL ".join(
    f"""
SELECT id, '{field}' AS field, s.{field} AS old_value, m.{field} AS new_value
FROM least_stored s JOIN merged m USING (id) WHERE old_value IS DISTINCT FROM new_value"""
    for field in ("title", "genres", "subscription_price", "release_date", "country")
)
