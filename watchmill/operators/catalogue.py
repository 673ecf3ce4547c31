"""Clean, profile and merge the movie catalogue, and derive the per-movie attributes used by other reports."""

from datetime import date
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    length,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_replace,
    split,
    struct,
    translate,
    trim,
    when,
)

from watchmill.functions.numbers import price_as_decimal, price_as_double, total
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import checkpoint
from watchmill.schemas import MOVIE_SCHEMA

# Placeholder for a missing genre. The hyphens avoid a collision with a real genre named Unknown.
UNKNOWN_GENRE = "-Unknown-"

_ATTRIBUTE_COLUMNS = [name for name in MOVIE_SCHEMA.names if name != "id"]


def with_numeric_price(movies: DataFrame) -> DataFrame:
    """Convert ``subscription_price`` to a double; non-numeric prices become null."""
    return movies.withColumn(
        "subscription_price", price_as_double(col("subscription_price"))
    )


def clean_catalogue(movies: DataFrame) -> DataFrame:
    """Convert prices to doubles and fill null genres, preserving all rows and all other values."""
    return with_numeric_price(movies).fillna({"genres": UNKNOWN_GENRE})


def deduplicate_movies(movies: DataFrame) -> DataFrame:
    """Return distinct records, comparing prices numerically so that ``$7.99`` equals ``7.99``."""
    return with_numeric_price(movies).select(*MOVIE_SCHEMA.names).distinct()


def profile_nulls(movies: DataFrame) -> DataFrame:
    """Count nulls per column before and after price conversion, in a single pass."""
    cleaned_columns = {name: col(name) for name in MOVIE_SCHEMA.names}
    cleaned_columns["subscription_price"] = price_as_double(col("subscription_price"))
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count_if(col(name).isNull()).alias("raw_nulls"),
            count_if(value.isNull()).alias("clean_nulls"),
            count("*").alias("total_rows"),
        )
        for name, value in cleaned_columns.items()
    ]
    return movies.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def profile_duplicates(movies: DataFrame) -> DataFrame:
    """Return one row counting total, unique and duplicate records, and ids with conflicting records."""
    record_counts = (
        with_numeric_price(movies)
        .groupBy(*MOVIE_SCHEMA.names)
        .agg(count("*").alias("copies"))
    )
    id_counts = record_counts.groupBy("id").agg(
        F.sum("copies").alias("rows"), count("*").alias("variants")
    )
    return id_counts.agg(
        total("rows").alias("total_rows"),
        total("variants").alias("unique_rows"),
        total(col("rows") - col("variants")).alias("duplicate_rows"),
        count_if(col("id").isNotNull() & (col("variants") > 1)).alias(
            "conflicting_ids"
        ),
    )


def profile_values(movies: DataFrame) -> DataFrame:
    """Profile each column's cardinality, padding, maximum length and mode. All-null columns are omitted."""
    value, row_count = col("value"), col("count")
    return (
        movies.select(*(col(name).cast("string") for name in MOVIE_SCHEMA.names))
        .unpivot([], MOVIE_SCHEMA.names, "column_name", "value")
        .filter(value.isNotNull())
        .groupBy("column_name", value)
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("filled_rows"),
            count("*").alias("distinct_values"),
            total(when(trim(value) != value, row_count)).alias("padded_rows"),
            F.max(length(value)).alias("max_length"),
            min_by(value, struct(-row_count, value)).alias("top_value"),
            F.max(row_count).alias("top_rows"),
        )
    )


def sum_prices(movies: DataFrame, *group_cols: str) -> DataFrame:
    """Sum prices both as decimals (exact to the cent) and as doubles (sensitive to row order)."""
    price = col("subscription_price")
    return movies.groupBy(*group_cols).agg(
        count("*").alias("movie_rows"),
        count(price_as_double(price)).alias("priced_rows"),
        F.sum(price_as_decimal(price)).alias("exact_sum"),
        F.sum(price_as_double(price)).alias("float_sum"),
    )


def find_relisted_titles(movies: DataFrame) -> DataFrame:
    """Find ids that share a release date and title with another id, ignoring ASCII case and extra spaces."""
    lowercase_title = translate("title", ascii_uppercase, ascii_lowercase)
    listings = checkpoint(
        movies.dropna(subset=["id", "title", "release_date"])
        .select(
            trim(regexp_replace(lowercase_title, " +", " ")).alias("title_key"),
            "release_date",
            "id",
        )
        .filter(col("title_key") != "")
        .distinct()
    )
    match_keys = ["title_key", "release_date"]
    groups = listings.groupBy(*match_keys).agg(
        F.min("id").alias("first_id"), count("*").alias("group_ids")
    )
    return lookup_join(listings, groups.filter(col("group_ids") > 1), match_keys)


def _pair_old_and_new_rows(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Deduplicate both inputs by id and full outer join them as ``old`` and ``new`` structs."""
    attributes = struct(*_ATTRIBUTE_COLUMNS)
    has_id = col("id").isNotNull()
    nulls_last = struct(
        *(part for name in _ATTRIBUTE_COLUMNS for part in (isnull(name), col(name)))
    )
    old_rows = (
        stored.filter(has_id)
        .groupBy("id")
        .agg(min_by(attributes, nulls_last).alias("old"))
    )
    new_rows = (
        export.filter(has_id)
        .groupBy("id")
        .agg(max_by(attributes, "line_id").alias("new"))
    )
    return old_rows.join(new_rows, "id", "full")


def merge_export(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Upsert ``export`` into ``stored``, returning one row per id and dropping rows with a null id.

    The export row with the highest ``line_id`` takes precedence. Stored duplicates resolve to the first row
    when sorted field by field, ascending with nulls last. ``action`` is ``inserted``, ``updated``,
    ``unchanged`` or ``retained`` (not in the export).
    """
    old, new = col("old"), col("new")
    action = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retained")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    merged_columns = (
        coalesce(new, old)[name].alias(name) for name in _ATTRIBUTE_COLUMNS
    )
    return _pair_old_and_new_rows(stored, export).select(
        "id", *merged_columns, action.alias("action")
    )


def build_movie_versions(
    stored: DataFrame, export: DataFrame, effective_date: date
) -> DataFrame:
    """Build a Type 2 slowly changing dimension (SCD) of movies.

    Every id has ``version`` 1. Ids that ``merge_export`` updates also get version 2 from ``effective_date``.
    A version is valid from ``valid_from`` (inclusive) to ``valid_until`` (exclusive); null means unbounded.
    """
    old = col("old")
    new = col("new")
    version = col("version")
    rows = when(old != new, array(old, new)).otherwise(array(coalesce(old, new)))
    versioned = _pair_old_and_new_rows(stored, export).select(
        "*", posexplode(rows).alias("version", "row")
    )
    return versioned.withColumn("version", version + 1).select(
        col("id").alias("movie_id"),
        version,
        "row.*",
        when(version == 2, effective_date).alias("valid_from"),
        when((version == 1) & (old != new), effective_date).alias("valid_until"),
    )


def get_field_changes(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Return one row per stored value that ``merge_export`` would change, including changes to null."""
    old, new = col("old"), col("new")
    fields = (
        struct(
            lit(name).alias("field"),
            old[name].alias("old_value"),
            new[name].alias("new_value"),
        )
        for name in _ATTRIBUTE_COLUMNS
    )
    return (
        _pair_old_and_new_rows(stored, export)
        .filter(old.isNotNull() & new.isNotNull())
        .select("id", inline(array(*fields)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def get_listed_movies(movies: DataFrame) -> DataFrame:
    """Return rows with a non-null ``id``, renamed to ``movie_id`` for joining to plays."""
    return movies.filter(col("id").isNotNull()).withColumnRenamed("id", "movie_id")


def explode_genres() -> Column:
    """Explode pipe-delimited ``genres``, keeping values verbatim even if empty. Null produces no rows."""
    return explode(split("genres", r"\|")).alias("genre")


def count_genre_mentions(movies: DataFrame) -> DataFrame:
    """Count occurrences of each genre per movie, which is the fan-out of a direct join to plays."""
    movie_genres = get_listed_movies(movies).select("movie_id", explode_genres())
    return movie_genres.groupBy("movie_id", "genre").agg(count("*").alias("mentions"))


def get_movie_genres(movies: DataFrame) -> DataFrame:
    """Return the distinct non-empty genres of each movie, one per row."""
    return (
        get_listed_movies(movies)
        .select("movie_id", explode_genres())
        .filter(col("genre") != "")
        .distinct()
    )


def get_movie_prices(movies: DataFrame) -> DataFrame:
    """Return each movie's minimum ``price``, exact to the cent, or null if it has no valid price."""
    min_price = F.min(price_as_decimal(col("subscription_price")))
    return get_listed_movies(movies).groupBy("movie_id").agg(min_price.alias("price"))


def get_release_dates(movies: DataFrame) -> DataFrame:
    """Return each movie's earliest valid ``yyyy-MM-dd`` release date as ``release``."""
    raw_date = col("release_date")
    release = when(
        raw_date.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), raw_date.try_cast("date")
    )
    return (
        get_listed_movies(movies)
        .groupBy("movie_id")
        .agg(F.min(release).alias("release"))
    )
