"""Profile the data quality of the catalogue CSV export and publish a cleaned table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from watchmill.jobs.context import JobContext
from watchmill.operators import catalogue
from watchmill.scaling.scratch import checkpoint


def run(context: JobContext) -> DataFrame:
    """Report nulls, duplicates and price totals, then publish and return the cleaned catalogue."""
    movies = checkpoint(context.movies())
    report = context.report
    report.preview(
        "Nulls per column", catalogue.profile_nulls(movies), len(movies.columns)
    )
    report.summary(catalogue.profile_duplicates(movies))
    report.summary(catalogue.sum_prices(movies).select("exact_sum", "float_sum"))

    clean_movies = context.publish("clean_catalogue", catalogue.clean_catalogue(movies))
    null_genre_count = clean_movies.filter(col("genres").isNull()).count()
    report.figure("null_genres", null_genre_count)
    if null_genre_count:
        raise RuntimeError(
            f"{null_genre_count} rows of the clean catalogue have no genres."
        )
    report.say(clean_movies.schema.treeString())
    report.preview("Clean catalogue", clean_movies, 5)
    return clean_movies
