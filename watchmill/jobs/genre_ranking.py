"""Rank genres by logged watch time."""

from pyspark.sql import DataFrame

from watchmill.jobs.context import JobContext
from watchmill.operators.enrichment import reconcile_join, aggregate_info_lines
from watchmill.operators.watch_time import genre_ranking
from watchmill.scaling.scratch import checkpoint


def run(context: JobContext) -> DataFrame:
    """Report join reconciliation counts for lines, plays and catalogue records, then publish and return the ranking.

    The log is scanned once. Both the counts and the ranking are derived from its per-movie aggregates.
    """
    movie_totals = checkpoint(aggregate_info_lines(context.log_lines()))
    movies = checkpoint(context.movies().select("id", "genres"))
    context.report.summary(reconcile_join(movie_totals, movies))

    ranking = context.publish("genre_ranking", genre_ranking(movie_totals, movies))
    context.report.preview("Leading genres", ranking.orderBy("position"), 10)
    return ranking
