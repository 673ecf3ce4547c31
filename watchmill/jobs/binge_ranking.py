"""Rank users by how often they start a play soon after the previous one."""

from pyspark.sql import DataFrame

from watchmill.jobs.context import JobContext
from watchmill.operators import binge
from watchmill.operators.plays import parse_plays
from watchmill.scaling.scratch import materialize_as_parquet


def run(context: JobContext) -> DataFrame:
    """Publish and return the top ten binge users. Also publish the timelines of ``checked_users`` for spot checks."""
    report = context.report
    plays = materialize_as_parquet(parse_plays(context.log_lines()), "plays")
    report.figure("plays", plays.count())

    top_users = context.publish(
        "top_binge_users", binge.top_binge_users(binge.with_gaps(plays))
    )
    ranking = report.preview("Leading binge users", top_users.orderBy("position"), 10)
    report.table("The first three", ranking.head(3))

    timelines = context.publish(
        "checked_users", binge.build_user_timelines(plays, context.checked_users)
    )
    sorted_timelines = timelines.orderBy("user_id", "position")
    report.preview("Plays of the checked users", sorted_timelines, 30)
    report.preview("Their negative gaps", sorted_timelines.filter("is_overlap"), 5)
    return top_users
