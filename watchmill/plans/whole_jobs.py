"""Queries that rerun the five jobs end to end on archived input.

The jobs read files, which the archive stores as tables of lines. Each query restores the files unchanged to the
shared scratch directory and runs its job on them.
"""

from pyspark.sql import DataFrame, SparkSession

from watchmill.cli.jobs import JOBS, dispatch
from watchmill.jobs import (
    binge_ranking,
    catalogue_cleaning,
    error_report,
    genre_ranking,
    warehouse_loading,
)
from watchmill.jobs.context import JobContext
from watchmill.scaling.scratch import new_scratch_path
from watchmill.sources import tables
from watchmill.sources.files import write_lines

_OUTCOME = (
    "argument string, job string, status string, exit_code int, result_rows bigint"
)


def _restore_job_inputs(
    spark: SparkSession, data_dir: str, logs: bool = False, catalogue: bool = False
) -> JobContext:
    job_dir = new_scratch_path(spark, "job")
    context = JobContext(
        spark, f"{job_dir}/output", f"{job_dir}/logs", f"{job_dir}/catalogue", "\n"
    )
    if logs:
        write_lines(tables.log_lines(spark, data_dir), context.logs)
    if catalogue:
        write_lines(tables.read_export_lines(spark, data_dir), context.catalogue)
    return context


def log_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the error report job and return the ``code,count`` lines it writes."""
    return error_report.run(_restore_job_inputs(spark, data_dir, logs=True))


def catalogue_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned catalogue, with numeric prices and missing genres filled in."""
    return catalogue_cleaning.run(_restore_job_inputs(spark, data_dir, catalogue=True))


def genre_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all genres by watch time in the log."""
    return genre_ranking.run(
        _restore_job_inputs(spark, data_dir, logs=True, catalogue=True)
    )


def top_binge_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten users with the most binge plays in the log."""
    return binge_ranking.run(_restore_job_inputs(spark, data_dir, logs=True))


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse and read back the enriched plays."""
    return warehouse_loading.run(
        _restore_job_inputs(spark, data_dir, logs=True, catalogue=True)
    )


def run_job_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CLI outcome a scheduler sees for each job number, the next unused number, and a missing number."""
    context = _restore_job_inputs(spark, data_dir, logs=True, catalogue=True)
    options = [
        "--logs",
        context.logs,
        "--catalogue",
        context.catalogue,
        "--output",
        context.output,
        "--line-ends=lf",
    ]
    invocations = [
        [job_number, *options] for job_number in [*JOBS, str(len(JOBS) + 1)]
    ] + [options]
    return spark.createDataFrame(
        [dispatch(argv, context.report, lambda: spark) for argv in invocations],
        _OUTCOME,
    )
