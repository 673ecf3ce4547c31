"""Report log health metrics and counts per error code."""

from pyspark.sql import DataFrame

from watchmill.jobs.context import JobContext
from watchmill.operators import logs
from watchmill.scaling.scratch import checkpoint
from watchmill.sources.files import read_error_counts, write_error_counts


def run(context: JobContext) -> DataFrame:
    """Report line totals and the 503 percentage, then write ``code,count`` lines and return the written counts."""
    lines = context.log_lines()
    report = context.report
    report.preview("Valid lines", logs.valid_lines(lines), 5)
    report.preview("Levels and messages", logs.parse_level_messages(lines), 3)

    line_counts = checkpoint(logs.aggregate_line_counts(lines))
    report.summary(logs.compute_health_totals(line_counts))

    path = context.output_path("error_counts")
    write_error_counts(logs.error_counts(line_counts), path)
    return read_error_counts(context.spark, path)
