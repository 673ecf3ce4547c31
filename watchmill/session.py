"""SparkSession setup for the CLI and helpers for overriding session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def build_session() -> SparkSession:
    """Build the session for a CLI run. Master, memory and parallelism come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName("watchmill")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("WARN")
    return spark


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a session with the configuration of ``spark`` overridden by ``settings``, without affecting ``spark``."""
    if not settings:
        return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            # A builder can leave application-level configs on a session, and those cannot be set at runtime.
            with suppress(AnalysisException):
                session.conf.set(key, value)
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
