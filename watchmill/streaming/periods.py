"""Time-based partitioning of persisted stream state, so that a micro-batch reads only the periods it affects."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, pmod, substring, when

# Lengths of the day and month prefixes of a well-formed timestamp string.
DAY_CHARS = 10
MONTH_CHARS = 7

_INVALID_TIME_BUCKETS = 16


def get_period_partition(timestamp_col: str, prefix_length: int) -> Column:
    """Return the timestamp prefix as a partition value, or a ``user_id`` hash bucket if the prefix is malformed."""
    period = substring(timestamp_col, 1, prefix_length)
    fallback_bucket = concat(
        lit("untimed-"), pmod(F.hash("user_id"), lit(_INVALID_TIME_BUCKETS))
    )
    return when(period.rlike(r"\A\d{4}(-\d\d)+\z"), period).otherwise(fallback_bucket)
