"""A forward as-of join implemented with a union and running aggregates.

Joining on a key and comparing times produces a row for every query/event pair of that key. Instead, both sides are
unioned and sorted in reverse time order, so a running aggregate covers exactly the events at or after each query row.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, col, lit

from watchmill.scaling.scratch import checkpoint
from watchmill.scaling.windows import with_running

_REVERSE_TIME_COLUMN = "_countdown"
_IS_QUERY_COLUMN = "_asks"


def aggregate_following_events(
    queries: DataFrame,
    events: DataFrame,
    key: str,
    minima: Mapping[str, Column],
    count: str | None = None,
) -> DataFrame:
    """For each query row, compute the ``minima`` over events with the same ``key`` at or after its ``second``.

    The key and ``second`` columns must be non-null on both sides. A minimum is null if no events match. If
    ``count`` is given, a column with that name holds the number of matching events.
    """
    tagged_queries = queries.withColumn(_IS_QUERY_COLUMN, lit(1))
    tagged_events = events.withColumns(dict(minima)).select(
        key, "second", *minima, lit(0).alias(_IS_QUERY_COLUMN)
    )
    timeline = tagged_queries.unionByName(tagged_events, allowMissingColumns=True)
    # Events sort before query rows with the same second, so they are included in those rows' aggregates.
    aggregated = with_running(
        checkpoint(
            timeline.withColumn(_REVERSE_TIME_COLUMN, bitwise_not("second")).drop(
                "second"
            )
        ),
        key,
        [_REVERSE_TIME_COLUMN, _IS_QUERY_COLUMN],
        sums={count: 1 - col(_IS_QUERY_COLUMN)} if count else None,
        minima={name: col(name) for name in minima},
    )
    return (
        aggregated.filter(col(_IS_QUERY_COLUMN) == 1)
        .withColumn("second", bitwise_not(_REVERSE_TIME_COLUMN))
        .drop(_REVERSE_TIME_COLUMN, _IS_QUERY_COLUMN)
    )
