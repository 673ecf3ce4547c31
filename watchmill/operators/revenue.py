"""Per-movie revenue, allocating each viewer's monthly fee in proportion to minutes watched."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, concat_ws, count, greatest, lit

from watchmill.functions.times import format_month
from watchmill.operators.catalogue import get_movie_prices
from watchmill.operators.plays import get_dated_plays
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.sampling import sample_rows
from watchmill.scaling.scratch import checkpoint
from watchmill.scaling.windows import with_position
from watchmill.schemas import PLAY_SCHEMA


class RevenueMismatchError(RuntimeError):
    """Raised when a month's allocated revenue does not equal its total fees."""


def _aggregate_monthly_viewing(plays: DataFrame) -> DataFrame:
    """Sum ``minutes`` per movie and ``bill``, a key that identifies one user and month."""
    deduplicated = (
        plays.filter(col("duration_watched") > 0).select(*PLAY_SCHEMA.names).distinct()
    )
    month = format_month(col("day")).alias("month")
    minutes = F.sum("duration_watched").alias("minutes")
    viewing = (
        get_dated_plays(deduplicated).groupBy("user_id", month, "movie_id").agg(minutes)
    )
    return checkpoint(
        viewing.withColumn("bill", concat_ws(" ", "month", "user_id")).drop("user_id")
    )


def _compute_bills(viewing: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute each bill's ``fee`` in cents and total watch time (``all_minutes``)."""
    priced = lookup_join(
        viewing, checkpoint(get_movie_prices(movies)), "movie_id", "left"
    )
    fee = greatest((F.max("price") * 100).cast("bigint"), lit(0)).alias("fee")
    return checkpoint(
        priced.groupBy("bill", "month").agg(fee, F.sum("minutes").alias("all_minutes"))
    )


def _allocate_fees(viewing: DataFrame, bills: DataFrame) -> DataFrame:
    """Compute each movie's ``share`` of each bill in cents, using the largest remainder method."""
    numerator = col("fee").cast("decimal(12,0)") * col("minutes")
    division_columns = {
        "whole": call_function("div", numerator, col("all_minutes")),
        "by_remainder": -(numerator % col("all_minutes")).cast("bigint"),
    }
    rounded = checkpoint(
        lookup_join(viewing, bills.drop("month"), "bill").withColumns(division_columns)
    )
    unallocated = checkpoint(
        rounded.groupBy("bill").agg((F.max("fee") - F.sum("whole")).alias("leftover"))
    )
    ranked = with_position(rounded, "bill", ["by_remainder", "movie_id"])
    share = col("whole") + (col("position") <= col("leftover")).cast("int")
    return lookup_join(
        ranked, unallocated, "bill", sample=sample_rows(rounded)
    ).withColumn("share", share)


def check_balance(revenue: DataFrame, bills: DataFrame) -> None:
    """Raise ``RevenueMismatchError`` unless monthly ``revenue`` (dollars) reconciles with total ``fee`` (cents)."""
    allocated = revenue.select("month", (col("revenue") * 100).alias("cents"))
    entries = allocated.union(bills.select("month", -col("fee")))
    if (
        mismatch := entries.groupBy("month")
        .agg(F.sum("cents").alias("cents"))
        .filter(col("cents") != 0)
        .first()
    ):
        raise RevenueMismatchError(
            f"The revenue of {mismatch.month} is {mismatch.cents:+.0f} cents off its fees."
        )


def allocate_revenue(plays: DataFrame, movies: DataFrame) -> DataFrame:
    """Return ``viewers``, ``total_minutes`` and ``revenue`` per ``month`` and movie, reconciled against fees.

    A user's fee is the highest price among the movies they played that month, with a minimum of 0. It is split
    across all those movies, including unpriced ones. Shares are rounded down, and the remaining cents go to the
    largest remainders, with ties broken by lowest movie id. Plays are deduplicated, and only those with a timestamp
    and a positive duration are included.
    """
    viewing = _aggregate_monthly_viewing(plays)
    bills = _compute_bills(viewing, movies)
    dollars = (F.sum("share").cast("decimal(20,0)") / 100).cast("decimal(20,2)")
    revenue = checkpoint(
        _allocate_fees(viewing, bills)
        .groupBy("month", "movie_id")
        .agg(
            count("*").alias("viewers"),
            F.sum("minutes").alias("total_minutes"),
            dollars.alias("revenue"),
        )
    )
    check_balance(revenue, bills)
    return revenue
