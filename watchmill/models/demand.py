"""Forecast daily plays per genre.

A single genre's daily counts are noisy and a launch can double them for two weeks, whereas trend and weekly
seasonality are common to all genres. Both are therefore fitted on service-wide totals, and the forecast is
allocated top-down by each genre's long-run share.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    lit,
    map_from_entries,
    posexplode,
    struct,
    try_element_at,
    when,
)

from watchmill.functions.numbers import total
from watchmill.operators.enrichment import with_genre
from watchmill.operators.plays import get_dated_plays
from watchmill.scaling.scratch import checkpoint

_MIN_TREND_WEEKS = 8


def _forecast_total_plays(
    plays_by_offset: dict[int, int], horizon: int, half_life_days: float
) -> list[float]:
    """Extrapolate past daily totals (negative offsets) using a weighted linear weekly trend and weekday seasonality.

    Weeks with no plays are treated as missing data: they indicate that the service was unavailable, not zero demand.
    """
    if not plays_by_offset:
        return [0.0] * horizon
    history_days = -min(plays_by_offset)
    if history_days < 7:
        return [sum(plays_by_offset.values()) / history_days] * horizon
    weeks = np.array(sorted({offset // 7 for offset in plays_by_offset}))
    offsets = 7 * weeks[:, None] + np.arange(7)
    plays = np.array(
        [plays_by_offset.get(offset, 0) for offset in offsets.flat]
    ).reshape(-1, 7)
    # The history may cover only part of the first week.
    is_observed = offsets >= -history_days
    weights = 0.5 ** (7 * (weeks[-1] - weeks) / half_life_days)
    has_trend = np.count_nonzero(weights > 0.01) >= _MIN_TREND_WEEKS
    trend = np.polyfit(
        weeks,
        7 * plays.sum(axis=1) / is_observed.sum(axis=1),
        int(has_trend),
        w=np.sqrt(weights),
    )
    seasonality = weights @ plays / np.maximum(weights @ is_observed, 1)
    days_ahead = np.arange(horizon)
    return (
        np.polyval(trend, days_ahead // 7).clip(min=0)
        * seasonality[days_ahead % 7]
        / seasonality.sum()
    ).tolist()


def forecast_genre_demand(
    plays: DataFrame,
    movies: DataFrame,
    cutoff: date,
    horizon: int = 28,
    half_life_days: float = 56,
) -> DataFrame:
    """Return forecast and actual daily plays for ``horizon`` days from ``cutoff``, for each genre played before it.

    All earlier plays are used, with weights that decay exponentially with a half-life of ``half_life_days``.
    """
    offset, count = col("offset"), col("count")
    daily = checkpoint(
        with_genre(get_dated_plays(plays), movies)
        .groupBy("genre", datediff("day", lit(cutoff)).alias("offset"))
        .count()
        .filter(offset < horizon)
    )
    daily_totals = dict(
        daily.filter(offset < 0).groupBy(offset).agg(F.sum(count)).collect()
    )
    forecast = _forecast_total_plays(daily_totals, horizon, half_life_days)

    latest = max(daily_totals, default=0)
    weighted_total = math.fsum(
        n * 0.5 ** ((latest - day) / half_life_days) for day, n in daily_totals.items()
    )
    # Cast to decimal so that the sum is deterministic regardless of row order.
    weighted_plays = when(
        offset < 0, count * F.pow(0.5, (latest - offset) / half_life_days)
    ).cast("decimal(28,12)")
    genre_stats = daily.groupBy("genre").agg(
        F.min(offset).alias("first_offset"),
        (total(weighted_plays) / max(weighted_total, 1.0)).alias("share"),
        map_from_entries(collect_list(when(offset >= 0, struct(offset, count)))).alias(
            "actual"
        ),
    )
    return (
        genre_stats.filter(col("first_offset") < 0)
        .select("*", posexplode(lit(forecast)).alias("offset", "service_plays"))
        .select(
            "genre",
            date_add(lit(cutoff), offset).alias("day"),
            coalesce(try_element_at("actual", offset), lit(0)).alias("actual_plays"),
            (col("share") * col("service_plays")).alias("forecast_plays"),
        )
    )
