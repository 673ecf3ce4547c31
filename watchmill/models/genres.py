"""Predict a genre for unlabelled movies, using title words and viewers as features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    log,
    log1p,
    lower,
    min_by,
    regexp_extract_all,
    sqrt,
    struct,
    when,
    xxhash64,
)

from watchmill.operators.catalogue import get_listed_movies, get_movie_genres
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import checkpoint

# Pseudocount of movies added to each word or viewer, distributed according to the genre priors.
_SMOOTHING = 10
# Sum log-likelihoods in fixed point, so that row order cannot affect tie-breaking.
_LOG_LIKELIHOOD_TYPE = "decimal(18,9)"
_FEATURE_COLUMNS = ["is_viewer", "clue"]


def predict_genres(
    plays: DataFrame, movies: DataFrame, hold_out: Column | None = None
) -> DataFrame:
    """Return the naive Bayes ``predicted_genre`` for each movie without genres.

    ``hold_out`` is a predicate on ``movie_id``. Labelled movies that match it are also predicted and flagged
    ``held_out``. Their genres are excluded from training so that they can be used for evaluation.
    """
    is_held_out = lit(False) if hold_out is None else hold_out
    genres = checkpoint(get_movie_genres(movies))
    training = genres.filter(~is_held_out)
    targets = checkpoint(_select_target_movies(movies, genres, is_held_out))
    training_movie_count = training.agg(count_distinct("movie_id")).first()[0]
    if not training_movie_count:
        return targets.withColumn("predicted_genre", lit(None).cast("string"))
    priors = checkpoint(
        training.groupBy("genre").agg(
            (count("*") / training_movie_count).alias("prior")
        )
    )

    features = checkpoint(_extract_features(plays, movies))
    scores = _score_genres(
        lookup_join(features, targets, "movie_id", "left_semi"),
        _compute_log_likelihood_ratios(features, training, priors),
    )
    # Among genres with no supporting features only the most common can win, so it is the only fallback needed.
    most_common = priors.orderBy(desc("prior"), "genre").first()
    fallback = targets.withColumns(
        {"genre": lit(most_common.genre), "score": log(lit(most_common.prior))}
    )
    best_genre = min_by("genre", struct(-col("score"), "genre"))
    return (
        scores.unionByName(fallback, allowMissingColumns=True)
        .groupBy("movie_id")
        .agg(bool_or("held_out").alias("held_out"), best_genre.alias("predicted_genre"))
    )


def _select_target_movies(
    movies: DataFrame, genres: DataFrame, is_held_out: Column
) -> DataFrame:
    """Select the movies to classify: those without genres and those in the holdout set."""
    labelled = genres.select("movie_id", is_held_out.alias("held_out")).distinct()
    return (
        get_listed_movies(movies)
        .select("movie_id")
        .distinct()
        .join(labelled, "movie_id", "left")
        .filter(col("held_out").isNull() | col("held_out"))
        .fillna(False, "held_out")
    )


def _extract_features(plays: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the distinct hashed title words and viewer IDs of each movie."""
    words = explode(regexp_extract_all(lower("title"), lit(r"[\p{L}\p{M}]+"), 0))
    tokens = get_listed_movies(movies).select("movie_id", words.alias("word"))
    title_features = tokens.select(
        "movie_id", lit(False).alias("is_viewer"), xxhash64("word").alias("clue")
    )
    return title_features.union(
        plays.select("movie_id", lit(True), "user_id")
    ).distinct()


def _compute_log_likelihood_ratios(
    features: DataFrame, training: DataFrame, priors: DataFrame
) -> DataFrame:
    """Compute the log-likelihood ratio per feature and genre, up to a term that is constant across genres."""
    counts = checkpoint(
        lookup_join(features, training, "movie_id")
        .groupBy(*_FEATURE_COLUMNS, "genre")
        .count()
    )
    log_ratio = log1p(col("count") / (_SMOOTHING * col("prior"))).cast(
        _LOG_LIKELIHOOD_TYPE
    )
    return lookup_join(counts, priors, "genre").select(
        *_FEATURE_COLUMNS, "genre", "prior", log_ratio.alias("evidence")
    )


def _score_genres(features: DataFrame, log_ratios: DataFrame) -> DataFrame:
    """Compute a ``score`` for every genre supported by at least one of a movie's features."""
    is_viewer = col("is_viewer")
    log_ratio_sums = (
        lookup_join(features, log_ratios, _FEATURE_COLUMNS)
        .groupBy("movie_id", "genre", "prior")
        .agg(
            F.sum(when(~is_viewer, col("evidence"))).cast("double").alias("from_title"),
            F.sum(when(is_viewer, col("evidence")))
            .cast("double")
            .alias("from_viewers"),
        )
        .fillna(0)
    )
    viewer_counts = features.groupBy("movie_id").agg(
        count_if(is_viewer).alias("viewers")
    )
    # Viewer features are highly correlated, so their total weight grows only with the square root of their count.
    score = (
        log("prior")
        + col("from_title")
        + col("from_viewers") / sqrt(col("viewers") + 1)
    )
    return log_ratio_sums.join(viewer_counts, "movie_id").select(
        "movie_id", "genre", score.alias("score")
    )
