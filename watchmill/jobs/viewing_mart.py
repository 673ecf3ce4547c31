"""Build the viewing mart: a fact table of plays and a slowly changing (SCD Type 2) movie dimension.

Unlike the warehouse, the mart counts every play exactly once, even if its catalogue entry is duplicated or missing.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from watchmill.functions.numbers import total
from watchmill.functions.times import parse_log_date
from watchmill.operators.catalogue import build_movie_versions
from watchmill.scaling.joins import lookup_join
from watchmill.scaling.scratch import checkpoint, materialize_as_parquet
from watchmill.scaling.windows import with_position
from watchmill.schemas import PLAY_SCHEMA
from watchmill.sources.files import write_and_read_parquet


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact row does not reference exactly one dimension row."""


class Mart(NamedTuple):
    """The stored fact and dimension tables, which join on ``movie_key``."""

    facts: DataFrame
    dimension: DataFrame

    def verified_totals(self) -> DataFrame:
        """Return the dimension with ``plays`` and ``total_minutes`` for each row.

        Raises ``ReferentialIntegrityError`` if a fact's key is missing from the dimension or duplicated in it.
        """
        agg_exprs = count("*").alias("plays"), total("duration_watched").alias(
            "total_minutes"
        )
        totals = checkpoint(self.facts.groupBy("movie_key").agg(*agg_exprs))
        unique_keys = (
            self.dimension.groupBy("movie_key").count().filter(col("count") == 1)
        )
        if violation := totals.join(unique_keys, "movie_key", "left_anti").first():
            raise ReferentialIntegrityError(
                f"{violation.plays} facts have the key {violation.movie_key}."
            )
        return self.dimension.join(totals, "movie_key", "left").fillna(
            0, ["plays", "total_minutes"]
        )


def build_mart(
    plays: DataFrame,
    catalogue: DataFrame,
    export: DataFrame,
    effective_date: date,
    mart_dir: str,
) -> Mart:
    """Write both tables to a new ``mart_dir``, applying ``export`` to ``catalogue`` as of ``effective_date``.

    A movie missing from both gets a placeholder version 0 with null attributes. Each play references the version
    valid on its date, or the movie's first version if its timestamp cannot be parsed.
    """
    plays = materialize_as_parquet(plays.select(*PLAY_SCHEMA.names), "plays")
    played_ids = plays.select("movie_id").distinct()
    versions = (
        build_movie_versions(catalogue, export, effective_date)
        .join(played_ids, "movie_id", "full")
        .fillna({"version": 0})
    )
    keyed_versions = with_position(
        checkpoint(versions), None, ["movie_id", "version"], "movie_key"
    )
    dimension = write_and_read_parquet(keyed_versions, f"{mart_dir}/movie_dimension")

    key_lookup = dimension.groupBy("movie_id").agg(
        F.min("movie_key").alias("first"),
        F.max("movie_key").alias("last"),
        F.max("valid_from").alias("change"),
    )
    movie_key = when(
        parse_log_date(col("timestamp")) >= col("change"), col("last")
    ).otherwise(col("first"))
    facts = lookup_join(plays, key_lookup, "movie_id", "left").withColumn(
        "movie_key", movie_key
    )
    fact_columns = ["user_id", "timestamp", "duration_watched", "movie_key"]
    return Mart(
        write_and_read_parquet(facts.select(fact_columns), f"{mart_dir}/play_facts"),
        dimension,
    )
