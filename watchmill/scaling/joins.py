"""Broadcast and salted joins of a large fact table to a lookup table whose size is not known in advance."""

from collections import Counter
from functools import cached_property
from typing import Literal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from watchmill.functions.numbers import total
from watchmill.scaling.columns import named
from watchmill.scaling.sampling import (
    SAMPLES_PER_SLICE,
    collect_sample,
    parallelism,
    sample_rows,
)

BROADCAST_LIMIT_SETTING = "spark.watchmill.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

_WORD_BYTES = 8
_SALT_COLUMN = "_lane"


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes, or -1 if the session has disabled broadcast joins."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def _estimate_size_bytes(value: Column, data_type: DataType) -> Column:
    word_size = lit(_WORD_BYTES).cast("bigint")
    if isinstance(data_type, StringType | BinaryType):
        return 2 * word_size + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            2 * word_size,
        )
    if isinstance(data_type, ArrayType):
        array_size = aggregate(
            value,
            3 * word_size,
            lambda acc, x: acc + _estimate_size_bytes(x, data_type.elementType),
        )
        return coalesce(array_size, word_size)
    if isinstance(data_type, MapType):
        raise TypeError("The size of map columns cannot be measured.")
    return word_size


def fits_broadcast(lookup: DataFrame) -> bool:
    """Measure the uncompressed size of ``lookup`` and return whether it is within the broadcast limit.

    Spark's own estimate is based on file size, which is unreliable for parsed or exploded rows.
    """
    limit = get_broadcast_limit(lookup.sparkSession)
    return (
        limit > 0
        and lookup.agg(total(_estimate_size_bytes(struct("*"), lookup.schema))).first()[
            0
        ]
        <= limit
    )


def _compute_hot_key_salt_counts(sample: DataFrame, keys: list[str]) -> dict[int, int]:
    """Map the hash of each hot key (too frequent for a single task) to its number of salt buckets."""
    key_counts = Counter(
        row.key_hash
        for row in collect_sample(sample.select(xxhash64(*keys).alias("key_hash")))
    )
    return {
        key_hash: n // SAMPLES_PER_SLICE
        for key_hash, n in key_counts.items()
        if n >= 2 * SAMPLES_PER_SLICE
    }


def _salt_count(keys: list[str], salt_counts: dict[int, int]) -> Column:
    hashes = lit(list(salt_counts)).cast("array<bigint>")
    counts = lit(list(salt_counts.values())).cast("array<int>")
    return coalesce(
        try_element_at(map_from_arrays(hashes, counts), xxhash64(*keys)), lit(1)
    )


def _assign_salt(facts: DataFrame, salt_count: Column) -> DataFrame:
    # Hashing the columns spreads rows within a partition, and the partition id spreads identical rows from different
    # partitions. The salt is deterministic across task retries.
    hashable_cols = [
        named(name)
        for name, dtype in facts.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = when(
        salt_count > 1, pmod(F.hash(spark_partition_id(), *hashable_cols), salt_count)
    ).otherwise(0)
    return facts.withColumn(_SALT_COLUMN, salt)


def with_salt(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add a salt column, ``lane``, that splits each hot key's rows into buckets. It is 0 for all other keys."""
    return _assign_salt(
        df, _salt_count(keys, _compute_hot_key_salt_counts(sample_rows(df), keys))
    ).withColumnRenamed(_SALT_COLUMN, "lane")


def _join_on_salt(
    salted: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: JoinType,
    salt_count: Column,
) -> DataFrame:
    replicated_lookup = lookup.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), salt_count - 1))
    )
    return salted.join(
        replicated_lookup.hint("merge"), [*keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def _salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: JoinType,
    salt_counts: dict[int, int],
) -> DataFrame:
    """Run a sort-merge join, salting each hot key's fact rows and replicating its lookup rows to every bucket."""
    if not salt_counts:
        return facts.join(lookup.hint("merge"), keys, how)
    salt_count = _salt_count(keys, salt_counts)
    return _join_on_salt(_assign_salt(facts, salt_count), lookup, keys, how, salt_count)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | list[str],
    how: JoinType = "inner",
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup``. The join keys in ``on`` must have the same names and types on both sides.

    The lookup is broadcast if it fits the broadcast limit. Otherwise both sides are shuffled, with the hot
    keys of ``facts`` salted. The size check scans the lookup an extra time, so checkpoint an expensive one.
    Pass ``sample`` if a cheaper equivalent of ``sample_rows(facts)`` is available.
    """
    keys = [on] if isinstance(on, str) else on
    if facts.select(keys).dtypes != lookup.select(keys).dtypes:
        raise TypeError(
            f"The types of {keys} differ between the two sides of the join."
        )
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), keys, how)
    return _salted_join(
        facts,
        lookup,
        keys,
        how,
        _compute_hot_key_salt_counts(
            sample_rows(facts) if sample is None else sample, keys
        ),
    )


class RepeatedJoin:
    """A ``lookup_join`` variant for loops that repeatedly join the same facts to lookups of known size.

    Inside a ``with`` block the facts are shuffled and sorted at most once, and persisted until the block exits. Every
    broadcast passes through the driver, so the broadcast limit applies to the cumulative size of all lookups.
    """

    def __init__(self, facts: DataFrame, key: str):
        self._facts = facts
        self._keys = [key]
        self._broadcast_bytes = 0
        self._keeps_facts = False

    def __enter__(self) -> "RepeatedJoin":
        self._keeps_facts = True
        return self

    def __exit__(self, *_) -> None:
        self._keeps_facts = False
        if "_partitioned" in vars(self):
            self._partitioned.unpersist()

    @cached_property
    def _hot(self) -> dict[int, int]:
        return _compute_hot_key_salt_counts(sample_rows(self._facts), self._keys)

    @cached_property
    def _partitioned(self) -> DataFrame:
        salted = _assign_salt(self._facts, _salt_count(self._keys, self._hot))
        join_keys = [*self._keys, _SALT_COLUMN]
        partitioned = salted.repartition(
            parallelism(salted.sparkSession), *join_keys
        ).sortWithinPartitions(*join_keys)
        # Spark only uses the partitioning and sort order of cached data once it has been materialized.
        partitioned.persist(StorageLevel.DISK_ONLY).count()
        return partitioned

    def join(
        self, lookup: DataFrame, max_rows: int, how: JoinType = "inner"
    ) -> DataFrame:
        """Join a lookup that has only numeric columns and is known to have at most ``max_rows`` rows."""
        estimated_bytes = max_rows * (len(lookup.columns) + 2) * _WORD_BYTES
        if self._broadcast_bytes + estimated_bytes > get_broadcast_limit(
            lookup.sparkSession
        ):
            return self.shuffle_join(lookup, how)
        self._broadcast_bytes += estimated_bytes
        return self._facts.join(broadcast(lookup), self._keys, how)

    def shuffle_join(self, lookup: DataFrame, how: JoinType = "inner") -> DataFrame:
        """Shuffle-join a lookup of any size without collecting it to the driver."""
        if self._keeps_facts:
            return _join_on_salt(
                self._partitioned,
                lookup,
                self._keys,
                how,
                _salt_count(self._keys, self._hot),
            )
        return _salted_join(self._facts, lookup, self._keys, how, self._hot)
