"""Split records into shards of roughly equal byte size using a fixed set of virtual slots.

Each record hashes to one of thousands of slots, and a small map assigns each slot to a shard. Only the map ever
changes, so rebalancing or adding shards moves a few whole slots and leaves all other records in place::

    records = with_shard_keys(docs)
    slot_map = SlotMapStore(spark, store_path).publish(plan_shards(records, 40))
    write_shards(assign_shards(records, slot_map), output_path)
"""

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from watchmill.llm.columns import collection_literal, text_or_empty
from watchmill.sources.snapshots import SnapshotTable

RECORD_OVERHEAD_BYTES = 16
DEFAULT_SLOT_COUNT = 8_192

_NO_SHARD = -1
# A slot is too large for one task if it exceeds both this multiple of the mean slot size and the byte threshold.
_SKEW_FACTOR = 16
_SKEW_THRESHOLD_BYTES = 256 << 20


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard mapping. Records that hash to a skewed slot in ``scattered`` are rehashed by record key."""

    version: int
    shard_count: int
    shard_of_slot: tuple[int, ...]
    scattered: frozenset[int] = frozenset()

    def slot(self) -> Column:
        """Return the virtual slot expression for records produced by ``with_shard_keys``."""
        group_slot, record_slot = (
            pmod(key, lit(len(self.shard_of_slot))).cast("int")
            for key in ("group_key", "record_key")
        )
        return when(group_slot.isin(sorted(self.scattered)), record_slot).otherwise(
            group_slot
        )

    def moves_since(self, previous: "SlotMap") -> dict[int, tuple[int, int]]:
        """Return ``{slot: (old_shard, new_shard)}`` for the slots reassigned since ``previous``."""
        shard_pairs = enumerate(
            zip(previous.shard_of_slot, self.shard_of_slot, strict=True)
        )
        return {slot: (old, new) for slot, (old, new) in shard_pairs if old != new}


class SlotMapStore:
    """Version history of a slot map, stored as a Parquet table with one row per version and slot."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = SnapshotTable(spark, path)

    def latest_version(self) -> int:
        """Return the latest version, or 0 if none has been published."""
        return (
            self._table.read().agg(F.max("version")).first()[0]
            if self._table.exists()
            else 0
        )

    def publish(self, slot_map: SlotMap) -> SlotMap:
        """Write the map and return the stored copy. Raise ``ValueError`` unless its version is the latest plus one."""
        latest = self.latest_version()
        if slot_map.version != latest + 1:
            raise ValueError(
                f"Version {slot_map.version} does not follow the stored version {latest}."
            )
        shards = collection_literal(list(slot_map.shard_of_slot), "array<int>")
        slots_df = self._spark.range(1, numPartitions=1).select(
            lit(slot_map.version).alias("version"),
            lit(slot_map.shard_count).alias("shard_count"),
            posexplode(shards).alias("slot", "shard"),
        )
        slots_df = slots_df.withColumn(
            "scattered", col("slot").isin(sorted(slot_map.scattered))
        )
        self._table.publish(
            slots_df.unionByName(self._table.read()) if latest else slots_df
        )
        return self.load(slot_map.version)

    def load(self, version: int | None = None) -> SlotMap:
        """Load the given ``version`` of the map, defaulting to the latest."""
        version = self.latest_version() if version is None else version
        rows = sorted(
            self._table.read().filter(col("version") == version).collect(),
            key=lambda row: row.slot,
        )
        if not rows:
            raise LookupError(f"There is no version {version} of the slot map.")
        scattered = frozenset(row.slot for row in rows if row.scattered)
        return SlotMap(
            version, rows[0].shard_count, tuple(row.shard for row in rows), scattered
        )


def with_shard_keys(docs: DataFrame, group: Column | str = "text") -> DataFrame:
    """Add the ``size``, ``group_key`` and ``record_key`` columns required for sharding.

    ``size`` is the UTF-8 byte length of the text (0 for null) plus ``RECORD_OVERHEAD_BYTES``. Records with the same
    ``group`` value, including null, are co-located unless the group is too large for one shard. Rows with the same
    ID and text are always co-located.
    """
    size = octet_length(text_or_empty()).cast("bigint") + RECORD_OVERHEAD_BYTES
    return docs.withColumns(
        {
            "size": size,
            "group_key": xxhash64(group),
            "record_key": xxhash64("doc_id", "text"),
        }
    )


def _aggregate_by_slot(
    records: DataFrame, slot_map: SlotMap, agg_expr: Column
) -> list[int]:
    totals = dict(records.groupBy(slot_map.slot()).agg(agg_expr).collect())
    return [totals.get(slot, 0) for slot in range(len(slot_map.shard_of_slot))]


def _assign_orphaned_slots(
    orphaned_slots: Sequence[int], shards: list[list[int]], slot_bytes: Sequence[int]
) -> None:
    """Greedily assign each slot, largest first, to the least-loaded shard. Assign empty slots round-robin."""
    load_heap = [
        (sum(slot_bytes[slot] for slot in slots), shard)
        for shard, slots in enumerate(shards)
    ]
    heapq.heapify(load_heap)
    for slot in sorted(orphaned_slots, key=lambda slot: -slot_bytes[slot]):
        if slot_bytes[slot]:
            load, shard = load_heap[0]
            heapq.heapreplace(load_heap, (load + slot_bytes[slot], shard))
        else:
            shard = slot % len(shards)
        shards[shard].append(slot)


def _balance_shards(
    shards: list[list[int]], slot_bytes: Sequence[int], tolerance: float
) -> None:
    """Move slots from the largest shard to the smallest until the gap is within tolerance or no move reduces it."""
    loads = [sum(slot_bytes[slot] for slot in slots) for slots in shards]
    mean_load = sum(loads) / len(loads)
    source_shards = list(range(len(shards)))
    while source_shards:
        source, target = max(source_shards, key=loads.__getitem__), loads.index(
            min(loads)
        )
        gap = loads[source] - loads[target]
        if gap <= tolerance * mean_load:
            return
        candidate_slots = [
            slot for slot in shards[source] if 0 < slot_bytes[slot] < gap
        ]
        if not candidate_slots:
            source_shards.remove(source)
            continue
        slot = min(candidate_slots, key=lambda slot: abs(gap - 2 * slot_bytes[slot]))
        shards[source].remove(slot)
        shards[target].append(slot)
        loads[source] -= slot_bytes[slot]
        loads[target] += slot_bytes[slot]


def rebalance(
    records: DataFrame,
    slot_map: SlotMap,
    shard_count: int | None = None,
    tolerance: float = 0.01,
) -> SlotMap:
    """Return the next version of the map, rebalanced for the current ``records`` and an optional new ``shard_count``.

    Slots move only if their shard was removed or two shards differ by more than ``tolerance`` times the mean size.
    Slots too large for one shard or task are added to ``scattered`` so that their records are rehashed. Only one
    total per slot is collected to the driver, regardless of the record count.
    """
    shard_count = slot_map.shard_count if shard_count is None else shard_count
    slot_count = len(slot_map.shard_of_slot)
    if not 1 <= shard_count <= slot_count:
        raise ValueError(f"{slot_count} slots cannot fill {shard_count} shards.")
    slot_bytes = _aggregate_by_slot(records, slot_map, F.sum("size"))
    max_slot_bytes = min(
        sum(slot_bytes) / shard_count,
        max(_SKEW_FACTOR * sum(slot_bytes) / slot_count, _SKEW_THRESHOLD_BYTES),
    )
    skewed_slots = {
        slot for slot, size in enumerate(slot_bytes) if size > max_slot_bytes
    }
    if skewed_slots - slot_map.scattered:
        slot_map = replace(slot_map, scattered=slot_map.scattered | skewed_slots)
        slot_bytes = _aggregate_by_slot(records, slot_map, F.sum("size"))

    shards = [[] for _ in range(shard_count)]
    orphaned_slots = []
    for slot, shard in enumerate(slot_map.shard_of_slot):
        (shards[shard] if 0 <= shard < shard_count else orphaned_slots).append(slot)
    _assign_orphaned_slots(orphaned_slots, shards, slot_bytes)
    _balance_shards(shards, slot_bytes, tolerance)
    assignments = sorted(
        (slot, shard) for shard, slots in enumerate(shards) for slot in slots
    )
    return SlotMap(
        slot_map.version + 1,
        shard_count,
        tuple(shard for _, shard in assignments),
        slot_map.scattered,
    )


def plan_shards(
    records: DataFrame, shard_count: int, slot_count: int = DEFAULT_SLOT_COUNT
) -> SlotMap:
    """Build version 1 of a slot map. If there are no records, slots are assigned round-robin.

    ``slot_count`` cannot be changed later, so choose about 100 times the largest expected shard count.
    """
    return rebalance(records, SlotMap(0, shard_count, (_NO_SHARD,) * slot_count))


def assign_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add each record's ``virtual_slot``, ``shard`` and contiguous zero-based ``position`` within the shard.

    Each shard is ordered by slot and then by record hash, which gives a deterministic pseudo-random order. Row
    numbers are computed per slot and offset by the row counts of the shard's preceding slots, so no task has to
    process a whole shard. Duplicate rows get consecutive positions.
    """
    shard_row_counts = [0] * slot_map.shard_count
    offsets = []
    for shard, count in zip(
        slot_map.shard_of_slot, _aggregate_by_slot(records, slot_map, F.count("*"))
    ):
        offsets.append(shard_row_counts[shard])
        shard_row_counts[shard] += count
    slot = col("virtual_slot")
    position_in_slot = (
        row_number().over(Window.partitionBy(slot).orderBy("record_key", "doc_id")) - 1
    )
    return records.withColumn("virtual_slot", slot_map.slot()).withColumns(
        {
            "shard": get(
                collection_literal(list(slot_map.shard_of_slot), "array<int>"), slot
            ),
            "position": get(collection_literal(offsets, "array<bigint>"), slot)
            + position_in_slot,
        }
    )


def write_shards(assigned_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard`` and ``virtual_slot``, so a slot moves as one directory."""
    partition_cols = ["shard", "virtual_slot"]
    sorted_df = assigned_df.drop("group_key", "record_key").sortWithinPartitions(
        *partition_cols, "position"
    )
    sorted_df.write.partitionBy(*partition_cols).parquet(path)
