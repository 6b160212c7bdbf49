"""Size-balanced sharding based on a fixed number of virtual slots.

A record's slot is a hash of its text, so identical texts share a shard. A small persisted map
assigns each slot to a shard. Rebalancing measures the bytes per slot, minimises data movement and
saves the updated map as a new version; earlier versions stay readable.

Records are processed with DataFrame operations only. The map and the load statistics have one
entry per slot, regardless of corpus size.
"""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.columns import array_literal, bind_once, text_or_empty
from daybook.sources.files import Folder

_SLOT_MAP_SCHEMA = "slot int, shard int, split boolean, shards int"
# Slots with fewer records are never split, because hashing cannot distribute them evenly.
_MIN_SPLIT_RECORDS = 64
# Total sub-partitions (lanes) used to compute positions, so that no task numbers a whole shard.
_LANES = 2**15


@dataclass(frozen=True)
class SlotMap:
    """A versioned mapping from virtual slots to shards.

    A `split` slot contains a group of duplicates too large for one shard. Its records are salted
    with their ids to distribute them across all slots.
    """

    version: int
    shards: int
    shard_of: tuple[int, ...]
    split: frozenset[int] = frozenset()

    def slot(self) -> Column:
        """Return an expression for a row's virtual slot."""
        slots = len(self.shard_of)

        def hash_to_slot(text_hash: Column) -> Column:
            base_slot = F.pmod(text_hash, slots)
            salted_slot = F.pmod(F.xxhash64(text_hash, "doc_id"), slots)
            return (
                F.when(base_slot.isin(sorted(self.split)), salted_slot)
                .otherwise(base_slot)
                .cast("int")
            )

        return bind_once(F.xxhash64(text_or_empty()), hash_to_slot)

    def shard(self, slot: Column) -> Column:
        """Return an expression for the shard assigned to `slot`."""
        return F.get(array_literal(self.shard_of, "int"), slot)


class _SlotLoad(NamedTuple):
    slot: int
    size: int
    records: int


def record_size() -> Column:
    """Return the record size in bytes: the UTF-8 text length (0 if null) plus a separator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def rebalance(
    docs: DataFrame,
    folder: str,
    num_shards: int,
    slots: int = 4096,
    tolerance: float = 0.01,
) -> SlotMap:
    """Rebalance the latest map in `folder` for `docs` and `num_shards`, and save a new version.

    The first call creates a map with `slots` slots, and that count never changes. A map whose
    shards are all within `tolerance` of the mean size is returned unchanged. For empty input,
    slots are assigned round-robin. Duplicates with the same id are indistinguishable and stay in
    one shard regardless of their number.
    """
    spark = docs.sparkSession
    stored_map = load_slot_map(spark, folder)
    current_map = stored_map or SlotMap(
        0, num_shards, tuple(slot % max(num_shards, 1) for slot in range(slots))
    )
    if not 0 < num_shards <= len(current_map.shard_of):
        raise ValueError(
            f"cannot deal {len(current_map.shard_of)} slots to {num_shards} shards"
        )

    loads = _measure_slot_loads(docs, current_map)
    if (
        stored_map
        and stored_map.shards == num_shards
        and _is_balanced(stored_map, loads, tolerance)
    ):
        return stored_map
    updated_map, oversized_slots = _reassign_slots(
        current_map, loads, num_shards, tolerance
    )
    if oversized_slots - current_map.split:
        current_map = replace(current_map, split=current_map.split | oversized_slots)
        updated_map, _ = _reassign_slots(
            current_map, _measure_slot_loads(docs, current_map), num_shards, tolerance
        )
    return (
        stored_map
        if updated_map == stored_map
        else _save_slot_map(spark, folder, updated_map)
    )


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Load a slot map version. Defaults to the latest committed one, or None if none exists."""
    if version is None:
        marker_paths = Folder(spark, folder).matches("version=*/_finished")
        if not marker_paths:
            return None
        version = max(_parse_version(path.split("/")[-2]) for path in marker_paths)
    entries = sorted(
        spark.read.schema(_SLOT_MAP_SCHEMA)
        .parquet(f"{folder}/version={version}")
        .collect()
    )
    split_slots = frozenset(entry.slot for entry in entries if entry.split)
    return SlotMap(
        version, entries[0].shards, tuple(entry.shard for entry in entries), split_slots
    )


def assign_shards(
    docs: DataFrame, slot_map: SlotMap, *passthrough_cols: Column | str
) -> DataFrame:
    """Assign each row, including duplicates, a `virtual_slot`, `shard` and `position` in the shard.

    Positions are consecutive from 0, in a pseudorandom order that depends only on ids and texts.
    `passthrough_cols` (all columns by default) are returned in the struct `row`.

    Null and empty texts are treated as equal, and rows with the same id and text get adjacent
    positions. Texts are hashed without truncation, and empty input produces empty output.
    """
    assigned_df = docs.select(
        F.struct(*(passthrough_cols or ["*"])).alias("row"),
        slot_map.slot().alias("virtual_slot"),
        F.xxhash64("doc_id", text_or_empty()).alias("draw"),
    ).withColumns(
        {
            "shard": slot_map.shard(F.col("virtual_slot")),
            "lane": F.pmod("draw", max(_LANES // slot_map.shards, 1)),
        }
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    lane_offsets = (
        assigned_df.groupBy("shard", "lane")
        .count()
        .withColumn("offset", running_count - F.col("count"))
    )
    lane_row_number = F.row_number().over(
        Window.partitionBy("shard", "lane").orderBy("draw")
    )
    return assigned_df.join(lane_offsets, ["shard", "lane"], "left").select(
        "row",
        "virtual_slot",
        "shard",
        (F.col("offset") + lane_row_number - 1).alias("position"),
    )


def write_shards(docs: DataFrame, slot_map: SlotMap, folder: str) -> None:
    """Write all rows as Parquet files under `folder/shard=N`, sorted by slot within each file.

    The columns `shard` and `virtual_slot` replace any input columns of those names.
    """
    (
        docs.withColumn("virtual_slot", slot_map.slot())
        .withColumn("shard", slot_map.shard(F.col("virtual_slot")))
        .hint("rebalance", "shard")
        .sortWithinPartitions("shard", "virtual_slot")
        .write.partitionBy("shard")
        .parquet(folder)
    )


def _measure_slot_loads(docs: DataFrame, slot_map: SlotMap) -> list[_SlotLoad]:
    """Return the byte size and record count of each non-empty slot, largest first."""
    totals = docs.groupBy(slot_map.slot()).agg(F.sum(record_size()), F.count("*"))
    return sorted(
        (_SlotLoad(*row) for row in totals.collect()), key=lambda x: (-x.size, x.slot)
    )


def _is_balanced(slot_map: SlotMap, loads: list[_SlotLoad], tolerance: float) -> bool:
    shard_sizes = [0] * slot_map.shards
    for load in loads:
        shard_sizes[slot_map.shard_of[load.slot]] += load.size
    target_size = sum(shard_sizes) / slot_map.shards
    return all(
        abs(size - target_size) <= tolerance * target_size for size in shard_sizes
    )


def _reassign_slots(
    slot_map: SlotMap, loads: list[_SlotLoad], num_shards: int, tolerance: float
) -> tuple[SlotMap, frozenset[int]]:
    """Keep each slot in its current shard if it fits, otherwise move it to the least-loaded shard.

    Also returns the slots that overflow even that shard and have enough records to split.
    """
    target_size = sum(load.size for load in loads) / num_shards
    previous_assignments = enumerate(slot_map.shard_of)
    shard_of = [
        shard if shard < num_shards else slot % num_shards
        for slot, shard in previous_assignments
    ]
    shard_sizes = [0] * num_shards
    oversized_slots = set()
    for slot, size, record_count in loads:
        if shard_sizes[shard_of[slot]] + size > target_size:
            shard_of[slot] = min(
                [shard_of[slot], *range(num_shards)], key=shard_sizes.__getitem__
            )
        shard_sizes[shard_of[slot]] += size
        if (
            shard_sizes[shard_of[slot]] > (1 + tolerance) * target_size
            and record_count >= _MIN_SPLIT_RECORDS
        ):
            oversized_slots.add(slot)
    return replace(slot_map, shards=num_shards, shard_of=tuple(shard_of)), frozenset(
        oversized_slots
    )


def _save_slot_map(spark: SparkSession, folder: str, slot_map: SlotMap) -> SlotMap:
    """Save the map as the next version, skipping version numbers used by incomplete writes."""
    version_dirs = [
        name for name in Folder(spark, folder).names() if name.startswith("version=")
    ]
    version = max(map(_parse_version, version_dirs), default=0) + 1
    entries = [
        {
            "slot": slot,
            "shard": shard,
            "split": slot in slot_map.split,
            "shards": slot_map.shards,
        }
        for slot, shard in enumerate(slot_map.shard_of)
    ]
    path = f"{folder}/version={version}"
    single_row_df = spark.range(0, 1, numPartitions=1)
    single_row_df.select(
        F.inline(array_literal(entries, f"struct<{_SLOT_MAP_SCHEMA}>"))
    ).write.parquet(path)
    Folder(spark, path).add_marker("_finished")
    return replace(slot_map, version=version)


def _parse_version(name: str) -> int:
    return int(name.removeprefix("version="))
