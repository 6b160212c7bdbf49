import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from daybook.llm import queries
from daybook.llm.sharding import assign_shards, load_slot_map, rebalance, write_shards
from tests.helpers import stop_before_finishing
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    get_physical_plan,
    read_sample_rows,
)


def create_numbered_documents_df(spark, text_col):
    return spark.range(6000).select(F.col("id").alias("doc_id"), text_col.alias("text"))


def build_varied_text_column():
    return F.repeat(
        (F.col("id") % 5000).cast("string"), (F.col("id") % 50).cast("int") + 1
    )


def collect_shard_assignments(docs, slot_map):
    size_col = F.octet_length("text").alias("size")
    return (
        assign_shards(docs, slot_map, "doc_id", size_col)
        .select("row.*", "shard")
        .collect()
    )


def assert_balanced(rows, n_shards):
    shard_sizes = Counter()
    for row in rows:
        shard_sizes[row.shard] += row.size + 1
    assert sorted(shard_sizes) == list(range(n_shards))
    assert max(shard_sizes.values()) <= 1.02 * min(shard_sizes.values())


def assert_contiguous_positions(assignments):
    positions_by_shard = defaultdict(list)
    for shard, position in assignments:
        positions_by_shard[shard].append(position)
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_shard.values()
    )


def test_query_balances_bytes_and_colocates_duplicates(spark, sample_dir, capsys):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    layout = queries.shard_layout(spark, sample_dir)
    rows = layout.collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in texts.items()
    )
    assert_balanced(rows, 8)
    assert_contiguous_positions((row.shard, row.slot) for row in rows)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert not re.search("Python|Arrow|ExistingRDD", get_physical_plan(layout, capsys))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_assigns_shard_and_position_to_every_edge_case_row(spark, tmp_path, rows):
    docs = create_documents_df(spark, rows)
    assignments = assign_shards(docs, rebalance(docs, str(tmp_path), 3))
    assert collect_multiset(assignments, "row.*") == collect_multiset(docs)
    assert_contiguous_positions(assignments.select("shard", "position").collect())


def test_oversized_duplicate_group_is_split_across_shards(spark, tmp_path):
    text_col = F.when(F.col("id") % 3 == 0, "copy" * 25).otherwise(
        build_varied_text_column()
    )
    docs = create_numbered_documents_df(spark, text_col)
    slot_map = rebalance(docs, str(tmp_path), 8)
    assert len(slot_map.split) == 1
    assert_balanced(collect_shard_assignments(docs, slot_map), 8)


def test_adding_shard_limits_data_movement_and_retains_previous_version(
    spark, tmp_path
):
    docs = create_numbered_documents_df(spark, build_varied_text_column())
    map_dir = str(tmp_path / "maps")
    old_map = rebalance(docs, map_dir, 8)
    assert rebalance(docs, map_dir, 8) == old_map
    with stop_before_finishing("maps"):
        rebalance(docs, map_dir, 9)
    assert load_slot_map(spark, map_dir) == old_map

    new_map = rebalance(docs, map_dir, 9)
    before = collect_shard_assignments(docs, old_map)
    after = collect_shard_assignments(docs, new_map)
    assert_balanced(after, 9)
    moved_bytes = sum(row.size for row in set(after) - set(before))
    assert moved_bytes <= 1.05 * sum(row.size for row in after) / 9
    assert (load_slot_map(spark, map_dir, 1), load_slot_map(spark, map_dir)) == (
        old_map,
        new_map,
    )
    assert_balanced(collect_shard_assignments(docs, rebalance(docs, map_dir, 2)), 2)


def test_written_shards_match_slot_map(spark, tmp_path):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    slot_map = rebalance(docs, str(tmp_path / "maps"), 3)
    write_shards(docs, slot_map, str(tmp_path / "shards"))
    actual = collect_multiset(
        spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text", "shard"
    )
    assert actual == collect_multiset(
        assign_shards(docs, slot_map), "row.doc_id", "row.text", "shard"
    )


def test_rebalance_rejects_fewer_slots_than_shards(spark, tmp_path):
    with pytest.raises(ValueError, match="cannot deal"):
        rebalance(create_documents_df(spark, []), str(tmp_path), 5, slots=4)
