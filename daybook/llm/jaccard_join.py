"""Near-duplicate grouping via an exact, trie-based Jaccard self-join of word n-gram sets.

1. Collapse documents with equal sets into one equivalence class, so duplicates add no more work.
2. Prune sets that have too many unique n-grams to be similar to any other set.
3. Count the remaining sets' n-grams and order them globally, rarest first. Similar sets share one
   of their first few n-grams, so this prefix determines which blocks a set is compared in.
   Boilerplate sorts last and generates no candidate pairs.
4. Split large blocks into tiles of bounded size, and join each tile using a trie.
5. Emit link counts and spanning edges per tile, never all pairs. Group by connected components.

No step drops a link. N-grams are compared by 64-bit hashes, so a count is wrong only if two n-grams
from the same pair of documents collide.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.columns import index_range, hash128
from daybook.llm.documents import (
    filter_documents_by_key,
    select_keyed_texts,
    get_shuffle_partitions,
)
from daybook.llm.ngram_sets import with_ngram_sets
from daybook.llm.prefix_tree import SetTile, build_bit_matrix
from daybook.operators.components import find_connected_components
from daybook.operators.keyed import join_summary
from daybook.session import materialize, step_tables

_Materializer = Callable[[DataFrame], DataFrame]

# Broadcast up to this many text hashes (16 MB) to avoid shuffling non-candidate texts.
_MAX_BROADCAST_HASHES = 2_000_000
# Work is quadratic in block size. To spread it across tasks, a block is split into up to this
# many small parts before the parts grow to their full size.
_EARLY_PARTS, _SMALL_PART_SETS = 24, 64
# The same limits for adjacent-part tiling, where the part count is per shuffle partition.
_EARLY_CHAIN_PARTS, _SMALL_CHAIN_PART_SETS = 2, 16


@dataclass(frozen=True)
class JoinSettings:
    """Similarity criteria and limits on the average size of one side of a tile."""

    ngram_words: int = 5
    min_percent: int = 80
    tile_sets: int = 1024
    tile_tokens: int = 250_000

    def __post_init__(self):
        if not 0 < self.min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")

    def slack(self, size: Column) -> Column:
        """Return how many of a set's n-grams can be missing from a similar set."""
        return F.floor(size * (100 - self.min_percent) / 100)


def find_near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings(), count_links: bool = True
) -> DataFrame:
    """Link documents with similar n-gram sets and group them into connected components.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text too short for an
    n-gram uses all its words as a single n-gram. Null, empty and blank texts have an empty set and
    are never linked. The `min_percent` threshold is inclusive. Rows with the same ID and text count
    as one document.

    Returns one row per document: its `document` key, `doc_id`, `n_shingles` (the size of its set),
    `component_id` (the smallest ID in its group, nulls last), `component_size`, `kept`
    (true for the first document of each group) and, if `count_links` is set, `n_links`.

    Counting links requires comparing every pair of distinct texts in a near-duplicate group.
    Without it, sets already known to be connected are not compared, so the work for such a group
    is linear in its size. The groups are the same either way.
    """
    texts = select_keyed_texts(docs)
    with step_tables(docs.sparkSession) as store:
        profiles = store(_build_set_profiles(texts, settings))
        members = store(profiles.select("document", "digest", "size").distinct())
        classes = store(_build_equivalence_classes(members, profiles, settings))
        candidate_sets = store(_build_candidate_sets(texts, classes, settings))
        ordered_sets = store(
            _order_tokens_by_frequency(candidate_sets, classes, settings)
        )
        matches = _join_blocks(ordered_sets, settings, count_links, store)
        groups = materialize(_summarize_groups(members, classes, matches, store))
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the first document per group from `find_near_duplicate_groups`, with all columns."""
    return filter_documents_by_key(
        docs,
        find_near_duplicate_groups(docs, settings, count_links=False).filter("kept"),
    )


def _build_set_profiles(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    """Compute each set's `digest`, `size` and `witnesses` (a hash-based sample of its tokens).

    The expected sample size is about 1.5 times the slack, so the sample usually exceeds the slack.
    """
    sample_percent = 1.5 * (100 - settings.min_percent) + 1
    return with_ngram_sets(texts, settings.ngram_words).select(
        "document",
        hash128(F.col("tokens")).alias("digest"),
        F.size("tokens").cast("long").alias("size"),
        F.filter("tokens", lambda token: F.pmod(token, 100) < sample_percent).alias(
            "witnesses"
        ),
    )


def _build_equivalence_classes(
    members: DataFrame, profiles: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Assign a `node` ID to each distinct non-empty set and flag join candidates as `suspect`.

    All sets sample the same hash values, so a sampled token with one owner is unique to that set.
    A set with more unique tokens than its slack cannot be similar to any other set.
    """
    unique_token_counts = (
        profiles.select(
            F.col("digest.high").alias("owner"), F.explode("witnesses").alias("token")
        )
        .groupBy("token")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter("owner = last_owner")
        .groupBy("owner")
        .agg(F.count("*").alias("private"))
    )
    # `owner` is half a digest, to keep the shuffle small. Sets that collide on it cannot be pruned.
    has_collision = F.count("*").over(Window.partitionBy("owner")) > 1
    is_within_slack = F.coalesce("private", F.lit(0)) <= settings.slack(F.col("size"))
    return (
        members.filter("size > 0")
        .groupBy("digest", "size")
        .agg(F.min("document").alias("first"), F.count("*").alias("copies"))
        .withColumn("owner", F.col("digest.high"))
        .join(unique_token_counts, "owner", "left")
        .withColumn("suspect", has_collision | is_within_slack)
        .withColumn("node", F.monotonically_increasing_id())
        .drop("owner", "private")
    )


def _build_candidate_sets(
    texts: DataFrame, classes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Recompute the full n-gram set of each candidate class from one of its texts."""
    candidates = classes.filter("suspect").select(
        F.col("first").alias("document"), "node"
    )
    if candidates.count() <= _MAX_BROADCAST_HASHES:
        text_hashes = F.broadcast(
            candidates.select(F.col("document.version").alias("wanted"))
        )
        texts = texts.join(
            text_hashes, F.col("document.version") == F.col("wanted"), "left_semi"
        )
    candidate_texts = texts.dropDuplicates(["document"]).join(candidates, "document")
    return with_ngram_sets(candidate_texts.select("node", "text"), settings.ngram_words)


def _order_tokens_by_frequency(
    candidate_sets: DataFrame, classes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return each set's shared `tokens` (rarest first), their `frequencies` and its `blocks`.

    A token's blocking key is the lowest node ID that contains it. Near duplicates share most of
    their tokens, so they are paired in a few blocks instead of once per token.
    """
    postings = candidate_sets.select("node", F.explode("tokens").alias("token"))
    shared_tokens = (
        postings.groupBy("token")
        .agg(F.count("*").alias("frequency"), F.min("node").alias("block"))
        .filter("frequency > 1")
    )
    num_unique_tokens = F.col("size") - F.size("entries")
    prefix_length = (settings.slack(F.col("size")) + 1 - num_unique_tokens).cast("int")
    return (
        join_summary(postings, shared_tokens, ["token"])
        .repartition("node")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("frequency", "token", "block"))).alias(
                "entries"
            )
        )
        .join(classes.filter("suspect"), "node")
        .filter(prefix_length > 0)
        .select(
            "node",
            "size",
            "copies",
            F.col("entries.token").alias("tokens"),
            F.col("entries.frequency").alias("frequencies"),
            F.array_distinct(F.slice("entries.block", 1, prefix_length)).alias(
                "blocks"
            ),
        )
    )


def _join_blocks(
    ordered_sets: DataFrame,
    settings: JoinSettings,
    count_links: bool,
    store: _Materializer,
) -> DataFrame:
    """Self-join each block, returning `node`, a connected `root` and a partial `links` count."""
    assignments = store(_assign_blocks(ordered_sets))
    initial_assignments = assignments.withColumn("settled", F.lit(False))
    if count_links:
        return store(
            _join_tiles(
                _build_all_pairs_tiles(initial_assignments, settings),
                ordered_sets,
                settings,
            )
        )

    tiles = store(_build_adjacent_tiles(initial_assignments, settings))
    matches = store(_join_tiles(tiles, ordered_sets, settings))
    pending_blocks = tiles.filter("high_part > 1").select("block").distinct()
    if pending_blocks.isEmpty():
        return matches
    assignments = _mark_largest_component(
        join_summary(assignments, pending_blocks, ["block"]), matches, store
    )
    tiles = _build_all_pairs_tiles(assignments, settings)
    return matches.unionByName(store(_join_tiles(tiles, ordered_sets, settings)))


def _assign_blocks(ordered_sets: DataFrame) -> DataFrame:
    """Return one row for each set and each block it must be compared in.

    A pair belongs to the lowest block its sets share. Blocks whose members all have the same lower
    block therefore own no pairs and are skipped, as are blocks with a single member.
    """
    assignments = ordered_sets.select(
        "node",
        "size",
        F.array_min("blocks").alias("lowest"),
        F.explode("blocks").alias("block"),
    )
    owns_pairs = (F.min("lowest") != F.max("lowest")) | (
        F.min("lowest") == F.col("block")
    )
    block_flags = assignments.groupBy("block").agg(
        ((F.count("*") > 1) & owns_pairs).alias("needed")
    )
    return join_summary(assignments, block_flags.filter("needed"), ["block"]).select(
        "block", "node", "size"
    )


def _mark_largest_component(
    assignments: DataFrame, matches: DataFrame, store: _Materializer
) -> DataFrame:
    """Flag the members of each block's largest connected component as `settled`."""
    components = find_connected_components(
        assignments.select("node").distinct(), _to_edges(matches)
    )
    assignments = store(assignments.join(components.select("node", "group"), "node"))
    largest_components = (
        assignments.groupBy("block", "group")
        .count()
        .groupBy("block")
        .agg(F.max(F.struct("count", "group"))["group"].alias("largest"))
    )
    is_settled = (F.col("group") == F.col("largest")).alias("settled")
    return store(
        join_summary(assignments, largest_components, ["block"]).select(
            "block", "node", "size", is_settled
        )
    )


def _build_all_pairs_tiles(assignments: DataFrame, settings: JoinSettings) -> DataFrame:
    """Build a tile for every pair of parts, unless both are `settled` (already connected)."""

    def min_parts(num_sets: Column) -> Column:
        return F.least(num_sets / _SMALL_PART_SETS, F.lit(_EARLY_PARTS))

    all_parts = F.sequence(-F.col("settled_parts"), F.col("open_parts") - 1)
    partner_parts = F.when(
        F.col("settled"), index_range(F.col("open_parts"))
    ).otherwise(all_parts)
    return _assign_tiles(assignments, settings, min_parts, partner_parts)


def _build_adjacent_tiles(assignments: DataFrame, settings: JoinSettings) -> DataFrame:
    """Pair each part with itself and its neighbors, which connects most of a near-duplicate group.

    Two parts cover every pair, so small blocks are not split further. Each set goes to at most
    three tiles regardless of the part count, so larger blocks are split finely to use every task.
    """
    max_parts = _EARLY_CHAIN_PARTS * get_shuffle_partitions(assignments)

    def min_parts(num_sets: Column) -> Column:
        coarse = num_sets / _SMALL_PART_SETS
        fine = num_sets / _SMALL_CHAIN_PART_SETS
        return F.when(coarse <= 2, coarse).otherwise(
            F.least(fine, F.lit(max(max_parts, _EARLY_PARTS)))
        )

    part = F.col("part")
    last_part = F.col("open_parts") - 1
    adjacent_parts = F.sequence(
        F.greatest(part - 1, F.lit(0)), F.least(part + 1, last_part)
    )
    return _assign_tiles(assignments, settings, min_parts, adjacent_parts)


def _assign_tiles(
    assignments: DataFrame,
    settings: JoinSettings,
    min_parts: Callable[[Column], Column],
    partner_parts: Column,
) -> DataFrame:
    """Hash-partition each block's members into parts and replicate them to a tile per partner part.

    Unsettled members use parts from 0 upwards, and settled members from -1 downwards. The part
    count is `min_parts(num_sets)`, increased as needed to meet the tile size limits.
    """

    def count_parts(condition: Column) -> Column:
        num_sets = F.count_if(condition)
        num_tokens = F.sum(F.when(condition, F.col("size")))
        lower_bound = min_parts(num_sets)
        num_parts = F.ceil(
            F.greatest(
                lower_bound,
                num_sets / settings.tile_sets,
                num_tokens / settings.tile_tokens,
            )
        )
        return F.least(num_parts, num_sets).cast("int")

    is_settled = F.col("settled")
    part_counts = assignments.groupBy("block").agg(
        count_parts(~is_settled).alias("open_parts"),
        count_parts(is_settled).alias("settled_parts"),
    )
    node_hash = F.xxhash64("node")
    part = F.when(is_settled, -1 - F.pmod(node_hash, "settled_parts")).otherwise(
        F.pmod(node_hash, "open_parts")
    )
    return (
        join_summary(assignments, part_counts, ["block"])
        .withColumn("part", part.cast("int"))
        .select("block", "node", "part", F.explode(partner_parts).alias("partner"))
        .withColumn("low_part", F.least("part", "partner"))
        .withColumn("high_part", F.greatest("part", "partner"))
        .drop("partner")
    )


def _join_tiles(
    tiles: DataFrame, ordered_sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    min_percent = settings.min_percent
    return (
        tiles.join(ordered_sets, "node")
        .groupBy("block", "low_part", "high_part")
        .applyInArrow(
            lambda tile: _join_tile(tile, min_percent),
            "node long, root long, links long",
        )
    )


def _join_tile(tile: pa.Table, min_percent: int) -> pa.Table:
    """Build a trie from the sets in the tile's low part and probe it with the high part's sets."""
    nodes, doc_counts, parts = (
        tile[name].to_numpy() for name in ("node", "copies", "part")
    )
    block, low_part, high_part = (
        tile[name][0].as_py() for name in ("block", "low_part", "high_part")
    )
    build_rows = np.flatnonzero(parts == low_part)
    probe_rows = np.flatnonzero(parts == high_part)

    row_indices, blocks = _flatten(tile["blocks"])
    is_lower = blocks < block
    lower_blocks = build_bit_matrix(
        row_indices[is_lower], np.unique_inverse(blocks[is_lower])[1], len(nodes)
    )
    probe_rows = probe_rows[
        ~(
            lower_blocks[probe_rows] & np.bitwise_and.reduce(lower_blocks[build_rows])
        ).any(axis=1)
    ]

    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    for probe_row, matches in _encode_tokens(tile).similar(
        build_rows, probe_rows, min_percent
    ):
        matches = matches[
            ~(lower_blocks[matches] & lower_blocks[probe_row]).any(axis=1)
        ]
        if low_part == high_part:
            matches = matches[matches > probe_row]
        link_counts[probe_row] += doc_counts[matches].sum()
        link_counts[matches] += doc_counts[probe_row]
        other_roots = roots[matches][roots[matches] != roots[probe_row]]
        if len(other_roots):
            roots_to_merge = np.append(other_roots, roots[probe_row])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"node": nodes, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _encode_tokens(tile: pa.Table) -> SetTile:
    """Assign dense IDs to tokens that occur more than once in a tile, preserving global order."""
    row_indices, tokens = _flatten(tile["tokens"])
    _, frequencies = _flatten(tile["frequencies"])
    _, first_indices, inverse_indices, counts = np.unique_all(tokens)
    repeated = np.flatnonzero(counts > 1)
    sort_order = np.lexsort(
        (tokens[first_indices[repeated]], frequencies[first_indices[repeated]])
    )
    id_lookup = np.full(len(counts), -1)
    id_lookup[repeated[sort_order]] = np.arange(len(repeated))
    token_ids = id_lookup[inverse_indices]
    return SetTile(
        row_indices[token_ids >= 0], token_ids[token_ids >= 0], tile["size"].to_numpy()
    )


def _flatten(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    combined = lists.combine_chunks()
    return combined.value_parent_indices().to_numpy(), combined.flatten().to_numpy()


def _to_edges(matches: DataFrame) -> DataFrame:
    return matches.select(F.col("node").alias("a"), F.col("root").alias("b"))


def _summarize_groups(
    members: DataFrame, classes: DataFrame, matches: DataFrame, store: _Materializer
) -> DataFrame:
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = find_connected_components(
        classes.select("node"), _to_edges(matches)
    ).select("node", "group")
    classes = store(classes.join(components, "node").join(link_counts, "node", "left"))
    component_stats = classes.groupBy("group").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("documents")
    )
    stats_by_digest = join_summary(classes, component_stats, ["group"]).drop("size")
    representative = F.coalesce("leader", "document")
    return join_summary(members, stats_by_digest, ["digest"], "left").select(
        "document",
        "document.doc_id",
        F.col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        F.coalesce("documents", F.lit(1)).alias("component_size"),
        (representative == F.col("document")).alias("kept"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
    )
