from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import queries
from daybook.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from daybook.llm.prefix_tree import SetTile
from daybook.llm.sql import NEAR_DUPLICATE_GROUPS_SQL
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    deduplicate_documents,
    create_documents_df,
    query_multiset,
)

COLUMNS = ["doc_id", "n_shingles", "component_id", "component_size", "n_links"]


def brute_force(rows, width=5, percent=80):
    docs = deduplicate_documents(rows)
    shingles = []
    for _, text in docs:
        words = text.encode().lower().split()
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingles.append({tuple(words[start : start + width]) for start in starts})
    components, degrees = list(range(len(docs))), Counter()
    for a, b in combinations(range(len(docs)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= percent * len(
            shingles[a] | shingles[b]
        ):
            degrees.update([a, b])
            low, high = sorted([components[a], components[b]])
            components = [low if label == high else label for label in components]
    return [
        (
            docs[n][0],
            len(shingles[n]),
            docs[components[n]][0],
            components.count(components[n]),
            degrees[n],
        )
        for n in range(len(docs))
    ]


def generate_near_duplicates(seed):
    """Generate skewed near-duplicate clusters, a chain of edits and texts with shared boilerplate."""
    rng, texts = Random(seed), []

    def generate_words(count):
        return [f"w{rng.randrange(10**6)}" for _ in range(count)]

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = generate_words(
                rng.randint(0, 1)
            )
        return words

    for cluster_size in [120, 30, 5, 2, 2]:
        original = generate_words(rng.randint(60, 120))
        texts += [
            apply_random_edits(original, rng.randint(0, 4)) for _ in range(cluster_size)
        ]
    for _ in range(25):
        texts.append(apply_random_edits(texts[-1], 1))
    boilerplate = generate_words(60)
    texts += [boilerplate + generate_words(rng.randint(0, 40)) for _ in range(60)]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_query_matches_sql(spark, sample_dir):
    assert collect_multiset(queries.jaccard_join(spark, sample_dir)) == query_multiset(
        sample_dir, NEAR_DUPLICATE_GROUPS_SQL
    )


def test_edge_cases_and_threshold_boundary_match_brute_force(spark):
    boundary_rows = [
        (10, "a b c d e f g h"),
        (11, "A B C D E F G H I"),
        (12, "a b c d e f g"),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        (7, LONG_TEXT + " more"),
        (8, "É"),
        (9, "é"),
    ]
    expected = brute_force(rows)
    assert (11, 5, 10, 2, 1) in expected
    assert collect_multiset(
        find_near_duplicate_groups(create_documents_df(spark, rows)), *COLUMNS
    ) == Counter(expected)


def test_tiled_blocks_count_each_edge_once(spark):
    rows = generate_near_duplicates(0)
    small_tile_settings = JoinSettings(ngram_words=3, min_percent=85, tile_sets=16)
    actual = find_near_duplicate_groups(
        create_documents_df(spark, rows), small_tile_settings
    )
    assert collect_multiset(actual, *COLUMNS) == Counter(
        brute_force(rows, width=3, percent=85)
    )


def test_skipping_connected_sets_preserves_components(spark):
    rows = generate_near_duplicates(1)
    docs = create_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs, JoinSettings(tile_sets=4))
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated, "doc_id") == Counter(
        {(row[2],) for row in brute_force(rows)}
    )


def test_merges_large_cluster_and_excludes_texts_below_threshold(spark):
    prefix = " ".join(f"w{n}" for n in range(60))
    near_duplicates = [f"{prefix} c{n}" for n in range(400)]
    borderline_texts = [
        " ".join([prefix, *(f"b{n}x{i}" for i in range(10 + n % 8))]) for n in range(40)
    ]
    rows = list(enumerate(near_duplicates + borderline_texts))
    expected = {(row[2],) for row in brute_force(rows)}
    assert 1 < len(expected) < len(borderline_texts)
    assert collect_multiset(
        drop_near_duplicates(create_documents_df(spark, rows)), "doc_id"
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()


@settings(deadline=None)
@given(
    st.lists(st.sets(st.sampled_from(range(0, 200, 25))), min_size=1),
    st.integers(1, 100),
)
def test_trie_similar_pairs_match_brute_force(token_sets, percent):
    set_ids = np.array(
        [n for n, tokens in enumerate(token_sets) for _ in tokens], np.int64
    )
    tokens = np.array(
        [token for tokens in token_sets for token in sorted(tokens)], np.int64
    )
    all_ids = np.arange(len(token_sets))
    tile = SetTile(set_ids, tokens, np.array([len(tokens) for tokens in token_sets]))
    actual = [
        (a, b)
        for a, matches in tile.similar(all_ids, all_ids, percent)
        for b in matches
    ]
    assert sorted(actual) == [
        (a, b)
        for a, left in enumerate(token_sets)
        for b, right in enumerate(token_sets)
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
