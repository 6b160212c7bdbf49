from collections import Counter
from fractions import Fraction
from itertools import cycle
from random import Random

import pytest
from pyspark.sql import functions as F

from daybook.llm import queries
from daybook.llm.mixing import assign_cyclic_weights, mix_documents, plan_mix
from tests.helpers import create_df
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    collect_multiset,
    generate_text,
    read_sample_rows,
    with_clashing_columns,
)


def create_corpus_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, "doc_id bigint, text string, source string", rows)
    )


def generate_skewed_rows():
    rng = Random(0)
    sources = ["hot"] * 30 + ["b", "b", "c", "Z", "é", "😀", "￿", "", None]
    return [
        (n, generate_text(rng, rng.randrange(40)), rng.choice(sources))
        for n in range(600)
    ]


def build_edge_case_rows():
    return [
        (*row, "wordless" if n < 3 else f"s{n % 2}")
        for n, row in enumerate(EDGE_CASE_ROWS)
    ]


def expected_targets(sizes, weights, budget):
    """Allocate the budget by weight, capping sources at three epochs and redistributing the excess."""
    targets = {
        s: Fraction(budget) * weights[s] / sum(weights.values()) for s in weights
    }
    capped = {
        source: 3 * sizes[source]
        for source in targets
        if targets[source] > 3 * sizes[source]
    }
    if not capped:
        return targets
    uncapped_weights = {
        source: weights[source] for source in weights if source not in capped
    }
    return capped | expected_targets(
        sizes, uncapped_weights, budget - sum(capped.values())
    )


def assert_exact_plan(plan, rows, weights=None, share=1):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(WORD_PATTERN.findall(text or ""))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = weights or dict(zip(sorted_sources, cycle([1, 2, 3])))
    targets = expected_targets(sizes, weights, share * sizes.total())

    plan_rows = plan.collect()
    sampled_words = Counter()
    truncated_docs = Counter()
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (doc_id, len(WORD_PATTERN.findall(text or ""))) for doc_id, text, _ in rows
    )
    for row in plan_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(float(targets.get(row.source, 0)))
        epochs = round(row.target) // max(row.source_size, 1)
        assert epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
        sampled_words[row.source] += row.taken
        truncated_docs[row.source] += row.taken % max(row.size, 1) > 0
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert max(truncated_docs.values(), default=0) <= 1


def test_query_meets_exact_word_count_targets(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "source")
    assert_exact_plan(queries.source_mix(spark, sample_dir), rows)


@pytest.mark.parametrize(
    "rows",
    [generate_skewed_rows(), build_edge_case_rows(), []],
    ids=["uneven", "odd", "empty"],
)
def test_small_sources_are_capped_at_three_epochs(spark, rows):
    docs = create_corpus_df(spark, rows)
    assert_exact_plan(plan_mix(docs, assign_cyclic_weights(docs, [1, 2, 3])), rows)


def test_custom_weights_with_budget_exceeding_available_words(spark):
    weight_rows = [
        ("hot", 0.5),
        ("hot", 0.5),
        (None, 2.0),
        ("b", 0.0),
        ("c", None),
        ("absent", 9.0),
    ]
    weights = create_df(spark, "source string, weight double", weight_rows)
    rows = generate_skewed_rows()
    plan = plan_mix(create_corpus_df(spark, rows), weights, total_share=10)
    assert_exact_plan(plan, rows, {"hot": 1, None: 2}, share=10)


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs = create_corpus_df(spark, generate_skewed_rows())
    weights = assign_cyclic_weights(docs, [1])
    baseline = collect_multiset(plan_mix(docs, weights))
    assert collect_multiset(plan_mix(docs.repartition(5), weights)) == baseline
    assert collect_multiset(plan_mix(docs, weights, seed=1)) != baseline


def test_mixed_word_counts_match_plan(spark):
    rows = generate_skewed_rows()
    docs = create_corpus_df(spark, rows + rows[:50]).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    weights = assign_cyclic_weights(docs, [1, 2, 3])
    mixed = mix_documents(docs, weights)
    word_counts = Counter()
    assert mixed.dtypes == docs.dtypes
    for row in mixed.collect():
        assert rows[row.doc_id][1].startswith(row.text) and row.n_chars == len(row.text)
        word_counts[row.doc_id] += len(WORD_PATTERN.findall(row.text))
    planned_counts = plan_mix(docs, weights).groupBy("doc_id").sum("taken")
    assert word_counts == Counter(dict(planned_counts.collect()))
