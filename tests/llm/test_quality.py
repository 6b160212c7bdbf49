"""Tests for quality filtering. Low-quality examples are generated by corrupting synthetic text."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from daybook.llm import quality, queries
from daybook.llm.documents import select_keyed_texts
from daybook.llm.quality import fit_quality_model, evaluate_quality, filter_by_quality
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    collect_multiset,
    create_documents_df,
    get_physical_plan,
    generate_text,
    read_sample_rows,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def expected_metrics(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + i for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for i in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_query_matches_brute_force(spark, sample_dir, capsys):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    actual = queries.quality_verdicts(spark, sample_dir)
    assert collect_multiset(actual, "doc_id", *METRIC_COLUMNS) == Counter(
        expected_metrics(*row) for row in rows
    )
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(actual, capsys))


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    docs, labels = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(
        docs, queries.trusted_ids(spark, sample_dir).filter("doc_id % 2 = 0")
    )
    held_out = evaluate_quality(docs, model).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    confusion_matrix = collect_multiset(
        held_out.filter("not base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.25 * confusion_matrix[0, False]


def test_edge_cases_without_trusted_documents(spark):
    ngram = "a b c d e "
    boundary_rows = [
        (n, ngram + " ".join(map(str, range(n))) + " " + ngram) for n in (39, 40)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        (7, "a " * 6),
        (8, "<x>\n\n<x>\n \n \n<x>\r\n<x>"),
    ]
    docs = create_documents_df(spark, rows)
    actual = evaluate_quality(docs, fit_quality_model(docs, docs.limit(0)))
    expected = [expected_metrics(*row) for row in rows]
    assert collect_multiset(
        actual, "doc_id", *METRIC_COLUMNS, "kept", "score"
    ) == Counter((*row, not row[-1], 0.0) for row in expected)


def test_score_is_mean_log_ratio(spark):
    docs = create_documents_df(spark, [(1, "a b"), (2, "a #")])
    model = fit_quality_model(
        docs, create_documents_df(spark, [(1, ""), (1, ""), (None, ""), (9, "")])
    )
    # Half of all n-grams are trusted. "a" occurs in both texts; every other n-gram occurs in only one.
    assert dict(
        evaluate_quality(docs, model).select("doc_id", "score").collect()
    ) == pytest.approx(
        {1: 3 / 4 * math.log(4 / 3.5), 2: 3 / 4 * math.log(3 / 3.5)}, abs=1e-3
    )


def test_drops_low_quality_text_that_passes_base_rules(spark):
    rng = Random(0)
    rows = [
        (n, generate_text(rng, 150).replace(" ", " | " if n >= 180 else " "))
        for n in range(200)
    ]
    docs = create_documents_df(spark, rows)
    filtered = filter_by_quality(
        docs, fit_quality_model(docs, docs.limit(150), max_trusted=60)
    )
    assert filtered.columns == docs.columns
    assert collect_multiset(filtered, "doc_id", "text") == Counter(rows[:180])


def test_retains_high_quality_text_with_many_duplicates(spark):
    rng = Random(0)
    rows = [(n, generate_text(rng, 150)) for n in range(200)]
    docs = create_documents_df(
        spark, rows + [(n, rows[-1][1]) for n in range(200, 300)]
    )
    assert (
        filter_by_quality(docs, fit_quality_model(docs, docs.limit(80))).count() == 300
    )


@pytest.mark.parametrize("length", [10, 40, 150])
@pytest.mark.parametrize("original_id", [0, 999], ids=["trusted", "unlabelled"])
def test_retains_high_quality_text_with_many_near_duplicates(
    spark, length, original_id
):
    rng = Random(0)
    rows = [
        (n, generate_text(rng, length if n == original_id else 150))
        for n in range(1000)
    ]
    # Synthetic variants make up a third of the rows. Each adds whitespace, replaces a word or inserts one.
    for n in range(1000, 1500):
        words = rows[original_id][1].split()
        position = rng.randrange(length)
        words[position] = [
            words[position] + " " * (n - 999),
            f"v{n}",
            f"{words[position]} v{n}",
        ][n % 3]
        rows.append((n, " ".join(words)))
    docs = create_documents_df(spark, rows).localCheckpoint()
    model = fit_quality_model(docs, docs.filter("doc_id < 400"))
    assert filter_by_quality(docs, model).count() == 1500


@pytest.mark.parametrize("trusted_copies", [[0], [22], [21, 22]])
def test_text_counts_once_as_trusted_if_any_duplicate_is_trusted(spark, trusted_copies):
    def fit_log_ratios(rows, trusted_ids):
        trusted = create_documents_df(
            spark, [(n, "") for n in [*range(1, 10), *trusted_ids]]
        )
        return fit_quality_model(create_documents_df(spark, rows), trusted).log_ratios

    rng = Random(0)
    rows = [(n, generate_text(rng, 150)) for n in range(20)]
    duplicates = [(n, rows[0][1]) for n in (21, 22, 22)]
    ratio_pairs = zip(
        fit_log_ratios(rows + duplicates, trusted_copies),
        fit_log_ratios(rows, [0]),
        strict=True,
    )
    assert sum(actual != expected for actual, expected in ratio_pairs) == 0


def test_unique_texts_are_counted_without_shuffle(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = session.range(300).selectExpr(
        "id AS doc_id", "repeat(concat(id, ' '), 2000) AS text"
    )
    texts = select_keyed_texts(docs).withColumn("trusted", F.lit(True))
    duplicates = texts.filter("document.doc_id < 2")
    duplicates = duplicates.selectExpr("document", "2 AS copies", "2 AS trusted_copies")
    counts = quality._compute_weighted_counts(texts, duplicates, 4)
    assert sum(row.raw for row in counts.collect()) == 299 * 2 * 2000
    counts.explain("formatted")
    size_units = re.findall(
        r"ShuffleQueryStage.*sizeInBytes=\S+ (\w+)", capsys.readouterr().out
    )
    assert size_units and set(size_units) <= {"B", "KiB"}


def test_bitmap_collisions_do_not_change_model(spark, monkeypatch):
    rng = Random(0)
    texts = [generate_text(rng, 40) for _ in range(100)]
    docs = create_documents_df(spark, list(enumerate(texts + texts[:30])))
    baseline = fit_quality_model(docs, docs.filter("doc_id < 50"))
    monkeypatch.setattr(quality, "_BITMAP_WORDS", 1)
    assert fit_quality_model(docs, docs.filter("doc_id < 50")) == baseline


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert evaluate_quality(docs, fit_quality_model(docs, docs)).isEmpty()
