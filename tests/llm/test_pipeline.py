"""End-to-end pipeline tests on synthetic documents with injected low-quality text and duplicates."""

import hashlib
from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.helpers import create_df, stop_before_finishing
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    WORD_PATTERN,
    collect_multiset,
    generate_text,
    with_clashing_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def create_data_dir(spark, folder, rows, trusted_ids):
    document_rows = [
        (n, text, None, [None, "a", "b"][len(text or "") % 3], None) for n, text in rows
    ]
    docs = with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, document_rows))
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = create_df(
        spark,
        "doc_id bigint, quality int, toxic int",
        [(n, 1, None) for n in trusted_ids],
    )
    labels.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def clean():
    rng = Random(0)
    return [
        *[(n, generate_text(rng, 200)) for n in [*range(100, 200), None]],
        (6, LONG_TEXT),
    ]


def test_each_stage_removes_expected_rows(spark, tmp_path, clean):
    low_quality = [
        (300 + n, text.replace(" ", " | ")) for n, (_, text) in enumerate(clean[:10])
    ]
    duplicates = [(400, clean[0][1]), (401, clean[1][1].replace(" ", "\n")), clean[2]]
    near_duplicates = [(500 + n, f"{clean[3][1]} w{n}") for n in range(5)]
    rows = clean + low_quality + duplicates + near_duplicates + EDGE_CASE_ROWS[:-1]
    data_dir = create_data_dir(spark, tmp_path, rows, range(110, 170))
    output_dir = str(tmp_path / "out")

    with stop_before_finishing("source_mix"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    tokens = corpus_pipeline.run(spark, data_dir, output_dir)

    def read_stage_output(stage):
        (success_marker,) = (tmp_path / "out" / stage).glob("*/_finished")
        result = spark.read.parquet(str(success_marker.parent))
        assert (
            result.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        return collect_multiset(result, "doc_id", "text")

    assert read_stage_output("quality_rules") == Counter(
        clean + duplicates + near_duplicates
    )
    assert read_stage_output("exact_dedup") == Counter(clean + near_duplicates)
    assert read_stage_output("jaccard_join") == Counter(clean)
    mixed = list(read_stage_output("source_mix").elements())
    word_counts = [
        sum(len(WORD_PATTERN.findall(text)) for _, text in docs)
        for docs in (mixed, clean)
    ]
    assert word_counts[0] == pytest.approx(word_counts[1], abs=2)
    assert collect_multiset(tokens, "doc_id", "decoded_sha256") == Counter(
        (doc_id, hashlib.sha256(text.encode()).hexdigest()) for doc_id, text in mixed
    )


def test_retains_one_of_many_unlabelled_near_duplicates(spark, tmp_path):
    rng = Random(0)
    originals = [(n, generate_text(rng, 150)) for n in range(200)]
    # Synthetic variants of the last text, each with extra whitespace or one extra word.
    variants = [
        (n, originals[-1][1] + (f" v{n}" if n % 2 else " " * n))
        for n in range(200, 300)
    ]
    data_dir = create_data_dir(spark, tmp_path, originals + variants, range(80))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, data_dir).localCheckpoint()
    assert sorted(
        min(n, 199) for (n,) in collect_multiset(docs, "doc_id").elements()
    ) == list(range(200))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, create_data_dir(spark, tmp_path, [], [])
    ).isEmpty()
