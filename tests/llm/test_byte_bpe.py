import base64
import hashlib
import os
from collections import Counter
from pathlib import Path
from random import Random

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daybook.llm import byte_bpe, queries
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    read_sample_rows,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXT_FRAGMENTS = [
    *"    \n\t\r\x0b\x1c\x85\xa0 　aé字😀7٣'.",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.standard_vocabulary()


def build_reference_encoder():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        .read_text()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
    }
    settings = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("independent", **settings).encode_ordinary


def generate_fuzz_rows():
    rng = Random(0)
    return [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))))
        for n in range(100, 5000)
    ]


def test_query_matches_tiktoken(spark, sample_dir):
    encode = build_reference_encoder()
    expected = Counter()
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        ids = encode(text)
        digests = [
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text)
        ]
        expected[doc_id, len(ids), *digests, len(text)] += 1
    assert collect_multiset(queries.bpe_round_trip(spark, sample_dir)) == expected


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(byte_bpe, "_BATCH_BYTES", 2000)
    monkeypatch.setattr(byte_bpe, "_MEMO_BYTES", 20_000)
    encode = build_reference_encoder()
    rows = [*EDGE_CASE_ROWS, *generate_fuzz_rows(), (7, "x" * 20_000)]
    encoded = byte_bpe.encode(
        create_documents_df(spark, rows), vocabulary, offsets=False
    )
    actual = encoded.select(
        "doc_id", "ids", byte_bpe.decode_text(F.col("ids"), vocabulary)
    )
    assert Counter(
        (doc_id, tuple(ids), text) for doc_id, ids, text in actual.collect()
    ) == Counter(
        (doc_id, tuple(encode(text or "")), text or "") for doc_id, text in rows
    )


def test_offsets_match_tokenizers_library(spark, vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    texts = dict(generate_fuzz_rows())
    for row in byte_bpe.encode(
        create_documents_df(spark, texts.items()), vocabulary
    ).collect():
        spans = list(zip(row.starts, row.ends, strict=True))
        assert spans == tokenizer.encode(texts[row.doc_id]).offsets


def test_decode_replaces_truncated_characters_and_unknown_ids(spark, vocabulary):
    ids = build_reference_encoder()("a😀")
    sequences = [ids, ids[:-1], [ids[0], -1, 10**6, None]]
    decoded = [
        byte_bpe.decode_text(F.lit(sequence), vocabulary) for sequence in sequences
    ]
    assert tuple(spark.range(1).select(*decoded).first()) == (
        "a😀",
        "a�",
        "a" + "�" * 3,
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=["no rows", "no text"])
def test_empty_input_produces_no_tokens(spark, vocabulary, rows):
    actual = byte_bpe.encode(create_documents_df(spark, rows), vocabulary).collect()
    assert sorted(actual) == [(doc_id, [], [], []) for doc_id, _ in rows]
