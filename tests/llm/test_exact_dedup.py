import hashlib
import re
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from daybook.llm import queries
from daybook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from daybook.llm.sql import EXACT_DUPLICATE_GROUPS_SQL
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    deduplicate_documents,
    create_documents_df,
    query_multiset,
)


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in deduplicate_documents(rows):
        groups[re.sub("[ \t-\r]", "", text)].append((doc_id, text))
    expected = Counter()
    for normalized_text, members in groups.items():
        canonical = max(members, key=lambda member: len(member[1]))
        digest = hashlib.sha256(normalized_text.encode()).hexdigest()
        expected.update(
            (m[0], canonical[0], len(members), m == canonical, digest) for m in members
        )
    return expected


def test_query_matches_sql(spark, sample_dir):
    assert collect_multiset(queries.exact_dedup(spark, sample_dir)) == query_multiset(
        sample_dir, EXACT_DUPLICATE_GROUPS_SQL
    )


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (7, LONG_TEXT + " "), (8, LONG_TEXT + "!")], []],
    ids=["odd", "empty"],
)
def test_edge_cases_and_empty_input_match_brute_force(spark, rows):
    actual = find_exact_duplicates(create_documents_df(spark, rows), block_bytes=2**16)
    assert collect_multiset(actual.drop("document")) == brute_force(rows)


def test_distinguishes_texts_sharing_most_blocks(spark):
    """Use two letters and two-byte blocks so blocks repeat often and texts are prefixes of others."""
    rng = Random(0)
    rows = [(n, "".join(rng.choices("aé ", k=rng.randrange(9)))) for n in range(3000)]
    actual = find_exact_duplicates(create_documents_df(spark, rows), block_bytes=2)
    assert collect_multiset(actual.drop("document")) == brute_force(rows)


def test_dedup_with_custom_normalizer_preserves_full_rows(spark):
    docs = create_documents_df(
        spark, [(3, "Same"), (2, "same"), (2, "same"), (None, "other"), (4, None)]
    )
    deduplicated = drop_exact_duplicates(docs, normalize=F.lower)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated, "doc_id", "text", "kept") == Counter(
        [(2, "same", "extra"), (None, "other", "extra"), (4, None, "extra")]
    )
