from collections import Counter
from random import Random

import pytest

from daybook.llm import queries
from daybook.llm.line_dedup import remove_repeated_lines
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    deduplicate_documents,
    create_documents_df,
    read_sample_rows,
)

COLUMNS = ["doc_id", "text", "n_lines", "n_removed_lines"]


def brute_force(rows):
    seen, expected = set(), Counter()
    for doc_id, text in deduplicate_documents(rows):
        lines, removed_indices = text.split("\n"), set()
        trimmed = [line.encode().strip() for line in lines]
        non_blank = [(index, line) for index, line in enumerate(trimmed) if line]
        for window in zip(non_blank, non_blank[1:], non_blank[2:], strict=False):
            indices, contents = zip(*window, strict=True)
            if contents in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(contents)
        deduplicated_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed_indices
        )
        expected[doc_id, deduplicated_text, len(lines), len(removed_indices)] += 1
    return expected


def generate_random_rows():
    rng = Random(0)
    lines = [*"abcdefgh", "a\r", " b", "", " "]
    return [(n, "\n".join(rng.choices(lines, k=rng.randrange(30)))) for n in range(120)]


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    assert collect_multiset(queries.line_dedup(spark, sample_dir), *COLUMNS) == expected


@pytest.mark.parametrize(
    "rows",
    [
        [*EDGE_CASE_ROWS, (6, LONG_TEXT), (None, f"new\n{LONG_TEXT}")],
        generate_random_rows(),
        [],
    ],
    ids=["odd", "random", "empty"],
)
def test_small_corpora_match_brute_force(spark, rows):
    assert collect_multiset(
        remove_repeated_lines(create_documents_df(spark, rows)), *COLUMNS
    ) == brute_force(rows)


def test_merges_overlapping_windows_into_ranges(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\n\nc\nd\ny\nb\nc\nd\nz\na\nb")]
    second_doc = (
        remove_repeated_lines(create_documents_df(spark, rows))
        .filter("doc_id = 2")
        .first()
    )
    assert (second_doc.text, second_doc.removed) == ("x\ny\nz\na\nb", [(1, 6), (7, 10)])
