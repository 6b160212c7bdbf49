"""Tests for license scanning. All notices and tags are synthetic and grant no rights."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm import queries
from daybook.llm.license_expressions import to_postfix
from daybook.llm.licenses import NOTICES, scan_licenses
from tests.helpers import create_arrow_table
from tests.llm.helpers import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    read_sample_rows,
)

BASE_COLUMNS = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"]
SPDX_TAG = "SPDX-License-Identifier:"


def expected_base_matches(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, NOTICES[phrase])
        for phrase in queries.BASE_PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_bounds, ",".join(labels)


def test_query_matches_brute_force(spark, sample_dir, tmp_path):
    rows = [
        *read_sample_rows(sample_dir, "documents", "doc_id", "text"),
        *EDGE_CASE_ROWS,
        (7, "CC-BY-NC cc_by\n# nc, Under The MIT license.apache license version 2.0"),
        (
            8,
            "thunder the mit license; under the mit licenseé; cc by nc; under the MİT license",
        ),
        (9, f"{LONG_TEXT} cc by nc"),
    ]
    pq.write_table(
        create_arrow_table("doc_id bigint, text string", rows),
        tmp_path / "documents.parquet",
    )
    actual = collect_multiset(queries.license_scan(spark, str(tmp_path)), *BASE_COLUMNS)
    assert actual == Counter(expected_base_matches(*row) for row in rows)


def test_derives_license_terms_from_tags_and_notices(spark):
    cases = {
        f"// {SPDX_TAG} MIT OR GPL-3.0-or-later\ncode": "gpl-3,mit permissive 1.0",
        f"é <!-- {SPDX_TAG} mit and (LGPL-2.1+ or GPL) -->": "gpl,lgpl-2.1,mit weak-copyleft 1.0",
        f"{SPDX_TAG} MIT OR ISC AND CC-BY-NC-4.0": "cc-by-nc,isc,mit permissive 1.0",
        f"{SPDX_TAG} (MIT OR ISC) AND CC-BY-NC-4.0": "cc-by-nc,isc,mit noncommercial 1.0",
        f"{SPDX_TAG} GPL-2.0 WITH GCC-exception-2.0": "gcc-exception-2,gpl-2 weak-copyleft 1.0",
        f"{SPDX_TAG} GPL-2.0 WITH Other": "gpl-2,other copyleft 1.0",
        '"license_expression": "LicenseRef-Own"': "licenseref-own unknown 1.0",
        f"{SPDX_TAG} MIT OR GPL-3.0\nGNU General Public License, version 3": "gpl-3,mit permissive 1.0",
        f"{SPDX_TAG} MIT\nFigures: CC BY-NC": "cc-by-nc,mit noncommercial 1.0",
        f"{SPDX_TAG} MIT OR": " unknown 0.4",
        "All rights reserved. Under the MIT License": "all-rights-reserved,mit permissive 0.8",
        "All rights reserved.": "all-rights-reserved proprietary 0.4",
        "Add an SPDX license identifier to each file": " None 0.0",
    }
    rows = (
        scan_licenses(create_documents_df(spark, enumerate(cases)))
        .orderBy("doc_id")
        .collect()
    )
    actual = [f"{','.join(row.labels)} {row.terms} {row.score}" for row in rows]
    assert actual == list(cases.values())


def test_custom_phrase_matches_can_overlap(spark):
    (row,) = scan_licenses(
        create_documents_df(spark, [(1, "no, no, no")]), {"No no": "refusal"}
    ).collect()
    assert [notice.word for notice in row.notices] == [0, 1]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "expression",
    [
        *["", "a b", "a or", "and a"],
        *["(a", "((a", "a)", "a) or (b", "()"],
        *["(a) with e", "a with (e)", "a with e with f"],
    ],
)
def test_rejects_malformed_expressions(expression):
    assert to_postfix(expression) is None


def combined(operands):
    def combine(left, operator, right):
        return f"({left[0]} {operator} {right[0]})", [*left[1], *right[1], operator]

    return st.builds(combine, operands, st.sampled_from(["AND", "OR"]), operands)


@settings(deadline=None)
@given(
    st.recursive(
        st.sampled_from([("A", ["a"]), ("b WITH e", ["b", "e", "WITH"])]), combined
    )
)
def test_parenthesized_expressions_preserve_grouping(case):
    expression, postfix = case
    assert to_postfix(expression) == postfix


def test_operator_precedence_and_left_associativity():
    assert to_postfix("a or b and c with e or d") == "a b c e WITH AND OR d OR".split()
