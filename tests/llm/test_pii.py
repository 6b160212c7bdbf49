"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from daybook.llm import queries
from daybook.llm.pii.examples import generate_synthetic_examples
from daybook.llm.pii.model import SpanModel, fit_span_model
from daybook.llm.pii.redaction import detect_pii, redact
from tests.helpers import create_arrow_table
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    collect_multiset,
    deduplicate_documents,
    create_documents_df,
    read_sample_rows,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"@..+- _()😀\n",
    "a",
    "b.c",
    "0",
    "1.2",
    "0255",
    "256",
    "4111",
    "555 0100",
    "18",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def find_high_confidence_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        if kind == "card":
            luhn_sum = sum(
                d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(digits)
            )
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_query_includes_all_high_confidence_spans(
    spark, sample_dir, tmp_path, model, monkeypatch
):
    monkeypatch.setattr(queries, "fit_span_model", lambda examples: model)
    rng = Random(0)
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    texts |= {
        -n: "".join(rng.choices(TEXT_FRAGMENTS, k=40)) for n in range(2, 1500)
    } | {-1: None}
    table = create_arrow_table("doc_id bigint, text string", texts.items())
    pq.write_table(table, tmp_path / "documents.parquet")

    rows = queries.personal_data(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        expected = find_high_confidence_spans(texts[row.doc_id])
        serialized_spans = ["{}:{}:{}".format(*span) for span in expected]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in expected) for kind in PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert re.search("[0-9@]", texts[row.doc_id] or "") or row.spans == ""


def test_precision_and_recall_on_held_out_examples(spark, model):
    def collect_spans(df):
        return {(row.doc_id, *span[:3]) for row in df.collect() for span in row.spans}

    examples = generate_synthetic_examples(spark, 1500, seed=1)
    ground_truth = collect_spans(examples)
    predicted = collect_spans(detect_pii(examples, model))
    rule_spans = {
        (n, *span)
        for n, text, _ in examples.collect()
        for span in find_high_confidence_spans(text)
    }
    model_spans = predicted - rule_spans
    missed_by_rules = ground_truth - rule_spans
    assert len(model_spans & ground_truth) >= 0.9 * len(model_spans)
    assert len(model_spans & ground_truth) >= 0.9 * len(missed_by_rules)


def test_redaction_depends_on_format_and_context(spark, model, tmp_path):
    cases = {
        "😀 to ana@example.org, or jörg.müller@example.de": "😀 to [EMAIL], or [EMAIL]",
        "ana [at] example [dot] org": "[EMAIL]",
        "hosts 192.0.2.17 and 2001:db8::8a2e:7": "hosts [IP] and [IP]",
        "paid with 4111 1111 1111 1111.": "paid with [CARD].",
        "ring +1 (202) 555-0143 198.51.100.204 now": "ring [PHONE] [IP] now",
        "at (202) 555-0143": "at [PHONE]",
        "Phone: 2025550143": "Phone: [PHONE]",
        "Order 2025550143": None,
        "tracking 4111111111111112 of 2025-01-06 10:30:00": None,
        "use std::vector and left-pad@1": None,
    }
    model.save(spark, str(tmp_path))
    redacted = redact(
        create_documents_df(spark, enumerate(cases)),
        SpanModel.load(spark, str(tmp_path)),
    )
    assert [text for _, text in sorted(redacted.collect())] == [
        expected or original for original, expected in cases.items()
    ]


def test_handles_edge_cases_and_long_character_runs(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (7, "a" * 300_000 + "@"),
        (8, "1" * 300_000),
        *[(None, "a@b.cc")] * 2,
    ]
    docs = create_documents_df(spark, rows)
    actual = detect_pii(docs, model).collect()
    assert Counter((row.doc_id, len(row.spans)) for row in actual) == Counter(
        (doc_id, int(text == "a@b.cc")) for doc_id, text in deduplicate_documents(rows)
    )
    assert collect_multiset(redact(docs, model)) == Counter(
        (doc_id, (text or "").replace("a@b.cc", "[EMAIL]")) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark, model):
    assert detect_pii(create_documents_df(spark, []), model).isEmpty()
