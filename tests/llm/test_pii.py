"""Tests for PII detection and redaction. All names, addresses, numbers and keys are fictitious."""

import hashlib
import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    numbered,
    get_physical_plan,
    read_parquet_rows,
    with_conflicting_columns,
)
from wearmart.llm import pii
from wearmart.llm.pii.model import estimate_labeler_accuracies
from wearmart.llm.queries import personal_data


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    weighted = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return (
        16 <= len(extract_digits(text)) <= 19
        and sum(sum(divmod(d, 10)) for d in weighted) % 10 == 0
    )


BASE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}

REDACTIONS = {
    "\ufeff\U0001f9be jo@example.com\ufeff, é": "\ufeff\U0001f9be [EMAIL]\ufeff, é",
    "é\n+1 (555) 010-2030.": "é\n[PHONE].",
    "at 203.0.113.9@example.org now": "at [EMAIL] now",
    "version 10.0.0.1 and 300.1.1.1": "version [IP] and 300.1.1.1",
    "write to jo [at] example [dot] com": "write to [EMAIL]",
    "my card is 4111 1111 1111 1112": "my card is [CARD]",
    "order 9111111111111112": "order 9111111111111112",
    "call (555) 010-2030 or 800-555-0100": "call [PHONE] or [PHONE]",
    "SSN 123-45-6789": "SSN [SSN]",
    "pay DE89 3704 0044 0532 0130 00 today": "pay [IBAN] today",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
    "commit 0123456789abcdef0123456789abcdef": "commit 0123456789abcdef0123456789abcdef",
    "Dear Maria Lindqvist,\nask Dr. Achterberg": "Dear [PERSON],\nask Dr. [PERSON]",
    "at 12 Maple Street": "at [ADDRESS]",
    "Under the Apache License 2.0 in 2024": "Under the Apache License 2.0 in 2024",
}


def base_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in BASE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def untrained(spark):
    return pii.fit_span_model(make_documents_df(spark, []))


def test_base_spans_match_reference_regexes_on_arbitrary_text(spark, untrained):
    fragments = [
        *"@.+- \n()_a1é\U0001f9be",
        "b.c",
        "x@y.z",
        "1.2.3",
        "256",
        "007",
        "+49 30",
        "1234",
    ]
    fragments += ["4111111111111111", "4111-1111 1111-1111", ".0000000000001"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    texts += [text for _, text, _ in EDGE_CASE_ROWS] + [
        "é x@y.z 1.2.3.4\n" * 300 + "x@y.z " * 3000
    ]
    pathological_texts = [
        "7" * 100_000,
        "a" * 100_000 + "@",
        "1 " * 50_000,
        "+1" + "(" * 100_000,
    ]
    docs = with_conflicting_columns(
        numbered(spark, texts + pathological_texts), "spans span kind"
    ).repartition(2)
    spans_df = pii.find_personal_data(docs, untrained)
    assert "Python" not in get_physical_plan(spans_df)
    assert [
        [span[:3] for span in row.spans if span.base]
        for row in sorted(spans_df.collect())
    ] == [*map(base_spans, texts), *([] for _ in pathological_texts)]


def test_redacts_pii_spans_and_preserves_other_text(spark):
    docs = numbered(spark, [*REDACTIONS, None, ""]).selectExpr("*", "-1L AS n_chars")
    redacted = sorted(pii.redact_personal_data(docs.repartition(1)).collect())
    assert [row.text for row in redacted] == [*REDACTIONS.values(), None, ""]
    assert [row.n_chars for row in redacted] == [*map(len, REDACTIONS.values()), -1, 0]


def test_estimates_labeler_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    estimated, _ = estimate_labeler_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimated == pytest.approx(accuracies, abs=0.02)


def test_untrained_model_weights_labelers_equally(untrained):
    assert set(untrained.reliabilities.values()) == {0.8}


def test_detects_base_spans_and_access_keys_in_sample_data(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_parquet_rows(sample_dir)}
    rows = personal_data(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id]
        base = [f"{kind}:{start}:{end}" for kind, start, end in base_spans(text)]
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(s.startswith(kind) for s in base) for kind in BASE_RULES
        ]
        secrets = [
            f"secret:{m.start(1)}:{m.end(1)}"
            for m in re.finditer(r'token = "(\w+)"', text)
        ]
        assert row.spans == ",".join(base + secrets)
