"""Tests for secret findings against reference regexes, and incremental scans using the ledger."""

import hashlib
import re
from dataclasses import replace

import pytest

from tabcast.llm.queries import secret_findings
from tabcast.llm.secret_scan import BASE_RULES, RULES, SecretLedger
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, sample_rows
from tests.support import (
    NO_BROADCAST_CONF,
    collect_sorted_rows,
    get_sample_data_dir,
    settings,
)

FILE_VERSIONS_SCHEMA = "path string, revision int, text string"

# All credentials in this file are fake test data.
FAKE_HEX_TOKEN = "0123456789abcdef" * 2
FAKE_AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
MASKING_CASES = {
    f'😀 Token = "{FAKE_HEX_TOKEN}" and {FAKE_AWS_ACCESS_KEY}': '😀 Token = "[SECRET]" and [SECRET]',
    "password=short apiKey:'made-up.value' x": "password=short apiKey:'[SECRET]' x",
    f"secret=x{FAKE_HEX_TOKEN}y": "secret=[SECRET]",
    "toKen=made-up AKIASHORT "
    + FAKE_HEX_TOKEN[:23]: "toKen=made-up AKIASHORT "
    + FAKE_HEX_TOKEN[:23],
    "-----BEGIN PRIVATE KEY-----\nmade-up\n-----END PRIVATE KEY-----!": "[SECRET]!",
    "db://ann:madeup@host eyJmadeupAA.eyJmadeupBB.madeupCC": "db://ann:[SECRET]@host [SECRET]",
    "word " * 100_000 + FAKE_AWS_ACCESS_KEY: "word " * 100_000 + "[SECRET]",
}


def reference_secret_spans(text):
    assignment_prefix = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
    searches = [
        (
            re.finditer(assignment_prefix + "([A-Za-z0-9+/_.=-]+)", text, re.I | re.A),
            2,
            6,
        ),
        (re.finditer("AKIA[A-Z0-9]+", text), 0, 20),
        (re.finditer("[0-9a-f]+", text), 0, 24),
    ]
    return sorted(
        (match.start(), rule_index, match.end())
        for rule_index, (matches, group, min_length) in enumerate(searches)
        for match in matches
        if len(match[group]) >= min_length
    )


def test_sample_data_findings_match_reference(spark):
    expected = []
    for row in sample_rows("documents", "sf0.01"):
        spans = reference_secret_spans(row["text"])
        serialized_spans = ",".join(
            f"{BASE_RULES[rule_index].kind}:{start}:{end}"
            for start, rule_index, end in spans
        )
        counts = [
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        ]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialized_spans))
    assert any(row[-1] for row in expected)
    assert collect_sorted_rows(
        secret_findings(spark, get_sample_data_dir("sf0.01"))
    ) == sorted(expected)


def test_reports_full_assignment_span_and_applies_min_length_to_value(
    spark, table, tmp_path
):
    texts = [
        f'😀 Token = "{FAKE_HEX_TOKEN}" {FAKE_AWS_ACCESS_KEY}',
        "password=short",
        "db://ann:madeup@host",
        None,
    ]
    table(DOCS_SCHEMA, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    serialized_spans = "assign:2:43,hex:11:43,access:45:65"
    digest, empty_digest = (
        hashlib.sha256(spans.encode()).hexdigest() for spans in (serialized_spans, "")
    )
    assert collect_sorted_rows(secret_findings(spark, str(tmp_path))) == [
        (0, 1, 1, 1, digest, serialized_spans),
        (1, 0, 0, 0, empty_digest, ""),
        (2, 0, 0, 0, empty_digest, "url_password:9:15"),
        (3, 0, 0, 0, empty_digest, ""),
    ]


@pytest.mark.parametrize("joins", [{}, NO_BROADCAST_CONF])
def test_redacts_secrets_and_preserves_edge_case_texts(spark, table, joins):
    rows = [
        (n, text, None, 1) for n, text in enumerate([*MASKING_CASES, *EDGE_CASE_TEXTS])
    ] * 2
    expected = [
        (n, text, None, 1)
        for n, text in enumerate([*MASKING_CASES.values(), *EDGE_CASE_TEXTS])
    ] * 2
    with settings(spark, joins):
        redacted_df = SecretLedger(spark).redacted(
            table(f"{DOCS_SCHEMA}, blob int, findings int", rows)
        )
        assert collect_sorted_rows(redacted_df) == sorted(
            expected, key=lambda row: row[0]
        )


def test_redacts_all_secrets_in_long_document(spark, table):
    docs = table(DOCS_SCHEMA, [(1, f"é {FAKE_HEX_TOKEN}\n" * 100_000)])
    assert SecretLedger(spark).redacted(docs).first().text == "é [SECRET]\n" * 100_000


def test_scans_only_new_text_rule_pairs(spark, table, tmp_path):
    history = [
        ("a", 1, f"token={FAKE_HEX_TOKEN}"),
        ("a", 2, "removed"),
        (None, 1, f"token={FAKE_HEX_TOKEN}"),
    ]
    ledger = SecretLedger(spark, tmp_path / "ledger")
    assert ledger.scan(table(FILE_VERSIONS_SCHEMA, history)) == 2 * len(RULES)
    assert ledger.scan(table(FILE_VERSIONS_SCHEMA, history)) == 0
    versions_df = table(
        FILE_VERSIONS_SCHEMA,
        [*history, ("b", 1, "removed"), ("b", 2, FAKE_AWS_ACCESS_KEY)],
    )
    assert ledger.scan(versions_df) == len(RULES)

    stricter_rules = [
        BASE_RULES[0],
        replace(BASE_RULES[1], min_length=30),
        BASE_RULES[2],
    ]
    stricter_ledger = SecretLedger(spark, ledger.path, stricter_rules)
    assert stricter_ledger.scan(versions_df) == 3
    token_findings = [("assign", 6, 38), ("hex", 6, 38)]
    for current_ledger, access_key_findings in (
        (ledger, [("access", 0, 20)]),
        (stricter_ledger, []),
    ):
        actual = collect_sorted_rows(
            current_ledger.with_findings(versions_df), "path", "revision", "findings"
        )
        assert [findings for *_, findings in actual] == [
            token_findings,
            [],
            [],
            access_key_findings,
            token_findings,
        ]


def test_duplicate_ledger_entries_are_reported_once(spark, table):
    versions_df = table(FILE_VERSIONS_SCHEMA, [("a", 1, FAKE_AWS_ACCESS_KEY)])
    ledger = SecretLedger(spark)
    ledger.scan(versions_df)
    spark.read.parquet(ledger.path).write.mode("append").parquet(ledger.path)
    assert collect_sorted_rows(ledger.with_findings(versions_df), "findings") == [
        ([("access", 0, 20)],)
    ]


def test_empty_input_returns_no_findings(spark, table):
    assert SecretLedger(spark).with_findings(table(DOCS_SCHEMA, [])).collect() == []
