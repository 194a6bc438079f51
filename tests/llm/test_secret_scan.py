"""Tests for secret scanning and redaction. All keys, tokens and passwords in this file are fake."""

import hashlib
import re
from collections import defaultdict
from itertools import product

import pytest

from shelfline.llm import queries, secret_scan
from tests.llm.corpus import (
    to_multiset,
    make_data_dir,
    make_corpus_df,
    prose,
    read_table_rows,
    with_extra_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def make_fake_secret(seed: object, length: int = 40) -> str:
    return hashlib.sha256(str(seed).encode()).hexdigest()[:length]


def expected_base_metrics(doc_id, text, *_) -> tuple:
    spans = sorted(
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = [sum(span[3] == kind for span in spans) for kind in BASE_RULES]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def test_base_spans_match_brute_force(spark, data_root, tmp_path):
    texts = [
        None,
        "",
        make_fake_secret(0, 32),
        make_fake_secret(0, 31),
        f"😀é API_key : 'AKIA{make_fake_secret(1, 12).upper()}' AKIA{'B' * 11} 😀 token={make_fake_secret(2)}",
        "token=token: abcdefghij passwd=1234567 PassWord=12345678 to\N{KELVIN SIGN}en=abcdefghij",
        prose(0, 50_000)
        + " ".join(f"é{make_fake_secret(seed)}" for seed in range(5_000)),
    ]
    rows = [
        *read_table_rows(data_root / "sf0.01"),
        *enumerate(texts),
        *[(None, f"secret={make_fake_secret(3)}")] * 2,
    ]
    actual = queries.secret_findings(spark, make_data_dir(tmp_path, rows)).collect()
    assert to_multiset(row[:5] for row in actual) == to_multiset(
        expected_base_metrics(*row) for row in rows
    )


def test_assignment_span_starts_at_name_and_only_value_is_masked(spark, tmp_path):
    rows = [(1, f'é token = "{"ab" * 16}"')]
    (actual,) = queries.secret_findings(spark, make_data_dir(tmp_path, rows)).collect()
    assert actual.spans == "assign:2:43,hex:11:43"
    assert (
        secret_scan.redact_secrets(make_corpus_df(spark, rows), mask="#").first().text
        == 'é token = "#"'
    )


@pytest.fixture(scope="module")
def documents(spark):
    tutorial_text = (
        f"token = {make_fake_secret('manual')} or ghp_{make_fake_secret('manual', 24)}"
    )
    rows = [
        *[(doc_id, tutorial_text, None, f"owner{doc_id % 5}") for doc_id in range(10)],
        *[
            (doc_id, f"é ghp_{make_fake_secret('own', 24)} é", None, "solo")
            for doc_id in range(20, 40)
        ],
        (50, f"db://admin:{make_fake_secret('pair', 12)}@host", None, "one"),
        (51, f"db://admin:{make_fake_secret('pair', 12)}@host", None, None),
        (60, "password: changeme and ghp_" + "x" * 24, None, "one"),
        (
            61,
            f"{make_fake_secret('edge')} secret=Zz{make_fake_secret('inner')}Zz. {make_fake_secret('end')}",
            None,
            "one",
        ),
        (62, None, None, "one"),
        *[(63, f"token={make_fake_secret('again', 10)}", None, "one")] * 12,
    ]
    return with_extra_columns(
        make_corpus_df(spark, rows), "row", "_row", "findings", "_findings", "owner"
    )


def test_owner_count_distinguishes_examples_from_live_credentials(documents):
    findings_by_doc = {
        row.doc_id: [
            (finding.kind, finding.verdict, finding.owners, finding.repositories)
            for finding in row.findings
        ]
        for row in secret_scan.scan_secrets(documents).collect()
    }
    assert findings_by_doc[0] == [
        ("assign", "example", 5, 10),
        ("hex", "example", 5, 10),
    ]
    assert findings_by_doc[20] == [("vendor", "live", 1, 20)]
    assert findings_by_doc[50] == [("url", "shared", 2, 2)]
    assert findings_by_doc[60] == [("assign", "weak", 1, 1)]
    assert (findings_by_doc[62], findings_by_doc[63]) == (
        [],
        [("assign", "live", 1, 1)],
    )


def test_redaction_masks_non_example_secrets_and_preserves_other_data(
    documents, as_on_a_cluster
):
    redacted_df = secret_scan.redact_secrets(documents, mask="#")
    before = documents.drop("meta").collect()
    after = redacted_df.drop("meta").collect()
    texts = {row.doc_id: row.text for row in after}
    assert redacted_df.columns == documents.columns and to_multiset(
        row[2:] for row in after
    ) == to_multiset(row[2:] for row in before)
    assert [texts[doc_id] for doc_id in (0, 20, 50, 61, 62)] == [
        before[0].text,
        "é # é",
        "db://admin:#@host",
        "# secret=# #",
        None,
    ]


def test_saturated_bitmap_filter_does_not_drop_or_duplicate_clean_rows(spark):
    rows = [
        (doc_id, make_fake_secret(doc_id) if doc_id % 2 else prose(doc_id, 5))
        for doc_id in range(600)
    ] + [(600, None)]
    scanned_rows = secret_scan.scan_secrets(
        make_corpus_df(spark, rows), sieve_words=1
    ).collect()
    kinds = sorted(
        (row.doc_id, [finding.kind for finding in row.findings]) for row in scanned_rows
    )
    assert kinds == [
        (doc_id, ["hex", "encoded"] if doc_id % 2 else []) for doc_id, _ in rows
    ]


def test_owner_and_repository_counts_match_brute_force(spark, data_root):
    rows = read_table_rows(data_root / "sf0.01")
    rows += [
        (-i, f"key {make_fake_secret(i % 7 % 4)}", None, f"owner{i % 5}")
        for i in range(1, 40)
    ] * 2
    repos_by_secret = defaultdict(set)
    for (doc_id, text, _, source), (pattern, group, min_length) in product(
        rows, BASE_RULES.values()
    ):
        for match in re.finditer(pattern, text):
            if len(match[group]) >= min_length:
                repos_by_secret[match[group]].add((source, doc_id))
    scanned_rows = secret_scan.scan_secrets(make_corpus_df(spark, rows)).collect()
    findings = [
        (row.text[finding.start : finding.end], finding)
        for row in scanned_rows
        for finding in row.findings
        if finding.base
    ]
    assert {
        (value, finding.owners, finding.repositories) for value, finding in findings
    } == {
        (value, len({owner for owner, _ in repos}), len(repos))
        for value, repos in repos_by_secret.items()
    }
