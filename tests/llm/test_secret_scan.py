"""Tests for secret scanning and the blob ledger. All credentials are synthetic."""

import hashlib
import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, size

from starmart.llm import queries
from starmart.llm.secret_scan import BASE_RULES, BlobLedger, find_secrets, redacted
from tests.llm.corpus import EDGE_CASE_TEXTS, table, make_texts_df
from tests.support import Stop, rows, settings, get_file_mtimes

VERSIONS_SCHEMA = "path string, commit int, text string"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, str(tmp_path / "ledger"))


def brute_force_scan(text: str | None) -> tuple:
    rules = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    counts = [sum(rule_index == i for _, rule_index, _ in findings) for i in range(3)]
    return (
        *counts,
        hashlib.sha256(",".join(span for *_, span in findings).encode()).hexdigest(),
    )


def test_secret_scan_matches_brute_force(spark, tmp_path):
    rng = random.Random(0)
    tokens = ["ToKen", "api_key", "ſecret", "=", ": ", '"', " ", "\n"]
    tokens += ["AKIA", "Z9" * 4, "0af3" * 3, "😀"]
    texts = ["".join(rng.choices(tokens, k=40)) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefgh",
        "é " * 500_000 + "passwd=abcdef",
        "a" * 100_000,
    ]
    make_texts_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.secret_scan(spark, str(tmp_path))
    expected = [(doc_id, *brute_force_scan(text)) for doc_id, text in enumerate(texts)]
    assert rows(result_df.drop("spans")) == expected
    assert all(sum(row[column] for row in expected) > 3 for column in (1, 2, 3))


def count_scanned_pairs(ledger: BlobLedger) -> list[int]:
    """Return the number of (blob, rule version) pairs scanned by each ledger update."""
    batches = map(ledger.table.read_batch, ledger.table.batches())
    return [batch.agg(F.sum(size("rules"))).first()[0] for batch in batches]


def test_scans_incrementally_and_reports_findings_for_every_path(spark, ledger):
    history = [
        ("a.env", 1, "token=abcdef"),
        ("b.env", 1, "token=abcdef"),
        ("a.env", 2, "gone"),
    ]
    findings_df = find_secrets(
        table(spark, history, VERSIONS_SCHEMA), ledger, BASE_RULES
    )
    assert rows(findings_df.select("path", "commit", inline("findings"))) == [
        ("a.env", 1, "assign", 0, 12),
        ("b.env", 1, "assign", 0, 12),
    ]
    mtimes_before = get_file_mtimes(ledger.table.location)
    ledger.update(table(spark, history, VERSIONS_SCHEMA), BASE_RULES)
    assert get_file_mtimes(ledger.table.location) == mtimes_before

    history.append(("c.env", 3, "secret: abcdefghij"))
    ledger.update(table(spark, history, VERSIONS_SCHEMA), BASE_RULES)
    stricter_rules = [replace(BASE_RULES[0], min_length=8), *BASE_RULES[1:]]
    findings_df = find_secrets(
        table(spark, history, VERSIONS_SCHEMA), ledger, stricter_rules
    )
    assert count_scanned_pairs(ledger) == [2 * 3, 1 * 3, 3 * 1]
    assert rows(findings_df.select("path", inline("findings"))) == [
        ("c.env", "assign", 0, 18)
    ]


def test_interrupted_update_is_retried_on_next_scan(spark, ledger, stop_before):
    versions_df = make_texts_df(spark, ["token=abcdef"])
    stop_before.add(ledger.table.location.path)
    with pytest.raises(Stop):
        ledger.update(versions_df, BASE_RULES)
    assert len(find_secrets(versions_df, ledger, BASE_RULES).first().findings) == 1
    assert count_scanned_pairs(ledger) == [3]


def test_redacts_additional_secret_types_and_overlapping_findings(spark, ledger):
    cases = {
        f'é token = "{"ab" * 20}" end': 'é [REDACTED]" end',
        "see https://ann:hunter2@example.org/": "see https://ann:[REDACTED]@example.org/",
        "-----BEGIN PRIVATE KEY-----\nAAAA\n-----END PRIVATE KEY----- x": "[REDACTED] x",
        f"-----BEGIN RSA PRIVATE KEY-----\n{'Q' * 64}\ncut off": "[REDACTED]\ncut off",
        f"ghp_{'Z' * 36}, Bearer {'Y' * 30}": "[REDACTED], Bearer [REDACTED]",
        "the password is safe": "the password is safe",
        None: None,
    }
    findings_df = find_secrets(make_texts_df(spark, list(cases)), ledger)
    assert (
        dict(rows(findings_df.select("text", redacted(col("text"), col("findings")))))
        == cases
    )


def test_handles_duplicate_blobs_column_collisions_and_empty_input(spark, ledger):
    assert find_secrets(make_texts_df(spark, []), ledger).count() == 0
    data = [(None, "token=abcdef", "mine", "too", "old")] * 300
    schema = "doc_id long, text string, blob string, found string, findings string"
    docs_df = table(spark, data, schema)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        findings_df = find_secrets(docs_df, ledger)
        assert (
            rows(findings_df.select("blob", "found", size("findings")))
            == [("mine", "too", 1)] * 300
        )
    assert ledger.table.read().count() == 1
