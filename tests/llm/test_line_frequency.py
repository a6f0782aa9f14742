"""Test text statistics and line-frequency rules against brute-force and hand-computed results."""

import random
import re
from collections import Counter

from starmart.llm import queries
from starmart.llm.line_frequency import LineThresholds, apply_line_rules
from starmart.llm.text_statistics import with_text_statistics
from tests.llm.corpus import EDGE_CASE_TEXTS, prose, table, make_texts_df
from tests.support import get_physical_plan, rows, settings

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"
WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def brute_force_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for j in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    tokens = ["a", "b", "ab", "#", "<é>", " ", " ", " ", "\n", "\r\n", "\t", "\u00a0"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(120))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        prose(rng, 150_000),
        "la " * 100_000,
    ]
    stats_df = with_text_statistics(make_texts_df(spark, texts))
    assert rows(stats_df, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *brute_force_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_query_avoids_python_udfs_and_keeps_clean_sample_documents(spark, data_dir):
    snapshot_dir = str(data_dir / "sf0.01")
    texts = dict(
        rows(
            queries.read_corpus_table(spark, snapshot_dir, "documents"),
            "doc_id",
            "text",
        )
    )
    result_df = queries.line_frequency_rules(spark, snapshot_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    result_rows = result_df.collect()
    assert len(result_rows) == len(texts)
    for row in result_rows:
        assert tuple(row[name] for name in COUNT_COLUMNS) == brute_force_counts(
            texts[row.doc_id]
        )
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    assert any(row.n_removed_lines for row in result_rows)
    assert sum(row.kept for row in result_rows) > 0.98 * sum(
        not row.base_failed for row in result_rows
    )


def test_lines_are_counted_per_host_and_per_distinct_document(spark):
    data = [
        (1, "Page 1 of 9\n\none two three four\nFooter\nFooter", "a"),
        (2, " page 22  OF 30\r\nfive\nFooter", "a"),
        (3, "Page 3 of 4", "a"),
        (3, "Page 3 of 4", "a"),
        (4, "Page 1 of 9", "b"),
        *[(None, "Footer", None)] * 3,
        (5, None, "a"),
    ]
    thresholds = LineThresholds(max_documents=2, min_words_left=1, min_words=1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = apply_line_rules(table(spark, data, SOURCE_DOCS_SCHEMA), thresholds)
        assert rows(
            result_df, "doc_id", "clean_text", "n_removed_words", "depleted", "kept"
        ) == [
            *[(None, "Footer", 0, False, True)] * 3,
            (1, "\none two three four\nFooter\nFooter", 4, False, True),
            (2, "five\nFooter", 4, True, False),
            *[(3, "", 4, True, False)] * 2,
            (4, "Page 1 of 9", 0, False, True),
            (5, None, 0, False, False),
        ]


def test_removes_only_lines_above_max_host_percent(spark):
    rng = random.Random(1)
    shared_lines = ["at the limit"] * 5 + ["above the limit"] * 6 + [""] * 39
    data = [
        (doc_id, f"{prose(rng, 60)}\n{line}", "a")
        for doc_id, line in enumerate(shared_lines)
    ]
    result_df = apply_line_rules(
        table(spark, data, SOURCE_DOCS_SCHEMA), LineThresholds(1, max_host_percent=10)
    )
    assert rows(result_df.where("n_removed_lines > 0"), "doc_id") == [
        (n,) for n in range(5, 11)
    ]


def test_removes_shared_passage_on_small_and_large_hosts(spark):
    # Both the shared passage and the documents containing it are synthetic.
    rng = random.Random(2)
    passage_above_limit = prose(rng, 80)
    passage_at_limit = prose(rng, 80)
    data = []
    for host, num_docs in (("small", 30), ("hot", 3000)):
        shared_lines = (
            [passage_above_limit] * 11
            + [passage_at_limit] * 10
            + [""] * (num_docs - 21)
        )
        data += [
            (doc_id, f"{prose(rng, 60)}\n{line}", host)
            for doc_id, line in enumerate(shared_lines)
        ]
    result_df = apply_line_rules(table(spark, data, SOURCE_DOCS_SCHEMA)).where(
        "n_removed_lines > 0 OR NOT kept"
    )
    assert rows(
        result_df, "source", "doc_id", "n_removed_words", "depleted", "kept"
    ) == [
        (host, doc_id, 80, True, False)
        for host in ("hot", "small")
        for doc_id in range(11)
    ]


def test_handles_many_lines_column_collisions_and_empty_input(spark):
    data = [
        (doc_id, "menu\n" * 50_000 + "ab"[doc_id], "a", "x", "y", "z")
        for doc_id in range(2)
    ]
    docs_df = table(
        spark, data, f"{SOURCE_DOCS_SCHEMA}, words string, removed string, kept string"
    )
    result_df = apply_line_rules(docs_df, LineThresholds(max_documents=1)).where(
        "NOT kept"
    )
    assert rows(result_df, "clean_text", "n_removed_lines", "words", "removed") == [
        ("a", 50_000, "x", "y"),
        ("b", 50_000, "x", "y"),
    ]
    assert apply_line_rules(table(spark, [], SOURCE_DOCS_SCHEMA)).count() == 0
