"""Tests for URL rules, word segmentation and naive Bayes classification. All URLs are synthetic."""

import itertools
import math
import random

import pytest
from pyspark.sql.functions import col, crc32, lit

from starmart.llm import queries
from starmart.llm.url_filter import UrlRule, fit_url_model, classify_urls
from starmart.llm.url_words import (
    UNKNOWN_LETTER_COST,
    UNKNOWN_WORD_COST,
    segment_letter_runs,
    with_url_words,
    compute_word_costs,
)
from tests.llm.corpus import table, make_texts_df
from tests.support import rows, settings

PAGES_SCHEMA = "page_id long, url string, html string"
TOKENIZED_URLS_SCHEMA = "host string, path string, host_words array<string>, path_words array<string>, bad boolean"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    long_path = "/" + "ab/" * 30_000
    cases = [
        (
            "http://WWW.Example.ORG/es/a?b#c",
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
        ("http://org?x=/es/", "org", "", None, "allow"),
        ("x://É.com/de/\n?u=http://a.org/", "É.com", "/de/\n", "com/de/", "block"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("http://casino.com/fr/", "casino.com", "/fr/", "com/fr/", "allow"),
        ("http://bestcasinopoker.net/", "bestcasinopoker.net", "/", None, "block"),
        (f"http://a.net{long_path}", "a.net", long_path, None, "allow"),
        *[(url, "", "", None, "allow") for url in (None, "", "example.org/es/", "://")],
    ]
    data = [
        (page_id, url, "<p>the best</p>" if page_id else None)
        for page_id, (url, *_) in enumerate(cases)
    ]
    pages_df = table(
        spark, [*data, data[0], (None, None, None)], PAGES_SCHEMA
    ).withColumn("host", lit(1))
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    verdicts_df = queries.url_verdicts(spark, str(tmp_path))
    expected = [(page_id, *case[1:]) for page_id, case in enumerate(cases)]
    assert rows(verdicts_df, "page_id", "host", "path", "rule", "verdict") == [
        (None, "", "", None, "allow"),
        expected[0],
        *expected,
    ]


def test_viterbi_matches_brute_force(spark):
    rng = random.Random(0)
    vocabulary = ["".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(25)]
    costs = {word: rng.uniform(2, 25) for word in vocabulary}
    letter_runs = sorted(
        {"".join(rng.choices("abcé", k=rng.randint(1, 9))) for _ in range(150)}
    )

    def compute_cost(words: list[str]) -> float:
        oov_costs = [
            UNKNOWN_WORD_COST + UNKNOWN_LETTER_COST * len(word) for word in words
        ]
        return sum(
            min(costs.get(word, math.inf), oov_cost)
            for word, oov_cost in zip(words, oov_costs)
        )

    def iter_segmentations(letter_run: str):
        for separators in itertools.product(["", " "], repeat=len(letter_run) - 1):
            yield "".join(map("".join, zip(letter_run, [*separators, ""]))).split()

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        costs_df = table(spark, list(costs.items()), "word string, cost double")
        segmentations = rows(
            segment_letter_runs(
                table(spark, list(zip(letter_runs)), "name string"), costs_df
            )
        )
    assert ["".join(words) for _, words in segmentations] == letter_runs
    for letter_run, words in segmentations:
        assert compute_cost(words) == pytest.approx(
            min(map(compute_cost, iter_segmentations(letter_run)))
        )


def test_held_out_accuracy_on_unseen_hostnames(spark):
    rng = random.Random(1)
    spam_words = "cheap pills lucky jackpot bonus winner loans".split()
    benign_words = "garden library weather recipes school museum trains".split()
    shared_words = "best online daily world the my".split()
    data = [
        (
            f"http://{first}{second}{third}.test/{rng.choice(shared_words)}{rng.randrange(9)}",
            class_words is spam_words,
        )
        for class_words in (spam_words, benign_words)
        for first, second, third in itertools.product(
            shared_words, class_words, class_words + shared_words
        )
    ]
    costs_df = compute_word_costs(
        make_texts_df(
            spark, [" ".join(spam_words + benign_words + shared_words).title(), None]
        ),
        "text",
    )
    urls_df = with_url_words(table(spark, data, "url string, found boolean"), costs_df)
    is_held_out = crc32("url") % 3 == 0
    verdicts_df = classify_urls(
        urls_df.filter(is_held_out),
        fit_url_model(urls_df.filter(~is_held_out), col("found")),
    )
    verdicts = verdicts_df.collect()
    assert all(len(row.host_words) == 4 for row in verdicts)
    assert all((row.verdict == "block") == row.found for row in verdicts)
    assert len(verdicts) > 300


def test_score_matches_manual_calculation_and_block_rule_wins_tie(spark):
    data = [
        ("a.test", "/", ["win", "win"], ["now"], True),
        ("b.test", "/", ["news"], ["now"], False),
        ("c.test", "/", ["news"], [], False),
        ("d.test", "/abc", ["win", "unseen"], ["now"], None),
    ]
    urls_df = table(spark, data, TOKENIZED_URLS_SCHEMA)
    model = fit_url_model(urls_df, col("bad"), smoothing=1)
    odds = 2 / 3 * (3 / 6) / (1 / 6) * (2 / 6) / (2 / 6)
    verdicts_df = classify_urls(
        urls_df, model, [UrlRule("allow", "d.test"), UrlRule("block", "test", "/ab")]
    )
    assert rows(verdicts_df.filter("bad IS NULL"), "block_score", "rule") == [
        (pytest.approx(odds / (1 + odds)), "test/ab")
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    table(spark, [], PAGES_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.url_verdicts(spark, str(tmp_path)).count() == 0
