"""Tests comparing corpus queries with their reference SQL on sample and edge-case corpora."""

import random
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from starmart.llm import queries
from starmart.llm.__main__ import main
from starmart.llm.expected import load_corpus_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, prose
from tests.support import rows

# These credentials and URLs are synthetic test data.
SECRET_SAMPLES = [
    "😀 PassWord = 'made.up-1' token:short api_key=" + "0a" * 12,
    "AKIA" + "X" * 15 + " AKIA" + "X" * 16 + " " + "f" * 23 + " secret=secret=abcdef",
]
URLS = [
    *(None, "", "example.org/es/", "://", "http://org", "http://org/", "http://xorg/"),
    *(
        "HTTP://A.Example.ORG/es/x?y#z",
        "http://example.org/en/12",
        "http://example.org/ES/",
    ),
    *(
        "http://example.com?/de/",
        "http://example.com/de/#a",
        "a://É.example.com/fr/b://c",
    ),
]


def base_secrets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return queries.secret_scan(spark, corpus_dir).drop("spans")


def url_rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    rule_verdict = when(isnotnull("rule"), col("verdict")).alias("verdict")
    verdicts_df = queries.url_verdicts(spark, corpus_dir)
    return verdicts_df.select("page_id", "host", "path", "rule", rule_verdict)


@pytest.fixture(scope="module")
def sample(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory) -> Path:
    rng = random.Random(5)
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    original, footer = prose(rng, 120), prose(rng, 40)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *SECRET_SAMPLES,
        *[apply_random_edits(rng, original, num_edits) for num_edits in range(8)],
        *[f"{prose(rng, 5 * page)}\n\n{footer} {page}" for page in range(24)],
        "a b c\n" * 30,
    ]
    documents = [
        {"doc_id": i if i % 7 else None, "text": text, "source": [None, "s"][i % 2]}
        for i, text in enumerate(texts)
    ]
    pages = [
        {
            "page_id": i if i % 5 else None,
            "url": url,
            "html": rng.choice(EDGE_CASE_TEXTS),
        }
        for i, url in enumerate(URLS * 2)
    ]
    for name, data in (("documents", documents), ("pages", pages)):
        pq.write_table(
            pa.Table.from_pylist(data + data[::3]), corpus_dir / f"{name}.parquet"
        )
    return corpus_dir


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus"])
@pytest.mark.parametrize(
    "query",
    [
        queries.warc_round_trip,
        queries.line_frequency_rules,
        queries.jaccard_groups,
        base_secrets,
        url_rule_verdicts,
    ],
)
def test_query_matches_reference_sql(spark, request, query, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    result_df = query(spark, str(corpus_dir))
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(str(corpus_dir / f"{name}.parquet")).create_view(name)
        expected = conn.sql(load_corpus_sql(query.__name__))
        assert result_df.columns == expected.columns
        assert Counter(map(tuple, result_df.collect())) == Counter(expected.fetchall())


def test_cli_writes_query_result(spark, odd_corpus, tmp_path):
    main(
        ["secret_scan", "--corpus", str(odd_corpus), "--output", str(tmp_path / "out")]
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert rows(output_df) == rows(queries.secret_scan(spark, str(odd_corpus)))
