"""Tests for the corpus pipeline. All texts and credentials are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from starmart.runtime import materialize
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    apply_random_edits,
    junk,
    prose,
    table,
)
from tests.support import rows

LABELS_SCHEMA = "doc_id long, quality int"


def collect_doc_ids(docs_df) -> set:
    return {doc_id for (doc_id,) in rows(docs_df, "doc_id")}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    languages = ["aa", "bb"] * 30
    data = [
        (n, prose(rng, 200, SYLLABLES[lang]), lang) for n, lang in enumerate(languages)
    ]
    data += [
        (100 + n, junk(rng, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    data += [(200, None, "aa"), (201, "", None), (202, "123 456", "aa")]
    data += [
        (300, data[0][1], "aa"),
        (301, apply_random_edits(rng, data[2][1], 2), "aa"),
        data[4],
    ]
    data += [(400, f"{prose(rng, 150)} password=abcdef12 ka", None)]
    data += [(None, prose(rng, 90_000), "aa")]
    labels = [(n, int(n < 100)) for n in [*range(40), *range(100, 140)]]
    table(spark, labels, LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    colliding_columns = dict.fromkeys(
        ["score", "findings", "document", "length", "odd.name"], lit("mine")
    )
    docs_df = table(
        spark, [(*row, None, 7) for row in data], DOCUMENTS_SCHEMA
    ).withColumns(colliding_columns)

    dropped_ids, columns = [], docs_df.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, str(tmp_path)), "stage")
        assert output_df.columns == columns
        dropped_ids.append(collect_doc_ids(docs_df) - collect_doc_ids(output_df))
        docs_df = output_df
    assert dropped_ids == [{200, 201, 202}, set(range(100, 160)), {300, 301}, set()]

    output_rows = docs_df.collect()
    expected_texts = {doc_id: text for doc_id, text, _ in data}
    expected_texts[400] = expected_texts[400].replace("password=abcdef12", "[REDACTED]")
    assert len(output_rows) == 62
    for row in output_rows:
        assert row.text == expected_texts[row.doc_id] and set(row[5:]) == {"mine"}
        assert row.n_chars == (len(row.text) if row.doc_id == 400 else 7)
    assert collect_doc_ids(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    ) == collect_doc_ids(docs_df)


@pytest.mark.parametrize(
    "name, count", list(zip(dict(corpus_pipeline.STAGES), [2, 4, 3, 4, 4]))
)
def test_each_stage_handles_nulls_and_duplicates(spark, tmp_path, name, count):
    table(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = table(
        spark, [(None, None), (1, ""), (2, "word"), (2, "word")], DOCUMENTS_SCHEMA
    )
    assert (
        len(dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path)).collect())
        == count
    )


def test_each_stage_handles_malformed_utf8(spark, tmp_path):
    malformed_text = lit(b"caf\xe9 token=abcdef \xff").cast("string")
    docs_df = table(
        spark, [(1, None, "aa"), (2, None, "bb")], DOCUMENTS_SCHEMA
    ).withColumn("text", malformed_text)
    table(spark, [(1, 1)], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    row_counts = [
        len(stage(spark, docs_df, str(tmp_path)).collect())
        for _, stage in corpus_pipeline.STAGES
    ]
    assert row_counts == [0, 2, 1, 2, 2]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name, schema in (("documents", DOCUMENTS_SCHEMA), ("labels", LABELS_SCHEMA)):
        table(spark, [], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
