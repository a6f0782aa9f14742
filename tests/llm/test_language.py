"""Test language identification: held-out accuracy, error-correcting output codes and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from starmart.llm import queries
from starmart.llm.language import (
    LanguageModel,
    build_code_matrix,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpus import SYLLABLES, prose, table, make_texts_df
from tests.support import get_physical_plan, rows

LABELLED_SCHEMA = "text string, lang string"


def make_labelled_examples(
    seed: int, languages: dict[str, list[str]], num_texts: int, num_words: int
) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (prose(rng, num_words, languages[lang]), lang)
        for lang in languages
        for _ in range(num_texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "aa"), ("ka lo", None), ("1234", "digits")]
    return fit_language_model(
        table(
            spark,
            make_labelled_examples(0, SYLLABLES, 30, 60) + invalid_rows,
            LABELLED_SCHEMA,
        )
    )


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    snapshot_dir = str(data_dir / "sf0.01")
    result_df = queries.language_id(spark, snapshot_dir)
    predictions = result_df.join(
        queries.read_corpus_table(spark, snapshot_dir, "documents"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert (
        np.mean([row.lang == row.lang_pred for row in predictions if row.held_out])
        > 0.98
    )
    assert np.mean([row.ambiguous for row in predictions]) < 0.01


def test_many_related_languages_use_sparse_code_matrix(spark):
    rng = random.Random(1)
    syllables = [consonant + vowel for consonant in "bdkmnst" for vowel in "aeiou"]
    languages = {f"l{index}": rng.sample(syllables, 12) for index in range(14)}
    fitted_model = fit_language_model(
        table(spark, make_labelled_examples(2, languages, 20, 80), LABELLED_SCHEMA)
    )
    assert (fitted_model.code == 0).any()
    result_df = identify_languages(
        table(spark, make_labelled_examples(3, languages, 20, 40), LABELLED_SCHEMA),
        fitted_model,
    )
    assert np.mean([row.lang == row.lang_pred for row in result_df.collect()]) > 0.97


@pytest.mark.parametrize("filler", ["copies", "letterless"])
@pytest.mark.parametrize("texts_per_language", [20, 50])
def test_duplicate_or_letterless_rows_do_not_shrink_training_sample(
    spark, filler, texts_per_language
):
    # Both the training examples and the filler rows are synthetic.
    examples = make_labelled_examples(5, SYLLABLES, 40, 30)
    filler_rows = [
        examples[0] if filler == "copies" else (str(index), "aa")
        for index in range(5000)
    ]
    baseline_model, noisy_model = (
        fit_language_model(
            table(spark, training_rows, LABELLED_SCHEMA),
            texts_per_language=texts_per_language,
        )
        for training_rows in (examples, examples + filler_rows)
    )
    assert noisy_model.languages == baseline_model.languages == tuple(SYLLABLES)
    assert np.allclose(noisy_model.weights, baseline_model.weights)


@pytest.mark.parametrize("languages", [4, 5, 6, 7, 30])
def test_corrects_any_single_bit_error(languages):
    code_matrix = build_code_matrix(languages)
    decoding_weights = abs(code_matrix) / abs(code_matrix).sum(axis=1, keepdims=True)
    decoder = LanguageModel(
        tuple(map(str, range(languages))), code_matrix, None, decoding_weights
    )
    for bit in range(code_matrix.shape[1]):
        margins = code_matrix.astype(float)
        margins[:, bit] *= -1
        assert decoder.losses(margins).argmin(axis=1).tolist() == list(range(languages))


def test_even_language_mix_is_ambiguous_and_full_text_is_scored(spark, model):
    rng = random.Random(4)
    aa_text = prose(rng, 200_000)
    bb_text = prose(rng, 3000, SYLLABLES["bb"])
    result_df = identify_languages(
        make_texts_df(spark, [aa_text[:9000] + bb_text[:9000], bb_text + aa_text]),
        model,
    )
    mixed_row, long_row = result_df.sort("doc_id").collect()
    assert {mixed_row.lang_pred, mixed_row.runner_up} == {
        "aa",
        "bb",
    } and mixed_row.score < long_row.score
    assert (long_row.lang_pred, long_row.ambiguous) == ("aa", False)
    mixed_texts = [
        aa_text[: 100 * n] + bb_text[: 100 * (100 - n)] for n in range(30, 70)
    ]
    assert (
        identify_languages(make_texts_df(spark, mixed_texts), model)
        .filter("ambiguous")
        .count()
        > 0
    )


def test_score_is_independent_of_other_texts_in_batch(model):
    single, batched = (
        model.margins(pa.array(texts)) for texts in (["ka"], ["ka", "schö", "ka"])
    )
    assert batched[0].tolist() == batched[2].tolist() == single[0].tolist()


def test_texts_without_letters_are_undetermined(spark, model):
    assert model.languages == ("aa", "bb", "cc", "dd")
    result_df = identify_languages(make_texts_df(spark, [None, "", " 12 ?! 😀"]), model)
    assert set(rows(result_df, "lang_pred", "score", "runner_up", "ambiguous")) == {
        ("und", 0.0, None, False)
    }
    unknown_script = identify_languages(make_texts_df(spark, ["日本語"]), model).first()
    assert unknown_script.lang_pred in model.languages and unknown_script.ambiguous


def test_handles_duplicate_rows_and_column_collisions(spark, model):
    data = [(None, "kalo mitu", "old", "mine")] * 2
    docs_df = table(
        spark, data, "doc_id long, text string, Score string, result string"
    )
    result_df = identify_languages(docs_df, model).filter(~col("ambiguous"))
    assert (
        rows(result_df, "doc_id", "result", "lang_pred") == [(None, "mine", "aa")] * 2
    )
    assert get_physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "made, expected", [([], ("und", 0.0)), ([("ka", "aa")], ("aa", 1.0))]
)
def test_handles_zero_or_one_training_language(spark, made, expected):
    fitted_model = fit_language_model(table(spark, made, LABELLED_SCHEMA))
    result_df = identify_languages(make_texts_df(spark, ["lo"]), fitted_model)
    assert rows(result_df, "lang_pred", "score") == [expected]
    assert identify_languages(make_texts_df(spark, []), fitted_model).count() == 0
