"""Language identification using error-correcting output codes (ECOC).

Every language has a codeword of +1, -1 and 0 (ignored). Each bit has a binary classifier over
hashed byte n-grams that separates its +1 languages from its -1 languages. The predicted language
is the one whose codeword minimises the exponential loss, with each bit weighted by its
classifier's accuracy on that language. See Escalera, Pujol and Radeva, "On the Decoding Process in
Ternary Error-Correcting Output Codes" (2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

from starmart.llm.arrays import to_list_array, iter_batch_ranges, texts_to_bytes
from starmart.llm.frames import TEXT_BATCH_BYTES, sanitize_utf8, with_text_columns
from starmart.runtime import Scratch, spread

UNDETERMINED = "und"
MAX_LANGUAGES = 250
LETTER_PATTERN = r"\p{L}"

NGRAM_BYTES = (2, 4)
FEATURE_BITS = 16
NUM_FEATURES = 1 << FEATURE_BITS
# Up to this many languages, use an exhaustive code with one bit per binary split.
MAX_EXHAUSTIVE_LANGUAGES = 6
# Smoothing: the fraction of a language's n-grams treated as language-independent noise.
NOISE_SHARE = 0.01
# Added to the text length when averaging log odds, so short texts get lower confidence.
NEUTRAL_BYTES = 8
# The calibrated margin of each bit's classifier on an average training text.
TYPICAL_MARGIN = 4.0


def build_code_matrix(n_languages: int) -> np.ndarray:
    """Build one codeword per language: exhaustive for a few languages, sparse random for many."""
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << max(n_languages - 1, 0))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    # Allwein, Schapire and Singer (2000) suggest this code length and 50% sparsity.
    n_bits = math.ceil(15 * math.log2(n_languages))
    n_per_side = round(n_languages / 4)
    column = np.repeat(
        [1, -1, 0], [n_per_side, n_per_side, n_languages - 2 * n_per_side]
    )
    rng = np.random.default_rng(0)
    candidates = (
        rng.permuted(np.tile(column[:, None], n_bits), axis=0) for _ in range(50)
    )

    def min_hamming_distance(code: np.ndarray) -> int:
        distances = (np.abs(code) @ np.abs(code).T - code @ code.T) // 2
        return distances[np.triu_indices(n_languages, 1)].min()

    return max(candidates, key=min_hamming_distance)


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased, space-padded bytes (ASCII non-letters become spaces) and text offsets."""
    max_ngram_bytes = max(NGRAM_BYTES)
    padding = [
        pa.scalar(spaces, texts.type)
        for spaces in (" ", " " * (max_ngram_bytes - 1), "")
    ]
    padded = pc.binary_join_element_wise(padding[0], pc.utf8_lower(texts), *padding[1:])
    data, offsets = texts_to_bytes(padded)
    normalised = np.full(len(data) + max_ngram_bytes, ord(" "), np.uint8)
    np.copyto(
        normalised[: len(data)], data, where=(data >= 0x80) | (data - ord("a") < 26)
    )
    return normalised, offsets


def _ngram_features(
    normalised: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each text's row index and hashed n-grams. A long text may span several chunks."""
    # Skip n-grams that start in the trailing padding, as they would overlap the next text.
    starts = offsets[:-1]
    stops = offsets[1:] - (max(NGRAM_BYTES) - 1)
    for chunk_start in range(0, offsets[-1], TEXT_BATCH_BYTES):
        chunk_size = min(TEXT_BATCH_BYTES, offsets[-1] - chunk_start)
        windows = np.ndarray(
            chunk_size, "<u4", normalised, chunk_start, strides=1
        ).copy()
        features = np.empty((chunk_size, len(NGRAM_BYTES)), np.intp)
        for i, length in enumerate(NGRAM_BYTES):
            ngrams = windows & np.uint32(256**length - 1)
            features[:, i] = (ngrams * np.uint32(0x9E3779B1)) >> (32 - FEATURE_BITS)
        low, high = (
            (bounds - chunk_start).clip(0, chunk_size) for bounds in (starts, stops)
        )
        for row in np.flatnonzero(low < high):
            yield row, features[low[row] : high[row]].ravel()


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model. ``code`` and ``trust`` are (languages, bits); ``weights`` is (features, bits)."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the signed margin of each bit's classifier for each text."""
        normalised, offsets = _normalise_texts(texts)
        log_odds = np.zeros((len(texts), self.code.shape[1]))
        for row, features in _ngram_features(normalised, offsets):
            feature_weights = self.weights.take(features, axis=0)
            log_odds[row] += np.ones(len(feature_weights), np.float32) @ feature_weights
        return log_odds / (np.diff(offsets) + NEUTRAL_BYTES)[:, None]

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted exponential loss of each text against each codeword."""
        margins = margins.clip(-50, 50)
        pos_weights = self.trust * (self.code > 0)
        neg_weights = self.trust * (self.code < 0)
        return np.exp(-margins) @ pos_weights.T + np.exp(margins) @ neg_weights.T


def _sample_training_texts(examples: DataFrame, texts_per_language: int) -> DataFrame:
    """Sample about ``texts_per_language`` distinct texts containing a letter from each language."""
    text_hash = xxhash64("text")
    has_letter = col("text").rlike(LETTER_PATTERN)
    usable_counts = examples.groupBy("lang").agg(
        count_distinct(when(has_letter, text_hash))
    )
    counts = usable_counts.limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    fractions = [
        when(col("lang") == lang, texts_per_language / count)
        for lang, count in counts
        if count
    ]
    uniform_hash = pmod(text_hash, lit(1 << 52)) / (1 << 52)
    return (
        examples.filter(uniform_hash < coalesce(*fractions, lit(0.0)))
        .filter(has_letter)
        .distinct()
    )


def _count_ngrams(sample: DataFrame, n_languages: int) -> np.ndarray:
    """Count feature occurrences per language, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_languages * NUM_FEATURES, np.int64)
        for batch in batches:
            texts = batch["text"]
            language_ids = batch["language"].to_numpy()
            for start, stop in iter_batch_ranges(
                texts_to_bytes(texts)[1], TEXT_BATCH_BYTES
            ):
                for row, features in _ngram_features(
                    *_normalise_texts(texts[start:stop])
                ):
                    np.add.at(
                        counts, language_ids[start + row] * NUM_FEATURES + features, 1
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "times": counts[cells]})

    partial_counts = sample.mapInArrow(count_partition, "cell long, times long")
    totals = partial_counts.groupBy("cell").agg(F.sum("times").alias("times")).toArrow()
    counts = np.zeros(n_languages * NUM_FEATURES)
    counts[totals["cell"].to_numpy()] = totals["times"].to_numpy()
    return counts.reshape(n_languages, NUM_FEATURES)


def _compute_bit_weights(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """Compute naive Bayes log odds per feature and bit, weighting all languages equally."""
    ((_, whitespace_features),) = _ngram_features(*_normalise_texts(pa.array([""])))
    counts[:, whitespace_features] = 0
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    smoothing = NOISE_SHARE * (frequencies.mean(axis=0) + 100 / NUM_FEATURES)[:, None]
    pos_probs, neg_probs = (
        frequencies.T @ (mask / mask.sum(axis=0)) for mask in (code > 0, code < 0)
    )
    return np.log((pos_probs + smoothing) / (neg_probs + smoothing)).astype(np.float32)


def _calibrate(model: LanguageModel, sample: DataFrame) -> LanguageModel:
    """Rescale all bits to a common margin and derive loss weights from per-language accuracy."""
    n_bits = model.code.shape[1]

    def compute_margins(texts: pa.Array) -> list:
        return [
            to_list_array(
                model.margins(texts).ravel(), np.arange(len(texts) + 1) * n_bits
            )
        ]

    margin_stats = (
        with_text_columns(sample, "text", compute_margins, "margins array<double>")
        .select("language", posexplode("margins").alias("bit", "margin"))
        .groupBy("language", "bit")
        .agg(avg(F.abs("margin")), count_if(col("margin") > 0), F.count("*"))
    )
    abs_margins = np.zeros(model.code.shape)
    pos_rate = np.full(model.code.shape, 0.5)
    for language, bit, mean_abs_margin, n_positive, n_texts in margin_stats.collect():
        abs_margins[language, bit], pos_rate[language, bit] = mean_abs_margin, (
            n_positive + 1
        ) / (n_texts + 2)
    is_active = model.code != 0
    margin_scale = np.maximum(
        (abs_margins * is_active).sum(axis=0) / is_active.sum(axis=0), 1e-6
    )
    accuracy = np.where(model.code > 0, pos_rate, 1 - pos_rate) * is_active
    return replace(
        model,
        weights=(model.weights * (TYPICAL_MARGIN / margin_scale)).astype(np.float32),
        trust=accuracy / accuracy.sum(axis=1, keepdims=True),
    )


def fit_language_model(
    labelled: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    texts_per_language: int = 2000,
) -> LanguageModel:
    """Train a model on full texts to identify the languages in ``label``.

    Each language contributes about ``texts_per_language`` rows, sampled by text hash, or all its
    rows if it has fewer. Rows with a null label or no letters are ignored, and duplicate texts
    count once. If no rows are usable, the model has no languages.
    """
    examples = labelled.select(col(label).cast("string"), sanitize_utf8(text)).toDF(
        "lang", "text"
    )
    with Scratch(labelled.sparkSession, "language-sample") as scratch:
        sampled_texts = scratch.store(
            _sample_training_texts(examples.dropna(subset="lang"), texts_per_language)
        )
        languages = tuple(
            sorted(
                lang for (lang,) in sampled_texts.select("lang").distinct().collect()
            )
        )
        code = build_code_matrix(len(languages))
        model = LanguageModel(
            languages, code, np.zeros((NUM_FEATURES, 0), np.float32), abs(code)
        )
        if len(languages) < 2:
            return model
        language_id = array_position(lit(list(languages)), col("lang")) - 1
        sample = spread(sampled_texts.select(language_id.alias("language"), "text"))
        weights = _compute_bit_weights(_count_ngrams(sample, len(languages)), code)
        return _calibrate(replace(model, weights=weights), sample)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    ambiguity_ratio: float = 1.5,
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous`` columns without a shuffle.

    ``score`` is the predicted language's normalised inverse loss, from 0 to 1. A text is
    ``ambiguous`` if the runner-up's loss is less than ``ambiguity_ratio`` times the lowest loss. Ties
    go to the language that sorts first. A text that is null or has no letters is ``und`` with score
    0 and not ambiguous, as is every text if the model has no languages. Texts are never
    truncated. Existing columns are preserved unless they share a name with an output column.
    """
    labels = pa.array([*model.languages, UNDETERMINED, None], pa.string())
    n_languages = len(model.languages)

    def predict_batch(texts: pa.Array) -> list:
        inverse_losses = np.zeros((len(texts), len(labels)))
        inverse_losses[:, :n_languages] = 1 / (
            model.losses(model.margins(texts)) + 1e-30
        )
        has_letter = pc.match_substring_regex(texts, LETTER_PATTERN).fill_null(False)
        has_prediction = has_letter.to_numpy(zero_copy_only=False) & (n_languages > 0)
        top_two = np.argsort(-inverse_losses, axis=1, kind="stable")[:, :2]
        best, runner_up = np.take_along_axis(inverse_losses, top_two, axis=1).T
        return [
            labels.take(np.where(has_prediction, top_two[:, 0], n_languages)),
            np.divide(
                best,
                inverse_losses.sum(axis=1),
                out=np.zeros(len(texts)),
                where=has_prediction,
            ),
            labels.take(
                np.where(
                    has_prediction & (runner_up > 0), top_two[:, 1], n_languages + 1
                )
            ),
            has_prediction & (best < ambiguity_ratio * runner_up),
        ]

    schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
    return with_text_columns(docs, sanitize_utf8(text), predict_batch, schema)
