"""Quality scoring with a byte-level convolutional network trained on labelled documents."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from starmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    parent_indices,
    texts_to_bytes,
)
from starmart.llm.byte_network import (
    CHUNK_SIZE,
    ByteNetwork,
    split_into_chunks,
    sigmoid,
    train,
)
from starmart.llm.frames import with_text_columns


def fit_quality_network(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_documents: int = 10_000,
    chunks_per_document: int = 32,
    steps: int = 600,
) -> ByteNetwork:
    """Train a binary classifier that predicts a document's 0/1 label from its text alone.

    The training sample is limited to ``max_documents`` keys from ``labels``, selected by hash, and
    ``chunks_per_document`` chunks spaced evenly across each document. With the defaults, that is
    at most 23 MB.

    Rows with a null key, text or label are ignored. Keys are deduplicated, keeping the lowest
    label. If either class is missing from the sample, the model predicts a constant score, which is
    0.5 when there are no labels.
    """

    def sample_chunks(texts: pa.Array) -> list:
        chunks, chunk_counts = split_into_chunks(texts)
        sample_sizes = np.minimum(chunk_counts, chunks_per_document)
        doc_idx = parent_indices(sample_sizes)
        chunk_idx = (
            (2 * concat_ranges(0, sample_sizes) + 1)
            * chunk_counts[doc_idx]
            // (2 * sample_sizes[doc_idx])
        )
        sampled_chunks = chunks[sizes_to_offsets(chunk_counts)[doc_idx] + chunk_idx]
        return [
            to_binary_array(
                sampled_chunks.ravel(), sizes_to_offsets(sample_sizes) * CHUNK_SIZE
            )
        ]

    sampled_labels = (
        labels.select(col(key).alias("key"), col(label).cast("int").alias("label"))
        .filter(col("key").isNotNull() & col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.min("label").alias("label"))
        .orderBy(xxhash64("key"), "key")
        .limit(max_documents)
    )
    texts = docs.select(col(key).alias("key"), col(text).alias("text")).dropna()
    examples = texts.join(broadcast(sampled_labels), "key")
    sample = (
        with_text_columns(examples, "text", sample_chunks, "chunks binary")
        .groupBy("key", "label")
        .agg(F.min("chunks").alias("chunks"))
        .toArrow()
        .sort_by("key")
    )
    data, offsets = texts_to_bytes(sample["chunks"].combine_chunks())
    chunk_counts = np.diff(offsets) // CHUNK_SIZE
    return train(
        data.reshape(-1, CHUNK_SIZE),
        chunk_counts,
        sample["label"].to_numpy(),
        steps=steps,
    )


def score_quality(
    docs: DataFrame, network: ByteNetwork, *, text: str = "text", threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Texts are scored without truncation or a shuffle. Null text is scored as an empty string, which
    is one chunk of padding. All rows are preserved, including duplicates. Existing ``score`` and
    ``predicted`` columns are overwritten; other columns are unchanged.
    """

    def predict_proba(texts: pa.Array) -> list:
        return [sigmoid(network.logits(*split_into_chunks(texts)))]

    scored = with_text_columns(docs, text, predict_proba, "score double")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
