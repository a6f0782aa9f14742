"""Tests for the quality network: chunking, gradients, held-out accuracy and edge cases."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import queries
from starmart.llm.byte_network import (
    PAD_BYTE,
    CHUNK_STRIDE,
    KERNEL_SIZE,
    ByteNetwork,
    split_into_chunks,
)
from starmart.llm.quality import fit_quality_network, score_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, junk, prose, table, make_texts_df
from tests.support import rows, values

LABELS_SCHEMA = "doc_id long, quality int"


def fit(spark, texts: list, labels: list[tuple], **options):
    docs_df = make_texts_df(spark, texts)
    return fit_quality_network(
        docs_df.union(docs_df), table(spark, labels, LABELS_SCHEMA), steps=60, **options
    )


@pytest.fixture(scope="module")
def network(spark):
    rng = random.Random(0)
    texts = [(prose if doc_id % 2 else junk)(rng, 60) for doc_id in range(80)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(81)]
    return fit(
        spark, [*texts, None], [*labels, *labels, (None, 1), (3, None), (999, 0)]
    )


def test_chunks_cover_every_convolution_window():
    text = prose(random.Random(1), 100).encode()
    chunks, counts = split_into_chunks(pa.array([text.decode(), None, "é"]))
    assert counts.tolist() == [-(-len(text) // CHUNK_STRIDE), 1, 1]
    for start in range(len(text)):
        window = chunks[start // CHUNK_STRIDE, start % CHUNK_STRIDE :][:KERNEL_SIZE]
        assert bytes(window[window != PAD_BYTE]) == text[start : start + KERNEL_SIZE]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(size=p.shape) / 4 for p in ByteNetwork.untrained(rng))
    )
    batch = split_into_chunks(
        pa.array([prose(random.Random(n), 10 * n) for n in range(4)])
    )
    labels = np.array([0, 1, 1, 0])

    def compute_loss(model: ByteNetwork) -> float:
        logits = model.logits(*batch)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, grad in network.gradient(*batch, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=grad.shape)
        perturbed = (getattr(network, name) + delta for delta in (step, -step))
        net_plus, net_minus = (
            network._replace(**{name: parameter}) for parameter in perturbed
        )
        assert (compute_loss(net_plus) - compute_loss(net_minus)) / 2 == pytest.approx(
            (grad * step).sum(), rel=1e-3
        )


def test_held_out_accuracy_on_sample(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    labels = dict(
        rows(
            queries.read_corpus_table(spark, corpus_dir, "labels"), "doc_id", "quality"
        )
    )
    scored_rows = queries.quality_scores(spark, corpus_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall


def test_scoring_does_not_truncate_long_texts(spark, network):
    rng = random.Random(2)
    prefix = prose(rng, 5000)
    scored_df = score_quality(
        make_texts_df(spark, [prefix, prefix + junk(rng, 150_000)]), network
    )
    assert rows(scored_df, "doc_id", "predicted") == [(0, 1), (1, 0)]


def test_handles_edge_cases_duplicates_and_column_collisions(spark, network):
    data = [(None, text, "old", "mine") for text in EDGE_CASE_TEXTS * 2]
    docs_df = table(
        spark, data, "doc_id long, text string, score string, result string"
    )
    scored_rows = score_quality(docs_df, network).collect()
    assert len(scored_rows) == len(data)
    assert all(0 <= row.score <= 1 and row.result == "mine" for row in scored_rows)
    assert np.ptp([row.score for row in scored_rows if not row.text]) < 1e-6
    assert score_quality(make_texts_df(spark, []), network).count() == 0


@pytest.mark.parametrize(
    "labels, bound, expected",
    [
        ([], 9, 0.5),
        ([(0, 1), (1, 1)], 9, 0.75),
        ([(0, 1), (1, 1)], 1, 2 / 3),
        ([(0, 1), (0, 0)], 9, 1 / 3),
    ],
)
def test_falls_back_to_base_rate_when_a_class_is_missing(
    spark, labels, bound, expected
):
    network = fit(spark, ["a", "b"], labels, max_documents=bound)
    scored_df = score_quality(make_texts_df(spark, ["a", "zzz"]), network)
    assert values(scored_df, "score") == pytest.approx([expected] * 2)
