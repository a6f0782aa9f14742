"""Tests for nearest-neighbour search: recall against brute force, scores, ties and invalid vectors."""

import math

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.collision_index import CollisionIndex, threshold_bitmaps
from starmart.llm.neighbours import measure_recall, nearest_neighbours
from tests.llm.corpus import table
from tests.support import rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("threshold", [0, 1, 7, 8, 9, 16])
def test_threshold_bitmaps_matches_bit_counts(threshold):
    bits = np.random.default_rng(0).random((16, 640)) < np.linspace(0, 1, 640)
    bitmap = threshold_bitmaps(np.packbits(bits, axis=1).view(np.uint64), threshold)
    assert (
        np.unpackbits(bitmap.view(np.uint8)).tolist()
        == (bits.sum(axis=0) >= threshold).tolist()
    )


@pytest.mark.parametrize("dimensions", [1, 3, 64, 300])
@pytest.mark.parametrize("kind", ["unit", "any length", "clustered"])
def test_single_shard_recall(kind, dimensions):
    rng = np.random.default_rng(dimensions)
    vectors = rng.normal(size=(4000, dimensions))
    if kind == "unit":
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    elif kind == "any length":
        vectors *= rng.lognormal(size=(4000, 1))
    else:
        vectors += 5 * rng.normal(size=(8, dimensions))[rng.integers(8, size=4000)]
    index = CollisionIndex(vectors)
    query_vectors = vectors[:60]
    tenth_best = np.sort(query_vectors @ vectors.T, axis=1)[:, -10]
    top_scores = np.array([scores for _, scores in index.search(query_vectors, 10)])
    assert (top_scores >= tenth_best[:, None] - 1e-9).mean() >= 0.93
    if (kind, dimensions) == ("unit", 64):
        assert index.verified < 0.25 * len(query_vectors) * len(vectors)


def test_embedding_neighbours_scores_and_recall_on_sample(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    embeddings = rows(
        queries.read_corpus_table(spark, corpus_dir, "embeddings"),
        "vec_id",
        "embedding",
    )
    ids, vectors = (np.array(column) for column in zip(*embeddings))
    results = rows(queries.embedding_neighbours(spark, corpus_dir))
    query_indices = np.flatnonzero(ids % 20 == 0)
    hits = 0
    assert [row[:2] for row in results] == [
        (ids[q], rank) for q in query_indices for rank in range(1, 21)
    ]
    for i, query_index in enumerate(query_indices):
        exact_scores = dict(zip(ids.tolist(), vectors @ vectors[query_index]))
        del exact_scores[ids[query_index]]
        _, _, neighbours, scores = zip(*results[20 * i :][:20])
        assert scores == pytest.approx(
            [exact_scores[vec_id] for vec_id in neighbours], abs=1e-12
        )
        assert list(scores) == sorted(scores, reverse=True)
        hits += len(
            set(neighbours) & set(sorted(exact_scores, key=exact_scores.get)[-20:])
        )
    assert hits >= 0.95 * len(results)


def test_duplicate_vectors_across_shards_break_ties_by_id(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 8))
    vectors[::3] = 9
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    query_df = vectors_df.filter("vec_id < 30")
    neighbours_df = nearest_neighbours(vectors_df, query_df, 4, shard_vectors=100)
    assert rows(neighbours_df.filter("query_id = 3"), "rank", "vec_id") == [
        (1, 0),
        (2, 6),
        (3, 9),
        (4, 12),
    ]
    assert measure_recall(neighbours_df, vectors_df, query_df, 4) >= 0.95
    assert (
        measure_recall(neighbours_df.filter("rank = 1"), vectors_df, query_df, 4)
        == 0.25
    )


def test_handles_invalid_vectors_duplicates_and_column_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    data = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [5.0, 5.0]),
        (3, [-1.0, 0.0]),
    ]
    data += [
        (None, [1.0, 1.0]),
        (4, [1.0, 1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = table(
        spark,
        [(*row, "x", "y") for row in data],
        f"{VECTORS_SCHEMA}, id string, score string",
    )
    assert rows(nearest_neighbours(vectors_df, vectors_df, 5)) == [
        *[(1, 1, 2, 2.0), (1, 2, 3, -1.0)],
        *[(2, 1, 1, 2.0), (2, 2, 3, -2.0)],
        *[(3, 1, 1, -1.0), (3, 2, 2, -2.0)],
    ]
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert nearest_neighbours(empty_df, vectors_df, 5).count() == 0
    assert nearest_neighbours(vectors_df, empty_df, 5).count() == 0
