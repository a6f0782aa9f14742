"""Test the Jaccard join against a brute-force reference, using texts near the similarity threshold."""

import itertools
import random
import re
import string
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from starmart.llm import queries
from starmart.llm.jaccard_join import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
)
from starmart.llm.segments import SizeBands, allocate_units
from starmart.llm.shingles import build_shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    prose,
    table,
    make_texts_df,
)
from tests.support import counting_rows, rows, settings

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_MAP))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_links(
    shingle_sets: list[frozenset], similarity: float
) -> list[tuple[int, int]]:
    threshold = Fraction(str(similarity))
    return [
        (i, j)
        for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    ]


def brute_force_components(texts: list, width: int, similarity: float) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    labels = list(range(len(shingle_sets)))
    for i, j in brute_force_links(shingle_sets, similarity):
        low, high = sorted((labels[i], labels[j]))
        if low < high:
            labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label)
        for doc_id, label in enumerate(labels)
    ]


def make_near_duplicate_corpus(seed: int) -> list[str | None]:
    """Generate near-duplicates of varying similarity, edit chains, shared passages, short texts and edge cases."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A  b",
        "a\nB",
        "É",
        "é",
        "x" * 20,
        "x" * 21,
    ]
    for num_words in (4, 9, 14, 22, 31, 45, 66, 97, 145, 215):
        base_text = prose(rng, num_words)
        texts += [
            apply_random_edits(rng, base_text, rng.randint(0, 1 + num_words // 30))
            for _ in range(14)
        ]
        texts += [
            " ".join(base_text.split()[: num_words - num_dropped])
            for num_dropped in range(0, num_words // 3, 3)
        ]
    chain_text, cluster_text, shared_passage = (
        prose(rng, 90),
        prose(rng, 120),
        prose(rng, 80),
    )
    texts += [chain_text := apply_random_edits(rng, chain_text, 1) for _ in range(25)]
    texts += [
        apply_random_edits(rng, cluster_text, rng.randint(0, 4)) for _ in range(120)
    ]
    texts += [f"{prose(rng, rng.randint(2, 40))} {shared_passage}" for _ in range(60)]
    rng.shuffle(texts)
    return texts


def test_shingle_sets_match_brute_force():
    texts = make_near_duplicate_corpus(0)
    hashes, offsets = build_shingle_sets(pa.array(texts), 3)
    expected = [shingles(text, 3) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert len(set(hashes)) == len(frozenset().union(*expected))


@pytest.mark.parametrize(
    "width, similarity, block", [(3, 0.9, 1 << 19), (5, 0.8, 9000)]
)
def test_components_match_brute_force(spark, width, similarity, block):
    texts = make_near_duplicate_corpus(width)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        components_df = jaccard_components(
            make_texts_df(spark, texts),
            shingle_words=width,
            similarity=similarity,
            block_shingles=block,
        )
        assert rows(components_df) == brute_force_components(texts, width, similarity)


@pytest.mark.parametrize("width, similarity", [(3, 0.9), (2, 0.55)])
def test_finds_all_similar_pairs(spark, width, similarity):
    texts = make_near_duplicate_corpus(7)
    members_df, links_df = jaccard_join(
        make_texts_df(spark, texts),
        shingle_words=width,
        similarity=similarity,
        block_shingles=20_000,
    )
    fingerprints = dict(rows(members_df, "doc_id", "fingerprint"))
    pairs = brute_force_links([shingles(text, width) for text in texts], similarity)
    expected = {
        tuple(sorted((fingerprints[i], fingerprints[j])))
        for i, j in pairs
        if fingerprints[i] != fingerprints[j]
    }
    assert rows(links_df) == sorted(expected) and len(expected) > 300


def test_jaccard_groups_matches_brute_force_on_sample_data(spark, data_dir):
    snapshot_dir = str(data_dir / "sf0.001")
    docs = rows(
        queries.read_corpus_table(spark, snapshot_dir, "documents"), "doc_id", "text"
    )
    components = brute_force_components([text for _, text in docs], 3, 0.9)
    expected = [
        (docs[index][0], size, docs[root_index][0])
        for index, size, root_index in components
    ]
    assert rows(queries.jaccard_groups(spark, snapshot_dir)) == expected


@pytest.mark.parametrize("similarity", [0.3, 0.8, 0.9, 1.0])
def test_compatible_sizes_share_a_band_with_enough_units(similarity):
    bands = SizeBands(similarity)
    sizes = np.arange(1, 200)
    units = defaultdict(dict)
    for index, band in zip(*bands.members(sizes)):
        units[sizes[index]][band] = bands.units(sizes[index], band)
        assert units[sizes[index]][band] <= bands.segments[band]
    for small, large in itertools.combinations_with_replacement(sizes.tolist(), 2):
        if small >= bands.least * large:
            max_symmetric_difference = (
                (small + large) * (1 - bands.least) // (1 + bands.least)
            )
            band = bands.band_of(small)
            assert (
                min(units[small][band], units[large][band]) > max_symmetric_difference
            )


def test_allocation_skips_highest_cost_units():
    member_ids = np.array([0, 0, 0, 1, 1])
    spare_units = np.array([3, 1])
    first_costs = np.array([900.0, 0, 1, 5, 0])
    second_costs = np.array([0.0, 50, 2, 0, 1])
    assert allocate_units(
        member_ids, first_costs, second_costs, spare_units
    ).tolist() == [0, 1, 2, 1, 2]


def test_handles_ties_null_and_duplicate_keys_long_texts_and_column_collisions(spark):
    rng = random.Random(3)
    long_text = prose(rng, 120_000)
    short_text = "a b c d e f g h"
    data = [
        (1, long_text),
        (2, apply_random_edits(rng, long_text, 50)),
        (3, long_text[:300_000] + prose(rng, 60_000)),
        (None, short_text),
        (9, short_text + " i"),
        (9, short_text + " i"),
        (9, "unrelated"),
        (None, "alone"),
        (7, None),
        (8, ""),
    ]
    schema = "doc_id long, text string, identity string, fingerprint string"
    docs_df = table(spark, [(*row, "mine", "too") for row in data], schema)
    assert rows(jaccard_components(docs_df), "doc_id", "component_id") == [
        *[(None, None), (None, 9), (1, 1), (2, 1), (3, 3), (7, 7), (8, 8)],
        *[(9, 9)] * 3,
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "identity") == [
        (key, "mine") for key in (None, 1, 3, 7, 8, 9, 9)
    ]


def test_large_group_just_below_threshold_is_not_compared_across_blocks(spark):
    template = prose(random.Random(4), 64)
    texts = [
        f"{template} {' '.join(f'{n}w{i}' for i in range(8))}" for n in range(1500)
    ]
    shuffled_row_counts = []
    for block_size in (100_000, 3000):
        with counting_rows(spark) as metrics:
            components_df = jaccard_components(
                make_texts_df(spark, texts), block_shingles=block_size
            )
            assert components_df.filter("doc_id != component_id").count() == 0
        shuffled_row_counts.append(metrics["shuffled"])
    assert shuffled_row_counts[1] < 1.1 * shuffled_row_counts[0]


def test_handles_empty_input(spark):
    assert jaccard_components(make_texts_df(spark, [])).count() == 0
