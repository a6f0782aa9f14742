"""Tests for tokenization and packing: token ids, sequence validity and improvement over best fit."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starmart.llm import queries
from starmart.llm.grouping_search import Island
from starmart.llm.packing import SearchConfig, assemble_sequences, pack_pieces
from starmart.llm.token_pieces import tokenize_into_pieces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    table,
    make_texts_df,
    get_tokenizer_path,
)
from tests.support import rows


def expected_pieces(
    docs: list[tuple], tokenizer_file: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    pieces = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            pieces.append(
                (doc_id, piece_index, start, end - start, ids[start:end].tobytes())
            )
    return pieces


def count_valid_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, file):
    rng = random.Random(0)
    tokens = [
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\u00a0",
        "\u3000",
        "\x85",
        "\x1c",
        "\x7f",
        "'s",
        "'",
    ]
    tokens += ["the", ".", ")", "é", "€", "の", "12", "?!", "<|endoftext|>"]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(30))) for _ in range(2000)]
    texts += [*EDGE_CASE_TEXTS, prose(rng, 60_000), "z" * 50_000]
    docs_df = make_texts_df(spark, texts)
    pieces_df = tokenize_into_pieces(
        docs_df, get_tokenizer_path(file), capacity=16, end_id=0
    )
    assert rows(pieces_df) == expected_pieces(list(enumerate(texts)), file, 16)


def test_sequence_packing_is_near_optimal_on_sample(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    docs = rows(
        queries.read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    expected = expected_pieces(docs, "byte_bpe_50k.json", 2048)
    packed_df = queries.sequence_packing(spark, corpus_dir)
    assert rows(packed_df.drop("sequence_id", "offset")) == [
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    ]
    assert (
        count_valid_sequences(packed_df, 2048)
        <= 1.005 * sum(piece[3] for piece in expected) / 2048
    )


def test_search_beats_best_fit_regardless_of_partitioning(spark):
    lengths = np.random.default_rng(0).integers(20, 55, 1200)
    pieces_df = table(
        spark, list(enumerate(lengths.tolist())), "doc_id long, length long"
    )
    config = SearchConfig(shard_pieces=600)
    packed_df = pack_pieces(pieces_df, 100, config)
    island = Island(lengths, 100, np.random.default_rng(0))
    assert (
        count_valid_sequences(packed_df, 100)
        < 0.99 * island.rank(island.founders(1)[0])[0]
    )
    assert rows(packed_df) == rows(pack_pieces(pieces_df.repartition(5), 100, config))


def test_crossover_injects_full_bins_and_unassigns_items_in_conflicting_bins():
    island = Island(np.array([6, 4, 3, 3, 2]), 10, np.random.default_rng(0))
    child = island.crossover(
        receiver=np.array([0, 1, 0, 1, 2]), donor=np.array([0, 0, 1, 2, 3])
    )
    assert child.tolist() == [3, 3, -1, -1, 2]
    assert island.best_fit(child).tolist() == [1, 1, 0, 0, 0]


def test_assemble_sequences_concatenates_pieces(spark):
    data = [(None, "one two three four five"), (1, "one"), (1, "one"), (2, None)]
    docs_df = table(spark, data, "doc_id long, text string")
    pieces_df = tokenize_into_pieces(
        docs_df, get_tokenizer_path("byte_bpe_50k.json"), capacity=4, end_id=0
    )
    packed_df = pack_pieces(pieces_df, 4)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(len(row.ids) // 4 for row in sequences.values()) == [3, 4, 4]
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert piece.offset in sequence.offsets
        assert sequence.ids[4 * piece.offset :][: 4 * piece.length] == piece.ids


def test_handles_invalid_lengths_column_collisions_and_empty_input(spark):
    schema = "doc_id long, length long, row string, offset string"
    pieces_df = table(
        spark, [(1, length, "mine", "old") for length in (None, 0, 5, 6)], schema
    )
    assert rows(pack_pieces(pieces_df, 5), "length", "row", "offset") == [
        (None, "mine", None),
        (0, "mine", None),
        (5, "mine", 0),
        (6, "mine", None),
    ]
    assert queries.build_packing_plan(make_texts_df(spark, [])).count() == 0
