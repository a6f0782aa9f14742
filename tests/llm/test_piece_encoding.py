"""Tests comparing the transducer with the SentencePiece library for BPE and unigram models."""

import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from starmart.llm import queries
from starmart.llm.arrays import to_list_array
from starmart.llm.piece_encoding import (
    compile_piece_model,
    decode_pieces,
    encode_pieces,
)
from starmart.llm.piece_model import BYTE, NORMAL, UNKNOWN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    prose,
    table,
    make_texts_df,
    get_tokenizer_path,
)
from tests.support import rows

MODEL_FILE = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def transducer():
    return compile_piece_model(get_tokenizer_path(MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(MODEL_FILE))


def encode(transducer, texts: list[str]) -> list[list[int]]:
    return to_list_array(*transducer.encode(pa.array(texts, pa.string()))).to_pylist()


def test_bpe_ids_match_sentencepiece(transducer, library):
    rng = random.Random(0)
    pieces = [
        library.id_to_piece(piece_id).replace("▁", " ")
        for piece_id in range(259, 32_000)
    ]
    texts = ["".join(rng.choices(pieces, k=12)) for _ in range(3000)]
    texts += [
        "".join(rng.choices("aaenst  ▁\n=-*é😀\U0010fffd", k=40)) for _ in range(3000)
    ]
    texts += [char * length for char in " =-*a" for length in range(1, 70)]
    texts += [
        *EDGE_CASE_TEXTS[1:],
        "<s> <0x41> <unk>",
        prose(rng, 9000, SYLLABLES["cc"]),
    ]
    texts += ["a" * 100_000, "".join(rng.choices("etaoin", k=50_000))]
    assert encode(transducer, texts) == library.encode(texts)


def write_unigram_model(
    path: Path, scores: dict[str, float], byte_fallback: bool = True
) -> str:
    """Write a manually serialized unigram model with the standard NFKC normaliser and return its path."""

    def serialize_piece(piece: str, score: float, piece_type: int) -> bytes:
        piece_bytes = piece.encode()
        body = b"\x0a%c%s\x15%s\x18%c" % (
            len(piece_bytes),
            piece_bytes,
            struct.pack("<f", score),
            piece_type,
        )
        return b"\x0a%c%s" % (len(body), body)

    pieces = [
        serialize_piece("<unk>", 0, UNKNOWN),
        *(serialize_piece(f"<0x{n:02X}>", 0, BYTE) for n in range(256)),
    ]
    pieces += [serialize_piece(piece, score, NORMAL) for piece, score in scores.items()]
    trainer_spec = b"\x12\x03\x98\x02%c" % byte_fallback
    whitespace_options = dict(
        add_dummy_prefix=True, escape_whitespaces=True, remove_extra_whitespaces=True
    )
    normaliser_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc", **whitespace_options
    ).serialized_model_proto()
    path.write_bytes(b"".join(pieces) + normaliser_spec + trainer_spec)
    return str(path)


def test_unigram_ids_with_character_map_match_sentencepiece(tmp_path):
    rng = random.Random(1)
    pieces = ["".join(rng.choices("▁abfié", k=rng.randint(2, 4))) for _ in range(150)]
    path = write_unigram_model(
        tmp_path / "m", {s: -rng.uniform(2, 9) for s in [*"▁abfié", *pieces]}
    )
    tokens = [*"abfié  \t\x00ﬁＡａ①\u00a0\u200b▁x", "e\u0301"]
    texts = ["".join(rng.sample(tokens, rng.randrange(12))) for _ in range(3000)]
    library = SentencePieceProcessor(model_file=path)
    transducer = compile_piece_model(path)
    assert encode(transducer, texts) == library.encode(texts)
    decoded = transducer.decode(*transducer.encode(pa.array(texts)))
    assert decoded.to_pylist() == [library.decode(ids) for ids in library.encode(texts)]


def test_rejects_model_without_byte_fallback(tmp_path):
    with pytest.raises(ValueError, match="byte fallback"):
        compile_piece_model(
            write_unigram_model(tmp_path / "m", {"a": -1}, byte_fallback=False)
        )


def test_sentencepiece_ids_match_library_on_sample(spark, data_dir, library):
    corpus_dir = str(data_dir / "sf0.01")
    texts = dict(
        rows(
            queries.read_corpus_table(spark, corpus_dir, "documents"), "doc_id", "text"
        )
    )
    encoded_rows = queries.sentencepiece_ids(spark, corpus_dir).collect()
    expected = {doc_id: library.encode(text) for doc_id, text in texts.items()}
    assert {row.doc_id: row.ids for row in encoded_rows} == expected
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in encoded_rows)


def test_round_trip_handles_edge_cases_and_column_collisions(spark, transducer):
    texts = [*EDGE_CASE_TEXTS * 2, "  two  spaces ", prose(random.Random(2), 200_000)]
    data = [(None, text, "old") for text in texts]
    docs_df = table(spark, data, "doc_id long, text string, ids string")
    decoded_df = decode_pieces(
        encode_pieces(docs_df, transducer, verify=True), transducer, text="decoded"
    )
    is_lossless = col("text").eqNullSafe(col("decoded")) & col("round_trip")
    assert decoded_df.filter(is_lossless).count() == len(texts)
    space_marker_df = make_texts_df(spark, ["a▁b"])
    assert (
        not encode_pieces(space_marker_df, transducer, verify=True).first().round_trip
    )
    assert encode_pieces(make_texts_df(spark, [None]), transducer).first().ids is None
    assert encode_pieces(make_texts_df(spark, []), transducer).count() == 0


def test_decode_handles_special_ids_invalid_ids_and_malformed_utf8(
    spark, transducer, library
):
    hello_ids = library.encode("Hello world")
    data = list(
        enumerate(
            [[1, *hello_ids, 2], [None, -1, *hello_ids, 32_000], [3 + 0xC3], [], None]
        )
    )
    decoded_df = decode_pieces(
        table(spark, data, "number int, ids array<int>"), transducer
    )
    assert [text for _, text in rows(decoded_df, "number", "text")] == [
        *["Hello world"] * 2,
        "\ufffd",
        "",
        None,
    ]
    assert transducer.decode(np.array([0]), np.array([0, 1]))[
        0
    ].as_py() == library.decode([0])
