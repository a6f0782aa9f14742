"""Tokenize documents and split the token ids into pieces that each fit a training sequence."""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from starmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    parent_indices,
    iter_batch_ranges,
    texts_to_bytes,
)
from starmart.llm.frames import sanitize_utf8
from starmart.llm.word_cache import MAX_BATCH_BYTES, EncodedBatch, encode_by_word

WORDS_PER_CALL = 256
WORD_DELIMITERS = ' \r\n.,;:!?)"'
_IS_WORD_DELIMITER = np.isin(np.arange(256), list(WORD_DELIMITERS.encode()))
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_IS_VISIBLE_BYTE = (np.arange(256) > ord(" ")) & ~np.isin(
    np.arange(256), _WHITESPACE_LEAD_BYTES
)


def _is_word_start(
    before: np.ndarray, byte: np.ndarray, after: np.ndarray
) -> np.ndarray:
    """Detect word starts: a space before a visible character, or a delimiter after a letter."""
    is_delimiter_after_letter = (
        (before | 0x20) - ord("a") < 26
    ) & _IS_WORD_DELIMITER.take(byte)
    return is_delimiter_after_letter | (byte == ord(" ")) & _IS_VISIBLE_BYTE.take(after)


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether the tokenizer splits at every word start and preserves all input bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or set(WORD_DELIMITERS) & set(token["content"])
            for token in config["added_tokens"]
        )
    )


def make_text_encoder(
    tokenizer_json: str, wordwise: bool
) -> Callable[[pa.Array], EncodedBatch]:
    """Build a function from ``tokenizer_json`` that encodes texts as token ids and offsets."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(data: np.ndarray, offsets: np.ndarray) -> EncodedBatch:
        ids_per_text = [
            np.array(
                tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
                np.int32,
            )
            for text in to_binary_array(data, offsets)
            .cast(pa.large_string())
            .to_pylist()
        ]
        return np.concatenate([np.zeros(0, np.int32), *ids_per_text]), sizes_to_offsets(
            [len(ids) for ids in ids_per_text]
        )

    if not wordwise:
        return lambda texts: encode_texts(*texts_to_bytes(texts))

    # A byte-level vocabulary represents each byte as one character.
    vocabulary = tokenizer.get_vocab()
    token_byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        token_byte_lengths[token_id] = len(added_token.content.encode())

    def encode_words(data: np.ndarray, offsets: np.ndarray) -> EncodedBatch:
        """Encode words in concatenated batches and recover their offsets from token byte lengths."""
        starts = offsets[:-1]
        second_bytes = np.where(
            np.diff(offsets) > 1, data.take(starts + 1, mode="clip"), 0
        )
        can_concat = _is_word_start(data[starts - 1], data[starts], second_bytes)
        can_concat[::WORDS_PER_CALL] = False
        ids, _ = encode_texts(data, np.append(starts[~can_concat], len(data)))
        return ids, np.searchsorted(sizes_to_offsets(token_byte_lengths[ids]), offsets)

    return lambda texts: encode_by_word(
        *texts_to_bytes(texts), _is_word_start, encode_words
    )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int,
    end_id: int,
    key_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``key_col``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit).

    Each text is tokenized in full and ``end_id`` is appended, so null or empty text yields only
    that id. Documents longer than ``capacity`` are split so that every piece after the first is
    full. Rows are processed independently, even with duplicate keys. Other columns are dropped.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    wordwise = _supports_wordwise_encoding(json.loads(tokenizer_json))

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = make_text_encoder(tokenizer_json, wordwise)
        for batch in batches:
            for start, stop in iter_batch_ranges(
                texts_to_bytes(batch["text"])[1], MAX_BATCH_BYTES
            ):
                ids, offsets = encode(batch["text"][start:stop])
                for doc_start, doc_stop in iter_batch_ranges(offsets, 1 << 19):
                    ends = offsets[doc_start + 1 : doc_stop + 1] - offsets[doc_start]
                    ids_with_eos = np.insert(
                        ids[offsets[doc_start] : offsets[doc_stop]], ends, end_id
                    )
                    keys = batch["key"][start + doc_start : start + doc_stop]
                    yield _build_piece_batch(
                        keys, ids_with_eos, np.diff(ends, prepend=0) + 1, capacity
                    )

    texts = docs.select(
        col(key_col).alias("key"), sanitize_utf8(text_col).alias("text")
    )
    schema = f"key {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    return texts.mapInArrow(tokenize_partition, schema).withColumnRenamed(
        "key", key_col
    )


def _build_piece_batch(
    keys: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = parent_indices(piece_counts)
    piece_indices = concat_ranges(0, piece_counts)
    ends = doc_lengths[doc_indices] - capacity * (
        piece_counts[doc_indices] - 1 - piece_indices
    )
    lengths = np.minimum(ends, capacity)
    columns = {
        "key": keys.take(doc_indices),
        "piece": piece_indices.astype(np.int32),
        "start": ends - lengths,
        "length": lengths,
        "ids": to_binary_array(ids.astype("<u4"), sizes_to_offsets(lengths)).cast(
            pa.binary()
        ),
    }
    return pa.record_batch(columns)
