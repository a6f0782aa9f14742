"""Encode each distinct word in a batch only once, for tokenizers that work word by word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    iter_batch_ranges,
    texts_to_bytes,
)

# Larger batches have a higher share of repeated words, which improves the cache hit rate.
MAX_BATCH_BYTES = 32 << 20

EncodedBatch = tuple[np.ndarray, np.ndarray]


def encode_by_word(
    data: np.ndarray,
    offsets: np.ndarray,
    is_word_start: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    encode: Callable[[np.ndarray, np.ndarray], EncodedBatch],
) -> EncodedBatch:
    """Encode a batch of texts and return the token ids and per-text offsets.

    ``is_word_start`` takes the previous, current and next bytes and returns a mask of word starts.
    ``encode`` takes the distinct words' bytes and offsets and returns their token ids and offsets.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    for start in range(0, len(data) - 2, 1 << 18):
        chunk = data[start : start + (1 << 18) + 2]
        is_boundary[start + 1 : start + len(chunk) - 1] = is_word_start(
            chunk[:-2], chunk[1:-1], chunk[2:]
        )
    # The lookahead for a text's last byte belongs to the next text, so it must not cause a split.
    is_boundary[offsets[1:] - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words: pa.DictionaryArray = to_binary_array(data, boundaries).dictionary_encode()
    first_word_indices = np.searchsorted(boundaries, offsets)
    del is_boundary, boundaries

    cached_ids, cached_offsets = encode(*texts_to_bytes(words.dictionary))
    word_indices = words.indices.to_numpy()
    token_counts = np.diff(cached_offsets).astype(np.int32)
    word_offsets = sizes_to_offsets(token_counts[word_indices])
    token_ids = np.empty(word_offsets[-1], np.int32)
    for start, stop in iter_batch_ranges(word_offsets, 1 << 16):
        chunk = word_indices[start:stop]
        gather_indices = concat_ranges(cached_offsets[chunk], token_counts[chunk])
        token_ids[word_offsets[start] : word_offsets[stop]] = cached_ids[gather_indices]
    return token_ids, word_offsets[first_word_indices]
