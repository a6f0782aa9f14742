"""Build word shingle sets as sorted 64-bit hashes and compare them exactly within a task."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.arrays import (
    sizes_to_offsets,
    mix64,
    concat_ranges,
    parent_indices,
    row_sums,
    texts_to_bytes,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of distinct shingles processed per block when accumulating intersection sizes.
_BLOCK_SIZE = 2048


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash, computed in 8-byte chunks, and each text's word count."""
    padding, separator = (pa.scalar(value, texts.type) for value in (" " * 8, ""))
    data, offsets = texts_to_bytes(
        pc.binary_join_element_wise(pc.ascii_lower(texts), padding, separator)
    )
    in_word = np.zeros(len(data) + 1, bool)
    in_word[1:] = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    chunk_counts = (ends - starts + 7) >> 3
    word_indices = parent_indices(chunk_counts)
    chunk_offsets = sizes_to_offsets(chunk_counts)
    chunk_starts = (starts - 8 * chunk_offsets[:-1])[word_indices] + 8 * np.arange(
        len(word_indices)
    )
    remaining_bytes = (ends[word_indices] - chunk_starts).view(np.uint64)
    chunks = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)[chunk_starts]
    chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    hashes = row_sums(mix64(chunks + remaining_bytes * _HASH_MULTIPLIER), chunk_offsets)
    return hashes, np.diff(np.searchsorted(starts, offsets))


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct word shingle hashes and the per-text offsets.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    ``shingle_size`` words yields a single shingle of all its words; one with no words yields none.
    """
    word_hashes, word_counts = _hash_words(texts)
    padded_offsets = sizes_to_offsets(word_counts + shingle_size - 1)
    padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
    rolling_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        rolling_hashes = (
            rolling_hashes * _HASH_MULTIPLIER
            + padded[shift : shift + len(rolling_hashes)]
        )
    sizes = np.maximum(word_counts - shingle_size + 1, np.minimum(word_counts, 1))
    shingles = mix64(rolling_hashes[concat_ranges(padded_offsets[:-1], sizes)])
    offsets = sizes_to_offsets(sizes)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:stop].sort()
    is_duplicate = np.zeros(len(shingles) + 1, bool)
    is_duplicate[1:-1] = shingles[1:] == shingles[:-1]
    is_duplicate[offsets] = False
    return shingles[~is_duplicate[:-1]], offsets - np.searchsorted(
        np.flatnonzero(is_duplicate), offsets
    )


def compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return two 64-bit hashes that uniquely identify each set, barring a 128-bit collision."""
    return np.column_stack(
        [row_sums(shingles, offsets), row_sums(mix64(shingles), offsets)]
    )


def find_similar_pairs(
    shingles: np.ndarray,
    offsets: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (left, right) row pairs with Jaccard similarity >= ``threshold``, except self-pairs."""
    sizes = np.diff(offsets)
    row_indices = parent_indices(sizes)
    _, col_indices, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs > 1
    for mask in (left_mask, right_mask):
        is_shared &= (
            np.bincount(col_indices[mask[row_indices]], minlength=len(doc_freqs)) > 0
        )
    keep_mask = is_shared[col_indices]
    row_indices = row_indices[keep_mask]
    col_indices = (np.cumsum(is_shared) - 1)[col_indices[keep_mask]]

    left_rows = np.flatnonzero(left_mask)
    right_rows = np.flatnonzero(right_mask)
    num_cols = int(is_shared.sum())
    intersection_sizes = np.zeros((len(left_rows), len(right_rows)), np.int64)
    for block_start in range(0, num_cols, _BLOCK_SIZE):
        in_block = (col_indices >= block_start) & (
            col_indices < block_start + _BLOCK_SIZE
        )
        incidence = np.zeros(
            (len(sizes), min(_BLOCK_SIZE, num_cols - block_start)), np.float32
        )
        incidence[row_indices[in_block], col_indices[in_block] - block_start] = 1
        intersection_sizes += (incidence[left_rows] @ incidence[right_rows].T).astype(
            np.int32
        )
    size_sums = sizes[left_rows, None] + sizes[right_rows]
    weight = threshold.numerator + threshold.denominator
    src, dst = np.nonzero(
        weight * intersection_sizes >= threshold.numerator * size_sums
    )
    src, dst = left_rows[src], right_rows[dst]
    return src[src != dst], dst[src != dst]


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    root = np.arange(num_nodes)
    while (is_unmerged := root[src] != root[dst]).any():
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root
