"""A small byte-level convolutional text classifier with manual backpropagation.

Each text is split into overlapping chunks, so every convolution window fits entirely in one chunk.
Learned filters slide over the byte embeddings and are max-pooled per chunk. A dense layer maps each
chunk to features, whose length-weighted mean gives one logit per text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from starmart.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    parent_indices,
    texts_to_bytes,
)

EMBEDDING_DIM = 6
KERNEL_SIZE = 8
NUM_FILTERS = 32
HIDDEN_DIM = 24
# Number of windows per chunk. The last windows overlap the next chunk.
CHUNK_STRIDE = 64
CHUNK_SIZE = CHUNK_STRIDE + KERNEL_SIZE
# This byte never occurs in valid UTF-8, so it is safe to use as padding.
PAD_BYTE = 0xFF
CHUNKS_PER_BATCH = 256
# Scale down the filters' learning rate so they do not overfit to the words of a small sample.
FILTER_LR_SCALE = 0.1


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded chunks as rows and the chunk count per text. Empty texts get one chunk."""
    data, offsets = texts_to_bytes(texts)
    counts = np.maximum(-(-np.diff(offsets) // CHUNK_STRIDE), 1)
    text_idx = parent_indices(counts)
    starts = offsets[text_idx] + CHUNK_STRIDE * concat_ranges(0, counts)
    padded = np.concatenate([data, np.full(CHUNK_SIZE, PAD_BYTE, np.uint8)])
    chunks = np.lib.stride_tricks.sliding_window_view(padded, CHUNK_SIZE)[starts]
    remaining = offsets[text_idx + 1] - starts
    partial = np.flatnonzero(remaining < CHUNK_SIZE)
    chunks[partial] = np.where(
        np.arange(CHUNK_SIZE) < remaining[partial, None], chunks[partial], PAD_BYTE
    )
    return chunks, counts


def _fill_ratios(chunks: np.ndarray) -> np.ndarray:
    """Return the fraction of each chunk's windows that start in the text, counting at least one."""
    valid_windows = np.count_nonzero(chunks[:, :CHUNK_STRIDE] != PAD_BYTE, axis=1)
    return (np.maximum(valid_windows, 1) / CHUNK_STRIDE).astype(np.float32)


def _chunk_weights(fill_ratios: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Normalise fill ratios into chunk weights that sum to 1 per text."""
    return fill_ratios / np.repeat(
        np.add.reduceat(fill_ratios, sizes_to_offsets(counts)[:-1]), counts
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class ByteNetwork(NamedTuple):
    """Model parameters. Gradients and optimiser moments have the same shapes."""

    embedding: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialise with random weights and a zero output layer, so every text scores 0.5."""
        params = (
            rng.normal(size=(256, EMBEDDING_DIM)),
            rng.normal(size=(KERNEL_SIZE * EMBEDDING_DIM, NUM_FILTERS))
            / np.sqrt(KERNEL_SIZE * EMBEDDING_DIM),
            rng.normal(size=(NUM_FILTERS + 1, HIDDEN_DIM)) / np.sqrt(NUM_FILTERS),
            np.zeros(HIDDEN_DIM),
            np.zeros(HIDDEN_DIM),
            np.zeros(1),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute convolution outputs indexed by (phase, chunk, step, filter).

        Each window starts at ``step * KERNEL_SIZE + phase``. Windows with the same phase do not
        overlap, so they are a zero-copy view of the byte embeddings.
        """
        width = KERNEL_SIZE * EMBEDDING_DIM
        size = chunks.size * EMBEDDING_DIM
        embedded = self.embedding.take(
            np.append(chunks, [PAD_BYTE] * KERNEL_SIZE), axis=0
        ).ravel()
        responses = np.empty((KERNEL_SIZE, size // width, NUM_FILTERS), embedded.dtype)
        for phase in range(KERNEL_SIZE):
            windows = embedded[phase * EMBEDDING_DIM :][:size].reshape(-1, width)
            np.matmul(windows, self.filters, out=responses[phase])
        return responses.reshape(KERNEL_SIZE, len(chunks), -1, NUM_FILTERS)[
            :, :, : CHUNK_STRIDE // KERNEL_SIZE
        ]

    def _dense(
        self, pooled: np.ndarray, fill_ratios: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Max-pooled responses are near 2 at initialisation; centring them speeds up training.
        inputs = np.column_stack([pooled - 2, 4 * (1 - fill_ratios)])
        return inputs, np.maximum(inputs @ self.hidden + self.hidden_bias, 0)

    def logits(self, chunks: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return one logit per text, where text ``i`` has ``counts[i]`` consecutive chunks."""
        fill_ratios = _fill_ratios(chunks)
        chunk_logits = np.empty(len(chunks))
        for start in range(0, len(chunks), CHUNKS_PER_BATCH):
            batch = slice(start, start + CHUNKS_PER_BATCH)
            pooled = self._responses(chunks[batch]).max(axis=0).max(axis=1)
            chunk_logits[batch] = (
                self._dense(pooled, fill_ratios[batch])[1] @ self.output
            )
        weighted = chunk_logits * _chunk_weights(fill_ratios, counts)
        return (
            np.add.reduceat(weighted, sizes_to_offsets(counts)[:-1]) + self.output_bias
        )

    def gradient(
        self, chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss over the texts."""
        responses = self._responses(chunks)
        fill_ratios = _fill_ratios(chunks)
        chunk_idx = np.arange(len(chunks))[:, None]
        filter_idx = np.arange(NUM_FILTERS)
        argmax_step = responses.max(axis=0).argmax(axis=1)
        phase_responses = responses[:, chunk_idx, argmax_step, filter_idx]
        inputs, features = self._dense(phase_responses.max(axis=0), fill_ratios)
        weights = _chunk_weights(fill_ratios, counts)
        means = np.add.reduceat(
            features * weights[:, None], sizes_to_offsets(counts)[:-1]
        )

        grad_logits = (sigmoid(means @ self.output + self.output_bias) - labels) / len(
            labels
        )
        grad_hidden = np.outer(
            np.repeat(grad_logits, counts) * weights, self.output
        ) * (features > 0)
        grad_pooled = (grad_hidden @ self.hidden[:NUM_FILTERS].T).astype(
            self.filters.dtype
        )
        # Max pooling propagates the gradient only to the argmax window.
        starts = (
            chunk_idx * CHUNK_SIZE
            + argmax_step * KERNEL_SIZE
            + phase_responses.argmax(axis=0)
        )
        argmax_bytes = chunks.take(starts[:, :, None] + np.arange(KERNEL_SIZE))
        windows = self.embedding.take(argmax_bytes, axis=0).reshape(
            len(chunks), NUM_FILTERS, -1
        )
        num_taps = NUM_FILTERS * KERNEL_SIZE
        flat_idx = argmax_bytes.reshape(-1, num_taps).astype(
            np.intp
        ) * num_taps + np.arange(num_taps)
        grad_by_byte = np.bincount(
            flat_idx.ravel(), np.repeat(grad_pooled, KERNEL_SIZE), 256 * num_taps
        )
        return self._replace(
            embedding=grad_by_byte.reshape(256, num_taps)
            @ self.filters.T.reshape(num_taps, EMBEDDING_DIM),
            filters=np.einsum("cfw,cf->wf", windows, grad_pooled),
            hidden=inputs.T @ grad_hidden,
            hidden_bias=grad_hidden.sum(axis=0),
            output=grad_logits @ means,
            output_bias=grad_logits.sum(keepdims=True),
        )


def train(
    chunks: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    *,
    steps: int,
    batch_size: int = 64,
    chunks_per_text: int = 5,
    learning_rate: float = 0.02,
    seed: int = 0,
) -> ByteNetwork:
    """Train with Adam on class-balanced mini-batches, sampling random chunks from each text.

    The output bias is then adjusted to match the class prior of ``labels``.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    chunk_offsets = sizes_to_offsets(counts)
    for step in range(1, steps + 1) if all(map(len, class_indices)) else ():
        batch = np.concatenate(
            [rng.choice(indices, batch_size // 2) for indices in class_indices]
        )
        sample_counts = np.minimum(counts[batch], chunks_per_text)
        text_idx = np.repeat(batch, sample_counts)
        num_strata = np.repeat(sample_counts, sample_counts)
        positions = (
            concat_ranges(0, sample_counts) + rng.random(len(text_idx))
        ) / num_strata
        chunk_idx = chunk_offsets[text_idx] + (positions * counts[text_idx]).astype(int)
        grads = network.gradient(chunks[chunk_idx], sample_counts, labels[batch])
        step_size = (
            learning_rate
            * (1 - step / (steps + 1))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param_step_size = (
                step_size * FILTER_LR_SCALE if param is network.filters else step_size
            )
            param -= param_step_size * m / (np.sqrt(v) + 1e-6)
    network.output_bias[:] += np.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return network
