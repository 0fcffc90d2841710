"""A small byte-level convolutional network for text classification.

Each text is split into chunks that overlap by ``FILTER_WIDTH - 1`` bytes, so every byte window falls in
exactly one chunk. Bytes are embedded, convolved and max-pooled per chunk, then passed through a hidden
layer. The hidden activations are mean- and max-pooled across chunks to compute the text's logit.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fluebook.llm.training import sigmoid

CHUNK_WINDOWS = 128
FILTER_WIDTH = 4
N_FILTERS = 32
EMBEDDING_SIZE = 8
N_HIDDEN = 16

_CHUNK_BYTES = CHUNK_WINDOWS + FILTER_WIDTH - 1
# Number of chunks convolved at a time, which bounds memory use regardless of text length.
_CHUNKS_PER_BATCH = 32
# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"


def split_into_chunks(text: bytes) -> np.ndarray:
    """Return one row of bytes per chunk. The last chunk is padded, and an empty text gives one all-padding chunk."""
    n_chunks = max(1, -((FILTER_WIDTH - 1 - len(text)) // CHUNK_WINDOWS))
    padded = text.ljust(n_chunks * CHUNK_WINDOWS + FILTER_WIDTH - 1, _PADDING)
    return np.ndarray(
        (n_chunks, _CHUNK_BYTES), np.uint8, padded, strides=(CHUNK_WINDOWS, 1)
    )


@dataclass(frozen=True)
class ByteNetwork:
    """The network's learned parameters, with its forward and backward passes."""

    embeddings: np.ndarray
    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialise a network with random weights and a zero output layer, so it predicts 0.5 for every text."""

        def init_weights(n_inputs: int, n_outputs: int) -> np.ndarray:
            return (
                rng.standard_normal((n_inputs, n_outputs), np.float32) / n_inputs**0.5
            )

        embeddings = rng.standard_normal((256, EMBEDDING_SIZE), np.float32) / 2
        zeros = [np.zeros(size, np.float32) for size in (N_HIDDEN, 2 * N_HIDDEN, 1)]
        return cls(
            embeddings,
            init_weights(FILTER_WIDTH * EMBEDDING_SIZE, N_FILTERS),
            init_weights(N_FILTERS, N_HIDDEN),
            *zeros
        )

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Predict the probability of label 1 for each text."""
        chunks, n_chunks = _stack_chunks(texts)
        pooled = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in _batch_chunks(chunks)]
        )
        return self._combine(pooled, n_chunks)[-1]

    def gradients(
        self, texts: list[bytes], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy loss, keyed by parameter name."""
        chunks, n_chunks = _stack_chunks(texts)
        max_indices = np.concatenate(
            [self._responses(batch).argmax(axis=0) for batch in _batch_chunks(chunks)]
        )
        # Only each filter's argmax window affects the output, so recompute the forward pass on just those windows.
        window_bytes = chunks[
            np.arange(len(chunks))[:, None, None],
            max_indices[..., None] + np.arange(FILTER_WIDTH),
        ]
        windows = self.embeddings.take(window_bytes, axis=0).reshape(
            len(chunks), N_FILTERS, -1
        )
        pooled = np.einsum("cfi,if->cf", windows, self.filters)
        activations, features, probabilities = self._combine(pooled, n_chunks)

        grad_logit = ((probabilities - labels) / len(texts)).astype(pooled.dtype)
        text_idx = np.repeat(np.arange(len(texts)), n_chunks)
        is_maximum = activations == features[text_idx, N_HIDDEN:]
        n_tied = np.add.reduceat(
            is_maximum, np.cumsum(n_chunks) - n_chunks, dtype=np.int64
        )[text_idx]
        partials = (
            self.output[:N_HIDDEN] / n_chunks[text_idx, None]
            + self.output[N_HIDDEN:] * is_maximum / n_tied
        )
        grad_hidden = (
            grad_logit[text_idx, None] * partials * (1 - activations**2)
        ).astype(pooled.dtype)
        grad_pooled = grad_hidden @ self.hidden.T
        grad_embedded = (grad_pooled[..., None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        return {
            "embeddings": np.stack(
                [
                    np.bincount(window_bytes.ravel(), column, 256)
                    for column in grad_embedded.T
                ],
                axis=1,
            ),
            "filters": np.einsum("cfi,cf->if", windows, grad_pooled),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logit @ features,
            "output_bias": grad_logit.sum(keepdims=True),
        }

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return the convolution outputs, indexed by ``(window, chunk, filter)``."""
        embedded = self.embeddings.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING_SIZE
        ]
        # One small matmul per window position avoids a copy, and avoids threads that would compete with other tasks.
        return windows.swapaxes(0, 1) @ self.filters

    def _combine(
        self, pooled: np.ndarray, n_chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hidden activations per chunk, and the pooled features and probability per text."""
        activations = np.tanh(pooled @ self.hidden + self.hidden_bias)
        offsets = np.cumsum(n_chunks) - n_chunks
        means = (
            np.add.reduceat(activations, offsets, dtype=np.float64) / n_chunks[:, None]
        )
        features = np.hstack([means, np.maximum.reduceat(activations, offsets)])
        return activations, features, sigmoid(features @ self.output + self.output_bias)


def _stack_chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    chunks_per_text = [split_into_chunks(text) for text in texts]
    return np.concatenate(chunks_per_text), np.array(
        [len(chunks) for chunks in chunks_per_text]
    )


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    return [
        chunks[start : start + _CHUNKS_PER_BATCH]
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
    ]
