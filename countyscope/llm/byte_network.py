"""A small convolutional network over raw bytes, in NumPy.

Each text is split into overlapping chunks, which pass through a byte embedding, a 1D convolution
and max pooling. Max pooling cannot detect repetition, so the frequency of the maxima is an extra
feature. A hidden layer produces per-chunk features, which are averaged over all chunks to compute
the text's probability.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from countyscope.llm.arrays import enumerate_runs, counts_to_offsets

CHUNK_BYTES, CHUNK_STRIDE = 192, 176
EMBEDDING = 8
FILTER_BYTES = 5
FILTERS = 48
HIDDEN = 16
PADDING = 256

_CHUNK_BATCH_SIZE = 24


def chunk_layout(
    offsets: np.ndarray, max_chunks: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's text index and start offset. Chunks are evenly spaced across a text.

    Unless capped at ``max_chunks`` per text, chunks overlap by more than the filter width.
    """
    excess_bytes = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
    counts = np.clip(-(-excess_bytes // CHUNK_STRIDE) + 1, 1, max_chunks)
    text_ids, chunk_indices = enumerate_runs(counts)
    return (
        text_ids,
        offsets[text_ids]
        + chunk_indices * excess_bytes[text_ids] // np.maximum(counts - 1, 1)[text_ids],
    )


def extract_chunks(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    """Return one row of symbols per chunk, padded past the end of its text."""
    positions = starts[:, None] + np.arange(CHUNK_BYTES)
    in_bounds = positions < text_ends[:, None]
    chunks = np.full(positions.shape, PADDING, np.int16)
    chunks[in_bounds] = data[positions[in_bounds]]
    return chunks


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits.astype(np.float64) / 2)


@dataclass
class ByteNetwork:
    """The network's weights: about 5,000 parameters, regardless of corpus size."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize with random filters and a constant output of 0.88 (positive by default)."""

        def init_normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        return cls(
            init_normal(PADDING + 1, EMBEDDING, scale=0.5),
            init_normal(
                FILTER_BYTES * EMBEDDING,
                FILTERS,
                scale=(FILTER_BYTES * EMBEDDING) ** -0.5,
            ),
            init_normal(FILTERS, scale=0) - 1,
            init_normal(FILTERS + 1, HIDDEN, scale=FILTERS**-0.5),
            init_normal(HIDDEN, scale=0),
            init_normal(HIDDEN, scale=0),
            init_normal(1, scale=0) + 2,
        )

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Compute the convolution outputs, indexed by position, chunk and filter."""
        embedded = self.embedding.take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, len(self.filters), axis=1)[
            :, ::EMBEDDING
        ]
        flat_windows = windows.swapaxes(0, 1).copy().reshape(-1, len(self.filters))
        return (flat_windows @ self.filters).reshape(-1, len(chunks), FILTERS)

    def _pool(self, responses: np.ndarray) -> np.ndarray:
        """Max-pool each filter per chunk and append a feature for how often the maxima occur."""
        maxima = responses.max(axis=0)
        peak_counts = (
            (responses > maxima - 1e-4).view(np.uint8).sum(axis=0, dtype=np.uint8)
        )
        repetition_score = (
            np.log2(peak_counts, dtype=np.float64).sum(axis=1) / FILTERS**0.5
        )
        return np.column_stack([maxima + self.filter_bias, repetition_score])

    def _features(self, pooled: np.ndarray) -> np.ndarray:
        return np.tanh(pooled @ self.hidden + self.hidden_bias)

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each text in ``data``, using all of its bytes."""
        text_ids, starts = chunk_layout(offsets)
        logits = np.empty(len(text_ids))
        for batch_start in range(0, len(text_ids), _CHUNK_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _CHUNK_BATCH_SIZE)
            chunks = extract_chunks(data, starts[batch], offsets[text_ids[batch] + 1])
            logits[batch] = (
                self._features(self._pool(self._responses(chunks))) @ self.output
            )
        return _sigmoid(
            np.bincount(text_ids, logits) / np.bincount(text_ids) + self.output_bias
        )

    def gradients(
        self, chunks: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute gradients of the mean log loss. Each text must have the same number of chunks."""
        chunks_per_text = len(chunks) // len(labels)
        responses = self._responses(chunks)
        pooled = self._pool(responses)
        features = self._features(pooled)
        logits = (features @ self.output).reshape(-1, chunks_per_text).mean(
            axis=1
        ) + self.output_bias

        grad_logits = np.repeat(_sigmoid(logits) - labels, chunks_per_text) / len(
            chunks
        )
        grad_hidden = np.outer(grad_logits, self.output) * (1 - features**2)
        grad_pooled = grad_hidden @ self.hidden[:FILTERS].T
        # Max pooling backpropagates only through each filter's argmax window.
        peaks = (responses == responses.max(axis=0)).argmax(axis=0)[:, :, None]
        symbols = chunks[
            np.arange(len(chunks))[:, None, None], peaks + np.arange(FILTER_BYTES)
        ]
        windows = self.embedding.take(symbols, axis=0).reshape(*grad_pooled.shape, -1)
        grad_windows = (grad_pooled[:, :, None] * self.filters.T).reshape(-1, EMBEDDING)
        grad_embedding = [
            np.bincount(symbols.ravel(), column, PADDING + 1)
            for column in grad_windows.T
        ]
        return {
            "embedding": np.stack(grad_embedding, axis=1),
            "filters": np.einsum("cfw,cf->wf", windows, grad_pooled),
            "filter_bias": grad_pooled.sum(axis=0),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ features,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def train_network(
    chunks: np.ndarray,
    chunk_counts: np.ndarray,
    labels: np.ndarray,
    steps: int,
    seed: int,
    batch_size: int = 32,
    chunks_per_text: int = 2,
    learning_rate: float = 0.01,
    weight_decay: float = 0.05,
) -> ByteNetwork:
    """Train with AdamW on sampled chunks. Text ``i`` has ``chunk_counts[i]`` consecutive chunks."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    chunk_offsets = counts_to_offsets(chunk_counts)
    moments = {
        name: np.zeros((2, *weights.shape)) for name, weights in vars(network).items()
    }
    for step in range(1, steps + 1 if len(labels) else 0):
        text_ids = rng.integers(len(labels), size=batch_size)
        chunk_text_ids = np.repeat(text_ids, chunks_per_text)
        sampled_chunks = chunks[
            chunk_offsets[chunk_text_ids] + rng.integers(chunk_counts[chunk_text_ids])
        ]
        current_lr = learning_rate * min(1, 2 * (1 - step / (steps + 1)))
        for name, gradient in network.gradients(
            sampled_chunks, labels[text_ids]
        ).items():
            weights, (first_moment, second_moment) = (
                getattr(network, name),
                moments[name],
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            direction = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
            )
            weights -= current_lr * (direction + weight_decay * weights)
    return network
