"""Score text quality with a small convolutional network over UTF-8 bytes.

Each text is split into chunks that overlap by ``KERNEL_SIZE - 1`` bytes, so every filter is applied at every
position. Filter outputs are max-pooled within each chunk, then mean- and max-pooled across chunks and fed to a single
logistic unit. The mean measures how much of the text matches a pattern, and the maximum how strongly it matches.

Each byte is embedded together with a flag that marks whether it ends a recently repeated sequence. Without the flag,
the narrow filters could not detect repetitive text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame

from adtally.llm.batches import map_texts, iter_text_slices
from adtally.llm.learning import Adam, prior_logit, sigmoid
from adtally.llm.ragged import RaggedArray, sizes_to_offsets
from adtally.llm.sampling import sample_labelled_docs

# Filter width in bytes, and number of positions per pooling window.
KERNEL_SIZE = 5
CHUNK_SIZE = 128

# A token ID is a byte value, a byte value plus REPEATED if the byte ends a repeat, or PADDING.
# A repeat is a byte trigram that also occurs at most MAX_REPEAT_DISTANCE bytes earlier.
REPEATED, PADDING = 256, 512
MAX_REPEAT_DISTANCE = 32

# Chunks per convolution batch, small enough to fit in the CPU cache.
CHUNKS_PER_BATCH = 32


def chunked(texts: pa.Array) -> RaggedArray:
    """Encode each text as chunks of ``CHUNK_SIZE + KERNEL_SIZE - 1`` tokens. An empty text is one chunk of padding."""
    text_bytes = RaggedArray.of_bytes(texts)
    chunk_counts = np.maximum(1, -(-text_bytes.sizes // CHUNK_SIZE))
    chunk_offsets = sizes_to_offsets(chunk_counts + 1)
    tokens = np.full(
        chunk_offsets[-1] * CHUNK_SIZE + KERNEL_SIZE - 1, PADDING, np.int16
    )
    for row, start in enumerate((chunk_offsets[:-1] * CHUNK_SIZE).tolist()):
        tokens[start : start + len(text_bytes[row])] = text_bytes[row]

    tokens32 = tokens.astype(np.int32)
    trigrams = tokens32[:-2] << 20 | tokens32[1:-1] << 10 | tokens32[2:]
    is_repeat = np.zeros(len(tokens), bool)
    for lag in range(1, MAX_REPEAT_DISTANCE + 1):
        is_repeat[lag + 2 :] |= trigrams[lag:] == trigrams[:-lag]
    tokens += (is_repeat & (tokens != PADDING)) * np.int16(REPEATED)
    chunks = sliding_window_view(tokens, CHUNK_SIZE + KERNEL_SIZE - 1)[::CHUNK_SIZE]
    return RaggedArray(
        np.delete(chunks, chunk_offsets[1:] - 1, axis=0), sizes_to_offsets(chunk_counts)
    )


class ByteCNN(NamedTuple):
    """Model parameters. ``output`` holds the weights of the mean-pooled features, then the max-pooled features."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return the filter responses, indexed by position, chunk and filter."""
        windows = sliding_window_view(chunks.T, KERNEL_SIZE, axis=0)
        # A small matmul per position stays single-threaded; one large matmul would compete with Spark for cores.
        return (
            self.embedding.take(windows, axis=0).reshape(CHUNK_SIZE, len(chunks), -1)
            @ self.filters
        )

    def combine(
        self, chunks: RaggedArray, max_responses: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each chunk's activations, each chunk's fraction of its text, and each text's pooled features."""
        activations = np.maximum(max_responses + self.filter_bias, 0)
        lengths = np.maximum(1, (chunks.values[:, :CHUNK_SIZE] != PADDING).sum(axis=1))
        fractions = (lengths / chunks.sum(lengths)[chunks.rows])[:, None]
        return (
            activations,
            fractions,
            np.hstack(
                [
                    chunks.sum(activations * fractions),
                    np.maximum.reduceat(activations, chunks.offsets[:-1]),
                ]
            ),
        )

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the probability of label 1 for each text."""
        chunks = chunked(texts)
        max_responses = np.concatenate(
            [
                self.convolve(batch).max(axis=0)
                for batch in _split_into_batches(chunks.values)
            ]
        )
        return pa.array(
            sigmoid(
                self.combine(chunks, max_responses)[2] @ self.output + self.output_bias
            )
        )

    def gradients(self, texts: RaggedArray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean log loss gradient for each parameter. Only windows selected by max pooling contribute."""
        max_positions = np.concatenate(
            [
                self.convolve(batch).argmax(axis=0)
                for batch in _split_into_batches(texts.values)
            ]
        )
        tokens = texts.values[
            np.arange(len(max_positions))[:, None],
            max_positions.T[:, :, None] + np.arange(KERNEL_SIZE),
        ]
        embedded = self.embedding.take(tokens, axis=0).reshape(*tokens.shape[:2], -1)
        activations, fractions, features = self.combine(
            texts, np.einsum("fcw,wf->cf", embedded, self.filters)
        )

        logit_grads = (
            sigmoid(features @ self.output + self.output_bias) - labels
        ) / len(labels)
        (mean_weights, max_weights), rows = np.split(self.output, 2), texts.rows
        is_max = activations == features[rows, len(mean_weights) :]
        response_grads = (
            logit_grads[rows, None]
            * (
                mean_weights * fractions
                + max_weights * is_max / texts.sum(is_max)[rows]
            )
            * (activations > 0)
        )

        bins = (
            np.arange(len(tokens) * KERNEL_SIZE).reshape(-1, 1, KERNEL_SIZE)
            * (PADDING + 1)
            + tokens
        )
        token_grads = np.bincount(
            bins.ravel(),
            np.repeat(response_grads.T.ravel(), KERNEL_SIZE),
            len(tokens) * KERNEL_SIZE * (PADDING + 1),
        )
        token_grads = token_grads.reshape(-1, PADDING + 1)
        return [
            token_grads.T @ self.filters.T.reshape(len(token_grads), -1),
            (token_grads @ self.embedding).reshape(len(tokens), -1).T,
            response_grads.sum(axis=0),
            logit_grads @ features,
            logit_grads.sum(keepdims=True),
        ]


def _split_into_batches(chunks: np.ndarray) -> list[np.ndarray]:
    return np.split(chunks, range(CHUNKS_PER_BATCH, len(chunks), CHUNKS_PER_BATCH))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 5_000,
    max_bytes: int = 20_000_000,
    **settings: int,
) -> ByteCNN:
    """Fit the model on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of text.

    See :func:`~adtally.llm.sampling.sample_labelled_docs` for the inputs and :func:`train` for the settings. If there
    are no labelled documents, every text scores 0.5.
    """
    sample = sample_labelled_docs(docs, labels, max_rows, max_bytes).toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("text", "ascending")])
    return train(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), **settings
    )


def quality_score(model: ByteCNN, text: Column | str = "text") -> Column:
    """Return the probability that the text is high quality, independent of other columns and rows.

    Long texts are not truncated. A null text is scored as an empty string.
    """
    return map_texts(model.predict, "double", text)


def train(
    texts: pa.Array,
    labels: np.ndarray,
    num_filters: int = 32,
    embedding_dim: int = 8,
    steps: int = 400,
    batch_size: int = 24,
) -> ByteCNN:
    """Train all parameters by backpropagation on ``batch_size`` full texts per step. Training is deterministic."""
    rng = np.random.default_rng(0)
    initial_params = (
        rng.normal(0, 0.3, (PADDING + 1, embedding_dim)),
        rng.normal(
            0,
            (KERNEL_SIZE * embedding_dim) ** -0.5,
            (KERNEL_SIZE * embedding_dim, num_filters),
        ),
        np.zeros(num_filters),
        np.zeros(2 * num_filters),
        np.array([prior_logit(labels)]),
    )
    model = ByteCNN(*(param.astype(np.float32) for param in initial_params))
    if len(labels):
        chunks = RaggedArray.stack(map(chunked, iter_text_slices(texts)))
        optimizer = Adam(list(model), 0.02, steps)
        for batch_indices in rng.integers(len(labels), size=(steps, batch_size)):
            optimizer.step(
                model.gradients(chunks.take(batch_indices), labels[batch_indices])
            )
    return model
