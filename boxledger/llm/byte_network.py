"""A small byte-level convolutional text classifier implemented in NumPy.

Each text is split into overlapping chunks that cover it in full. A convolution, max pooling and a hidden layer produce
an embedding per chunk. The embeddings are then mean- and max-pooled across chunks to predict a single probability, so
the model captures both the typical content of a text and its worst passages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from boxledger.llm.arrays import get_data_and_offsets, ranges

CHUNK_BYTES, CHUNK_STRIDE = 256, 240
# Padding for texts shorter than a chunk. Each position has its own token so that short texts don't look repetitive.
_PADDING = np.arange(256, 256 + CHUNK_BYTES, dtype=np.uint16)
_CHUNKS_PER_BATCH = 8
_LEARNING_RATES = {
    "filters": 0.006,
    "hidden": 0.006,
    "hidden_bias": 0.04,
    "output": 0.04,
    "output_bias": 0.04,
}

# Plain arrays keyed by parameter name, so they can be saved with `numpy.savez`.
Weights = dict[str, np.ndarray]


def init_weights(
    rng: np.random.Generator, width: int = 6, filters: int = 32, hidden: int = 16
) -> Weights:
    """Initialise an untrained network that predicts 0.5 for every text.

    Half of the hidden units are initialised to approximate the mean of all filters. This measures a chunk's diversity
    regardless of vocabulary, which the model would not learn from only a few examples of repetitive text.
    """
    averaging_mask = np.arange(hidden) % 2
    weights = {
        "filters": rng.normal(0, 0.2, (width, 256 + len(_PADDING), filters)),
        "hidden": rng.normal(
            averaging_mask * 5 / filters,
            np.where(averaging_mask, 0.1, 0.5) / filters**0.5,
            (filters, hidden),
        ),
        "hidden_bias": averaging_mask * np.linspace(0, 1.25, hidden),
        "output": np.zeros(2 * hidden),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def predict(weights: Weights, texts: pa.Array) -> np.ndarray:
    """Return the probability of label 1 for each text in a binary array."""
    chunks, chunk_offsets = _chunk_texts(texts)
    return _forward_head(weights, _max_pool(weights["filters"], chunks), chunk_offsets)[
        -1
    ]


def train(
    texts: Sequence[bytes],
    labels: np.ndarray,
    steps: int = 750,
    batch_size: int = 16,
    max_bytes: int = 96 << 20,
    seed: int = 0,
) -> Weights:
    """Minimise cross-entropy on full texts using Adam (Kingma and Ba, 2015) with a learning rate that decays to zero.

    Training runs for `steps` batches regardless of the sample size, reshuffling the sample for each epoch.
    `max_bytes` limits training time on very long texts: no new step starts once that many bytes have been read.
    """
    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    if not texts:
        return weights
    samples = pa.array(texts, pa.large_binary())
    batches_per_epoch = -(-len(texts) // batch_size)
    permutations = (rng.permutation(len(texts)) for _ in count())
    batches = list(
        islice(
            (
                batch
                for perm in permutations
                for batch in np.array_split(perm, batches_per_epoch)
            ),
            steps,
        )
    )
    lengths = np.array([len(text) for text in texts])
    del batches[
        np.cumsum([lengths[batch].sum() for batch in batches]).searchsorted(max_bytes)
        + 1 :
    ]
    # Shift the filters so that their initial pooled activations are centred on zero.
    filters = weights["filters"]
    filters -= _max_pool(filters, _chunk_texts(samples.take(batches[0]))[0]).mean(
        axis=0
    ) / len(filters)

    exp_avg, exp_avg_sq = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step, batch in enumerate(batches, start=1):
        lr_scale = (
            (1 - (step - 1) / len(batches)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, gradient in compute_gradients(
            weights, samples.take(batch), labels[batch]
        ).items():
            exp_avg[name] += 0.1 * (gradient - exp_avg[name])
            exp_avg_sq[name] += 0.01 * (gradient**2 - exp_avg_sq[name])
            weights[name] -= (
                _LEARNING_RATES[name]
                * lr_scale
                * exp_avg[name]
                / (np.sqrt(exp_avg_sq[name]) + 1e-4)
            )
    return weights


def compute_gradients(weights: Weights, texts: pa.Array, labels: np.ndarray) -> Weights:
    """Compute the gradients of the mean cross-entropy loss. Max pooling backpropagates to the argmax positions."""
    chunks, chunk_offsets = _chunk_texts(texts)
    maxima = [
        (conv_out.max(axis=0), conv_out.argmax(axis=0))
        for conv_out in _convolve(weights["filters"], chunks)
    ]
    pooled, argmax = (np.vstack(parts) for parts in zip(*maxima))
    embeddings, features, probs = _forward_head(weights, pooled, chunk_offsets)

    d_logits = (probs - labels) / len(labels)
    n_chunks = np.diff(chunk_offsets)
    d_mean, d_max = np.hsplit(d_logits[:, None] * weights["output"], 2)
    is_max = embeddings == np.hsplit(features, 2)[1].repeat(n_chunks, axis=0)
    d_max = d_max / np.add.reduceat(is_max, chunk_offsets[:-1], dtype=int)
    d_embeddings = (d_mean / n_chunks[:, None]).repeat(
        n_chunks, axis=0
    ) + is_max * d_max.repeat(n_chunks, axis=0)
    d_hidden = d_embeddings * (1 - embeddings**2)

    d_pooled = d_hidden @ weights["hidden"].T
    d_filters = np.zeros(weights["filters"].shape)
    for tap, d_tap in enumerate(d_filters):
        np.add.at(
            d_tap,
            (
                np.take_along_axis(chunks, argmax + tap, axis=1),
                np.arange(d_tap.shape[1]),
            ),
            d_pooled,
        )
    return {
        "filters": d_filters,
        "hidden": pooled.T @ d_hidden,
        "hidden_bias": d_hidden.sum(axis=0),
        "output": d_logits @ features,
        "output_bias": d_logits.sum(keepdims=True),
    }


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of tokens per chunk and the n + 1 row offsets of the texts. Last chunks align to the text end."""
    data, offsets = get_data_and_offsets(texts)
    lengths = np.diff(offsets)
    last_start = np.maximum(lengths - CHUNK_BYTES, 0)
    n_chunks = -(-last_start // CHUNK_STRIDE) + 1
    starts = np.minimum(
        ranges(np.zeros_like(n_chunks), n_chunks) * CHUNK_STRIDE,
        last_start.repeat(n_chunks),
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        starts + offsets[:-1].repeat(n_chunks)
    ]
    is_text = np.arange(CHUNK_BYTES) < lengths.repeat(n_chunks)[:, None]
    return np.where(is_text, chunks, _PADDING), np.append(0, n_chunks.cumsum())


def _convolve(filters: np.ndarray, chunks: np.ndarray) -> Iterator[np.ndarray]:
    """Yield (position, chunk, filter) activations in batches. Convolving one-hot bytes is a sum of table lookups."""
    n_positions = CHUNK_BYTES - len(filters) + 1
    for offset in range(0, len(chunks), _CHUNKS_PER_BATCH):
        tokens = np.ascontiguousarray(
            chunks[offset : offset + _CHUNKS_PER_BATCH].T, np.intp
        )
        conv_out = filters[0].take(tokens[:n_positions], axis=0)
        for tap in range(1, len(filters)):
            conv_out += filters[tap].take(tokens[tap : tap + n_positions], axis=0)
        yield conv_out


def _max_pool(filters: np.ndarray, chunks: np.ndarray) -> np.ndarray:
    return np.vstack([conv_out.max(axis=0) for conv_out in _convolve(filters, chunks)])


def _forward_head(
    weights: Weights, pooled: np.ndarray, chunk_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute chunk embeddings, per-text features and per-text probabilities from the pooled activations."""
    embeddings = np.tanh(
        pooled.astype(np.float64) @ weights["hidden"] + weights["hidden_bias"]
    )
    means = (
        np.add.reduceat(embeddings, chunk_offsets[:-1])
        / np.diff(chunk_offsets)[:, None]
    )
    features = np.hstack([means, np.maximum.reduceat(embeddings, chunk_offsets[:-1])])
    return (
        embeddings,
        features,
        (1 + np.tanh((features @ weights["output"] + weights["output_bias"]) / 2)) / 2,
    )
