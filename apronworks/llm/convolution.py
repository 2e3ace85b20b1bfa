"""A small convolutional text classifier in NumPy, with Spark helpers for sampling and scoring.

A text is a sequence of positions, each with a few symbols whose embeddings are summed. It is split into
overlapping chunks so that every convolution window falls entirely within a chunk. Each filter is
max-pooled per chunk, and the maximum and mean across chunks are combined into one probability.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from apronworks.llm.arrays import (
    MAX_BATCH_BYTES,
    lengths_to_offsets,
    ragged_range,
    chunk_ranges,
)
from apronworks.llm.work import sanitized_text, stored
from apronworks.operators.selection import sample_by_lowest_hash

# Encodes texts as symbols (one row per position) and per-text offsets. Symbol 0 is padding.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_POSITIONS_PER_STEP = 1 << 12


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and optimizer settings for training.

    Training uses a seeded sample of at most ``max_rows`` distinct labelled texts and ``max_bytes`` in
    total. Each of the ``steps`` Adam steps processes ``batch_size`` whole texts, so texts larger than
    ``max_text_bytes`` are scored but never sampled. The embedding has a separate learning rate because
    a large embedding could otherwise overfit.
    """

    max_rows: int = 12_000
    max_bytes: int = 32 << 20
    max_text_bytes: int = 256 << 10
    steps: int = 400
    batch_size: int = 16
    rate: float = 0.02
    embedding_rate: float = 0.02
    seed: int = 0


def sample_labelled_texts(
    documents_df: DataFrame, labels_df: DataFrame, config: TrainingConfig
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Sample training texts and their labels, given ``labels_df`` with ``doc_id`` and ``label`` columns.

    Labels other than 0 and 1 are ignored. Identical texts are deduplicated and their labels averaged.
    """
    digest = xxhash64(lit(config.seed), coalesce("text", lit(""))).alias("digest")
    text_bytes = coalesce(octet_length("text"), lit(0)).alias("size")
    labelled_df = stored(
        documents_df.select("doc_id", digest, text_bytes)
        .join(
            labels_df.select("doc_id", col("label").cast("double"))
            .filter("label IN (0, 1)")
            .distinct(),
            "doc_id",
        )
        .filter(col("size") <= min(config.max_bytes, config.max_text_bytes))
        .groupBy("digest")
        .agg(avg("label").alias("label"), F.max("size").alias("size"))
    )
    sampled_labels = sample_by_lowest_hash(
        labelled_df, col("digest"), config.max_rows, labelled_df.count()
    ).toArrow()
    sampled_labels = sampled_labels.filter(
        pa.array(
            lengths_to_offsets(sampled_labels["size"].to_numpy())[1:]
            <= config.max_bytes
        )
    )
    sampled_labels_df = broadcast(
        documents_df.sparkSession.createDataFrame(sampled_labels)
    )
    sample_df = (
        documents_df.select(digest, "text")
        .join(sampled_labels_df, "digest")
        .dropDuplicates(["digest"])
    )
    table = sample_df.select("digest", sanitized_text(), "label").toArrow()
    order = pc.sort_indices(table["digest"])
    return table["text"].take(order), table["label"].take(order).to_numpy()


def encode_all(encode: Encoder, texts: pa.ChunkedArray) -> list[np.ndarray]:
    """Encode texts in batches and return one symbol array per text."""
    encoded = []
    for start, stop in chunk_ranges(
        pc.binary_length(texts).to_numpy(), MAX_BATCH_BYTES
    ):
        symbols, offsets = encode(texts[start:stop].combine_chunks())
        encoded += np.split(symbols, offsets[1:-1])
    return encoded


class Network:
    """Convolutional text classifier with one filter per entry of ``widths`` and ``chunk`` windows per chunk."""

    def __init__(
        self,
        encode: Encoder,
        embedding: np.ndarray,
        widths: Sequence[int],
        chunk: int,
        seed: int,
    ):
        self.encode = encode
        self.chunk = chunk
        self.width = max(widths)
        embedding_dim = embedding.shape[1]
        # All filters share one matrix multiplication, so the trailing positions of narrower ones are masked to 0.
        self.reach = np.repeat(np.arange(self.width), embedding_dim)[
            :, None
        ] < np.array(widths)
        filters = np.random.default_rng(seed).normal(size=self.reach.shape) * self.reach
        weights = {
            "embedding": embedding,
            "filters": filters / np.sqrt(self.reach.sum(axis=0)),
            "biases": np.zeros(len(widths)),
            "by_maximum": np.zeros(len(widths)),
            "by_mean": np.zeros(len(widths)),
            "offset": np.zeros(1),
        }
        self.weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for a column of complete, non-null texts."""
        return arrow_udf(lambda texts: pa.array(self.predict(texts)), "double")(text)

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        scores = np.zeros(len(texts))
        for start, stop in chunk_ranges(
            pc.binary_length(texts).to_numpy(), MAX_BATCH_BYTES
        ):
            chunks, chunk_counts = self._chunks(*self.encode(texts[start:stop]))
            pooled = np.concatenate(
                [responses.max(axis=0) for responses in self._responses(chunks)]
            )
            scores[start:stop] = self._combine(pooled, chunk_counts)[-1]
        return scores

    def fit(
        self, encoded: Sequence[np.ndarray], labels: np.ndarray, config: TrainingConfig
    ) -> "Network":
        """Minimise log loss with Adam. If either class is missing, the model predicts the smoothed label mean."""
        prior = (labels.sum() + 0.5) / (len(labels) + 1)
        self.weights["offset"][:] = np.log(prior / (1 - prior))
        class_indices = [np.flatnonzero(labels >= 0.5), np.flatnonzero(labels < 0.5)]
        if not all(map(len, class_indices)):
            return self

        rng = np.random.default_rng(config.seed)
        moments = {
            name: np.zeros((2, *values.shape), np.float32)
            for name, values in self.weights.items()
        }
        for step in range(1, config.steps + 1):
            # Reserve a quarter of each batch for each class to handle class imbalance.
            pools = [*class_indices, len(labels), len(labels)]
            batch = np.concatenate(
                [rng.choice(pool, -(-config.batch_size // 4)) for pool in pools]
            )
            decay = min(1, 2 * (1 - (step - 1) / config.steps))
            for name, (rows, gradient) in self.gradients(
                [encoded[i] for i in batch], labels[batch]
            ).items():
                learning_rate = decay * (
                    config.embedding_rate if name == "embedding" else config.rate
                )
                first_moment, second_moment = moments[name]
                first_moment[rows] = 0.9 * first_moment[rows] + 0.1 * gradient
                second_moment[rows] = 0.99 * second_moment[rows] + 0.01 * gradient**2
                denominator = np.sqrt(second_moment[rows] / (1 - 0.99**step)) + 1e-4
                self.weights[name][rows] -= (
                    learning_rate * first_moment[rows] / (1 - 0.9**step) / denominator
                )
        return self

    def gradients(
        self, encoded: Sequence[np.ndarray], labels: np.ndarray
    ) -> dict[str, tuple]:
        """Return the gradient of the mean log loss for each weight array, as (affected rows, gradient)."""
        weights = self.weights
        chunks, chunk_counts = self._chunks(
            np.concatenate(encoded), lengths_to_offsets([len(text) for text in encoded])
        )
        max_positions = np.concatenate(
            [responses.argmax(axis=0) for responses in self._responses(chunks)]
        )
        # With max pooling, gradients flow only through each filter's argmax window in each chunk.
        symbols = chunks[
            np.arange(len(chunks))[:, None, None],
            max_positions[..., None] + np.arange(self.width),
        ]
        windows = self._embed(symbols).reshape(*max_positions.shape, -1)
        activations, maxima, means, scores = self._combine(
            np.einsum("cfw,wf->cf", windows, weights["filters"]), chunk_counts
        )

        grad_logits = ((scores - labels) / len(labels)).astype(np.float32)
        text_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        is_max = activations == maxima[text_indices]
        tie_counts = np.add.reduceat(
            is_max, lengths_to_offsets(chunk_counts)[:-1], dtype=np.float32
        )
        activation_weights = (
            is_max * (weights["by_maximum"] / tie_counts)[text_indices]
            + weights["by_mean"] / chunk_counts[text_indices, None]
        )
        grad_pooled = (
            grad_logits[text_indices, None] * activation_weights * (activations > 0)
        ).astype(np.float32)

        grad_windows = (grad_pooled[..., None] * weights["filters"].T).reshape(
            -1, weights["embedding"].shape[1]
        )
        rows, inverse_indices = np.unique(symbols.ravel(), return_inverse=True)
        grad_embedding = [
            np.bincount(inverse_indices, np.repeat(column, symbols.shape[-1]))
            for column in grad_windows.T
        ]
        all_rows = slice(None)
        return {
            "embedding": (rows, np.column_stack(grad_embedding)),
            "filters": (
                all_rows,
                np.einsum("cfw,cf->wf", windows, grad_pooled) * self.reach,
            ),
            "biases": (all_rows, grad_pooled.sum(axis=0)),
            "by_maximum": (all_rows, grad_logits @ maxima),
            "by_mean": (all_rows, grad_logits @ means),
            "offset": (all_rows, grad_logits.sum(keepdims=True)),
        }

    def _chunks(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the padded, overlapping chunks of all texts and the chunk count per text (at least one)."""
        chunk_counts = np.maximum(-(-np.diff(offsets) // self.chunk), 1)
        padded_offsets = lengths_to_offsets(chunk_counts * self.chunk + self.width - 1)
        padded = np.zeros((padded_offsets[-1], symbols.shape[1]), symbols.dtype)
        for padded_start, start, stop in zip(padded_offsets, offsets, offsets[1:]):
            padded[padded_start : padded_start + stop - start] = symbols[start:stop]
        text_indices, chunk_indices = ragged_range(chunk_counts)
        views = sliding_window_view(
            padded, self.chunk + self.width - 1, axis=0
        ).transpose(0, 2, 1)
        return (
            views[padded_offsets[text_indices] + chunk_indices * self.chunk],
            chunk_counts,
        )

    def _embed(self, symbols: np.ndarray) -> np.ndarray:
        first, *others = (
            self.weights["embedding"].take(symbol_ids, axis=0)
            for symbol_ids in np.moveaxis(symbols, -1, 0)
        )
        return sum(others, first)

    def _responses(self, chunks: np.ndarray):
        """Yield filter responses with shape (window, chunk, filter), one batch of chunks at a time."""
        filter_size = self.weights["filters"].shape[0]
        embedding_dim = self.weights["embedding"].shape[1]
        batch_size = max(_POSITIONS_PER_STEP // self.chunk, 1)
        for start in range(0, len(chunks), batch_size):
            batch = chunks[start : start + batch_size]
            windows = sliding_window_view(
                self._embed(batch).reshape(len(batch), -1), filter_size, axis=1
            )[:, ::embedding_dim]
            window_matrix = np.ascontiguousarray(windows.transpose(1, 0, 2)).reshape(
                -1, filter_size
            )
            yield (window_matrix @ self.weights["filters"]).reshape(
                self.chunk, len(batch), -1
            )

    def _combine(
        self, pooled: np.ndarray, chunk_counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute per-chunk ReLU activations and per-text maxima, means and probabilities from pooled responses."""
        weights = self.weights
        starts = lengths_to_offsets(chunk_counts)[:-1]
        activations = np.maximum(pooled + weights["biases"], 0)
        maxima = np.maximum.reduceat(activations, starts)
        means = (
            np.add.reduceat(activations, starts, dtype=np.float64)
            / chunk_counts[:, None]
        )
        logits = (
            maxima @ weights["by_maximum"]
            + means @ weights["by_mean"]
            + weights["offset"]
        )
        return activations, maxima, means, 0.5 + 0.5 * np.tanh(logits / 2)
