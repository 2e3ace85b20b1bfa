"""Detect toxic documents with a convolutional network over hashed words (Kim 2014).

A single network scores all languages from the text alone. The rejection threshold is then
calibrated per language, since the network's accuracy varies between languages.
"""

import string
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from apronworks.llm.arrays import hash_strings, split_words
from apronworks.llm.convolution import (
    Network,
    TrainingConfig,
    encode_all,
    sample_labelled_texts,
)
from apronworks.llm.work import sanitized_text, stored, row_struct

_PUNCTUATION = string.punctuation + "¡¿«»‘’“”„…"
_STEM_CHARS = (4, 6)
_THRESHOLD_STEPS = 100


def fit_toxicity_classifier(
    documents: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(rate=0.05, embedding_rate=0.003),
    widths: Sequence[int] = (1, 2, 3),
    filters_per_width: int = 8,
    embedding_dim: int = 4,
    buckets: int = 1 << 20,
    chunk_words: int = 64,
) -> Network:
    """Train a classifier from rows of ``doc_id`` and ``label`` (1 is toxic), on a sample limited by ``training``.

    A word's embedding is the sum of four of the hash ``buckets``: two for the word, to limit the impact
    of collisions, and two for its prefixes, to generalize to unseen inflections. Unless both classes
    are present, the network predicts the smoothed label mean for every text, or 0.5 if there are no labels.
    """
    texts, targets = sample_labelled_texts(documents, labels, training)
    encode = partial(_encode_words, buckets)
    encoded = encode_all(encode, texts)

    # Max pooling backpropagates to only one window, which is rarely the toxic one under random initialization.
    # Initializing embeddings with each bucket's toxicity lift steers the filters to it (Li et al. 2017).
    embedding = np.zeros((buckets + 1, embedding_dim), np.float32)
    embedding[:, 0] = _toxicity_lift_lower_bound(encoded, targets, buckets + 1)
    network = Network(
        encode,
        embedding,
        np.repeat(widths, filters_per_width),
        chunk_words,
        training.seed,
    )
    network.weights["filters"][::embedding_dim] = np.abs(
        network.weights["filters"][::embedding_dim]
    )
    return network.fit(encoded, targets, training)


def calibrate_thresholds(scored: DataFrame, default: float = 0.7) -> DataFrame:
    """Choose the ``threshold`` per ``lang`` that minimizes misclassifications, given ``score`` and ``label``.

    Thresholds are multiples of 0.01. Distance from the default is penalized at one error per 0.25, so a
    language with few labels, or with well-separated classes, stays at the default.
    """
    score_bin = col("step")
    is_toxic = col("label") == 1
    histogram = (
        scored.filter("label IN (0, 1)")
        .groupBy("lang", floor(col("score") * _THRESHOLD_STEPS).alias("step"))
        .agg(count_if(is_toxic).alias("toxic"), count_if(~is_toxic).alias("clean"))
    )
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    errors = F.sum(when(score_bin >= col("cut"), col("clean")).otherwise(col("toxic")))
    error_counts = candidates.groupBy(
        "lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(errors.alias("errors"))
    cost = col("errors") + 4 * F.abs(col("threshold") - default)
    return error_counts.groupBy("lang").agg(
        min_by("threshold", struct(cost, "threshold")).alias("threshold")
    )


def classify_toxicity(
    documents: DataFrame, labels: DataFrame, network: Network, default: float = 0.7
) -> DataFrame:
    """Score each document's full text and return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``rejected``.

    Thresholds are calibrated on all labelled rows. A null ``lang`` is treated as its own language, and
    languages without labels use the default. Null text is scored as empty, duplicate rows get the same
    prediction, and empty input returns no rows.
    """
    predictions = _score_and_classify(documents, labels, network, default)
    return predictions.select("doc_id", "lang", "score", "threshold", "rejected")


def drop_toxic(
    documents: DataFrame, labels: DataFrame, network: Network, default: float = 0.7
) -> DataFrame:
    """Drop the documents that :func:`classify_toxicity` rejects, preserving all input columns.

    Rows are materialized with their scores before calibration, so no text is shuffled or scored twice.
    """
    return (
        _score_and_classify(documents, labels, network, default, row_struct(documents))
        .filter("NOT rejected")
        .select("row.*")
    )


def _score_and_classify(
    documents: DataFrame,
    labels: DataFrame,
    network: Network,
    default: float,
    *extra_cols: Column
) -> DataFrame:
    scored = stored(
        documents.select(
            "doc_id",
            "lang",
            network.score(sanitized_text()).alias("score"),
            *extra_cols
        )
    )
    labelled = scored.join(labels.select("doc_id", "label").distinct(), "doc_id")
    # Structs compare null fields as equal, which makes this join key null-safe.
    lang_key = struct("lang").alias("language")
    thresholds = stored(
        calibrate_thresholds(labelled, default).select(lang_key, "threshold")
    )
    with_thresholds = (
        scored.select("*", lang_key)
        .join(thresholds, "language", "left")
        .fillna({"threshold": default})
    )
    return with_thresholds.withColumn("rejected", col("score") >= col("threshold"))


def _encode_words(buckets: int, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, text_indices = split_words(texts)
    normalized = pc.utf8_trim(pc.utf8_lower(words.dictionary), _PUNCTUATION)
    hashes = hash_strings(normalized)
    columns = [hashes, hashes >> 32]
    for length in _STEM_CHARS:
        stems = pc.utf8_slice_codeunits(normalized, 0, length).dictionary_encode()
        columns.append(hash_strings(stems.dictionary, length)[stems.indices.to_numpy()])
    feature_ids = (1 + np.column_stack(columns) % buckets).astype(np.int32)
    return feature_ids.take(words.indices.to_numpy(), axis=0), np.searchsorted(
        text_indices, np.arange(len(texts) + 1)
    )


def _toxicity_lift_lower_bound(
    encoded: Sequence[np.ndarray], labels: np.ndarray, n_features: int
) -> np.ndarray:
    """Return a lower bound on how far the toxic rate of texts containing each feature exceeds the base rate.

    Uses the lower bound of the Wilson score interval, so a feature seen only once or twice has almost no lift.
    """
    n_texts, n_toxic = np.zeros((2, n_features), np.float32)
    for feature_ids, label in zip(encoded, labels):
        n_texts[feature_ids] += 1
        n_toxic[feature_ids] += label
    z = 3
    margin = z * np.sqrt(
        np.maximum(n_toxic * (n_texts - n_toxic), 0) / np.maximum(n_texts, 1) + z**2 / 4
    )
    return np.maximum(
        (n_toxic + z**2 / 2 - margin) / (n_texts + z**2)
        - labels.sum() / max(len(labels), 1),
        0,
    )
