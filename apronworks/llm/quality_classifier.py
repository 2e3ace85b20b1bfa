"""Score document quality with a byte-level convolutional network.

Byte inputs need no tokenizer, are language-agnostic, and capture signals that word lists miss:
markup, all-caps text, runs of symbols and degenerate repetition.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from apronworks.llm.arrays import flatten_string_bytes
from apronworks.llm.convolution import (
    Network,
    TrainingConfig,
    encode_all,
    sample_labelled_texts,
)
from apronworks.llm.work import select_id_and_text


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(steps=800),
    n_filters: int = 24,
    kernel_size: int = 5,
    embedding_dim: int = 6,
    chunk_bytes: int = 128,
) -> Network:
    """Train the classifier on ``doc_id`` and ``label`` rows (1 is good), with the sample size capped by ``config``.

    Each byte has an ``embedding_dim``-dimensional embedding, and each filter spans ``kernel_size`` bytes.
    Unless both classes are present, the network predicts the smoothed label mean, or 0.5 with no examples.
    """
    texts, targets = sample_labelled_texts(documents, labels, config)
    embedding = np.random.default_rng(config.seed).normal(
        scale=0.3, size=(257, embedding_dim)
    )
    network = Network(
        _encode_bytes, embedding, [kernel_size] * n_filters, chunk_bytes, config.seed
    )
    return network.fit(encode_all(_encode_bytes, texts), targets, config)


def score_quality(documents: DataFrame, network: Network) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1 for its full text, without a shuffle.

    Null text is scored as an empty string, and duplicate rows get the same score.
    """
    texts = select_id_and_text(documents)
    return texts.select("doc_id", network.score(texts["text"]).alias("score"))


def _encode_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_string_bytes(texts)
    return data[:, None] + np.uint16(1), offsets
