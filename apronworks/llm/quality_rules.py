"""Classify document quality with weak supervision: rules vote or abstain and are weighted by accuracy.

No labels are needed. Expectation-maximisation estimates each rule's accuracy from rule agreement
across the corpus (Dawid and Skene 1979; Ratner et al. 2016). A document's votes then give the
probability that it is good, so a single negative vote does not automatically reject it.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, lit, when

from apronworks.llm.arrays import flatten_string_bytes, split_batches, split_words
from apronworks.llm.work import select_id_and_text, stored

STATISTICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_upper_words",
    "n_plain_words",
    "n_sentences",
]

# Fitting collects one row per vote pattern to the driver, so at most 3 ** MAX_RULES rows.
MAX_RULES = 12

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = " \t\n\v\f\r"
_PUNCTUATION = ".,;:?'\"()"


@dataclass(frozen=True)
class Rule:
    """A labelling function defined by two SQL predicates over :data:`STATISTICS`. Abstains if neither holds."""

    name: str
    bad: str
    good: str = "false"

    @property
    def vote(self) -> Column:
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


# Single-defect rules never vote good: most low-quality documents have one defect and pass the other checks.
RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("shouting", bad="n_upper_words > 0.3 * n_words"),
    Rule("repeated_phrases", bad="n_repeat_words > 0.4 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("word_length", bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("endless_sentences", bad="n_words > 100 * (n_sentences + 1)"),
    Rule(
        "plain_words",
        bad="n_plain_words < 0.7 * n_words",
        good="n_plain_words > 0.9 * n_words AND n_repeat_words <= 0.5 * n_words",
    ),
    Rule(
        "vocabulary",
        bad="n_distinct_words < least(2 * sqrt(n_words), 0.5 * n_words)",
        good="n_distinct_words > 5 * sqrt(n_words) AND n_symbols < 0.01 * n_words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability that a document is good, and each rule's accuracy when it does not abstain."""

    prior: float
    accuracies: tuple[float, ...]

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, max_iter: int = 500
    ) -> "LabelModel":
        """Estimate both from the distinct rows of votes (-1, 0 or 1) and how often each occurs.

        Ten imagined votes, seven of them right, keep the estimates finite. A rule that does no better
        than chance is ignored, not inverted.
        """
        prior = 0.5
        accuracies = np.full(votes.shape[1], 0.7)
        for _ in range(max_iter):
            expected_good = counts / (
                1 + np.exp(-_logit(prior) - votes @ _logit(accuracies))
            )
            expected_correct = expected_good @ (votes == 1) + (
                counts - expected_good
            ) @ (votes == -1)
            previous_params = np.append(accuracies, prior)
            prior = (expected_good.sum() + 1) / (counts.sum() + 2)
            accuracies = np.maximum(
                (expected_correct + 7) / (counts @ (votes != 0) + 10), 0.5
            )
            if np.abs(np.append(accuracies, prior) - previous_params).max() < 1e-10:
                break
        return cls(float(prior), tuple(accuracies.tolist()))

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability that a document is good, given its array of votes."""
        weights = _logit(np.array(self.accuracies)).tolist()
        log_odds = sum(
            (votes[i] * weight for i, weight in enumerate(weights)),
            lit(_logit(self.prior)),
        )
        return 1 / (1 + exp(-log_odds))


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit the label model to the ``votes`` of all rows. Only vote pattern counts are collected to the driver."""
    if not 0 < n_rules <= MAX_RULES:
        raise ValueError(f"give from 1 to {MAX_RULES} rules")
    pattern_counts = votes_df.groupBy("votes").count().toArrow()
    votes = pc.list_flatten(pattern_counts["votes"]).to_numpy().reshape(-1, n_rules)
    order = np.lexsort(votes.T)
    return LabelModel.fit(
        votes[order], pattern_counts["count"].to_numpy()[order].astype(float)
    )


def classify_quality(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add ``votes``, the ``quality`` probability and a ``kept`` flag to the output of :func:`text_statistics`.

    Documents that are too short (including null or empty text) or too repetitive are flagged
    ``base_failed`` and always rejected. The rest are kept if their probability is at least
    ``threshold``. Duplicate rows are counted and classified individually. Empty input returns no rows.
    """
    votes_df = stored(text_statistics(documents)).withColumn(
        "votes", array(*(rule.vote for rule in rules))
    )
    model = fit_label_model(votes_df, len(rules))
    n_words = col("n_words")
    base_failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    scored = votes_df.withColumns(
        {"base_failed": base_failed, "quality": model.probability(col("votes"))}
    )
    return scored.withColumn(
        "kept", ~col("base_failed") & (col("quality") >= threshold)
    )


def text_statistics(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and :data:`STATISTICS`. All statistics are 0 for null text.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts the characters ``#*$%&|<>``.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a repeated trigram. Plain words are alphabetic once outer
    punctuation is trimmed, and ``n_sentences`` counts words that end with a full stop.
    """

    def compute_batch_statistics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            counts = _word_counts(batch["text"]) | _line_counts(batch["text"])
            data, offsets = flatten_string_bytes(batch["text"])
            symbol_positions = np.flatnonzero(
                np.isin(np.arange(256), list(_SYMBOLS)).take(data)
            )
            counts["n_symbols"] = np.diff(np.searchsorted(symbol_positions, offsets))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]}
                | {name: counts[name] for name in STATISTICS}
            )

    schema = ", ".join(f"{name} long" for name in ["doc_id", *STATISTICS])
    return select_id_and_text(documents).mapInArrow(compute_batch_statistics, schema)


def _word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, doc_indices = split_words(texts)
    vocab = words.dictionary
    word_ids = words.indices.to_numpy()

    def sum_by_doc(word_weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(doc_indices, word_weights, len(texts)).astype(np.int64)

    def sum_vocab_by_doc(vocab_weights: pa.Array) -> np.ndarray:
        return sum_by_doc(vocab_weights.to_numpy(zero_copy_only=False)[word_ids])

    # These ids are scoped to a document, so a trigram that crosses a document boundary is always unique.
    doc_word_ids = _factorize_pairs(doc_indices, word_ids)
    trigram_ids = _factorize_pairs(
        _factorize_pairs(doc_word_ids[:-2], doc_word_ids[1:-1]), doc_word_ids[2:]
    )
    repeat_starts = np.flatnonzero(np.bincount(trigram_ids)[trigram_ids] > 1)
    is_repeated = np.zeros(len(doc_word_ids), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True
    return {
        "n_words": sum_by_doc(),
        "word_chars": sum_vocab_by_doc(pc.utf8_length(vocab)),
        "n_repeat_words": sum_by_doc(is_repeated),
        "n_distinct_words": sum_by_doc(_is_first_occurrence(doc_word_ids)),
        "n_upper_words": sum_vocab_by_doc(pc.utf8_is_upper(vocab)),
        "n_plain_words": sum_vocab_by_doc(
            pc.utf8_is_alpha(pc.utf8_trim(vocab, _PUNCTUATION))
        ),
        "n_sentences": sum_vocab_by_doc(pc.ends_with(vocab, ".")),
    }


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    is_non_blank = pc.not_equal(pc.ascii_ltrim(lines, _WHITE_SPACE), "")
    doc_indices = lines_by_doc.value_parent_indices().filter(is_non_blank).to_numpy()
    doc_line_ids = _factorize_pairs(
        doc_indices, lines.filter(is_non_blank).dictionary_encode().indices.to_numpy()
    )
    return {
        "n_lines": np.bincount(doc_indices, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            doc_indices[~_is_first_occurrence(doc_line_ids)], minlength=len(texts)
        ),
    }


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign each distinct pair a 0-based id in order of first appearance."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _is_first_occurrence(ids: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


def _logit(probability):
    return np.log(probability / (1 - probability))
