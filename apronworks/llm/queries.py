"""Queries that run the corpus operators with production settings on a folder of ``documents`` and ``labels``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, length, lit, sha2, size

from apronworks.llm import (
    mixing,
    packing,
    quality_classifier,
    quality_rules,
    repeats,
    token_files,
    toxicity,
)
from apronworks.llm.near_duplicates import LSHForestConfig, cluster_near_duplicates
from apronworks.llm.tokens import resolve_tokenizer_path
from apronworks.sources.scratch import resolve_output_folder
from apronworks.sources.tables import read_table, ensure_min_parallelism

SOURCE_WEIGHTS = (5, 2, 1)
MIX_CONFIG = mixing.MixConfig(scale=1.5, max_epochs=2)
STREAM_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the corpus with enough partitions to use all cores."""
    return ensure_min_parallelism(read_table(spark, source, "documents"), "doc_id")


def rule_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the weighted quality rules."""
    classified = quality_rules.classify_quality(read_documents(spark, source))
    return classified.select(
        "doc_id", *quality_rules.STATISTICS[:5], "base_failed", "kept", "quality"
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    documents = read_table(spark, source, "documents")
    plan = mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS), MIX_CONFIG
    )
    return plan.select("row.doc_id", "size", "source_size", "target", "taken")


def token_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as encoded token files, then read them back and return one row per document."""
    output_dir = f"{resolve_output_folder(spark, output, 'token-stream')}/tokens"
    token_files.write_tokens(
        read_table(spark, source, "documents"),
        output_dir,
        resolve_tokenizer_path(STREAM_TOKENIZER),
    )
    return (
        token_files.read_documents(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return per-document metrics for repeats of at least 400 bytes, with a digest of the remaining text."""
    return repeats.find_repeats(
        read_documents(spark, source).select("doc_id", "text")
    ).select(_removal_metrics())


def repeats_by_bytes_and_words(spark: SparkSession, source: str) -> DataFrame:
    """Return metrics for repeats of at least 400 bytes, plus totals that include shorter repeats of over 50 words."""
    documents = read_documents(spark, source).select("doc_id", "text")
    return repeats.find_repeated_passages(
        documents, min_words=51, grams=(40, 80)
    ).select(
        *_removal_metrics(),
        _total_span_bytes("passages").alias("n_passage_bytes"),
        size("passages").cast("long").alias("n_passages"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train the quality classifier and score every document. One fifth of the labels is held out for testing."""
    documents = read_documents(spark, source)
    is_held_out = _in_fold(0, of=5)
    network = quality_classifier.fit_quality_classifier(
        documents, _read_labels(spark, source, "quality", is_held_out)
    )
    scored = quality_classifier.score_quality(documents, network)
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", _predicted_label(0.3)
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Return the position of every document piece after packing into 2,048-token training sequences."""
    pieces = packing.tokenize_and_split(
        read_documents(spark, source), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_labels(spark: SparkSession, source: str) -> DataFrame:
    """Read the toxicity training labels. One third is held out for testing."""
    return _read_labels(spark, source, "toxic", _in_fold(1, of=3))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's toxicity and classify it at both a fixed 0.7 and a per-language threshold."""
    documents = read_documents(spark, source)
    labels = toxicity_labels(spark, source)
    classified = toxicity.classify_toxicity(
        documents, labels, toxicity.fit_toxicity_classifier(documents, labels)
    )
    is_held_out = _in_fold(1, of=3).alias("held_out")
    return classified.select(
        "doc_id", is_held_out, "score", _predicted_label(0.7), "threshold", "rejected"
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster at a Jaccard similarity threshold of 0.85."""
    return cluster_near_duplicates(
        read_documents(spark, source), LSHForestConfig(percent=85)
    )


def _total_span_bytes(spans_col: str) -> Column:
    return aggregate(
        spans_col, lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )


def _removal_metrics() -> list[Column]:
    return [
        col("row.doc_id"),
        length("bytes").cast("long").alias("n_bytes"),
        _total_span_bytes("spans").alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(repeats.remove_spans(col("bytes"), col("spans")), 256).alias(
            "kept_sha256"
        ),
    ]


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _read_labels(
    spark: SparkSession, source: str, name: str, is_held_out: Column
) -> DataFrame:
    return (
        read_table(spark, source, "labels")
        .filter(~is_held_out)
        .select("doc_id", col(name).alias("label"))
    )


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
