"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder containing the ``documents`` and
``labels`` tables. All stages except the last return documents, with ``n_chars`` matching the text length.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SOURCE OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from apronworks.llm import mixing, near_duplicates, packing, queries, repeats, toxicity
from apronworks.llm.tokens import resolve_tokenizer_path
from apronworks.session import build_session
from apronworks.sources.scratch import resolve_output_folder
from apronworks.sources.tables import write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language.

    Null texts are scored as empty strings. If there are no labels, all documents are kept.
    """
    labels = queries.toxicity_labels(spark, sf_dir)
    return toxicity.drop_toxic(
        docs, labels, toxicity.fit_toxicity_classifier(docs, labels)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the row with the smallest id in each cluster linked by a similarity of at least 0.8.

    Documents with no words never match and are always kept.
    """
    return near_duplicates.drop_near_duplicates(
        docs, near_duplicates.LSHForestConfig(percent=80)
    )


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated passages of more than 50 words or at least 400 bytes.

    Documents consisting entirely of such passages are dropped.
    """
    return _with_char_count(
        repeats.remove_repeats(docs, width=400, min_words=51, grams=(40, 80))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the target source weights.

    Upsampled copies keep the original id. Documents with no words add nothing to the mix and are dropped.
    """
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return _with_char_count(mixing.mix_documents(docs, weights, queries.MIX_CONFIG))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, split and pack documents, returning each piece's token ``ids``, ``sequence_id`` and ``offset``."""
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeats),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed pieces.

    Each stage overwrites its table in ``output_dir`` on completion, and the next stage reads that table.
    """
    folder = resolve_output_folder(spark, output_dir, "corpus-pipeline")
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), folder, name)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("source", help="folder of the documents and labels tables")
    parser.add_argument("output", help="folder for the table of each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.source, arguments.output)
