"""Shared Spark helpers for the corpus operators."""

import itertools
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftright,
    struct,
    xxhash64,
)

from apronworks.session import session_settings
from apronworks.sources.scratch import new_scratch_path, temporary_folder

Materializer = Callable[[DataFrame], DataFrame]

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key that identifies a document, even when ids are null or reused.
ROW_KEY = ["id_key", "text_key"]

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def row_key() -> list[Column]:
    """Return the :data:`ROW_KEY` columns of a document. They are never null."""
    doc_id = col("doc_id")
    return [
        coalesce(doc_id.cast("long"), lit(0)).alias("id_key"),
        xxhash64("text", doc_id.isNull()).alias("text_key"),
    ]


def row_struct(rows: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(rows["*"]).alias("row")


def with_join_hint(results_df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow DataFrame with at most one row per document.

    The results grow with the corpus, so they are never broadcast. They are much smaller than the
    texts in each partition, so they form the build side and the texts are streamed without a sort.
    """
    return results_df.hint("shuffle_hash")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select the two columns sent to Python workers. Null text becomes empty; invalid UTF-8 becomes U+FFFD."""
    return documents.select(col("doc_id").cast("long"), sanitized_text())


def sanitized_text() -> Column:
    """Return the ``text`` column as non-null, valid UTF-8."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def stored(rows: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, by default in the shared scratch folder, and read it back.

    The table survives executor loss, so upstream shuffle files are cleaned up immediately.
    Arrow batches are kept small because both the JVM and Python retain their largest buffers.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with session_settings(spark, _MATERIALIZE_CONF):
        rows.write.options(**{"compression": "zstd"} | options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like :func:`stored` whose tables are deleted when the ``with`` block exits."""
    with temporary_folder(spark, purpose) as folder:
        table_ids = itertools.count()
        yield lambda rows: stored(rows, f"{folder}/{next(table_ids)}")


def _with_range_bucket(rows: DataFrame) -> DataFrame:
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn(
        "slot", shiftright("draw", 64 - (2 * num_partitions).bit_length())
    )


def compute_bucket_totals(rows: DataFrame, key: str, amount: Column) -> DataFrame:
    """Sum ``amount`` into ``total`` per key and range bucket of ``draw``, a uniformly distributed long."""
    return stored(
        _with_range_bucket(rows).groupBy(key, "slot").agg(F.sum(amount).alias("total"))
    )


def with_prefix_sum(
    rows: DataFrame,
    totals_df: DataFrame,
    key: str,
    amount: Column,
    tiebreakers: Sequence[str] = (),
) -> DataFrame:
    """Add ``preceding``, the exclusive prefix sum of ``amount`` per non-null key, ordered by ``draw``.

    ``totals_df`` is the result of :func:`compute_bucket_totals` for the same rows. Each bucket is summed
    independently and offset by the totals of earlier buckets, so a hot key is spread across all tasks.
    The result does not depend on the number of tasks.
    """

    def exclusive_prefix_sum(value: Column, window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(value).over(running_window) - value

    bucket_offset = exclusive_prefix_sum(
        col("total"), Window.partitionBy(key).orderBy("slot")
    )
    sum_in_bucket = exclusive_prefix_sum(
        amount, Window.partitionBy(key, "slot").orderBy("draw", *tiebreakers)
    )
    return (
        _with_range_bucket(rows)
        .join(
            totals_df.select(key, "slot", bucket_offset.alias("preceding")),
            [key, "slot"],
        )
        .withColumn("preceding", col("preceding") + sum_in_bucket)
        .drop("slot")
    )
