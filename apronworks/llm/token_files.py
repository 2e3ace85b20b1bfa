"""Store a corpus as one stream of token ids, in entropy-coded files that can be decoded in parallel.

A dataset is a folder with two Parquet tables, so it can be stored anywhere Spark can write:

``blocks``
    One row per block of whole documents, in ``part=N`` partitions numbered in stream order. A row holds
    the block's ``start`` in the stream and ``n_tokens``, its documents' ``doc_ids`` and ``lengths``, and
    the rANS ``payload`` with its ``checkpoints``. Blocks are independent of each other.
``frequencies``
    The ``frequency`` of each ``token``, counted over the whole corpus and shared by all blocks.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    spark_partition_id,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from apronworks.llm.arrays import to_binary_array, lengths_to_offsets, chunk_ranges
from apronworks.llm.rans import FrequencyTable, normalize_frequencies
from apronworks.llm.tokens import broadcast_tokenizer, tokenize_batches
from apronworks.llm.work import select_id_and_text, stored
from apronworks.sources.scratch import replacing, temporary_folder

_BLOCK_INDEX_SCHEMA = (
    "start long, n_tokens long, doc_ids array<long>, lengths array<long>"
)
_RAW_BLOCK_SCHEMA = f"{_BLOCK_INDEX_SCHEMA}, ids binary, tokens array<long>, counts array<long>, part int"
_CHECKPOINT_TYPE = "struct<first: long, n_tokens: int, offset: int, n_bytes: int, states: binary, crc32: long>"
_ENCODED_BLOCK_SCHEMA = f"{_BLOCK_INDEX_SCHEMA}, checkpoints array<{_CHECKPOINT_TYPE}>, payload binary, part int"

# Rows can be megabytes: check the size after every row, and keep row groups small enough to split and read.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

Batches = Iterator[pa.RecordBatch]


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    block_tokens: int = 1 << 21,
    lanes: int = 2048,
    checkpoint_steps: int = 512,
) -> None:
    """Overwrite a dataset with the tokenized documents in ``doc_id`` order, appending ``end_id`` to each.

    Null or empty text produces only the end id. Null ids sort first, ties are broken by a hash of the
    text, and duplicate rows are all written. Documents are never split, so a very long one produces
    a long block with more checkpoints. Empty input produces an empty dataset.
    """
    spark = documents.sparkSession
    sort_keys = ["doc_id", xxhash64("text")]
    # Duplicate rows are interchangeable, so their source partition id can spread them across range partitions.
    sorted_documents = (
        select_id_and_text(documents)
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
    )
    tokenize = partial(
        _build_raw_blocks,
        broadcast_tokenizer(spark, tokenizer_path),
        end_id,
        block_tokens,
    )
    with temporary_folder(spark, "tokens") as temp_dir, replacing(
        spark, folder
    ) as staging_dir:
        raw_blocks = stored(
            _map_rows(sorted_documents, tokenize, _RAW_BLOCK_SCHEMA),
            f"{temp_dir}/plain",
            **_WIDE_ROW_PARQUET_OPTIONS,
        )
        frequencies = normalize_frequencies(_count_tokens(raw_blocks))
        part_sizes = sorted(raw_blocks.groupBy("part").sum("n_tokens").collect())
        part_starts = dict(
            zip(
                [part for part, _ in part_sizes],
                lengths_to_offsets([size for _, size in part_sizes]).tolist(),
            )
        )
        encode = partial(
            _encode_blocks,
            FrequencyTable(frequencies),
            part_starts,
            lanes,
            checkpoint_steps,
        )
        blocks = _map_rows(
            raw_blocks.drop("tokens", "counts"), encode, _ENCODED_BLOCK_SCHEMA
        )
        writer = blocks.sortWithinPartitions("part", "start").write.options(
            **_WIDE_ROW_PARQUET_OPTIONS
        )
        writer.parquet(f"{staging_dir}/blocks", partitionBy="part", compression="none")
        table = pa.table(
            {"token": np.arange(len(frequencies)), "frequency": frequencies}
        )
        spark.createDataFrame(table.filter(frequencies > 0)).coalesce(1).write.parquet(
            f"{staging_dir}/frequencies"
        )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Decode a dataset to ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32).

    A checksum mismatch in any block fails the job.
    """
    table = _read_frequency_table(spark, folder)

    def decode(batches: Batches) -> Batches:
        for block in _iter_rows(batches):
            segments = [
                table.decode(
                    block["payload"][
                        checkpoint["offset"] : checkpoint["offset"]
                        + checkpoint["n_bytes"]
                    ],
                    *(checkpoint[name] for name in ("states", "n_tokens", "crc32")),
                )
                for checkpoint in block["checkpoints"]
            ]
            bounds = lengths_to_offsets(block["lengths"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": block["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(np.concatenate(segments), bounds),
                }
            )

    blocks = spark.read.schema(_ENCODED_BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    return blocks.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the token stream from ``start`` to ``stop`` (exclusive), as rows of ``start`` and ``ids``.

    Decoding begins at the nearest checkpoint, not at the start of a block.
    """
    table = _read_frequency_table(spark, folder)

    def decode(batches: Batches) -> Iterator[dict]:
        for row in _iter_rows(batches):
            ids = table.decode(
                row["payload"], row["states"], row["n_tokens"], row["crc32"]
            )
            slice_start = max(start, row["start"])
            yield {
                "start": slice_start,
                "ids": ids[slice_start - row["start"] : stop - row["start"]].tobytes(),
            }

    overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
    blocks = (
        spark.read.schema(_ENCODED_BLOCK_SCHEMA)
        .parquet(f"{folder}/blocks")
        .where(overlaps)
    )
    segments = blocks.select("start", "payload", inline("checkpoints")).withColumns(
        {
            "start": col("start") + col("first"),
            "payload": substring("payload", col("offset") + 1, col("n_bytes")),
        }
    )
    return _map_rows(segments.where(overlaps), decode, "start long, ids binary")


def _build_raw_blocks(
    tokenizer: Broadcast, end_id: int, block_tokens: int, batches: Batches
) -> Iterator[dict]:
    """Yield uncompressed blocks with their token counts. ``start`` is relative to the partition."""
    position = 0
    for doc_ids, ids, bounds in tokenize_batches(batches, tokenizer, end_id):
        for start, stop in chunk_ranges(np.diff(bounds), block_tokens):
            block = ids[bounds[start] : bounds[stop]]
            counts = np.bincount(block)
            yield {
                "part": TaskContext.get().partitionId(),
                "start": position,
                "n_tokens": len(block),
                "doc_ids": doc_ids[start:stop].to_pylist(),
                "lengths": np.diff(bounds[start : stop + 1]),
                "ids": block.astype(
                    np.min_scalar_type(len(counts) - 1).newbyteorder("<")
                ).tobytes(),
                "tokens": np.flatnonzero(counts),
                "counts": counts[counts > 0],
            }
            position += len(block)


def _encode_blocks(
    table: FrequencyTable,
    part_starts: dict[int, int],
    lanes: int,
    steps: int,
    batches: Batches,
) -> Iterator[dict]:
    for block in _iter_rows(batches):
        ids = np.frombuffer(block["ids"], f"<u{len(block['ids']) // block['n_tokens']}")
        payload, checkpoints = table.encode(ids, lanes, steps)
        start = part_starts[block["part"]] + block["start"]
        yield block | {"start": start, "payload": payload, "checkpoints": checkpoints}


def _count_tokens(raw_blocks: DataFrame) -> np.ndarray:
    token_counts = raw_blocks.select(inline(arrays_zip("tokens", "counts")))
    return _collect_by_token(token_counts.groupBy("tokens").sum("counts"))


def _read_frequency_table(spark: SparkSession, folder: str) -> FrequencyTable:
    frequencies = spark.read.schema("token long, frequency long").parquet(
        f"{folder}/frequencies"
    )
    return FrequencyTable(_collect_by_token(frequencies))


def _collect_by_token(df: DataFrame) -> np.ndarray:
    """Collect (token, value) rows, at most one per vocabulary token, into a dense array indexed by token id."""
    tokens, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(tokens.max(initial=0) + 1, np.int64)
    dense[tokens] = values
    return dense


def _iter_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()


def _map_rows(
    df: DataFrame, make_rows: Callable[[Batches], Iterator[dict]], schema: str
) -> DataFrame:
    """Apply ``make_rows`` with ``mapInArrow``, emitting one batch per row because the rows are very large."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: (
            pa.RecordBatch.from_pylist([row], arrow_schema)
            for row in make_rows(batches)
        ),
        schema,
    )
