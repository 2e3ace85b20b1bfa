"""Bin-pack tokenized documents into training sequences: pair large pieces, then use best-fit decreasing.

Pieces of equal length are interchangeable, so a single packing plan is computed from the corpus's
length histogram, whose size depends only on the capacity. Each piece is then assigned a position
based on its index among pieces of the same length.
"""

import bisect
from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from apronworks.llm.arrays import to_binary_array, ragged_range
from apronworks.llm.tokens import broadcast_tokenizer, tokenize_batches
from apronworks.llm.work import (
    select_id_and_text,
    compute_bucket_totals,
    stored,
    row_struct,
    with_prefix_sum,
)
from apronworks.sources.tables import create_literal_df


class Placement(NamedTuple):
    """Assignment of the pieces of one length with indices in ``[first, stop)`` to consecutive sequences.

    Starting at ``sequence``, every sequence holds ``each`` pieces, stored contiguously from ``offset``.
    """

    length: int
    first: int
    stop: int
    sequence: int
    offset: int
    each: int


class _OpenSequences:
    """Tracks open sequences as runs of consecutive ids with the same free space."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = counts
        self.left = dict(counts)
        self.capacity = capacity
        self.runs: dict[int, list[range]] = defaultdict(list)
        self.gaps: list[int] = []
        self.opened = 0
        self.placements: list[Placement] = []

    def open(self, count: int) -> range:
        self.opened += count
        return range(self.opened - count, self.opened)

    def put_back(self, run: range, free_space: int) -> None:
        if run:
            if not self.runs[free_space]:
                bisect.insort(self.gaps, free_space)
            self.runs[free_space].append(run)

    def take_tightest(self, length: int) -> tuple[range, int]:
        """Pop the best-fit run and its free space, or open enough new sequences for this length if none fits."""
        index = bisect.bisect_left(self.gaps, length)
        if index == len(self.gaps):
            return (
                self.open(-(-self.left[length] // (self.capacity // length))),
                self.capacity,
            )
        free_space = self.gaps[index]
        run = self.runs[free_space].pop()
        if not self.runs[free_space]:
            del self.gaps[index]
        return run, free_space

    def fill(
        self, run: range, free_space: int, length: int, per_sequence: int = 1
    ) -> int:
        """Add ``per_sequence`` pieces to every sequence in a run and return the remaining free space."""
        if run:
            start = self.counts[length] - self.left[length]
            self.left[length] -= per_sequence * len(run)
            stop = start + per_sequence * len(run)
            self.placements.append(
                Placement(
                    length,
                    start,
                    stop,
                    run.start,
                    self.capacity - free_space,
                    per_sequence,
                )
            )
        return free_space - per_sequence * length


def plan_packing(counts: Mapping[int, int], capacity: int) -> list[Placement]:
    """Build a packing plan for ``counts[length]`` pieces of each length.

    Pieces longer than a third of the capacity are placed first, at most two per sequence. The longest
    remaining piece is paired with the longest one that still fits, which maximises the number of
    pairs. Smaller pieces are placed by best-fit decreasing, opening new sequences as needed.
    """
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    bins = _OpenSequences(counts, capacity)
    lengths = sorted(counts, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]

    for length in large_lengths:
        for paired_length in (
            other for other in large_lengths if other <= min(length, capacity - length)
        ):
            n_pairs = min(bins.left[length], bins.left[paired_length]) // (
                2 if paired_length == length else 1
            )
            run = bins.open(n_pairs)
            bins.put_back(
                run, bins.fill(run, bins.fill(run, capacity, length), paired_length)
            )
        run = bins.open(bins.left[length])
        bins.put_back(run, bins.fill(run, capacity, length))

    for length in lengths[len(large_lengths) :]:
        while bins.left[length]:
            run, free_space = bins.take_tightest(length)
            # A sequence remains the best fit until it has no room for another piece of this length.
            per_sequence = min(free_space // length, bins.left[length])
            n_sequences = bins.left[length] // per_sequence
            bins.put_back(run[n_sequences:], free_space)
            bins.put_back(
                run[:n_sequences],
                bins.fill(run[:n_sequences], free_space, length, per_sequence),
            )
    return bins.placements


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and split only those that exceed the capacity.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` within the document, ``length`` and ``ids`` (little-
    endian uint32). Null or empty text yields only the EOS token. Duplicate rows each get their own pieces.
    """
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, doc_offsets in tokenize_batches(
            batches, tokenizer, eos_id
        ):
            doc_indices, piece_indices = ragged_range(
                -(-np.diff(doc_offsets) // capacity)
            )
            piece_offsets = np.append(
                doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_id_and_text(documents).mapInArrow(split_into_pieces, schema)


def pack_pieces(pieces: DataFrame, capacity: int = 2048, seed: int = 0) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length`` columns.

    Sequences are numbered from 0 and filled contiguously. The seed determines the order of equal-length
    pieces. Empty input returns no rows, and a length outside 1 to ``capacity`` raises ``ValueError``.
    """
    sort_key = xxhash64(lit(seed), "doc_id", "piece").alias("draw")
    keyed = stored(
        pieces.select(col("length").cast("long"), sort_key, row_struct(pieces))
    )
    bucket_totals = compute_bucket_totals(keyed, "length", lit(1))
    counts = dict(bucket_totals.groupBy("length").sum("total").collect())

    # Safe to broadcast: each length splits at most a few runs, so the plan scales with capacity, not corpus size.
    schema = ", ".join(f"{name} long" for name in Placement._fields)
    plan = broadcast(
        create_literal_df(pieces.sparkSession, plan_packing(counts, capacity), schema)
    )
    indexed = with_prefix_sum(keyed, bucket_totals, "length", lit(1))
    assigned = indexed.join(plan, "length").filter(
        "first <= preceding AND preceding < stop"
    )
    sequence_id = expr("sequence + (preceding - first) DIV each")
    offset = expr("offset + (preceding - first) % each * length")
    row = col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces.

    The offsets are needed during training to mask cross-document attention.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate(
                "pieces.ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
            ).alias("ids"),
        )
    )
