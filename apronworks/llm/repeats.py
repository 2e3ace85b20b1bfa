"""Exact substring deduplication: remove every long repeated string from a corpus with a bucketed suffix array.

A *window* is the ``width`` bytes starting at some position. Its *bucket* is its minimizer (the smallest
hash among its q-grams), so identical windows share a bucket, and so do long runs of adjacent ones.

1. Buckets are counted over the corpus. A run that is the only one in its bucket is unique.
2. The other runs are extracted as *excerpts*, and duplicate excerpts are merged before the shuffle.
3. Each task sorts the suffixes of a few buckets' excerpts by bucket-pointer refinement, which makes
   identical windows adjacent.
4. A bucket too large for one task is salted into sub-buckets. Each sub-bucket emits its distinct
   windows, which go through the same steps again with longer q-grams.

Hashes are only used for partitioning. Windows are compared by their bytes, so the result is exact.

Sets of windows are represented as *edges*: interval boundaries at which membership toggles. Merging
the edges of a set and of a subset gives their set difference.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    first,
    flatten,
    get,
    inline,
    length,
    lit,
    make_valid_utf8,
    pmod,
    regexp_count,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from apronworks.llm.arrays import flatten_string_bytes, ragged_range
from apronworks.llm.suffixes import count_distinct_windows
from apronworks.llm.work import (
    ROW_KEY,
    WORD_PATTERN,
    Materializer,
    with_join_hint,
    row_key,
    stored,
    row_struct,
    workspace,
)

# A piece of text is keyed by its document and byte offset. ``copies`` counts the identical pieces it represents.
_PIECE_KEY = [*ROW_KEY, "offset"]
_PIECE_SCHEMA = "id_key long, text_key long, offset int"

_GRAM_SIZES = (128, 320)
_BUCKET_BYTES = 1 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_STEP = 1 << 17


def find_repeats(
    documents: DataFrame,
    width: int = 400,
    grams: Sequence[int] = _GRAM_SIZES,
    bucket_bytes: int = _BUCKET_BYTES,
) -> DataFrame:
    """Find the byte ranges covered by substrings of ``width`` bytes that occur more than once.

    Returns one row per document: the whole input ``row``, its UTF-8 ``bytes``, and the maximal
    covered ``spans`` as ascending (``start``, ``stop``) byte offsets. All occurrences are covered,
    including overlapping ones and those within one document. Matches never cross document boundaries.

    Null text is treated as empty. Duplicate rows match each other regardless of their ids, and text
    shorter than ``width`` bytes never has a span. ``grams`` (the q-gram lengths to try in order) and
    ``bucket_bytes`` (the size above which a bucket is split across tasks) only affect performance.
    """
    return _with_spans(
        documents, spans=_find_repeated_spans(documents, width, grams, bucket_bytes)
    )


def find_repeated_passages(
    documents: DataFrame, min_words: int, grams: Sequence[int], width: int = 400
) -> DataFrame:
    """Return the output of :func:`find_repeats` plus the repeated ``passages`` that meet either length threshold.

    These are the spans that :func:`remove_repeats` removes given the same arguments. They cover the
    ``spans`` of at least ``width`` bytes, as well as shorter repeats of at least ``min_words`` words.
    """
    passages = _find_repeated_spans(documents, min(width, 2 * min_words - 1), grams)
    repeats = _with_spans(
        documents,
        spans=_find_repeated_spans(documents, width, _GRAM_SIZES),
        passages=passages,
    )
    return repeats.withColumn(
        "passages", _filter_long_spans("passages", width, min_words)
    )


def _find_repeated_spans(
    documents: DataFrame,
    width: int,
    grams: Sequence[int],
    bucket_bytes: int = _BUCKET_BYTES,
) -> DataFrame:
    """Return the row key and repeated ``spans`` of each document that contains repeats."""
    data = coalesce(col("text").cast("binary"), lit(b"")).alias("bytes")
    pieces = documents.select(*row_key(), lit(0).alias("offset"), data)
    pieces = pieces.withColumn("copies", lit(1).cast("long")).filter(
        length("bytes") >= width
    )
    with workspace(documents.sparkSession, "repeats") as materialize:
        gram_sizes = [*(gram for gram in grams if gram < width), width]
        edges = _find_repeated_windows(
            pieces, width, gram_sizes, bucket_bytes, materialize
        )
        document_edges = edges.groupBy(ROW_KEY).agg(
            sort_array(flatten(collect_list("edges"))).alias("edges")
        )
        repeated_windows = stored(
            document_edges.select(
                *ROW_KEY, _edges_to_ranges(col("edges")).alias("windows")
            )
        )
    return repeated_windows.select(
        *ROW_KEY, _windows_to_spans(col("windows"), width).alias("spans")
    )


def _with_spans(documents: DataFrame, **spans_by_name: DataFrame) -> DataFrame:
    """Return each document's ``row`` and ``bytes``, left-joining one span column per keyword argument."""
    joined = documents.select(*row_key(), row_struct(documents))
    for name, spans in spans_by_name.items():
        joined = joined.join(
            with_join_hint(spans.withColumnRenamed("spans", name)), ROW_KEY, "left"
        )
    data = coalesce(col("row.text").cast("binary"), lit(b""))
    return joined.select(
        "row",
        data.alias("bytes"),
        *[coalesce(name, array()).alias(name) for name in spans_by_name],
    )


def _filter_long_spans(spans_col: str, width: int, min_words: int) -> Column:
    """Keep the spans of a document's ``bytes`` that have at least ``width`` bytes or ``min_words`` words."""

    def is_long(span: Column) -> Column:
        passage = make_valid_utf8(
            substring("bytes", span.start + 1, span.stop - span.start).cast("string")
        )
        return (span.stop - span.start >= width) | (
            regexp_count(passage, lit(WORD_PATTERN)) >= min_words
        )

    return F.filter(spans_col, is_long)


def remove_spans(data: Column, spans: Column, whole_characters: bool = False) -> Column:
    """Remove the spans from ``data``. With ``whole_characters``, also remove partly covered UTF-8 characters."""

    def align_to_char_boundary(position: Column, direction: int) -> Column:
        def is_continuation(step: int) -> Column:
            byte = substring(data, position + direction * step + 1, 1)
            return byte.between(lit(b"\x80"), lit(b"\xbf"))

        steps = (
            when(~is_continuation(0), 0)
            .when(~is_continuation(1), 1)
            .when(~is_continuation(2), 2)
            .otherwise(3)
        )
        return position + direction * steps if whole_characters else position

    starts = array_prepend(
        transform(spans["stop"], lambda stop: align_to_char_boundary(stop, 1)), 0
    )
    stops = array_append(
        transform(spans["start"], lambda start: align_to_char_boundary(start, -1)),
        length(data),
    )
    parts = zip_with(
        starts,
        stops,
        lambda start, stop: substring(data, start + 1, stop - start).cast("string"),
    )
    return concat_ws("", parts).cast("binary")


def remove_repeats(
    documents: DataFrame,
    width: int = 400,
    min_words: int | None = None,
    grams: Sequence[int] = _GRAM_SIZES,
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each document's ``text``, keeping it valid UTF-8.

    With ``min_words``, repeats of that many words are also removed, regardless of byte length. The window
    then shrinks to their minimum size of ``2 * min_words - 1`` bytes, and ``grams`` should be shorter than that.
    A span is removed if it has at least ``min_words`` words or ``width`` bytes; adjacent repeats form one span.

    Documents left empty are dropped. Documents without repeats are unchanged, even if their text is null.
    """
    if min_words is None:
        repeats = find_repeats(documents, width, grams)
    else:
        repeats = find_repeats(documents, min(width, 2 * min_words - 1), grams)
        repeats = repeats.withColumn(
            "spans", _filter_long_spans("spans", width, min_words)
        )

    is_unchanged = size("spans") == 0
    remaining_text = remove_spans(
        col("bytes"), col("spans"), whole_characters=True
    ).cast("string")
    row = when(is_unchanged, col("row")).otherwise(
        col("row").withField("text", remaining_text)
    )
    deduplicated = repeats.select(row.alias("row"), is_unchanged.alias("untouched"))
    return deduplicated.filter("untouched OR row.text != ''").select("row.*")


def _find_repeated_windows(
    pieces: DataFrame,
    width: int,
    grams: Sequence[int],
    bucket_bytes: int,
    materialize: Materializer,
) -> DataFrame:
    """Return ``edges`` rows that, merged per document, delimit the repeated windows of its single-copy pieces."""
    piece_edges = array("offset", col("offset") + length("bytes") - width + 1)
    is_single = col("copies") == 1

    run_schema = f"{_PIECE_SCHEMA}, copies long, bucket long, start int, stop int"
    runs = pieces.mapInArrow(partial(_list_runs, width, grams[0]), run_schema)
    unique_runs = (
        _merge_duplicates(runs, "bucket")
        .filter(is_single)
        .select(*_PIECE_KEY, array("start", "stop").alias("edges"))
    )
    merged_edges = sort_array(concat(F.max("all"), flatten(collect_list("edges"))))
    candidates = materialize(
        pieces.select(*_PIECE_KEY, "copies", piece_edges.alias("all"))
        .unionByName(unique_runs, allowMissingColumns=True)
        .groupBy(_PIECE_KEY)
        .agg(F.max("copies").alias("copies"), merged_edges.alias("edges"))
        .select(*_PIECE_KEY, "copies", inline(_edges_to_ranges(col("edges"))))
    )

    def extract_passage(span: Column) -> Column:
        data = substring(
            "bytes", span.start - col("offset") + 1, span.stop - span.start + width - 1
        )
        return struct(span.start.alias("offset"), data.alias("bytes"))

    candidate_spans = candidates.groupBy(_PIECE_KEY).agg(
        collect_list(struct("start", "stop")).alias("spans")
    )
    extracted = pieces.join(with_join_hint(candidate_spans), _PIECE_KEY).select(
        *ROW_KEY, "copies", inline(transform("spans", extract_passage))
    )
    # Excerpts overlap, so they total several times the size of their passage. Deduplicate passages first.
    passages = materialize(_merge_duplicates(extracted, "bytes"))
    excerpt_schema = f"{_PIECE_SCHEMA}, copies long, bucket long, bytes binary"
    excerpts = passages.mapInArrow(
        partial(_extract_excerpts, width, grams[0]), excerpt_schema
    )
    excerpts = materialize(_merge_duplicates(excerpts, "bucket", "bytes"))

    # Skip buckets in which every excerpt has a duplicate: all their windows are already known to repeat.
    bucket_sizes = excerpts.groupBy("bucket").agg(
        F.sum(length("bytes")).alias("size"), F.min("copies").alias("copies")
    )
    buckets = materialize(bucket_sizes.filter(is_single).drop("copies"))
    needs_split = (col("size") > bucket_bytes) & lit(len(grams) > 1)
    total_bytes, has_split_buckets = buckets.agg(
        F.sum("size"), F.max(needs_split)
    ).first()

    # Sorting is expensive relative to the data size, so adaptive query execution must not coalesce these partitions.
    n_groups = 1 + 2 * (total_bytes or 0) // bucket_bytes
    n_partitions = min(
        4 * n_groups,
        2 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    salt = when(
        needs_split, pmod(xxhash64("bytes"), ceil(2 * col("size") / bucket_bytes))
    )
    refined_schema = f"{_PIECE_SCHEMA}, stop int, copies long, bytes binary"
    refined = materialize(
        excerpts.join(buckets, "bucket")
        .withColumns(
            {"in_parts": needs_split, "group": pmod(xxhash64("bucket", salt), n_groups)}
        )
        .repartition(n_partitions, "group")
        .groupBy("group")
        .applyInArrow(lambda table: _find_unique_windows(table, width), refined_schema)
    )
    edges = candidates.filter(is_single).select(
        *ROW_KEY, array("start", "stop").alias("edges")
    )
    edges = edges.union(
        refined.filter(is_single).select(*ROW_KEY, array("offset", "stop"))
    )
    if has_split_buckets:
        # A window that was unique in its sub-bucket is toggled back to repeated if another sub-bucket has it too.
        unresolved = refined.filter(col("bytes").isNotNull()).select(pieces.columns)
        edges = edges.union(
            _find_repeated_windows(
                unresolved, width, grams[1:], bucket_bytes, materialize
            )
        )
    return edges


def _merge_duplicates(df: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate by ``keys``, summing ``copies`` within each group."""
    first_values = [
        first(name).alias(name) for name in df.columns if name not in (*keys, "copies")
    ]
    return df.groupBy(*keys).agg(F.sum("copies").alias("copies"), *first_values)


def _edges_to_ranges(edges: Column) -> Column:
    """Pair sorted edges into (``start``, ``stop``) ranges, dropping empty ones."""
    starts = F.filter(edges, lambda _, index: index % 2 == 0)
    stops = F.filter(edges, lambda _, index: index % 2 == 1)
    pairs = zip_with(
        starts,
        stops,
        lambda start, stop: struct(start.alias("start"), stop.alias("stop")),
    )
    return F.filter(pairs, lambda pair: pair.start < pair.stop)


def _windows_to_spans(windows: Column, width: int) -> Column:
    """Convert sorted window ranges to byte spans, merging those that overlap or are adjacent."""

    def has_gap(earlier: Column, later: Column) -> Column:
        return coalesce(earlier["stop"] + width - 1 < later["start"], lit(True))

    first_runs = F.filter(
        windows, lambda run, index: has_gap(get(windows, index - 1), run)
    )
    last_runs = F.filter(
        windows, lambda run, index: has_gap(run, get(windows, index + 1))
    )
    return zip_with(
        first_runs,
        last_runs,
        lambda a, b: struct(a.start.alias("start"), (b.stop + width - 1).alias("stop")),
    )


def _iter_bucket_runs(
    batch: pa.RecordBatch, width: int, gram: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Find runs of consecutive windows that share a bucket, in chunks of bounded size regardless of text length.

    Yields arrays of each run's row index, bucket, start and stop within the row, and whether the
    bucket's q-gram recurs within the run.
    """
    data, bounds = flatten_string_bytes(batch["bytes"])
    window_stops = bounds[1:] - width + 1
    row_edges = np.column_stack([bounds[:-1], window_stops]).ravel()
    max_chunk_bytes = min(len(data), _WINDOWS_PER_STEP + width)
    powers = np.full(max_chunk_bytes, _HASH_BASE, np.uint64).cumprod()
    inverses = np.full(
        max_chunk_bytes, pow(_HASH_BASE, -1, 1 << 64), np.uint64
    ).cumprod() * np.uint64(_HASH_BASE)

    for base in range(0, len(data) - width + 1, _WINDOWS_PER_STEP):
        chunk = data[base : base + _WINDOWS_PER_STEP + width - 1]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * powers[: len(chunk)], out=prefix_sums[1:])
        hashes = (
            (prefix_sums[gram:] - prefix_sums[:-gram])
            * inverses[: len(chunk) - gram + 1]
        ).view(np.int64)
        minimizers = _sliding_minimum(hashes, width - gram + 1)

        is_boundary = np.ones(len(minimizers) + 1, bool)
        if gram < width:
            is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
        is_boundary[
            row_edges[
                slice(*np.searchsorted(row_edges, [base, base + len(minimizers)]))
            ]
            - base
        ] = True
        run_bounds = np.flatnonzero(is_boundary)
        # If the minimizer leaves the window but the bucket is unchanged, it must occur a second time.
        recurs = np.logical_or.reduceat(
            (hashes[: len(minimizers)] == minimizers) & ~is_boundary[1:],
            run_bounds[:-1],
        )

        rows = np.searchsorted(bounds, base + run_bounds[:-1], side="right") - 1
        is_within_row = base + run_bounds[:-1] < window_stops[rows]
        shift = base - bounds[rows]
        columns = (
            rows,
            minimizers[run_bounds[:-1]],
            run_bounds[:-1] + shift,
            run_bounds[1:] + shift,
            recurs,
        )
        yield tuple(column[is_within_row] for column in columns)


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size = current_size + step
    return values


def _list_runs(
    width: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offsets = batch["offset"].to_numpy()
        copies = batch["copies"].to_numpy()
        for rows, buckets, starts, stops, recurs in _iter_bucket_runs(
            batch, width, gram
        ):
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in _PIECE_KEY}
                | {
                    "copies": copies[rows] + recurs,
                    "bucket": buckets,
                    "start": (offsets[rows] + starts).astype(np.int32),
                    "stop": (offsets[rows] + stops).astype(np.int32),
                }
            )


def _extract_excerpts(
    width: int, gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = flatten_string_bytes(batch["bytes"])
        for rows, buckets, starts, stops, _ in _iter_bucket_runs(batch, width, gram):
            byte_ranges = zip(bounds[rows] + starts, bounds[rows] + stops + width - 1)
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in ROW_KEY}
                | {
                    "offset": (batch["offset"].to_numpy()[rows] + starts).astype(
                        np.int32
                    ),
                    "copies": batch["copies"].take(rows),
                    "bucket": buckets,
                    "bytes": pa.array(
                        [data[start:stop].tobytes() for start, stop in byte_ranges],
                        pa.binary(),
                    ),
                }
            )


def _find_unique_windows(excerpts: pa.Table, width: int) -> pa.Table:
    """Return the runs of windows that occur exactly once in ``excerpts``, with ``copies`` set to 1.

    For a split bucket (``in_parts``), also return one occurrence of each repeated window, in runs with
    ``copies`` set to 2, and include the ``bytes`` of every run.
    """
    data, bounds = flatten_string_bytes(excerpts["bytes"].combine_chunks())
    rows, positions = ragged_range(np.diff(bounds) - width + 1)
    starts = bounds[rows] + positions
    first_starts, counts = count_distinct_windows(data, starts, width)
    copies = np.zeros(len(starts), np.int64)
    copies[np.searchsorted(starts, first_starts)] = counts
    copies = np.minimum(copies * excerpts["copies"].to_numpy()[rows], 2)

    run_bounds = np.flatnonzero(np.diff(3 * rows + copies, prepend=-1, append=-1))
    run_starts, lengths = run_bounds[:-1], np.diff(run_bounds)
    is_split = excerpts["in_parts"].to_numpy()[rows[run_starts]]
    should_emit = (copies[run_starts] == 1) | (copies[run_starts] == 2) & is_split
    run_starts, lengths, is_split = (
        run_starts[should_emit],
        lengths[should_emit],
        is_split[should_emit],
    )

    offsets = excerpts["offset"].to_numpy()[rows[run_starts]] + positions[run_starts]
    spans = zip(starts[run_starts], starts[run_starts] + lengths + width - 1, is_split)
    return pa.table(
        {name: excerpts[name].take(rows[run_starts]) for name in ROW_KEY}
        | {
            "offset": offsets.astype(np.int32),
            "stop": (offsets + lengths).astype(np.int32),
            "copies": copies[run_starts],
            "bytes": pa.array(
                [
                    data[a:b].tobytes() if needs_bytes else None
                    for a, b, needs_bytes in spans
                ],
                pa.binary(),
            ),
        }
    )
