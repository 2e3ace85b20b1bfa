"""Helpers for strings, words and ragged arrays within an Arrow batch."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MAX_BATCH_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_range(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given the segment sizes."""
    segment_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_indices,
        np.arange(len(segment_indices)) - lengths_to_offsets(counts)[segment_indices],
    )


def chunk_ranges(lengths: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Group whole segments into (start, stop) index ranges with a total length of about ``target_size``."""
    _, starts = np.unique(
        lengths_to_offsets(lengths)[:-1] // target_size, return_index=True
    )
    return zip(starts.tolist(), [*starts[1:].tolist(), len(lengths)])


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into about ``target_bytes`` of ``text`` each to bound memory use. Text must be non-null."""
    for batch in batches:
        for start, stop in chunk_ranges(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch.slice(start, stop - start)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()


def flatten_string_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace, returning the dictionary-encoded words in order and each word's text index."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.greater(pc.binary_length(tokens), 0)
    return (
        tokens.filter(is_word).dictionary_encode(),
        token_lists.value_parent_indices().filter(is_word).to_numpy(),
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        (xxhash.xxh3_64_intdigest(value, seed) for value in values),
        np.uint64,
        len(values),
    )
