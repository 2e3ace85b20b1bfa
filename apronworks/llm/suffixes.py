"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye 2007), run within a single task."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from apronworks.llm.arrays import chunk_ranges

_GRAM_BYTES = 8
_SUFFIXES_PER_SWEEP = 1 << 14


def sort_suffixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of ``data``. Suffixes that share their first ``depth`` bytes may be in any order.

    Suffixes are initially bucketed by their first eight bytes, and each points to its bucket's first
    slot in the array. A bucket with a common prefix of ``n`` bytes is split by the pointers of the
    suffixes ``n`` bytes later. Pointers are updated in place, so every later split, in the same
    pass or the next, reuses the sort depth that earlier splits have reached.
    """
    size = len(data)
    grams = np.ndarray(size, ">u8", np.pad(data, (0, _GRAM_BYTES)), strides=1).astype(
        np.uint64
    )
    # Put shorter suffixes first, so the stable sorts order them correctly when padding makes keys equal.
    suffix_array = np.arange(size - 1, -1, -1)
    pointers = np.zeros(size, np.int64)
    prefix_lengths = np.zeros(size, np.int32)

    def split_buckets(
        slots: np.ndarray, keys: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Sort whole buckets by key, create one bucket per key, and return the slots that need more refinement."""
        sort_order = np.argsort(keys, kind="stable")
        keys = keys[sort_order]
        suffixes = suffix_array[slots][sort_order]
        key_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        sizes = np.diff(key_starts, append=len(slots))
        lengths = lengths[sort_order[key_starts]]
        suffix_array[slots] = suffixes
        pointers[suffixes] = np.repeat(slots[key_starts], sizes)
        prefix_lengths[slots[key_starts]] = np.minimum(lengths, depth)
        return slots[np.repeat((sizes > 1) & (lengths < depth), sizes)]

    def refine_buckets(slots: np.ndarray) -> np.ndarray:
        buckets = pointers[suffix_array[slots]]
        next_positions = suffix_array[slots] + prefix_lengths[buckets]
        next_buckets = pointers.take(next_positions, mode="clip")
        # Suffixes with no bytes left sort before all others, shortest first.
        ranks = np.where(next_positions < size, next_buckets, size - 1 - next_positions)
        return split_buckets(
            slots,
            (buckets << 32) + ranks,
            prefix_lengths[buckets] + prefix_lengths[next_buckets],
        )

    pending = (
        split_buckets(
            np.arange(size), grams[::-1], np.full(size, _GRAM_BYTES, np.int32)
        )
        if size
        else suffix_array
    )
    while len(pending):
        bounds = np.append(
            np.flatnonzero(pointers[suffix_array[pending]] == pending), len(pending)
        )
        chunks = chunk_ranges(np.diff(bounds), _SUFFIXES_PER_SWEEP)
        pending = np.concatenate(
            [
                refine_buckets(pending[bounds[start] : bounds[stop]])
                for start, stop in chunks
            ]
        )
    return suffix_array


def count_distinct_windows(
    data: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first offset and occurrence count of each distinct ``width``-byte window at ``starts``."""
    is_start = np.zeros(len(data), bool)
    is_start[starts] = True
    suffix_array = sort_suffixes(data, width)
    suffix_array = suffix_array[is_start[suffix_array]]
    is_group_start = np.ones(len(suffix_array), bool)
    for offset in range(1, len(suffix_array), _SUFFIXES_PER_SWEEP):
        windows = sliding_window_view(data, width)[
            suffix_array[offset - 1 : offset + _SUFFIXES_PER_SWEEP]
        ]
        is_group_start[offset : offset + _SUFFIXES_PER_SWEEP] = (
            windows[1:] != windows[:-1]
        ).any(axis=1)
    group_starts = np.flatnonzero(is_group_start)
    return np.minimum.reduceat(suffix_array, group_starts), np.diff(
        group_starts, append=len(suffix_array)
    )
