"""Cached tokenization that produces the same ids as the underlying tokenizer at a fraction of the cost.

Most fragments of a corpus (a word with its leading space, or its punctuation) occur repeatedly. Each Python
worker caches their token ids and only calls the tokenizer on cache misses.
"""

import os
from collections.abc import Iterable, Iterator
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from apronworks.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_string_bytes,
    split_batches,
)

ID_TYPE = np.dtype("<u4")

_MAX_BATCH_BYTES = 4 << 20
_FRAGMENTS_PER_CALL = 256

# The UTF-8 lead bytes of all non-ASCII whitespace characters.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]

# Fragment splitting is disabled for a tokenizer if it changes the token ids of this text.
_PROBE_TEXT = "It's one of the 12 best,\nin  a\n\nrow: \n Ünï çode\u00a0x \u0301y. "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class FragmentTokenizer:
    """A tokenizer that caches at most ``capacity`` fragments between calls."""

    def __init__(self, definition: str, capacity: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.capacity = capacity
        self.known = pa.array([], pa.string())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))
        self.uses = np.zeros(0, np.int32)
        self.starts_word = np.arange(256) > 0x20
        # A special token terminates the text before it, which changes how the preceding whitespace is split.
        special_tokens = [
            token.content.encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        self.starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in special_tokens)]
        ] = False
        self.ends_word = np.array([bytes([byte]).isalpha() for byte in range(256)])
        probe = _PROBE_TEXT + b" ".join(special_tokens).decode()
        if (
            self.encode(pa.array([probe]))[0].tolist()
            != self.tokenizer.encode(probe, add_special_tokens=False).ids
        ):
            self.starts_word[:] = self.ends_word[:] = False
            self.known, self.known_ids, self.uses = (
                self.known[:0],
                self.known_ids[:0],
                self.uses[:0],
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize non-null texts and return the concatenated ids and each text's offsets into them."""
        data, bounds = flatten_string_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        whitespace_positions = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[whitespace_positions] = self.starts_word[
            data[whitespace_positions + 1]
        ]
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_boundary[before_punctuation + 1] = self.ends_word[data[before_punctuation]]
        # Don't split at the last byte of a text: the lookahead byte belongs to the next text.
        is_boundary[bounds - 1] = False
        is_boundary[bounds] = True
        fragment_bounds = np.flatnonzero(is_boundary)

        fragments = (
            to_binary_array(data, fragment_bounds).view(pa.string()).dictionary_encode()
        )
        cache_indices = self._remember(fragments.dictionary)
        id_lists = self.known_ids.take(cache_indices).take(fragments.indices)
        self._forget_rare()
        return (
            id_lists.flatten().to_numpy(),
            id_lists.offsets.to_numpy()[np.searchsorted(fragment_bounds, bounds)],
        )

    def _remember(self, distinct_fragments: pa.Array) -> np.ndarray:
        """Tokenize and cache any new fragments, and return the cache index of every fragment."""
        input_indices = (
            pc.index_in(self.known, distinct_fragments).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_fragments), -1)
        cache_indices[input_indices[hits]] = hits
        self.uses[hits] += 1

        misses = np.flatnonzero(cache_indices < 0)
        data, bounds = flatten_string_bytes(distinct_fragments)
        first_byte, second_byte = (
            np.pad(data, (0, 1))[bounds[misses] + offset] for offset in (0, 1)
        )
        can_concat = (
            (first_byte == ord(" "))
            & self.starts_word[second_byte]
            & (np.diff(bounds)[misses] > 1)
        )
        groups = [
            distinct_fragments.take(misses[can_concat]),
            distinct_fragments.take(misses[~can_concat]),
        ]
        cache_indices[np.append(misses[can_concat], misses[~can_concat])] = len(
            self.known
        ) + np.arange(len(misses))
        new_ids = [
            tokenize(group.slice(start, _FRAGMENTS_PER_CALL))
            for tokenize, group in zip(
                (self._tokenize_joined, self._tokenize_apart), groups
            )
            for start in range(0, len(group), _FRAGMENTS_PER_CALL)
        ]
        self.known = pa.concat_arrays([self.known, *groups])
        self.known_ids = pa.concat_arrays([self.known_ids, *new_ids])
        self.uses = np.pad(self.uses, (0, len(misses)))
        return cache_indices

    def _tokenize_joined(self, fragments: pa.Array) -> pa.ListArray:
        """Tokenize fragments as one concatenated text, which is much faster. Each must start at a word boundary."""
        encoding = self.tokenizer.encode(
            flatten_string_bytes(fragments)[0].tobytes().decode(),
            add_special_tokens=False,
        )
        starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        bounds = np.searchsorted(
            starts, lengths_to_offsets(pc.utf8_length(fragments).to_numpy())
        )
        return pa.ListArray.from_arrays(bounds, np.array(encoding.ids, ID_TYPE))

    def _tokenize_apart(self, fragments: pa.Array) -> pa.ListArray:
        strings = fragments.to_numpy(zero_copy_only=False).tolist()
        encoding = self.tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(strings)
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(counts), np.array(encoding.ids, ID_TYPE)
        )

    def _forget_rare(self) -> None:
        """If the cache is over capacity, evict the least frequently used fragments down to half capacity.

        Long fragments count as several entries, so the size in bytes is bounded too.
        """
        weights = 1 + pc.binary_length(self.known).to_numpy() // 32
        if weights.sum() > self.capacity:
            by_frequency = np.argsort(-self.uses, kind="stable")
            retained_indices = by_frequency[
                np.cumsum(weights[by_frequency]) <= self.capacity // 2
            ]
            self.known, self.known_ids = self.known.take(
                retained_indices
            ), self.known_ids.take(retained_indices)
            self.uses = self.uses[retained_indices]


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file's contents, so executors don't need a local copy."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def tokenize_batches(
    batches: Iterable[pa.RecordBatch], tokenizer_broadcast: Broadcast, end_id: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield ``doc_id``, token ids and document offsets per size-limited batch, appending ``end_id`` to each document."""
    # Workers reuse broadcast values between tasks, so storing the tokenizer there preserves its fragment cache.
    worker_state = tokenizer_broadcast.value
    if "tokenizer" not in worker_state:
        worker_state["tokenizer"] = FragmentTokenizer(worker_state["definition"])
    for batch in split_batches(batches, _MAX_BATCH_BYTES):
        ids, bounds = worker_state["tokenizer"].encode(batch["text"])
        terminated_ids = np.insert(ids.astype(ID_TYPE, copy=False), bounds[1:], end_id)
        yield batch["doc_id"], terminated_ids, bounds + np.arange(len(bounds))
