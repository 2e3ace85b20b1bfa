"""Word shingles of texts, as sets of 64-bit hashes, and their MinHash signatures."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from apronworks.llm.arrays import hash_strings, split_words

SIGNATURE_DTYPE = np.dtype(">u2")
PARITY_WORDS = 16

_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, with per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``shingle_size`` words produces one shingle,
    and a text with no words produces none.
    """
    words, text_indices = split_words(pc.ascii_lower(texts))
    word_count = len(text_indices)
    word_hashes = np.pad(
        hash_strings(words.dictionary)[words.indices.to_numpy()], (0, shingle_size)
    )
    padded_text_indices = np.pad(text_indices, (0, shingle_size), constant_values=-1)
    shingles = np.zeros(word_count, np.uint64)
    for shift in range(shingle_size):
        in_same_text = padded_text_indices[shift : shift + word_count] == text_indices
        shingles = (
            shingles + word_hashes[shift : shift + word_count] * in_same_text
        ) * _HASH_MULTIPLIER
        shingles ^= shingles >> 29

    is_first = np.diff(text_indices, prepend=-1) != 0
    shingles, text_indices, is_first = (
        column[in_same_text | is_first] for column in (shingles, text_indices, is_first)
    )
    for text_shingles in np.split(shingles, np.flatnonzero(is_first)):
        text_shingles.sort()
    is_first[1:] |= shingles[1:] != shingles[:-1]
    return shingles[is_first], np.searchsorted(
        text_indices[is_first], np.arange(len(texts) + 1)
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, length: int, seed: int
) -> np.ndarray:
    """Compute each set's MinHash signature: the low 16 bits of its minimum under ``length`` permutations.

    The fraction of matching values approximates two sets' Jaccard similarity. Empty sets get all zeros.
    """
    multipliers = (
        np.random.default_rng(seed).integers(1 << 32, size=length, dtype=np.uint32) | 1
    )
    values = shingles.astype(np.uint32)
    nonempty_indices = np.flatnonzero(np.diff(offsets))
    signatures = np.zeros((len(offsets) - 1, length), SIGNATURE_DTYPE)
    permuted = np.empty_like(values)
    for i, multiplier in enumerate(multipliers):
        np.multiply(values, multiplier, out=permuted)
        signatures[nonempty_indices, i] = np.minimum.reduceat(
            permuted, offsets[nonempty_indices]
        )
    return signatures


def compute_parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a bitmap of ``PARITY_WORDS`` longs per set by toggling one bit for each shingle.

    Shared shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    bitmaps = np.zeros((len(offsets) - 1, PARITY_WORDS), np.uint64)
    set_indices = np.repeat(np.arange(len(bitmaps)), np.diff(offsets))
    np.bitwise_xor.at(
        bitmaps,
        (set_indices, (shingles >> 6) % PARITY_WORDS),
        np.uint64(1) << (shingles & 63),
    )
    return bitmaps.view(np.int64)
