"""Use a Bloom filter to isolate the few rows of a large table that need a join or deduplication.

All other rows pass through without a shuffle. Input DataFrames are evaluated more than once,
so they must be deterministic.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Maximum number of 64-bit words in the broadcast Bloom filter, regardless of the number of keys.
FILTER_WORDS = 2**20

_BITS_PER_KEY = 4
_HASH = "_hash"


def hash_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash the key columns of each row for use with :func:`split_by_bloom_filter`."""
    return df.select(xxhash64(*keys).alias(_HASH))


def find_candidate_hashes(
    df: DataFrame, keys: Sequence[str], is_flagged: Column | bool = False
) -> DataFrame:
    """Return the key hashes (see :func:`hash_keys`) that are duplicated or occur in a row matching ``is_flagged``."""
    is_candidate = (count("*") > 1) | bool_or("_flagged")
    hashes_df = df.select(
        xxhash64(*keys).alias(_HASH), lit(is_flagged).alias("_flagged")
    )
    return (
        hashes_df.groupBy(_HASH)
        .agg(is_candidate.alias("_suspect"))
        .filter("_suspect")
        .select(_HASH)
    )


def split_by_bloom_filter(
    df: DataFrame, keys: Sequence[str], hashes_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key hash is definitely not in ``hashes_df`` and rows that may match.

    Rows with equal keys stay together. Bloom filters allow false positives, so the second DataFrame needs
    an exact check. The false positive rate grows with the number of hashes, to about 6% at ten million.
    """
    filter_hash = col(_HASH)
    row_hash = xxhash64(*keys)
    bloom_df = hashes_df.groupBy(_word(filter_hash).alias("_word")).agg(
        bit_or(_bits(filter_hash)).alias("_bits")
    )
    joined_df = df.join(broadcast(bloom_df), _word(row_hash) == col("_word"), "left")
    is_absent = _bits(row_hash).bitwiseAND(bitwise_not(coalesce("_bits", lit(0)))) != 0
    return joined_df.filter(is_absent).select(df.columns), joined_df.filter(
        ~is_absent
    ).select(df.columns)


def drop_exact_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate like ``df.distinct()``, but shuffle full rows only where ``keys`` may be duplicated."""
    unique_df, candidates_df = split_by_bloom_filter(
        df, keys, find_candidate_hashes(df, keys)
    )
    return unique_df.unionByName(candidates_df.distinct())


def _word(key_hash: Column) -> Column:
    return shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % FILTER_WORDS


def _bits(key_hash: Column) -> Column:
    positions = [
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
