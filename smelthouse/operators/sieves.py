"""Bloom filters that identify rows with no possible match in another table, without shuffling those rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smelthouse.storage.scratch import pin

KEYS_PER_WORD = 6
BITS_PER_KEY = 3
MAX_WORDS = 2**21


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, join_key: Column
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into rows that might have a match in ``build_df`` and rows that definitely do not."""
    flagged = flag_bloom_matches(probe_df, build_df, join_key, "_possible")
    might_match = F.col("_possible")
    return flagged.filter(might_match).drop("_possible"), flagged.filter(
        ~might_match
    ).drop("_possible")


def flag_bloom_matches(
    probe_df: DataFrame, build_df: DataFrame, join_key: Column, flag_col: str
) -> DataFrame:
    """Add ``flag_col``: true if the join key might be in ``build_df``, false if it is definitely absent or null.

    The key must have the same type in both tables. The Bloom filter is built from ``build_df`` and broadcast as a
    table of at most ``MAX_WORDS`` 64-bit words. Exceeding its capacity only raises the false positive rate.
    """
    non_null_df = build_df.filter(join_key.isNotNull())
    key_hash = F.xxhash64(join_key)
    n_words = min(non_null_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    word_index = F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % n_words
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
            for position in bit_positions
        ),
    )
    bloom_filter = pin(
        non_null_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )
    probed = probe_df.join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    might_match = join_key.isNotNull() & F.col("_bits").bitwiseAND(bitmask).eqNullSafe(
        bitmask
    )
    return probed.withColumn(flag_col, might_match).drop(*bloom_filter.columns)
