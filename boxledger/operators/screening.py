"""Bitmap semi-joins that avoid shuffling the large side.

Lookup keys are encoded as bits in 64-bit words, and only a bounded number of words is broadcast. Wide rows, such as
whole documents, are therefore filtered before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in a broadcast bitmap.
BITMAP_WORDS = 1 << 20


def prefilter_by_keys(
    df: DataFrame, key: Column, lookup_df: DataFrame, lookup_key: Column
) -> DataFrame:
    """Return the rows whose key is in `lookup_df`, plus some false positives. Key matching is null-safe.

    Keys are hashed into a fixed-size bitmap, like a single-hash Bloom filter. A subsequent exact join shuffles only
    the matching rows and the false positives: about 1 in 67 non-matching rows per million lookup keys.
    """
    return split_by_prefilter(df, key, lookup_df, lookup_key)[0]


def split_by_prefilter(
    df: DataFrame, key: Column, lookup_df: DataFrame, lookup_key: Column
) -> list[DataFrame]:
    """Split `df` into candidate matches (see `prefilter_by_keys`) and definite non-matches."""

    def hash_to_position(value: Column) -> Column:
        return F.pmod(F.xxhash64(value), 64 * BITMAP_WORDS)

    bitmap_df = build_bitmap(lookup_df, hash_to_position(lookup_key))
    return [
        filter_by_bitmap(df, hash_to_position(key), bitmap_df, how)
        for how in ("left_semi", "left_anti")
    ]


def exclude_keys(df: DataFrame, excluded_df: DataFrame, key: str) -> DataFrame:
    """Anti-join `df` with `excluded_df` on `key`. Only rows that pass the prefilter go through the exact join."""
    candidates_df, unmatched_df = split_by_prefilter(
        df, F.col(key), excluded_df, F.col(key)
    )
    return unmatched_df.unionByName(candidates_df.join(excluded_df, key, "left_anti"))


def build_bitmap(
    df: DataFrame, position: Column, *group_cols: Column | str
) -> DataFrame:
    """Return (group_cols..., bitmap_word, bitmap_bits), with the bit at each row's 64-bit `position` set."""
    word_index, bit_mask = _word_and_bit(position)
    return df.groupBy(*group_cols, word_index.alias("bitmap_word")).agg(
        F.bit_or(bit_mask).alias("bitmap_bits")
    )


def build_id_bitmap(df: DataFrame, key: str, row_count: int) -> DataFrame | None:
    """Return an exact bitmap of the integer keys of `row_count` rows, or None if it is too large to broadcast."""
    bitmap_df = build_bitmap(df, F.col(key))
    return (
        bitmap_df
        if row_count <= BITMAP_WORDS or bitmap_df.count() <= BITMAP_WORDS
        else None
    )


def filter_by_bitmap(
    df: DataFrame, position: Column, bitmap_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi- or anti-join `df` with the set bits of `bitmap_df`, which should have at most about `BITMAP_WORDS` rows."""
    word_index, bit_mask = _word_and_bit(position)
    is_set = (word_index == bitmap_df["bitmap_word"]) & (
        bit_mask.bitwiseAND(bitmap_df["bitmap_bits"]) != 0
    )
    return df.join(F.broadcast(bitmap_df), is_set, how)


def _word_and_bit(position: Column) -> tuple[Column, Column]:
    return F.shiftright(position, 6), F.call_function(
        "shiftleft", F.expr("1L"), position.bitwiseAND(63).cast("int")
    )
