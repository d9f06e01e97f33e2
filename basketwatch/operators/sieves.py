"""Bloom filter pre-filtering for shuffles that only need a small subset of the rows.

The filter has false positives but no false negatives. It only decides which rows take the exact, shuffled
path, so it never affects results. Its size is bounded: more keys only raise the false positive rate.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.functions import ColumnOrName
from basketwatch.operators.sizing import is_small
from basketwatch.sources.workspace import materialize

# Filter size in 64-bit words. Each key sets three bits in one word; five million keys give a 5% false positive rate.
WORDS = 1 << 19


class BloomSplit(NamedTuple):
    """A DataFrame split into possible matches (``caught``) and definite non-matches (``passed``)."""

    caught: DataFrame
    passed: DataFrame


def bloom_split_by_keys(
    df: DataFrame, keys: Sequence[ColumnOrName], target_keys: DataFrame
) -> BloomSplit:
    """Split off rows whose keys may be in ``target_keys``. Its columns must match ``keys`` in order and type."""
    return _bloom_split(
        df,
        F.xxhash64(*keys),
        target_keys.select(F.xxhash64(*target_keys.columns).alias("fingerprint")),
    )


def bloom_split_duplicates(df: DataFrame, keys: Sequence[str]) -> BloomSplit:
    """Split off rows that may have duplicate keys. Only a hash of the keys is shuffled to find them."""
    fingerprint = F.xxhash64(*keys)
    return _bloom_split(
        df,
        fingerprint,
        df.groupBy(fingerprint.alias("fingerprint")).count().filter("count > 1"),
    )


def _bloom_split(
    df: DataFrame, fingerprint: Column, target_fingerprints: DataFrame
) -> BloomSplit:
    """Split ``df`` using a Bloom filter built from ``target_fingerprints``.

    All rows of a small DataFrame count as possible matches, since shuffling it is cheaper than building the filter.
    """
    if is_small(df):
        return BloomSplit(df, df.limit(0))
    word, mask = _bloom_word_and_mask(F.col("fingerprint"))
    bloom_filter = F.broadcast(
        materialize(
            target_fingerprints.groupBy(word.alias("_word")).agg(
                F.bit_or(mask).alias("_bits")
            )
        )
    )
    word, mask = _bloom_word_and_mask(fingerprint)
    might_contain = (bloom_filter["_word"] == word) & (
        bloom_filter["_bits"].bitwiseAND(mask) == mask
    )
    return BloomSplit(
        df.join(bloom_filter, might_contain, "left_semi"),
        df.join(bloom_filter, might_contain, "left_anti"),
    )


def _bloom_word_and_mask(fingerprint: Column) -> tuple[Column, Column]:
    """Return the word index and bit mask for a key's fingerprint."""
    bit_positions = (
        F.shiftright(fingerprint, shift).bitwiseAND(63).cast("int")
        for shift in (40, 48, 56)
    )
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    return F.pmod(fingerprint, F.lit(WORDS)), first.bitwiseOR(second).bitwiseOR(third)
