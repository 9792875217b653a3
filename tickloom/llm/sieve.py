"""Bloom filter prefiltering for selective joins, to avoid shuffling rows that cannot match.

Uses a blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a DataFrame: each key sets
a few bits in one 64-bit block. The block count is capped at the broadcast limit regardless of the
number of keys, so more keys raise the false positive rate but never cause false negatives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.tables import checkpoint, unique_column_name
from tickloom.operators.groups import max_broadcast_rows

_BITS_PER_KEY = 3
# Number of key bits needed to select one of the 64 bits in a block.
_CHOICE_BITS = 6


def join_known_keys(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Inner join on ``key``, a 64-bit hash. A small ``lookup`` is broadcast directly."""
    lookup = checkpoint(lookup)
    if lookup.count() <= max_broadcast_rows(lookup.sparkSession):
        return df.join(F.broadcast(lookup), "key")
    return prefilter_by_key(df, lookup).join(lookup, "key")


def prefilter_by_key(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return all rows whose ``key`` is in ``lookup``, plus any Bloom filter false positives."""
    n_blocks = max_broadcast_rows(lookup.sparkSession)
    key = F.col("key")
    block_id = F.pmod(F.shiftright(key, _BITS_PER_KEY * _CHOICE_BITS), F.lit(n_blocks))
    positions = (
        f"int(shiftright(key, {n * _CHOICE_BITS}) & 63)" for n in range(_BITS_PER_KEY)
    )
    key_mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in positions)
    )

    block_col = unique_column_name(df, "cell")
    bits_col = unique_column_name(df, "bits")
    bloom_filter = lookup.groupBy(block_id.alias(block_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    may_match = (F.col(block_col) == block_id) & (
        F.col(bits_col).bitwiseAND(key_mask) == key_mask
    )
    return df.join(F.broadcast(bloom_filter), may_match, "semi")
