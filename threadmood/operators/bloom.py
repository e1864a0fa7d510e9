"""Bloom filter applied before a join to avoid shuffling rows that cannot match."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.execution import materialize
from threadmood.operators.grouping import aggregate

# The filter has at most this many 64-bit words, one per row, regardless of key count. The false
# positive rate is 1% at about 12 million keys and rises beyond that, which affects only performance.
_NUM_WORDS = 2**21
_BITS_PER_KEY = 4


def _word(key: str) -> str:
    return f"pmod(xxhash64({key}) >> {6 * _BITS_PER_KEY}, {_NUM_WORDS})"


def _bit_mask(key: str) -> str:
    positions = (f"int(xxhash64({key}) >> {6 * i} & 63)" for i in range(_BITS_PER_KEY))
    return (
        "(" + " | ".join(f"shiftleft(1L, {position})" for position in positions) + ")"
    )


def split_by_keys(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys`` and rows where it definitely is not."""
    bloom_df = keys.selectExpr(f"{_word(key)} AS _word", f"{_bit_mask(key)} AS _bits")
    bloom_df = F.broadcast(
        materialize(aggregate(bloom_df, ["_word"], _bits="bit_or(_bits)"))
    )
    might_contain = F.expr(f"{_word(key)} = _word AND {_bit_mask(key)} & ~_bits = 0")
    return df.join(bloom_df, might_contain, "left_semi"), df.join(
        bloom_df, might_contain, "left_anti"
    )
