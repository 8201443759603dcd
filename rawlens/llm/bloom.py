"""A blocked Bloom filter as a small table: most rows without a partner skip a join.

Each key sets a few bits in one 64-bit word of the filter, so a test reads a single
word. The filter's size is fixed, whatever the number of keys. With very many keys
it lets more rows pass, which costs time in the join behind it and changes no result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: 64-bit words in a filter: 8 MB of bits, good for about five million keys.
FILTER_WORDS = 1 << 20
BITS_PER_KEY = 4


def _word(key: Column) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(FILTER_WORDS - 1)).cast("int")


def _bits(key: Column) -> Column:
    """The bits a key sets, from six-bit pieces of a second hash."""
    draw = F.xxhash64(key, F.lit(1))
    mask = F.lit(0).cast("long")
    for i in range(BITS_PER_KEY):
        place = F.shiftrightunsigned(draw, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return mask


def flag_possible(rows: DataFrame, key: str, members: DataFrame) -> DataFrame:
    """Add ``possible``: false only if the row's key is surely not in the column ``key`` of ``members``.

    A NULL key is never possible. Rows keep their partitioning.
    """
    given = F.col(key)
    bloom = members.where(given.isNotNull()).groupBy(_word(given).alias("bloom_word")).agg(F.bit_or(_bits(given)).alias("bloom_bits"))
    hit = given.isNotNull() & (F.col("bloom_bits").bitwiseAND(_bits(given)) == _bits(given))
    return (rows.withColumn("bloom_word", _word(given)).join(F.broadcast(bloom), "bloom_word", "left")
            .withColumn("possible", F.coalesce(hit, F.lit(False))).drop("bloom_word", "bloom_bits"))
