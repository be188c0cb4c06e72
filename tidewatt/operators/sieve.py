"""Pre-filter join inputs with a Bloom filter to avoid shuffling rows that cannot match."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORDS = 2**20


class KeySieve:
    """A Bloom filter of the ``key`` values in ``rows``, as a table of at most ``words`` 64-bit words.

    Its size is bounded, so it can be broadcast regardless of key count. It has no false negatives, but
    false positives increase with the number of keys, so an exact join must follow. A filter of the same
    size built from a subset of the keys matches only rows that this filter also matches.
    """

    def __init__(self, rows: DataFrame, key: str, words: int = _WORDS) -> None:
        key_hash = F.xxhash64(key)
        one = F.lit(1).cast("bigint")
        bit_positions = (
            (F.shiftrightunsigned(key_hash, shift) % 64).cast("int")
            for shift in (46, 52, 58)
        )
        mask = reduce(
            Column.bitwiseOR,
            (F.call_function("shiftleft", one, pos) for pos in bit_positions),
        )
        word_index = F.pmod(key_hash, F.lit(words))
        self._words = F.broadcast(
            rows.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
        )
        self._passes = (word_index == F.col("_word")) & (
            F.bitwise_not("_bits").bitwiseAND(mask) == 0
        )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return rows.join(self._words, self._passes, "left_semi")

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, the complement of ``candidates``."""
        return rows.join(self._words, self._passes, "left_anti")
