"""Bloom filter for prefiltering rows against a large key set without a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.numeric import formulas_to_columns, quoted
from playlens.session import get_broadcast_limit

# These settings give a false positive rate of about 2%.
_KEYS_PER_WORD, _BITS_PER_KEY = 6, 4
_WORD_BYTES = 40
_MIN_WORDS = 1024


@dataclass(frozen=True)
class KeyBloomFilter:
    """A blocked Bloom filter of integer keys (Putze, Sanders and Singler 2007), stored as a table of 64-bit words.

    Its size is capped by the broadcast limit. Adding keys beyond that capacity only raises the false positive rate.
    """

    words: DataFrame
    key: str
    n_words: int

    @classmethod
    def of(cls, keys_df: DataFrame, key: str, n_keys: int) -> KeyBloomFilter:
        """Build a filter from the ``key`` column, sized for about ``n_keys`` values."""
        max_words = get_broadcast_limit(keys_df.sparkSession) // _WORD_BYTES
        n_words = max(_MIN_WORDS, min(n_keys // _KEYS_PER_WORD, max_words))
        word_sql, mask_sql = _word_and_mask_sql(key, n_words)
        return cls(
            keys_df.groupBy(*formulas_to_columns({"_word": word_sql})).agg(
                *formulas_to_columns({"_bits": f"bit_or({mask_sql})"})
            ),
            key,
            n_words,
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the set, plus a few false positives."""
        return self._join(df, "left_semi")

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``passed``: rows whose key is definitely not in the set."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        word_sql, mask_sql = _word_and_mask_sql(self.key, self.n_words)
        might_contain = F.expr(
            f"_filter._word = {word_sql} AND (_filter._bits & {mask_sql}) = {mask_sql}"
        )
        return df.join(F.broadcast(self.words.alias("_filter")), might_contain, how)


def _word_and_mask_sql(key: str, n_words: int) -> tuple[str, str]:
    """Return SQL expressions for a key's word index and its bit mask within that word."""
    hash_sql = f"xxhash64(bigint({quoted(key)}))"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    return (
        f"(shiftrightunsigned({hash_sql}, {6 * _BITS_PER_KEY}) % {n_words})",
        f"({' | '.join(bit_exprs)})",
    )
