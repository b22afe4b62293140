"""Bloom filter on join keys, so that a join with many keys shuffles only the rows that may match."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeworks.session import max_broadcast_bytes
from gradeworks.storage import materialize

MAY_MATCH_COLUMN = "_may_match"

# These settings give a false positive rate of about 1.5%.
_KEYS_PER_WORD = 6
_BITS_PER_KEY = 4
_BYTES_PER_WORD = 24


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter stored as a DataFrame of 64-bit words, for key sets that are too large to broadcast.

    Its size is capped at the broadcast limit. Beyond that, additional keys raise the false positive rate.
    """

    words: DataFrame
    n_words: int
    key_type: str

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "KeyFilter":
        """Build a filter from the ``key`` column of a materialized DataFrame."""
        max_words = max_broadcast_bytes(df.sparkSession) // _BYTES_PER_WORD
        n_words = max(1, min(df.count() // _KEYS_PER_WORD, max_words))
        word_index, mask = _get_word_index_and_mask(F.xxhash64(key), n_words)
        words_df = df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        return cls(materialize(words_df), n_words, _get_column_type(df, key))

    def mark(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``MAY_MATCH_COLUMN`` without a shuffle. It is true for every matching key and false for null keys.

        False positives are possible, so the flagged rows still require an exact join.
        """
        # Cast to the filter's key type, because equal numbers of different types have different hashes.
        typed_key = (
            F.col(key)
            if _get_column_type(df, key) == self.key_type
            else F.col(key).try_cast(self.key_type)
        )
        word_index, mask = _get_word_index_and_mask(F.col("_hash"), self.n_words)
        hashed_df = df.withColumn("_hash", F.xxhash64(typed_key))
        joined_df = hashed_df.join(
            F.broadcast(self.words), word_index == F.col("_word"), "left"
        )
        may_match = F.isnotnull(key) & F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return joined_df.withColumn(MAY_MATCH_COLUMN, may_match).drop(
            "_hash", "_word", "_bits"
        )


def _get_word_index_and_mask(key_hash: Column, n_words: int) -> tuple[Column, Column]:
    """Return a hash's word index and bit mask. Each low 6-bit group sets a mask bit; the rest select the word."""
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words, reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )


def _get_column_type(df: DataFrame, column: str) -> str:
    return df.select(column).dtypes[0][1]
