"""Bloom filters built with DataFrame functions only, used to prune non-matching rows before a shuffle.

A filter is stored as a DataFrame of its non-zero 64-bit words. Each hash selects one word and sets one bit in each of
its four 16-bit lanes.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    call_function,
    col,
    count,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
)

from custweave.llm.steps import materialize_result

MAX_WORDS_CONFIG_KEY = "spark.custweave.bloomFilterWords"
_DEFAULT_MAX_WORDS = 1 << 21
_BITS_PER_HASH = 4


def _compute_word_count(num_hashes: int) -> int:
    """Return the smallest power of two above `num_hashes`. A power-of-two filter can be folded into a smaller one."""
    return 1 << num_hashes.bit_length()


def _word_index(hash_col: Column, num_words: int) -> Column:
    return shiftrightunsigned(hash_col, 4 * _BITS_PER_HASH).bitwiseAND(num_words - 1)


def _bit_mask(hash_col: Column) -> Column:
    positions = (
        shiftright(hash_col, 4 * lane).bitwiseAND(15).cast("int") + 16 * lane
        for lane in range(_BITS_PER_HASH)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _group_masks_by_word(df: DataFrame, hash_col: Column, num_words: int):
    return df.select(
        _word_index(hash_col, num_words).alias("word"),
        _bit_mask(hash_col).alias("mask"),
    ).groupBy("word")


class BloomFilter:
    """A probabilistic set of 64-bit hashes that allows false positives but no false negatives.

    The filter is broadcast, so it is folded down to at most `spark.custweave.bloomFilterWords` rows (default
    2,097,152). Folding only increases the false positive rate.
    """

    def __init__(self, words_df: DataFrame, num_words: int):
        max_words = int(
            words_df.sparkSession.conf.get(
                MAX_WORDS_CONFIG_KEY, str(_DEFAULT_MAX_WORDS)
            )
        )
        words_df = materialize_result(words_df)
        if num_words > max_words and words_df.count() > max_words:
            num_words = 1 << max_words.bit_length() - 1
            grouped = words_df.groupBy(
                col("word").bitwiseAND(num_words - 1).alias("word")
            )
            words_df = materialize_result(grouped.agg(bit_or("bits").alias("bits")))
        self._table, self._words = words_df, num_words

    @classmethod
    def of_all(cls, df: DataFrame, hash_col: Column) -> "BloomFilter":
        """Build a filter containing the hash of every row."""
        num_words = _compute_word_count(df.count())
        return cls(
            _group_masks_by_word(df, hash_col, num_words).agg(
                bit_or("mask").alias("bits")
            ),
            num_words,
        )

    @classmethod
    def of_repeated(cls, df: DataFrame, hash_col: Column) -> "BloomFilter":
        """Build a filter of duplicate hashes by keeping the bits that are set more than once.

        Each task pre-aggregates its own filter words, and only those are merged. A bit that is set twice appears in a
        word's OR but not in its XOR. If that does not account for all insertions into the word, some bit was set three
        or more times, and all of the word's set bits are treated as duplicates.
        """
        num_words = _compute_word_count(df.count())
        set_bits = bit_or("mask")
        duplicate_bits = set_bits.bitwiseXOR(bit_xor("mask"))
        is_exact = (
            bit_count(set_bits) + bit_count(duplicate_bits)
            == count("mask") * _BITS_PER_HASH
        )
        words_df = _group_masks_by_word(df, hash_col, num_words).agg(
            when(is_exact, duplicate_bits).otherwise(set_bits).alias("bits")
        )
        return cls(words_df.filter(bit_count("bits") >= _BITS_PER_HASH), num_words)

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches, without a shuffle."""
        words_df, mask = self._table, _bit_mask(hash_col)
        is_match = (words_df["word"] == _word_index(hash_col, self._words)) & (
            words_df["bits"].bitwiseAND(mask) == mask
        )
        return df.join(broadcast(words_df), is_match, "left_semi"), df.join(
            broadcast(words_df), is_match, "left_anti"
        )
