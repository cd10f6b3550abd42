"""Fuzzy join on strings at Levenshtein distance 1.

Each string is split into segments. A single edit changes only one segment, so both strings share the prefix and suffix
around it, and candidates can be found with an equi-join on a hash of that context. Segments are normally one character
long, so candidates are at most two edits apart. Very long strings use longer segments to keep cost linear in length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    sequence,
    xxhash64,
)

_MAX_SEGMENTS = 256


def _with_segment_context_hashes(
    df: DataFrame, column: str, length_offsets: Sequence[int]
) -> DataFrame:
    """Explode to one row per candidate length and segment, with a hash of the prefix and suffix around the segment.

    The candidate lengths are the string's own length plus each of `length_offsets`.
    """
    length = col("_length")
    segment = col("_piece")
    n_segments = greatest(least(length, lit(_MAX_SEGMENTS)), lit(1))
    start, end = (
        floor(boundary.cast("long") * length / n_segments).cast("int")
        for boundary in (segment - 1, segment)
    )
    return (
        df.withColumn(
            "_length",
            explode(array(*(F.length(column) + offset for offset in length_offsets))),
        )
        .withColumn("_piece", explode(sequence(lit(1), n_segments)))
        .withColumn(
            "_surroundings",
            xxhash64(
                length, segment, F.left(column, start), F.right(column, length - end)
            ),
        )
        .drop("_length", "_piece")
    )


def join_one_edit_apart(
    left: DataFrame, left_column: str, right: DataFrame, right_column: str
) -> DataFrame:
    """Return distinct row pairs whose strings differ by exactly one code point insertion, deletion or substitution.

    The left side is exploded for three candidate lengths, so it should be the smaller table.
    """
    # Force a sort-merge join: Spark's size estimate ignores rows added by explode, so a broadcast would be unsafe.
    return (
        _with_segment_context_hashes(left, left_column, [-1, 0, 1])
        .hint("merge")
        .join(_with_segment_context_hashes(right, right_column, [0]), "_surroundings")
        .filter(levenshtein(left_column, right_column, 1) == 1)
        .drop("_surroundings")
        .distinct()
    )
