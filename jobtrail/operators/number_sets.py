"""Bitmap operations for numbered rows, such as log lines and polls.

A *word* covers 64 consecutive numbers, and its *mask* has one bit per number. Setting a bit is idempotent,
so packing removes duplicates, and dense numbers are compressed 64:1 before the shuffle. A word stays small
even for a hot key, so grouping or joining by key and word avoids skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    getbit,
    inline,
    length,
    lit,
    rtrim,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    when,
)

from jobtrail.operators.joins import can_broadcast
from jobtrail.sources.scratch import materialize

WORD_SIZE = 64

_WORD_SHIFT = 6


def word_index(number: Column | str) -> Column:
    """Return the index of the 64-bit word that contains ``number``."""
    return shiftright(number, _WORD_SHIFT)


def pack_bitmaps(
    df: DataFrame, keys: Sequence[Column | str], number: str, **conditions: Column
) -> DataFrame:
    """Pack each key's distinct numbers into rows of ``word``, ``mask`` and ``n_rows`` (including duplicates).

    Each entry in ``conditions`` adds a mask containing only the numbers of the matching rows.
    """
    bit = _bit_mask(number)
    subset_masks = [
        bit_or(when(condition, bit).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return df.groupBy(*keys, word_index(number).alias("word")).agg(
        bit_or(bit).alias("mask"), count("*").alias("n_rows"), *subset_masks
    )


def deduplicate_by_word(df: DataFrame, keys: Sequence[str], number: str) -> DataFrame:
    """Deduplicate rows and add their ``word``, assuming rows with equal keys and ``number`` are identical.

    Like ``distinct()``, this drops duplicates before its single shuffle. It also keeps adjacent rows together
    and sorted, which improves later partial aggregation and file compression and avoids a shuffle in joins by word.
    """
    entry = struct(
        number, *[name for name in df.columns if name not in (*keys, number)]
    )
    words = df.groupBy(*keys, word_index(number).alias("word")).agg(
        collect_set(entry).alias("entries")
    )
    return words.select(*keys, "word", inline(sort_array("entries"))).select(
        *df.columns, "word"
    )


def filter_members(
    df: DataFrame, bitmaps: DataFrame, keys: Sequence[str], number: str
) -> DataFrame:
    """Return the distinct rows whose ``number`` is in their key's bitmap.

    Small bitmap tables are broadcast so only matching rows are shuffled. Otherwise all rows are shuffled for the join.
    """
    masks = materialize(bitmaps.select(*keys, "word", "mask"))
    join_keys = [*keys, "word"]
    if not can_broadcast(masks):
        return (
            deduplicate_by_word(df, keys, number)
            .join(masks, join_keys)
            .filter(_is_member(number))
            .select(df.columns)
        )
    members = (
        df.withColumn("word", word_index(number))
        .join(broadcast(masks), join_keys)
        .filter(_is_member(number))
    )
    return deduplicate_by_word(members.select(df.columns), keys, number).drop("word")


def filter_non_members(
    df: DataFrame, bitmaps: DataFrame, keys: Sequence[str], number: str
) -> DataFrame:
    """Return the rows whose ``number`` is not in their key's bitmap. Assumes ``df`` is already deduplicated."""
    masks = bitmaps.select(*keys, "word", "mask")
    joined = df.withColumn("word", word_index(number)).join(
        masks, [*keys, "word"], "left"
    )
    return joined.filter(col("mask").isNull() | ~_is_member(number)).select(df.columns)


def cardinality(mask: Column | str = "mask") -> Column:
    """Return an aggregate that counts the set bits in the masks."""
    return coalesce(F.sum(bit_count(mask)), lit(0))


def min_member() -> Column:
    """Return an aggregate for the smallest number in the masks."""
    digits = F.bin("mask")
    return F.min(
        col("word") * WORD_SIZE + (length(digits) - length(rtrim(digits, lit("0"))))
    )


def max_member() -> Column:
    """Return an aggregate for the largest number in the masks."""
    return F.max(col("word") * WORD_SIZE + (length(F.bin("mask")) - 1))


def sorted_members() -> Column:
    """Return an aggregate that collects the masks' numbers in ascending order. Use only for groups with few words."""
    words = sort_array(collect_list(struct("word", "mask")))
    return flatten(
        transform(
            words,
            lambda w: transform(
                _set_bit_positions(w.mask), lambda bit: w.word * WORD_SIZE + bit
            ),
        )
    )


def unpack_ranges(bitmaps: DataFrame) -> DataFrame:
    """Unpack masks into one row of ``low`` and ``high`` per range of consecutive numbers within a word."""
    mask = col("mask")
    base = col("word") * WORD_SIZE
    starts = mask.bitwiseAND(bitwise_not(shiftleft(mask, 1)))
    ends = mask.bitwiseAND(bitwise_not(shiftrightunsigned(mask, 1)))
    return (
        bitmaps.withColumns(
            {"low": _set_bit_positions(starts), "high": _set_bit_positions(ends)}
        )
        .withColumn("stretch", explode(arrays_zip("low", "high")))
        .withColumns(
            {"low": base + col("stretch.low"), "high": base + col("stretch.high")}
        )
        .drop("word", "mask", "n_rows", "stretch")
    )


def _set_bit_positions(mask: Column) -> Column:
    """Return the set bit positions. Single-bit masks, such as a gapless word's start or end, skip the search."""
    positions = F.filter(
        lit(list(range(WORD_SIZE))), lambda position: getbit(mask, position) == 1
    )
    return when(bit_count(mask) == 1, array(length(F.bin(mask)) - 1)).otherwise(
        positions
    )


def _is_member(number: str) -> Column:
    return col("mask").bitwiseAND(_bit_mask(number)) != 0


def _bit_mask(number: str) -> Column:
    position = col(number).bitwiseAND(WORD_SIZE - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), position)
