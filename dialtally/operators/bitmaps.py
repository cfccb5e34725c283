"""Integer sets stored as bitmaps of 64-bit words."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    getbit,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    transform,
)

_WORD_BITS = 6
_WORD_SIZE = 2**_WORD_BITS


def pack_bitmaps(
    df: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate `column` into a bitmap (`bits`) and row count (`rows`) per `word` of 64 consecutive integers.

    The result is exact. For sequential ids, this shuffles up to 64 times fewer rows. Nulls map to a null word
    with one bit set.
    """
    value = col(column).cast("long")
    offset = coalesce(value.bitwiseAND(_WORD_SIZE - 1).cast("int"), lit(0))
    bit = call_function("shiftleft", lit(1).cast("long"), offset)
    return df.groupBy(*group_cols, shiftright(value, _WORD_BITS).alias("word")).agg(
        bit_or(bit).alias("bits"), count("*").alias("rows")
    )


def extract_runs(bitmaps: DataFrame) -> DataFrame:
    """Return the `first` and `last` value of each run of consecutive integers within a word."""
    bits = col("bits")

    def decode_bits(mask: Column) -> Column:
        offsets = F.filter(
            sequence(lit(0), lit(_WORD_SIZE - 1)),
            lambda offset: getbit(mask, offset) == 1,
        )
        return transform(offsets, lambda offset: shiftleft("word", _WORD_BITS) + offset)

    run_starts = decode_bits(bits.bitwiseAND(bitwise_not(shiftleft(bits, 1))))
    run_ends = decode_bits(bits.bitwiseAND(bitwise_not(shiftrightunsigned(bits, 1))))
    return bitmaps.dropna(subset="word").select(
        inline(arrays_zip(run_starts, run_ends)).alias("first", "last")
    )
