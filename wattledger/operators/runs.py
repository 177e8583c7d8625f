"""Encode 15-minute slots as bitmaps and find consecutive runs (gaps and islands).

Each bitmap is a bigint *word* whose bits represent 64 consecutive slots. Readings are reduced to
bitmaps with a regular aggregation, so the output size per key is bounded by the time range,
regardless of the number of readings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    bitwise_not,
    call_function,
    col,
    getbit,
    inline,
    lag,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    transform,
    when,
)

from wattledger.functions import utc

_SLOTS_PER_BITMAP = 64


def _bit_position() -> Column:
    return pmod(utc.interval_index("interval_start_utc"), lit(_SLOTS_PER_BITMAP)).cast(
        "int"
    )


def word_start() -> Column:
    """Return the grouping key `word_start`: the first slot of the bitmap containing a reading."""
    return (utc.interval_index("interval_start_utc") - _bit_position()).alias(
        "word_start"
    )


def slot_bitmap(condition: Column | None = None) -> Column:
    """Aggregate readings into a bitmap of their slots, optionally filtered by `condition`."""
    slot_bit = call_function("shiftleft", lit(1).cast("bigint"), _bit_position())
    return bit_or(slot_bit if condition is None else when(condition, slot_bit))


def _bitmap_to_slots(bitmap: Column) -> Column:
    positions = sequence(lit(0), lit(_SLOTS_PER_BITMAP - 1))
    set_positions = F.filter(positions, lambda pos: getbit(bitmap, pos) == 1)
    return transform(set_positions, lambda pos: col("word_start") + pos)


def runs_from_bitmaps(bitmaps: DataFrame, key: str, bitmap_col: str) -> DataFrame:
    """Return each maximal run of set bits in `bitmap_col` as `key`, `first_slot` and `last_slot`."""
    bitmap = col(bitmap_col)
    starts = _bitmap_to_slots(bitmap.bitwiseAND(bitwise_not(shiftleft(bitmap, 1))))
    ends = _bitmap_to_slots(
        bitmap.bitwiseAND(bitwise_not(shiftrightunsigned(bitmap, 1)))
    )
    segments = bitmaps.select(
        key, inline(arrays_zip(starts, ends)).alias("first", "last")
    )

    window = Window.partitionBy(key).orderBy("first")
    is_run_start = ~col("first").eqNullSafe(lag("last").over(window) + 1)
    return (
        segments.withColumn(
            "first_slot", F.max(when(is_run_start, col("first"))).over(window)
        )
        .groupBy(key, "first_slot")
        .agg(F.max("last").alias("last_slot"))
    )


def slot_runs(readings: DataFrame, key: str) -> DataFrame:
    """Return each maximal run of consecutive slots with readings as `key`, `first_slot`, `last_slot`."""
    bitmaps = readings.groupBy(key, word_start()).agg(slot_bitmap().alias("bits"))
    return runs_from_bitmaps(bitmaps, key, "bits")


def latest_slot(readings: DataFrame) -> Column:
    """Return the latest slot across all readings as a scalar subquery."""
    return readings.agg(utc.interval_index(F.max("interval_start_utc"))).scalar()
