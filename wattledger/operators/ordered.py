"""Window computations that stay parallel on skewed data.

A standard window processes each group in a single task. Non-skewed groups still take that path,
while hot groups are range-partitioned into slices. Each slice is computed independently and then
combined with the aggregate of preceding slices, so results match the standard window exactly.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from wattledger.scratch import checkpoint

# Session config: groups with at most this many rows are too small to be worth splitting.
MIN_HOT_ROWS_SETTING = "spark.wattledger.minHotGroupRows"
DEFAULT_MIN_HOT_ROWS = 20_000

_BUCKETS_PER_TASK = 32
_MAX_BUCKETS = 65_536
_HOT_BUCKET_FACTOR = 16
_SLICES_PER_THRESHOLD = 4

_GROUP = "_group"
_SLICE = "_slice"
_CARRY = "_carry"
_ROW = "_row"
_BLOCK = "_block"


@dataclass(frozen=True)
class _RunningAggregate:
    """An aggregate function and a combiner for its results over preceding and current slices."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


_SUM = _RunningAggregate(
    F.sum, lambda carry, current: coalesce(carry + current, carry, current)
)
_MAX = _RunningAggregate(F.max, greatest)


def _hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return pmod(xxhash64(*keys), lit(num_buckets))


@dataclass(frozen=True)
class OrderedGroups:
    """Skew-aware window operations, partitioned by `keys` and sorted by `order`.

    `order` lists ascending sort columns that together are unique within a group. Null keys form
    their own group.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    buckets: int
    hot_buckets: tuple[int, ...]
    slices: int
    slice_rows: int

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Detect hot groups: those with more than half the rows of an average task.

        Only the key columns are read. Keys are counted in a bounded number of hash buckets, so
        the shuffle and collected result stay small at any key cardinality. `df` may be a cheap
        proxy for the data processed later: the measurement affects performance, never results.
        """
        conf = df.sparkSession.conf
        num_tasks = int(conf.get("spark.sql.shuffle.partitions"))
        min_hot_rows = int(conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
        num_buckets = min(num_tasks * _BUCKETS_PER_TASK, _MAX_BUCKETS)

        bucket_sizes = dict(
            df.groupBy(_hash_bucket(keys, num_buckets)).count().collect()
        )
        threshold = max(
            min_hot_rows, _HOT_BUCKET_FACTOR * sum(bucket_sizes.values()) // num_buckets
        )
        hot_sizes = {
            bucket: size for bucket, size in bucket_sizes.items() if size > threshold
        }
        slice_rows = threshold // _SLICES_PER_THRESHOLD + 1
        num_slices = sum(hot_sizes.values()) // slice_rows + 1
        return cls(
            tuple(keys),
            tuple(order),
            num_buckets,
            tuple(sorted(hot_sizes)),
            num_slices,
            slice_rows,
        )

    def with_row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based bigint row number within each group."""
        return self.with_running_sum(df, name, lit(1))

    def with_running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running sum of `value` within each group, including the current row."""
        return self._running(df, name, value, _SUM)

    def with_running_max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the running maximum of non-null `value` within each group, including the current row."""
        return self._running(df, name, value, _MAX)

    def with_neighbours(
        self,
        df: DataFrame,
        add_columns: Callable[[DataFrame, WindowSpec], DataFrame],
        *,
        before: int,
        after: int = 0,
    ) -> DataFrame:
        """Apply `add_columns`, whose windows span at most `before` preceding and `after` following rows.

        Hot groups are split into blocks of consecutive rows. Rows near a block boundary are
        replicated to the adjacent block to complete its window frames, then dropped from it.
        """
        regular_df, hot_df = self._split(df)
        result = add_columns(regular_df, self._window(*self.keys))
        if hot_df is None:
            return result

        block_rows = max(self.slice_rows, before + after)

        def block_id(offset: int) -> Column:
            return floor((col(_ROW) + offset) / block_rows)

        numbered = self._running_in_slices(hot_df, _ROW, lit(1), _SUM)
        replicated = numbered.withColumn(
            _BLOCK, explode(sequence(block_id(-after), block_id(before)))
        )
        windowed = add_columns(
            self._spread(replicated, _BLOCK), self._window(*self.keys, _BLOCK)
        )
        return result.unionByName(
            windowed.filter(col(_BLOCK) == block_id(0)).drop(_ROW, _BLOCK)
        )

    def _window(self, *partition_cols: str) -> WindowSpec:
        return Window.partitionBy(*partition_cols).orderBy(*self.order)

    def _so_far(self, *partition_cols: str) -> WindowSpec:
        return self._window(*partition_cols).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    def _spread(self, df: DataFrame, split_col: str) -> DataFrame:
        """Repartition with an explicit partition count so AQE does not coalesce the splits."""
        return df.repartition(self.slices, *self.keys, split_col)

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        if not self.hot_buckets:
            return df, None
        is_hot = _hash_bucket(self.keys, self.buckets).isin(*self.hot_buckets)
        return df.filter(~is_hot), df.filter(is_hot)

    def _running(
        self, df: DataFrame, name: str, value: Column, agg: _RunningAggregate
    ) -> DataFrame:
        regular_df, hot_df = self._split(df)
        result = regular_df.withColumn(
            name, agg.aggregate(value).over(self._so_far(*self.keys))
        )
        if hot_df is None:
            return result
        return result.unionByName(self._running_in_slices(hot_df, name, value, agg))

    def _running_in_slices(
        self, hot_df: DataFrame, name: str, value: Column, agg: _RunningAggregate
    ) -> DataFrame:
        # Range boundaries are sampled, so checkpoint to make both reads see the same slices.
        sliced = checkpoint(
            hot_df.repartitionByRange(self.slices, *self.keys, *self.order).withColumn(
                _SLICE, spark_partition_id()
            )
        ).withColumn(_GROUP, struct(*self.keys))

        preceding_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
        preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
        # Only a slice's first group can start in an earlier slice, so this is at most one row per slice.
        carry_df = (
            sliced.groupBy(_GROUP, _SLICE)
            .agg(agg.aggregate(value).alias(_CARRY))
            .withColumn(_CARRY, agg.aggregate(col(_CARRY)).over(preceding_window))
            .filter(col(_CARRY).isNotNull())
        )
        within_slice = agg.aggregate(value).over(self._so_far(*self.keys, _SLICE))
        return (
            self._spread(sliced, _SLICE)
            .withColumn(name, within_slice)
            .join(broadcast(carry_df), [_GROUP, _SLICE], "left")
            .withColumn(name, agg.combine(col(_CARRY), col(name)))
            .drop(_GROUP, _SLICE, _CARRY)
        )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    top_n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `top_n` rows of each group by `order`, with a 1-based rank in `rank_col`.

    For `top_n` up to 1,000, Spark also applies the limit before the shuffle, so a hot group
    shuffles at most `top_n` rows per map task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= top_n)
