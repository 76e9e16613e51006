"""Skew-aware window functions for groups that may be too large for one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakemart.functions import ColumnOrName
from lakemart.functions.measures import row_count
from lakemart.operators.skew import count_rows_by_key, get_skew_threshold, find_hot_keys
from lakemart.runtime import (
    checkpoint_dataframe,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

# Functions that combine a range's running aggregate with the aggregate of all preceding ranges.
_COMBINERS = {
    F.sum: lambda current, preceding: F.coalesce(
        current + preceding, current, preceding
    ),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class OrderedGroups:
    """Computes exact window columns over rows grouped by ``keys`` and sorted by ``order``.

    A standard window sorts each group in one task, so it is used only for non-skewed groups. Hot
    groups are split into contiguous ranges that are processed in parallel, using a summary with
    one row per range to carry state across range boundaries.

    Keys must not be null. ``order`` is ascending with nulls first and must be unique within a group.
    """

    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    hot: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        keys_from: DataFrame | None = None,
    ) -> "OrderedGroups":
        """Detect any hot groups in ``df`` and range-partition them.

        ``df`` is checkpointed first because it is read several times. If key filters push down to its scans,
        skip the checkpoint by passing ``keys_from``: a cheap DataFrame with a similar row count per key.
        """
        spark = df.sparkSession
        if keys_from is None:
            df, metrics = checkpoint_with_metrics(df, rows=row_count())
            if metrics["rows"] <= get_skew_threshold(spark):
                return cls(keys, order, df)
            keys_from = df
        key_hash = F.xxhash64(*keys)
        hot_key_hashes = (
            find_hot_keys(
                count_rows_by_key(keys_from, keys), keys, get_skew_threshold(spark)
            )
            .select(key_hash)
            .collect()
        )
        if not hot_key_hashes:
            return cls(keys, order, df)

        # The list has at most one hash per task. Unlike a join, a filter is pushed down below aggregates.
        is_hot = key_hash.isin([value for (value,) in hot_key_hashes])
        hot_df = df.filter(is_hot)
        range_partitioned = hot_df.repartitionByRange(
            get_shuffle_partitions(spark), *keys, *order
        ).sortWithinPartitions(*keys, *order)
        indexed = range_partitioned.withColumns(
            {
                "_piece": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
        # Checkpoint so that range assignments stay stable if a downstream task is retried.
        return cls(
            keys,
            order,
            df.filter(~is_hot),
            _assign_group_row_numbers(checkpoint_dataframe(indexed), keys),
        )

    def with_position(self, output_col: str) -> "OrderedGroups":
        """Add a 1-based row number within each group."""
        ordinary_df = self.ordinary.withColumn(
            output_col, F.row_number().over(self._window()).cast("bigint")
        )
        return self._next(
            ordinary_df, lambda hot_df: hot_df.withColumn(output_col, F.col("_place"))
        )

    def with_nearby(
        self,
        max_offset: int,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    ) -> "OrderedGroups":
        """Add window columns that look at most ``max_offset`` rows back or ahead, such as lags and rolling means."""

        def apply_in_overlapping_blocks(hot_df: DataFrame) -> DataFrame:
            block_size = max(get_skew_threshold(hot_df.sparkSession), max_offset)
            # Offset block IDs by the key hash so that groups start in different partitions.
            base_block = F.pmod(
                F.hash(*self.keys), F.lit(get_shuffle_partitions(hot_df.sparkSession))
            )
            first_block, own_block, last_block = (
                base_block + F.expr(f"int((_place + {offset}) div {block_size})")
                for offset in (-max_offset, 0, max_offset)
            )
            blocks = self._spread(
                hot_df.withColumn(
                    "_block", F.explode(F.sequence(first_block, last_block))
                ),
                "_block",
            )
            window = Window.partitionBy(*self.keys, "_block").orderBy("_place")
            return (
                blocks.withColumns(dict(build_columns(window)))
                .filter(F.col("_block") == own_block)
                .drop("_block")
            )

        return self._next(
            self.ordinary.withColumns(dict(build_columns(self._window()))),
            apply_in_overlapping_blocks,
        )

    def with_running(
        self, output_col: str, agg_func: Callable[[Column], Column], value: ColumnOrName
    ) -> "OrderedGroups":
        """Add a running ``F.sum``, ``F.min`` or ``F.max`` of ``value`` within each group, including the current row."""
        combine = _COMBINERS[agg_func]

        def build_running_aggregate(window: WindowSpec) -> Column:
            return agg_func(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )

        def aggregate_across_ranges(hot_df: DataFrame) -> DataFrame:
            range_keys = [*self.keys, "_piece"]
            summaries = hot_df.groupBy(*range_keys).agg(agg_func(value).alias("_carry"))
            prefix_aggregates = summaries.withColumn(
                "_carry",
                agg_func(F.col("_carry")).over(_preceding_ranges_window(self.keys)),
            )
            local_aggregates = self._spread(hot_df, "_piece").withColumn(
                output_col,
                build_running_aggregate(
                    Window.partitionBy(*range_keys).orderBy("_place")
                ),
            )
            joined = local_aggregates.join(F.broadcast(prefix_aggregates), range_keys)
            return joined.withColumn(
                output_col, combine(F.col(output_col), F.col("_carry"))
            ).drop("_carry")

        return self._next(
            self.ordinary.withColumn(
                output_col, build_running_aggregate(self._window())
            ),
            aggregate_across_ranges,
        )

    def rows(self) -> DataFrame:
        """Return all rows with the columns added so far."""
        if self.hot is None:
            return self.ordinary
        return self.ordinary.unionByName(self.hot.drop("_piece", "_place"))

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _spread(self, hot_df: DataFrame, partition_id_col: str) -> DataFrame:
        """Assign partitions round-robin by ID. Hash partitioning would cause collisions, and AQE would coalesce the result."""
        return hot_df.repartitionById(
            get_shuffle_partitions(hot_df.sparkSession), partition_id_col
        )

    def _next(
        self, ordinary_df: DataFrame, transform_hot: Callable[[DataFrame], DataFrame]
    ) -> "OrderedGroups":
        return replace(
            self,
            ordinary=ordinary_df,
            hot=None if self.hot is None else transform_hot(self.hot),
        )


def _preceding_ranges_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("_piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _assign_group_row_numbers(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert ``_place`` from a per-partition counter to a row number within the whole group.

    With one range partition and at most one hot key per task, there are fewer than two (key, range) pairs
    per task. This bounds the size of the summaries broadcast here and for running aggregates.
    """
    summaries = df.groupBy(*keys, "_piece").agg(
        row_count().alias("_size"), F.min("_place").alias("_first")
    )
    preceding_count = F.coalesce(
        F.sum("_size").over(_preceding_ranges_window(keys)), F.lit(0)
    )
    offsets = summaries.select(
        *keys, "_piece", (preceding_count + 1 - F.col("_first")).alias("_shift")
    )
    joined = df.join(F.broadcast(offsets), [*keys, "_piece"])
    return joined.withColumn("_place", F.col("_place") + F.col("_shift")).drop("_shift")
