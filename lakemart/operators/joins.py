"""Size-aware joins for inputs that are usually, but not always, small enough to broadcast, such as change batches."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.measures import row_count, total
from lakemart.operators.skew import spread_join
from lakemart.runtime import checkpoint_with_metrics

BROADCAST_BYTES_SETTING = "spark.lakemart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Approximate per-row overhead in a broadcast hash table.
_ROW_BYTES = 64

# Up to this many keys use an IN filter, which is pushed down to the scan to skip row groups and pages.
_MAX_FILTER_KEYS = 1000


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a DataFrame to broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def estimate_size_bytes(columns: Iterable[str]) -> Column:
    """Return an aggregate expression estimating the broadcast size of rows with these columns."""
    return total(F.octet_length(F.struct(*columns).cast("string")) + _ROW_BYTES)


class JoinSide:
    """A join input that is checkpointed and measured in one pass, and broadcast only if it is small enough.

    Adaptive query execution (AQE) also detects a small side, but only after shuffling the large
    one. Relying on it would cost a full table shuffle for every change batch.

    ``measured`` holds the row count (``rows``), the estimated size (``bytes``) and any extra ``metrics``.
    """

    def __init__(self, rows: DataFrame, /, **metrics: Column):
        size_bytes = estimate_size_bytes(rows.columns)
        self.rows, self.measured = checkpoint_with_metrics(
            rows, rows=row_count(), bytes=size_bytes, **metrics
        )
        self.is_small = self.measured["bytes"] <= broadcast_bytes(rows.sparkSession)
        self.is_empty = self.measured["rows"] == 0

    def join_to(
        self, df: DataFrame, on: str | list[str] | Column, how: str
    ) -> DataFrame:
        """Return ``df.join(self.rows, on, how)``, broadcasting this side if it is small."""
        return df.join(F.broadcast(self.rows) if self.is_small else self.rows, on, how)

    def join_to_skewed(
        self, df: DataFrame, key: str, spread_by: Sequence[str], how: str = "left"
    ) -> DataFrame:
        """Like :meth:`join_to`, but handles hot keys in ``df``. The ``spread_by`` salt columns must vary within a key."""
        return (
            self.join_to(df, key, how)
            if self.is_small
            else spread_join(df, self.rows, key, spread_by, how)
        )

    def split(self, weight_col: str) -> tuple[DataFrame, DataFrame]:
        """Split into the highest-weight rows that roughly fit in a broadcast, and the rest. Weights must be positive."""
        weight_bucket = F.floor(F.log(1.1, weight_col))
        bucket_sizes = (
            self.rows.groupBy(weight_bucket)
            .agg(estimate_size_bytes(self.rows.columns))
            .collect()
        )
        remaining_bytes = broadcast_bytes(self.rows.sparkSession)
        broadcast_buckets = []
        for bucket_id, size_bytes in sorted(bucket_sizes, reverse=True):
            if (remaining_bytes := remaining_bytes - size_bytes) >= 0:
                broadcast_buckets.append(bucket_id)
        return self.rows.filter(
            weight_bucket.isin(broadcast_buckets)
        ), self.rows.filter(~weight_bucket.isin(broadcast_buckets))

    def narrow(self, df: DataFrame, key: str) -> DataFrame:
        """Filter ``df`` to this side's keys if that needs no shuffle; otherwise return it unchanged."""
        return self.look_up(df, key) if self.is_small else df

    def look_up(self, df: DataFrame, key: str) -> DataFrame:
        """Return the rows of ``df`` with a matching key on this side (a semi join), preserving column order."""
        if self.is_small and self.measured["rows"] <= _MAX_FILTER_KEYS:
            return df.filter(
                F.col(key).isin(
                    [value for (value,) in self.rows.select(key).dropna().collect()]
                )
            )
        return self.join_to(df, key, "left_semi").select(df.columns)
