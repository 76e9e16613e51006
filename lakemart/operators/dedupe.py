"""Deterministic deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_max(
    rows: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Keep the maximum row per key, comparing the ``prefer`` columns and then the rest in order. Nulls sort lowest.

    The result is independent of row order and partitioning, so task retries select the same row.
    Partial aggregation runs before the shuffle, so even a heavily skewed key shuffles one row per task.
    Null keys form one group. ``aggregates`` are additional columns computed over each key's rows.
    """
    order_cols = [
        *prefer,
        *(name for name in rows.columns if name not in (*keys, *prefer)),
    ]
    deduplicated = rows.groupBy(*keys).agg(
        F.max(F.struct(*order_cols)).alias("_kept"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return deduplicated.select(
        *(name if name in keys else f"_kept.{name}" for name in rows.columns),
        *aggregates,
    )
