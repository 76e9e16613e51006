"""Aggregates and row comparisons shared across reports."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions import ColumnOrName


def row_count() -> Column:
    return F.expr("count(1)")


def total(col: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(col), F.lit(0))


def rounded_mean(col: ColumnOrName) -> Column:
    """Return the double-precision mean, rounded to two decimals with ties away from zero."""
    return F.round(F.avg(col), 2)


def rating_sums() -> list[Column]:
    """Return the partial aggregates ``rated_count`` and ``rating_sum`` for computing a mean across groups."""
    return [
        F.count("average_rating").alias("rated_count"),
        F.sum("average_rating").alias("rating_sum"),
    ]


def pooled_mean_rating() -> Column:
    """Combine the partial aggregates from :func:`rating_sums` into a mean rating; null if no row is rated."""
    return F.try_divide(F.sum("rating_sum"), F.sum("rated_count"))


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the given order."""
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )
