"""Column expressions for bucketing numbers into periods and labelled ranges."""

from collections.abc import Mapping
from math import log

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions import ColumnOrName, as_column


def bucket_start(col: ColumnOrName, width: int) -> Column:
    """Round down to a multiple of ``width``; return null on overflow."""
    return F.try_subtract(col, F.pmod(col, F.lit(width)))


def decade_of(year: ColumnOrName) -> Column:
    return bucket_start(year, 10)


def log_bucket(col: ColumnOrName, base: float) -> Column:
    """Return the logarithmic bucket index for the given ``base``, or null if the value is not positive."""
    return F.floor(F.ln(col) / log(base))


def clamp(col: ColumnOrName, bounds: tuple[float, float]) -> Column:
    """Clamp the value to ``bounds``, preserving nulls."""
    col, (lower, upper) = as_column(col), bounds
    return F.when(
        col.isNotNull(),
        F.greatest(F.lit(float(lower)), F.least(F.lit(float(upper)), col)),
    )


def range_label(
    col: ColumnOrName, labels_by_bound: Mapping[int, str], default: str
) -> Column:
    """Return the label of the smallest bound above the value, or ``default`` if there is none. Nulls stay null."""
    col = as_column(col)
    labels = [
        F.when(col < upper_bound, label)
        for upper_bound, label in sorted(labels_by_bound.items())
    ]
    return F.coalesce(*labels, F.when(col.isNotNull(), default))
