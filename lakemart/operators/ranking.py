"""Top-N selection per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions import ColumnOrName


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows per group by ``order_by``, with a 1-based row number in the ``rank`` column.

    Spark applies limits of up to 1000 in each task before the shuffle, so large groups do not cause
    skew. ``order_by`` should end with a unique column; otherwise tie-breaking is nondeterministic.
    """
    ranked = df.withColumn(
        rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank) <= n)
