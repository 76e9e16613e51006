"""Group overlapping or nearby time spans into runs (gaps and islands)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakemart.functions.dates import shift_timestamp


def span_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window that orders each key's spans by start time, with enclosing spans first."""
    return Window.partitionBy(*keys).orderBy("started_at", F.desc("ended_at"))


def assign_run_ids(
    spans: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add a per-key ``run`` ID shared by consecutive spans that are at most ``max_gap`` apart.

    Spans cover ``started_at`` to ``ended_at`` and may overlap. Each key is sorted in a single task,
    so build spans by pre-aggregating events into time buckets no longer than ``max_gap``. The span
    count is then bounded by the time range rather than by the key's event count.
    """
    window = span_window(keys)
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "run",
        (F.col("started_at") > shift_timestamp(max_previous_end, max_gap)).cast("int"),
    )
    # The default window frame includes ties, so identical spans get the same ID whichever one was flagged.
    return flagged.withColumn("run", F.coalesce(F.sum("run").over(window), F.lit(0)))
