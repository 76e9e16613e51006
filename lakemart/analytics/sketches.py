"""Approximate aggregations that use small, mergeable sketches to avoid shuffling every row."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions import not_null
from lakemart.functions.dates import utc_day
from lakemart.functions.measures import row_count
from lakemart.schemas import Layout

VOTE_QUANTILES = {"p50_votes": 0.5, "p90_votes": 0.9, "p99_votes": 0.99}

DAILY_TITLE_SKETCHES = Layout(
    "daily_title_sketches", {"change_date": "date", "sketch": "binary"}
)

# 2**14 HyperLogLog registers: at most 16 kB a day, with a standard error of 0.8 percent.
_SKETCH_PRECISION_BITS = 14


def vote_quantiles(titles: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the median and upper quantiles of vote counts by type and decade, without interpolation."""
    quantiles = F.percentile_approx(
        "num_votes", list(VOTE_QUANTILES.values()), ceil(1 / rank_error)
    )
    grouped = titles.filter(not_null("num_votes")).groupBy("title_type", "decade")
    return grouped.agg(
        row_count().alias("title_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(VOTE_QUANTILES)),
    )


def daily_title_sketches(changes: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the changed title ids for each UTC day."""
    grouped = changes.groupBy(utc_day("changed_at").alias("change_date"))
    return grouped.agg(
        F.hll_sketch_agg("tconst", _SKETCH_PRECISION_BITS).alias("sketch")
    )


def active_titles(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct title counts from the daily sketches."""
    # An unpartitioned window is safe because the input has only one row per day.
    date_window = Window.orderBy(F.unix_date("change_date"))
    merged_sketch = F.hll_union_agg("sketch")
    return sketches.select(
        "change_date",
        F.hll_sketch_estimate("sketch").alias("titles_day"),
        F.hll_sketch_estimate(
            merged_sketch.over(date_window.rangeBetween(-6, Window.currentRow))
        ).alias("titles_week"),
        F.hll_sketch_estimate(merged_sketch.over(date_window)).alias("titles_to_date"),
    )


def find_frequent_names(titles: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every name used by at least ``min_share`` of titles, and none used by less than half that share.

    Uses a single-pass frequent-items sketch whose frequency error is below ``min_share / 5``.
    """
    top_k = ceil(2 / min_share)
    max_tracked = ceil(20 / min_share)
    summary_df = titles.selectExpr(
        f"approx_top_k(primary_title, {top_k}, {max_tracked}) AS names",
        "count(1) AS titles",
    )
    names_df = summary_df.select(F.inline("names"), "titles").toDF(
        "primary_title", "estimated_count", "total_titles"
    )
    return names_df.filter(
        F.col("estimated_count") >= F.col("total_titles") * (0.75 * min_share)
    )
