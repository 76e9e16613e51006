"""Catalog analytics by title type and time period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions import not_null
from lakemart.functions.measures import (
    pooled_mean_rating,
    rating_sums,
    row_count,
    total,
)
from lakemart.operators.skew import spread_join
from lakemart.runtime import checkpoint_dataframe


def catalog_subtotals(titles: DataFrame) -> DataFrame:
    """Aggregate the serving titles over a cube of type, decade and adult flag; null marks a subtotal.

    Most names occur in only one combination of dimensions and cannot be double-counted in a subtotal.
    Only the remaining names need a distinct count, which shuffles them once for each of the eight grouping sets.
    """
    dimensions = ["title_type", "decade", "is_adult"]
    names_df = titles.groupBy("primary_title", *dimensions).agg(
        row_count().alias("titles"), *rating_sums(), total("num_votes").alias("votes")
    )
    is_shared = row_count().over(Window.partitionBy("primary_title")) > 1
    cube = names_df.withColumn(
        "shared_name", F.when(is_shared, F.col("primary_title"))
    ).cube(*dimensions)
    return cube.agg(
        F.sum("titles").alias("title_count"),
        F.sum("rated_count").alias("rated_count"),
        (F.count_if(F.isnull("shared_name")) + F.count_distinct("shared_name")).alias(
            "name_count"
        ),
        pooled_mean_rating().alias("avg_rating"),
        F.sum("votes").alias("total_votes"),
    )


def yearly_rating_trend(titles: DataFrame, window_years: int = 5) -> DataFrame:
    """Aggregate releases and ratings by type and year, with a title-weighted moving average over calendar years."""
    dated_df = titles.filter(not_null("start_year"))
    yearly_df = dated_df.groupBy("title_type", "start_year").agg(
        row_count().alias("title_count"), *rating_sums()
    )
    year_window = Window.partitionBy("title_type").orderBy(
        F.col("start_year").cast("bigint")
    )
    moving_window = year_window.rangeBetween(1 - window_years, Window.currentRow)
    return yearly_df.withColumns(
        {
            "avg_rating": F.try_divide("rating_sum", "rated_count"),
            "moving_avg_rating": F.try_divide(
                F.sum("rating_sum").over(moving_window),
                F.sum("rated_count").over(moving_window),
            ),
            "titles_to_date": F.sum("title_count").over(year_window),
        }
    ).drop("rating_sum")


def rating_percentiles(titles: DataFrame) -> DataFrame:
    """Return each rated title's exact rank, percentile and peer median within its type and decade.

    Ranks are computed from title counts per rating and joined back, because a single type and
    decade can contain too many titles to sort in one task.
    """
    key_cols = ["title_type", "decade", "average_rating"]
    # A struct join key makes the join null-safe for type and decade.
    rated_df = checkpoint_dataframe(
        titles.filter(not_null("average_rating")).select(
            "tconst", F.struct(*key_cols).alias("level")
        )
    )
    frequencies_df = rated_df.groupBy("level").agg(row_count().alias("titles"))

    peer_window = Window.partitionBy("level.title_type", "level.decade")
    cumulative_df = frequencies_df.withColumns(
        {
            "peer_count": F.sum("titles").over(peer_window),
            "at_or_below": F.sum("titles").over(
                peer_window.orderBy("level.average_rating")
            ),
        }
    )

    def get_rating_at(position_expr: str) -> Column:
        return F.min(
            F.expr(
                f"CASE WHEN at_or_below >= {position_expr} THEN double(level.average_rating) END"
            )
        ).over(peer_window)

    ranks_df = cumulative_df.select(
        "level",
        "peer_count",
        F.expr("peer_count - at_or_below + 1").alias("rating_rank"),
        F.expr("at_or_below / peer_count").alias("share_at_or_below"),
        (
            (
                get_rating_at("(peer_count + 1) div 2")
                + get_rating_at("peer_count div 2 + 1")
            )
            / 2
        ).alias("peer_median"),
    )
    return spread_join(rated_df, ranks_df, "level", ["tconst"]).select(
        "tconst", "level.*", *ranks_df.columns[1:]
    )
