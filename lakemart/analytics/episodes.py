"""Per-series episode analytics. No single task has to sort or hold an entire series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions import not_null
from lakemart.functions.measures import row_count
from lakemart.operators.ordered import OrderedGroups
from lakemart.operators.skew import spread_join
from lakemart.runtime import checkpoint_dataframe

# Sorts after every 32-bit season or episode number.
_UNNUMBERED_SORT_KEY = 2**31


def order_episodes_by_series(episodes: DataFrame) -> OrderedGroups:
    """Order each series' episodes by season, episode number and id (nulls last), and add ``sequence_no``."""
    sortable_df = episodes.filter(not_null("episode_tconst")).selectExpr(
        "episode_tconst",
        "parent_tconst",
        "average_rating",
        f"coalesce(season_number, {_UNNUMBERED_SORT_KEY}) AS season",
        f"coalesce(episode_number, {_UNNUMBERED_SORT_KEY}) AS number",
    )
    ordered = OrderedGroups.of(
        sortable_df, ["parent_tconst"], ["season", "number", "episode_tconst"]
    )
    return ordered.with_position("sequence_no")


def episode_sequence(episodes: DataFrame, rolling_episodes: int = 5) -> DataFrame:
    """Return each episode's position in its series, previous and next episodes, and trailing mean rating."""
    preceding_rows = rolling_episodes - 1
    ordered = order_episodes_by_series(episodes).with_nearby(
        max(preceding_rows, 1),
        lambda window: {
            "previous_episode": F.lag("episode_tconst").over(window),
            "next_episode": F.lead("episode_tconst").over(window),
            "rolling_rating": F.avg("average_rating").over(
                window.rowsBetween(-preceding_rows, 0)
            ),
        },
    )
    return ordered.rows().select(
        "episode_tconst",
        "parent_tconst",
        "sequence_no",
        "previous_episode",
        "next_episode",
        "rolling_rating",
    )


def series_rating_slope(episodes: DataFrame, min_episodes: int = 10) -> DataFrame:
    """Fit a linear regression of rating on viewing order for each series, using numbered, rated episodes."""
    numbered_df = order_episodes_by_series(
        episodes.filter(not_null("season_number", "episode_number", "average_rating"))
    ).rows()
    regr_cols = ("average_rating", "sequence_no")
    has_variance = _has_rating_variance()
    r_squared = F.try_divide(
        F.regr_sxy(*regr_cols) ** 2, F.regr_sxx(*regr_cols) * F.regr_syy(*regr_cols)
    )
    regression_df = numbered_df.groupBy("parent_tconst").agg(
        row_count().alias("rated_count"),
        F.when(has_variance, F.regr_slope(*regr_cols)).otherwise(0.0).alias("slope"),
        F.when(has_variance, F.regr_intercept(*regr_cols))
        .otherwise(F.min("average_rating"))
        .alias("intercept"),
        F.when(has_variance, r_squared).alias("r_squared"),
    )
    return regression_df.filter(F.col("rated_count") >= min_episodes)


def episode_outliers(
    episodes: DataFrame, min_episodes: int = 10, min_z_score: float = 2.5
) -> DataFrame:
    """Return episodes rated at least ``min_z_score`` standard deviations above or below their series' mean."""
    output_cols = ["episode_tconst", "parent_tconst", "episode_title", "average_rating"]
    rated_df = checkpoint_dataframe(
        episodes.filter(not_null("average_rating")).select(*output_cols)
    )
    stats_df = rated_df.groupBy("parent_tconst").agg(
        F.avg("average_rating").alias("series_mean"),
        F.stddev_pop("average_rating").alias("series_stddev"),
        ((row_count() >= min_episodes) & _has_rating_variance()).alias("comparable"),
    )
    scored_df = spread_join(
        rated_df,
        stats_df.filter("comparable"),
        "parent_tconst",
        ["episode_tconst"],
        "inner",
    ).selectExpr(
        *output_cols,
        "series_mean",
        "series_stddev",
        "try_divide(average_rating - series_mean, series_stddev) AS z_score",
    )
    return scored_df.filter(F.abs("z_score") >= min_z_score)


def _has_rating_variance() -> Column:
    return F.min("average_rating") < F.max("average_rating")
