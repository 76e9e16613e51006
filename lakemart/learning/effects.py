"""Estimate series ratings adjusted for the years in which their episodes aired.

The model is ``rating = mean + series effect + year effect`` with a ridge penalty on all effects.
Given the year effects, each series effect is a regularised mean over its episodes. Substituting it back
leaves a linear system with one unknown per year, regardless of the number of series.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import row_count
from lakemart.learning.solver import solve
from lakemart.operators.joins import JoinSide
from lakemart.plans.enrich import alias_for_join
from lakemart.runtime import checkpoint_dataframe, checkpoint_with_metrics
from lakemart.schemas import RATING_SCALE

# Replaces null years; cannot collide with a year stored as a 32-bit integer.
_MISSING_YEAR_SENTINEL = 2**31

_TOLERANCE = 1e-10


def adjusted_series_ratings(
    episodes: DataFrame, titles: DataFrame, penalty: float = 5.0
) -> DataFrame:
    """Return the global mean episode rating plus the series effect for each series with rated episodes."""
    rated_episodes = episodes.filter(F.col("average_rating").between(*RATING_SCALE))
    episodes_with_year = rated_episodes.join(
        alias_for_join(titles, "episode_tconst", year="start_year"),
        "episode_tconst",
        "left",
    )
    series_years = episodes_with_year.groupBy(
        "parent_tconst", F.coalesce("year", F.lit(_MISSING_YEAR_SENTINEL)).alias("year")
    ).agg(row_count().alias("episodes"), F.sum("average_rating").alias("rating_sum"))
    series_years, metrics = checkpoint_with_metrics(
        series_years, mean=F.expr("coalesce(sum(rating_sum) / sum(episodes), 0)")
    )
    series_years = series_years.withColumn(
        "excess", F.col("rating_sum") - F.col("episodes") * metrics["mean"]
    )

    year_effects = JoinSide(_fit_year_effects(series_years, penalty))
    series_years = year_effects.join_to_skewed(series_years, "year", ["parent_tconst"])

    series_effect = F.expr("sum(excess - episodes * effect)") / (
        F.sum("episodes") + penalty
    )
    series = series_years.groupBy("parent_tconst").agg(
        F.sum("episodes").alias("rated_count"),
        (series_effect + metrics["mean"]).alias("adjusted_rating"),
    )
    series_with_title = series.join(
        alias_for_join(titles, "parent_tconst", series_title="primary_title"),
        "parent_tconst",
        "left",
    )
    return series_with_title.select(
        "parent_tconst", "series_title", "rated_count", "adjusted_rating"
    )


def _fit_year_effects(series_years: DataFrame, penalty: float) -> DataFrame:
    """Eliminate the series effects and solve for the year effects. Expects one row per series and year."""
    series_window = Window.partitionBy("parent_tconst")
    series_stats = {
        "weight": -1 / (F.sum("episodes").over(series_window) + penalty),
        "series_excess": F.sum("excess").over(series_window),
    }
    renames = {"parent_tconst": "row", "year": "unknown", "episodes": "entry"}
    entries = checkpoint_dataframe(
        series_years.withColumns(series_stats).withColumnsRenamed(renames)
    )
    years = entries.groupBy("unknown").agg(
        (F.sum("entry") + penalty).alias("diagonal"),
        F.expr("sum(excess + entry * weight * series_excess) AS target"),
    )
    return solve(years, entries, _TOLERANCE).toDF("year", "effect")
