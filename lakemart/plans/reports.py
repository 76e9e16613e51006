"""Standard reports. Each takes a table and returns a lazy DataFrame with deterministic ordering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import not_null
from lakemart.functions.buckets import range_label
from lakemart.functions.measures import rounded_mean, row_count, total
from lakemart.operators.ranking import top_n_per_group
from lakemart.plans.serving_rules import UNKNOWN
from lakemart.schemas import MOVIE_TYPE

# Maps each runtime bucket's exclusive upper bound, in minutes, to its label.
RUNTIME_BUCKET_LABELS = {60: "<60m", 90: "60-90m", 120: "90-120m", 180: "120-180m"}
LONGEST_RUNTIME_LABEL = "180m+"


def type_decade_stats(titles: DataFrame) -> DataFrame:
    """Return the mean rating and count of rated titles by type and decade. Accepts lake or serving titles."""
    rated_titles = titles.filter(F.col("has_rating").cast("boolean"))
    stats = rated_titles.groupBy("title_type", "decade").agg(
        F.avg("average_rating").alias("avg_rating"), row_count().alias("title_count")
    )
    return stats.orderBy(F.asc_nulls_first("title_type"), F.asc_nulls_first("decade"))


def top_movies_per_decade(
    titles: DataFrame, count: int = 10, min_votes: int = 1000
) -> DataFrame:
    """Return the highest-rated movies per decade with at least ``min_votes`` votes, breaking ties by most votes."""
    sort_order = [F.desc_nulls_last("average_rating"), F.desc("num_votes"), "tconst"]
    movies = titles.filter(
        (F.col("title_type") == MOVIE_TYPE) & (F.col("num_votes") >= min_votes)
    )
    top_movies = top_n_per_group(movies, ["decade"], sort_order, count)
    return top_movies.select(
        "decade", "tconst", "primary_title", "average_rating", "num_votes"
    ).orderBy(F.desc("decade"), *sort_order)


def rating_trend(titles: DataFrame) -> DataFrame:
    """Return the mean rating by title type and decade, excluding unknown decades."""
    titles_with_decade = titles.filter(F.col("decade") != UNKNOWN)
    return _aggregate_rated_titles(titles_with_decade, "title_type", "decade").orderBy(
        "title_type", "decade"
    )


def genre_popularity(rollup: DataFrame, count: int = 20) -> DataFrame:
    """Return the genres with the most rated titles. The mean rating weights every decade equally."""
    genre_stats = rollup.groupBy("genre").agg(
        F.sum("title_count").alias("titles"),
        rounded_mean("avg_rating").alias("avg_rating"),
    )
    return genre_stats.orderBy(F.desc("titles"), "genre").limit(count)


def best_series(
    episodes: DataFrame, count: int = 20, min_episodes: int = 10
) -> DataFrame:
    """Return the series with the highest mean episode rating.

    Groups by series title, so series sharing a title are combined and all episodes of unknown series form one group.
    """
    series_stats = (
        episodes.filter(not_null("average_rating"))
        .groupBy("series_title")
        .agg(
            row_count().alias("episode_count"),
            rounded_mean("average_rating").alias("avg_episode_rating"),
            F.sum("num_votes").alias("total_votes"),
        )
    )
    sort_order = [
        F.desc("avg_episode_rating"),
        F.desc_nulls_last("total_votes"),
        F.asc_nulls_last("series_title"),
    ]
    return (
        series_stats.filter(F.col("episode_count") >= min_episodes)
        .orderBy(*sort_order)
        .limit(count)
    )


def season_trend(episodes: DataFrame, series_id: str) -> DataFrame:
    """Aggregate one series by season. Unrated episodes are counted but excluded from the mean rating."""
    seasons = episodes.filter(F.col("parent_tconst") == series_id).groupBy(
        "season_number"
    )
    trend = seasons.agg(
        rounded_mean("average_rating").alias("avg_rating"),
        row_count().alias("episode_count"),
    )
    return trend.orderBy("season_number")


def runtime_buckets(titles: DataFrame) -> DataFrame:
    """Return the mean movie rating for each of five runtime buckets, highest first."""
    movies = titles.filter(
        (F.col("title_type") == MOVIE_TYPE) & F.isnotnull("runtime_minutes")
    )
    bucketed = movies.withColumn(
        "runtime_bucket",
        range_label("runtime_minutes", RUNTIME_BUCKET_LABELS, LONGEST_RUNTIME_LABEL),
    )
    return _aggregate_rated_titles(bucketed, "runtime_bucket").orderBy(
        F.desc("avg_rating"), "runtime_bucket"
    )


def episodes_by_decade(episodes: DataFrame) -> DataFrame:
    """Count rows, distinct episodes and series, rated rows and votes per decade, which exposes duplicate loads."""
    return episodes.groupBy("decade").agg(
        row_count().alias("row_count"),
        F.count_distinct("episode_tconst").alias("episode_count"),
        F.count_distinct("parent_tconst").alias("series_count"),
        F.count("average_rating").alias("rated_count"),
        total("num_votes").alias("total_votes"),
    )


def _aggregate_rated_titles(titles: DataFrame, *group_keys: str) -> DataFrame:
    groups = titles.filter("has_rating = 1").groupBy(*group_keys)
    return groups.agg(
        rounded_mean("average_rating").alias("avg_rating"),
        row_count().alias("title_count"),
    )
