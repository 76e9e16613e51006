"""Entry points that run each analytics query against a directory of Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from lakemart.analytics import episodes, genres, sketches, titles
from lakemart.changes.feeds import read_rating_changes
from lakemart.plans.dump import Dump
from lakemart.plans.enrich import with_episode_title
from lakemart.runtime import create_scratch_dir
from lakemart.sources.tables import Table


def episode_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each episode's position in viewing order, previous and next episodes, and rolling mean rating."""
    return episodes.episode_sequence(Dump.from_tables(spark, data_dir).episode_ratings)


def series_rating_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series' episode ratings."""
    return episodes.series_rating_slope(
        Dump.from_tables(spark, data_dir).episode_ratings
    )


def episode_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes whose ratings are outliers within their series."""
    dump = Dump.from_tables(spark, data_dir)
    return episodes.episode_outliers(
        with_episode_title(dump.episode_ratings, dump.titles_with("primary_title"))
    )


def weighted_genre_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies per genre by Bayesian average rating."""
    return genres.weighted_genre_charts(Dump.from_tables(spark, data_dir).wide_titles)


def genre_share_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share of titles and rank per decade."""
    return genres.genre_share_by_decade(Dump.from_tables(spark, data_dir).titles)


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurrence statistics and the mean rating for each genre pair."""
    return genres.genre_pairs(Dump.from_tables(spark, data_dir).wide_titles)


def runtime_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between movie runtime and rating for each genre."""
    return genres.runtime_rating_correlation(
        Dump.from_tables(spark, data_dir).wide_titles
    )


def catalog_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate titles by type, decade and adult flag, including all subtotals."""
    return titles.catalog_subtotals(Dump.from_tables(spark, data_dir).serving_titles)


def yearly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return release counts and mean ratings by type and year, with a five-year moving average."""
    return titles.yearly_rating_trend(Dump.from_tables(spark, data_dir).wide_titles)


def rating_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated title's rank and percentile within its type and decade."""
    return titles.rating_percentiles(Dump.from_tables(spark, data_dir).wide_titles)


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vote count quantiles by type and decade."""
    return sketches.vote_quantiles(Dump.from_tables(spark, data_dir).wide_titles)


def approx_active_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and cumulative counts of titles with rating changes from persisted daily sketches."""
    table = Table(
        spark, create_scratch_dir(spark, "sketches"), sketches.DAILY_TITLE_SKETCHES
    )
    table.replace(sketches.daily_title_sketches(read_rating_changes(spark, data_dir)))
    return sketches.active_titles(table.read())


def approx_common_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent title names, which are unsafe to use as grouping or join keys."""
    return sketches.find_frequent_names(
        Dump.from_tables(spark, data_dir).titles_with("primary_title")
    )
