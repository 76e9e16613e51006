"""Entry points that train and apply each model on a directory of Parquet inputs. Holdout metrics are logged."""

from pyspark.sql import DataFrame, SparkSession

from lakemart.changes.feeds import read_rating_changes
from lakemart.learning import attributes, effects, forecast, genres, segments
from lakemart.plans.dump import Dump


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every title, so that unrated titles can be ranked too."""
    dump = Dump.from_tables(spark, data_dir)
    return attributes.predict_ratings(dump.wide_titles, dump.episodes).rows


def impute_runtimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a runtime for every title from its type, genres, decade and series."""
    dump = Dump.from_tables(spark, data_dir)
    return attributes.impute_runtimes(dump.titles, dump.episodes).rows


def suggest_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a genre for every non-episode title."""
    return genres.suggest_genres(Dump.from_tables(spark, data_dir).titles).rows


def cluster_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster series into five segments by mean rating, rating variability and episode count."""
    return segments.cluster_series(Dump.from_tables(spark, data_dir).episode_ratings)


def forecast_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's final vote count and the forecast made two weeks before the feed ends."""
    return forecast.forecast_votes(read_rating_changes(spark, data_dir)).rows


def adjusted_series_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' rating, adjusted for the years in which it aired."""
    dump = Dump.from_tables(spark, data_dir)
    return effects.adjusted_series_ratings(
        dump.episode_ratings, dump.titles_with("primary_title", "start_year")
    )
