"""Entry points for the matching jobs, each reading from a directory of Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from lakemart.matching import duplicates, families, recommendations
from lakemart.plans.dump import Dump


def near_duplicate_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of movies from the same year with near-duplicate names."""
    titles = Dump.from_tables(spark, data_dir).titles_with(
        "title_type", "primary_title", "start_year"
    )
    return duplicates.near_duplicate_movies(titles)


def duplicate_movie_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate movies into merge candidates."""
    titles = Dump.from_tables(spark, data_dir).titles_with(
        "title_type", "primary_title", "start_year"
    )
    return duplicates.duplicate_movie_groups(titles)


def episode_root_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root series of each episode, including episodes nested under other episodes."""
    dump = Dump.from_tables(spark, data_dir)
    return families.episode_root_series(
        dump.episodes, dump.titles_with("primary_title")
    )


def title_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster re-releases, remakes and translations by their shared names."""
    titles = Dump.from_tables(spark, data_dir).titles_with(
        "title_type", "primary_title", "original_title"
    )
    return families.title_alias_clusters(titles)


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar titles for each movie and series, by name, genres, era, runtime and reception."""
    return recommendations.similar_titles(Dump.from_tables(spark, data_dir).wide_titles)
