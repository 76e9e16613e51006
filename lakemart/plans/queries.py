"""Batch jobs and reports that run against a directory of Parquet inputs.

Jobs that write tables use a new scratch directory and return the data read back from it.
"""

from pyspark.sql import DataFrame, SparkSession

from lakemart.plans import reports, serving
from lakemart.plans.dump import Dump
from lakemart.plans.scratch import (
    create_lake_with_episodes,
    create_lake_with_titles,
    create_scratch_lake,
    create_scratch_store,
    create_store_with_titles,
)
from lakemart.plans.serving import ServingStore
from lakemart.runtime import run_concurrently

# Default series ID for per-season reports.
FEATURED_SERIES = "tc0000007"


def clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per title, including its genre list and decade."""
    return Dump.from_tables(spark, data_dir).titles


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed rating per title ID."""
    return Dump.from_tables(spark, data_dir).ratings


def clean_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per episode that has a parent series ID."""
    return Dump.from_tables(spark, data_dir).episodes


def lake_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write titles enriched with ratings to the lake and read them back."""
    return create_lake_with_titles(
        spark, Dump.from_tables(spark, data_dir)
    ).titles.read()


def lake_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write episodes enriched with name, rating and series to the lake and read them back."""
    return create_lake_with_episodes(
        spark, Dump.from_tables(spark, data_dir)
    ).episodes.read()


def replace_lake_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the partitions present in a later delivery and return the lake titles."""
    lake = create_lake_with_titles(spark, Dump.from_tables(spark, data_dir))
    lake.titles.replace_partitions(Dump.from_line_table(spark, data_dir).wide_titles)
    return lake.titles.read()


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a full serving store from a lake and return summary metrics for its three tables."""
    lake = create_scratch_lake(spark)
    store = create_scratch_store(spark)
    lake.write(Dump.from_tables(spark, data_dir))
    serving.build_marts(spark, lake.folder, store.folder)
    return store.summary()


def serving_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving titles from the lake and read them back."""
    return create_store_with_titles(
        spark, Dump.from_tables(spark, data_dir)
    ).titles.read()


def serving_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving episodes from the lake and read them back."""
    store = create_scratch_store(spark)
    store.episodes.load(
        create_lake_with_episodes(spark, Dump.from_tables(spark, data_dir)).episodes
    )
    return store.episodes.read()


def resume_serving_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop an episode load after one file, resume it, and return per-decade metrics."""
    lake = create_lake_with_episodes(spark, Dump.from_tables(spark, data_dir))
    store = create_scratch_store(spark)
    store.episodes.load(lake.episodes, step_bytes=1, max_steps=1)
    ServingStore(spark, store.folder).episodes.load(lake.episodes)
    return reports.episodes_by_decade(store.episodes.read())


def genre_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rollup of rated titles by genre and decade."""
    store = create_store_with_titles(spark, Dump.from_tables(spark, data_dir))
    store.refresh_rollup()
    return store.rollup.read()


def append_serving_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a later delivery's titles to a loaded store and return the refreshed rollup."""

    def load_initial_store() -> ServingStore:
        store = create_store_with_titles(spark, Dump.from_tables(spark, data_dir))
        store.refresh_rollup()
        return store

    delivery = Dump.from_line_table(spark, data_dir)
    store, lake = run_concurrently(
        spark, load_initial_store, lambda: create_lake_with_titles(spark, delivery)
    )
    store.append_titles(lake)
    return store.rollup.read()


def title_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of titles by genre."""
    store = create_store_with_titles(spark, Dump.from_tables(spark, data_dir))
    store.refresh_title_genres()
    return store.title_genres.read()


def partition_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the statistics used to prune partitions when searching the serving titles."""
    store = create_store_with_titles(spark, Dump.from_tables(spark, data_dir))
    store.refresh_statistics()
    return store.statistics.read()


def title_search(
    spark: SparkSession,
    data_dir: str,
    genre: str = "Drama",
    min_rating: float = 7,
    min_votes: int = 100,
) -> DataFrame:
    """Return the serving titles in a genre that meet the minimum rating and vote count."""
    store = create_store_with_titles(spark, Dump.from_tables(spark, data_dir))
    store.refresh_statistics()
    return store.search(genre, min_rating, min_votes)


def series_file_directory(
    spark: SparkSession, data_dir: str, file_target: int = 32
) -> DataFrame:
    """Return the first and last sorted episode file containing each series."""
    store = create_scratch_store(spark)
    store.episodes.create().append(Dump.from_tables(spark, data_dir).serving_episodes)
    store.directory.arrange(file_target)
    return store.directory.series.read()


def type_decade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and count of rated lake titles by type and decade."""
    return reports.type_decade_stats(lake_titles(spark, data_dir))


def top_movies_per_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies per decade with at least 1000 votes."""
    return reports.top_movies_per_decade(
        Dump.from_tables(spark, data_dir).serving_titles
    )


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating by title type and decade."""
    return reports.rating_trend(Dump.from_tables(spark, data_dir).serving_titles)


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty genres with the most rated titles, based on the stored rollup."""
    return reports.genre_popularity(genre_rollup(spark, data_dir))


def best_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty series with the highest mean episode rating."""
    return reports.best_series(Dump.from_tables(spark, data_dir).serving_episodes)


def season_trend(
    spark: SparkSession, data_dir: str, series_id: str = FEATURED_SERIES
) -> DataFrame:
    """Return the mean rating per season for one series."""
    return reports.season_trend(
        Dump.from_tables(spark, data_dir).rated_episodes_of(series_id), series_id
    )


def runtime_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean movie rating for each of five runtime buckets."""
    return reports.runtime_buckets(Dump.from_tables(spark, data_dir).serving_titles)
