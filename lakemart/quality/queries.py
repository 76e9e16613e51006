"""Data quality checks that run against a directory of Parquet inputs."""

from pyspark.sql import DataFrame, SparkSession

from lakemart.plans.dump import Dump
from lakemart.plans.enrich import enrich_episodes
from lakemart.plans.scratch import create_lake_with_titles, create_scratch_store
from lakemart.quality import integrity, profiling, stores
from lakemart.quality.quarantine import Quarantine
from lakemart.runtime import create_scratch_dir
from lakemart.schemas import DUMP_LINES
from lakemart.sources.tables import read_input


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that cleaning drops as duplicates, filters out and retains in each raw table."""
    return profiling.run_check_on_all_tables(
        Dump.from_tables(spark, data_dir), profiling.cleaning_row_counts
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing count, distinct count, maximum length and most frequent value of every raw column."""
    return profiling.run_check_on_all_tables(
        Dump.from_tables(spark, data_dir), profiling.column_profile
    )


def rejected_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that numeric parsing converts to null, with their frequencies."""
    return profiling.run_check_on_all_tables(
        Dump.from_tables(spark, data_dir), profiling.rejected_numbers
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate IDs in each raw table and their conflicting columns."""
    return profiling.run_check_on_all_tables(
        Dump.from_tables(spark, data_dir), profiling.duplicate_keys
    )


def quarantine_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine a delivery's invalid lines and return them with their rejection reasons."""
    quarantine = Quarantine(spark, create_scratch_dir(spark, "quarantine"))
    quarantine.sort(read_input(spark, data_dir, DUMP_LINES))
    return quarantine.faulty()


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find references among titles, ratings and episodes that are orphaned or point to the wrong title type."""
    dump = Dump.from_tables(spark, data_dir)
    return integrity.find_referential_violations(
        dump.titles_with("title_type"), dump.ratings, dump.episodes
    )


def episode_numbering_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and duplicate episode numbers in each season."""
    return integrity.find_episode_numbering_issues(
        Dump.from_tables(spark, data_dir).episodes
    )


def serving_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lake values that violate the serving tables' non-null and unsigned constraints."""
    dump = Dump.from_tables(spark, data_dir)
    return stores.find_serving_violations(
        dump.wide_titles, enrich_episodes(dump.episodes, dump.titles, dump.ratings)
    )


def lake_serving_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counts and mean ratings by type and decade between the lake and a serving store loaded from it."""
    lake = create_lake_with_titles(spark, Dump.from_tables(spark, data_dir))
    store = create_scratch_store(spark)
    store.titles.load(lake.titles)
    return stores.reconcile_titles(lake.titles.read(), store.titles.read())


def overwrite_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that overwriting lake partitions with the later delivery would add, change, delete or duplicate."""
    existing = Dump.from_tables(spark, data_dir)
    incoming = Dump.from_line_table(spark, data_dir)
    return stores.assess_overwrite_impact(existing.wide_titles, incoming.wide_titles)
