"""Temporary lakes and serving stores in the shared scratch directory, for callers that only need a job's result."""

from pyspark.sql import SparkSession

from lakemart.plans.dump import Dump
from lakemart.plans.lake import Lake
from lakemart.plans.serving import ServingStore
from lakemart.runtime import create_scratch_dir


def create_scratch_lake(spark: SparkSession) -> Lake:
    return Lake(spark, create_scratch_dir(spark, "lake"))


def create_scratch_store(spark: SparkSession) -> ServingStore:
    return ServingStore(spark, create_scratch_dir(spark, "serving"))


def create_lake_with_titles(spark: SparkSession, dump: Dump) -> Lake:
    lake = create_scratch_lake(spark)
    lake.titles.replace_partitions(dump.wide_titles)
    return lake


def create_lake_with_episodes(spark: SparkSession, dump: Dump) -> Lake:
    lake = create_scratch_lake(spark)
    lake.episodes.replace_partitions(dump.wide_episodes)
    return lake


def create_store_with_titles(spark: SparkSession, dump: Dump) -> ServingStore:
    """Create a scratch serving store and load its titles through a new scratch lake."""
    store = create_scratch_store(spark)
    store.titles.load(create_lake_with_titles(spark, dump).titles)
    return store
