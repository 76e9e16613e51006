"""Read the change feeds and clean them with the same rules as the dump.

Each change contains the full new row. The latest change per id wins, ordered by ``changed_at`` and then
``update_id``, regardless of arrival order. Changes without an id are dropped. A change may be delivered
more than once, always with identical values. The readers do not deduplicate these, since most jobs
do so implicitly when they select the latest change.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions import not_null
from lakemart.operators.dedupe import deduplicate_by_max
from lakemart.plans.clean import (
    EPISODE_FIELDS,
    RATING_FIELDS,
    TITLE_FIELDS,
    normalize_nulls,
    build_typed_columns,
)
from lakemart.schemas import (
    BASICS,
    EPISODES,
    RATING_UPDATES,
    RATINGS,
    TITLE_UPDATES,
    Dataset,
)
from lakemart.sources.tables import read_input

CHANGE_ORDER = ("changed_at", "update_id")


def clean_title_changes(feed: DataFrame) -> DataFrame:
    """Clean title changes, keeping the ordering columns. ``removed`` flags deletes and rows without a name."""
    is_removed = F.expr("deleted OR primarytitle IS NULL").alias("removed")
    return _drop_missing_ids(feed, BASICS).select(
        "tconst", *CHANGE_ORDER, is_removed, *build_typed_columns(TITLE_FIELDS)
    )


def clean_episode_changes(feed: DataFrame) -> DataFrame:
    """Clean episode changes, keeping the ordering columns. ``removed`` flags deletes and rows without a parent."""
    is_removed = F.expr("deleted OR parenttconst IS NULL").alias("removed")
    episode_id = F.col("tconst").alias("episode_tconst")
    return _drop_missing_ids(feed, EPISODES).select(
        episode_id, *CHANGE_ORDER, is_removed, *build_typed_columns(EPISODE_FIELDS)
    )


def clean_rating_changes(feed: DataFrame) -> DataFrame:
    """Clean rating changes, keeping the ordering columns. Ratings are never deleted but can be set to null."""
    return _drop_missing_ids(feed, RATINGS).select(
        "tconst", *CHANGE_ORDER, *build_typed_columns(RATING_FIELDS)
    )


def read_title_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_title_changes(read_input(spark, data_dir, TITLE_UPDATES))


def read_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rating_changes(read_input(spark, data_dir, RATING_UPDATES))


def get_latest_changes(changes: DataFrame, *keys: str, **measures: Column) -> DataFrame:
    """Return the latest change for each key."""
    return deduplicate_by_max(changes, keys, prefer=CHANGE_ORDER, **measures)


def _drop_missing_ids(feed: DataFrame, dataset: Dataset) -> DataFrame:
    return normalize_nulls(feed, dataset).filter(not_null("tconst"))
