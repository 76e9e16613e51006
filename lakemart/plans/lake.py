"""Lake tables: wide titles partitioned by type and decade, and wide episodes partitioned by series decade."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.measures import row_count, total
from lakemart.operators.bitmaps import prefilter_by_keys
from lakemart.operators.joins import JoinSide
from lakemart.operators.merge import BucketedTable, KeyedTable
from lakemart.plans.dump import Dump
from lakemart.plans.enrich import enrich_episodes
from lakemart.runtime import run_concurrently
from lakemart.schemas import (
    EPISODES,
    FEEDS,
    LAKE_EPISODES,
    LAKE_TITLES,
    RATING_COLUMNS,
    Layout,
)
from lakemart.sources.folders import Folder

_RATINGS = Layout("ratings", {"tconst": "string", **RATING_COLUMNS})
_VERSION_COLUMNS = {
    "tconst": "string",
    "changed_at": "timestamp",
    "update_id": "bigint",
}


class Lake:
    """The titles and episodes tables in a lake directory.

    A lake that consumes change feeds also keeps state tables: ``ratings`` holds all current ratings, including
    those of unknown titles, and ``versions`` holds the latest merged change per id for each feed.
    """

    def __init__(self, spark: SparkSession, lake_dir: str):
        self.spark = spark
        self.folder = lake_dir
        self.titles = KeyedTable(spark, lake_dir, LAKE_TITLES, "tconst")
        self.episodes = KeyedTable(spark, lake_dir, LAKE_EPISODES, "episode_tconst")
        state_dir = f"{lake_dir}/_state"
        self.ratings = BucketedTable(spark, state_dir, _RATINGS, "tconst")
        self.versions = {
            feed.name: BucketedTable(
                spark, state_dir, Layout(feed.name, _VERSION_COLUMNS), "tconst"
            )
            for feed in FEEDS
        }

    def write(self, dump: Dump) -> dict[str, int]:
        """Overwrite the partitions present in a dump's wide tables and return the row count written per table.

        Each write replaces whole partitions with rows derived only from the dump, so an interrupted
        run can safely be rerun. Episode names come from the titles just written, so the largest
        export is parsed and cleaned only once.
        """
        (title_count, stored_titles), parent_ids = run_concurrently(
            self.spark,
            lambda: self.titles.replace_and_read(dump.wide_titles),
            lambda: JoinSide(
                dump.raw(EPISODES).selectExpr("parenttconst AS tconst").distinct()
            ),
        )
        (parent_titles,) = prefilter_by_keys(parent_ids, "tconst", stored_titles)
        wide_episodes = enrich_episodes(
            dump.episodes, stored_titles, dump.ratings, parent_titles
        )
        episode_count = self.episodes.replace_partitions(wide_episodes)
        if self.ratings.exists():
            self._forget_changes(dump)
        return {"titles": title_count, "episodes": episode_count}

    def start_following(self, dump: Dump) -> None:
        """Initialize the state tables needed to consume change feeds, unless already initialized."""
        if not Folder(self.spark, self.ratings.path).has("_SUCCESS"):
            self._forget_changes(dump)

    def _forget_changes(self, dump: Dump) -> None:
        for version_table in self.versions.values():
            if version_table.create().batch_count():
                version_table.clear()
        self.ratings.replace(self.ratings.with_bucket(dump.ratings))

    def summary(self) -> DataFrame:
        """Return the row count, rated row count and total votes for each stored partition."""
        titles = self.titles.read().withColumn("table_name", F.lit("titles"))
        episodes = self.episodes.read().withColumn("table_name", F.lit("episodes"))
        return (
            titles.unionByName(episodes, allowMissingColumns=True)
            .groupBy("table_name", "title_type", "decade")
            .agg(
                row_count().alias("row_count"),
                F.count("average_rating").alias("rated_count"),
                total("num_votes").alias("total_votes"),
            )
        )


def build_lake(spark: SparkSession, raw_dir: str, lake_dir: str) -> dict[str, int]:
    """Clean and join the exports in ``raw_dir`` into ``lake_dir`` and return the row count written per table."""
    return Lake(spark, lake_dir).write(Dump.from_files(spark, raw_dir))
