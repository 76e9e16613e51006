"""Streaming jobs that incrementally update the serving titles and the genre rollup."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.changes.feeds import CHANGE_ORDER, get_latest_changes, clean_title_changes
from lakemart.changes.rollup import IncrementalRollup
from lakemart.operators.joins import JoinSide
from lakemart.plans.enrich import enrich_titles
from lakemart.plans.serving import ServingStore
from lakemart.runtime import run_concurrently, checkpoint_dataframe
from lakemart.schemas import GENRE_ROLLUP, SERVING_TITLES, TITLE_UPDATES, Layout
from lakemart.sources.state import KeyedState
from lakemart.streaming.job import FeedJob

_VERSIONS = Layout(
    "versions",
    {"tconst": "string", "version": "struct<changed_at: timestamp, update_id: bigint>"},
)


class TitleUpserts(FeedJob):
    """Merges title inserts, updates and deletes into a serving store, enriching titles from ``ratings``.

    The latest version of each ID, including deletes, is kept in state, so an older change that arrives
    late can neither overwrite a title nor restore a deleted one. A title that fails validation moves
    to the rejected rows until it is corrected.
    """

    name = SERVING_TITLES.name
    feeds = (TITLE_UPDATES,)

    def __init__(self, spark: SparkSession, serving_dir: str, ratings: DataFrame):
        super().__init__(spark, serving_dir)
        self._store = ServingStore(spark, serving_dir)
        self.table = self._store.titles.create()
        self._ratings = ratings
        self._versions = KeyedState(spark, self.state_dir, _VERSIONS, "tconst")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_side = JoinSide(
            get_latest_changes(clean_title_changes(batch_df), "tconst").withColumn(
                "version", F.struct(*CHANGE_ORDER)
            )
        )
        stored_versions_df = self._versions.before(
            batch_id, changes_side
        ).withColumnRenamed("version", "known")
        newer_changes_df = changes_side.rows.join(
            stored_versions_df, "tconst", "left"
        ).filter("known IS NULL OR version > known")
        enriched_df = checkpoint_dataframe(
            enrich_titles(
                newer_changes_df, changes_side.narrow(self._ratings, "tconst")
            )
        )
        run_concurrently(
            self.spark,
            partial(self._versions.update, batch_id, enriched_df),
            partial(
                self.table.take_changes,
                enriched_df.select("tconst"),
                enriched_df.filter("NOT removed"),
            ),
        )
        if not self.table.pending():
            self._store.refresh_statistics()

    def result(self) -> DataFrame:
        return self.table.read()


class GenreRollup(FeedJob):
    """Maintains the genre rollup for a static set of denormalized ``titles`` as their ratings change."""

    name = GENRE_ROLLUP.name

    def __init__(self, spark: SparkSession, output_dir: str, titles: DataFrame):
        super().__init__(spark, output_dir)
        self.rollup = IncrementalRollup(spark, output_dir)
        self.rollup.start(titles)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rollup.apply(batch_id, None, batch_df)

    def result(self) -> DataFrame:
        return self.rollup.table.read()
