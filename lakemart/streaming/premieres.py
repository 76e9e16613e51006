"""Join the episode and rating streams to find the first rating of each newly announced episode."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.changes.feeds import (
    CHANGE_ORDER,
    clean_episode_changes,
    clean_rating_changes,
)
from lakemart.functions import not_null
from lakemart.functions.dates import shift_timestamp
from lakemart.operators.joins import JoinSide
from lakemart.operators.merge import DEFAULT_BUCKETS, BucketedTable
from lakemart.runtime import run_concurrently
from lakemart.schemas import EPISODE_UPDATES, RATING_UPDATES, Layout
from lakemart.sources.state import ChangeLog, get_weeks_in_range
from lakemart.streaming.job import FeedJob

_EPISODE_KEY = "episode_tconst"
FIRST_RATINGS = Layout(
    "episode_first_ratings",
    {
        _EPISODE_KEY: "string",
        "parent_tconst": "string",
        "announced_at": "timestamp",
        "first_rated_at": "timestamp",
        "first_rating": "float",
        "announcement_id": "bigint",
    },
)
_RATING_LOG = Layout(
    "ratings",
    {
        _EPISODE_KEY: "string",
        "changed_at": "timestamp",
        "update_id": "bigint",
        "average_rating": "float",
    },
)


class FirstRatings(FeedJob):
    """Tracks each episode not in ``known_episodes_df`` and its first rating within ``max_wait`` of its announcement.

    A rating may arrive before its episode, and a late-arriving announcement may shift the join window.
    Ratings are therefore logged, and an episode's match is recomputed whenever a batch could affect it.
    """

    name = FIRST_RATINGS.name
    feeds = (EPISODE_UPDATES, RATING_UPDATES)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        known_episodes_df: DataFrame,
        max_wait: timedelta = timedelta(hours=168),
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, output_dir)
        self.wait = max_wait
        self.table = BucketedTable(
            spark, output_dir, FIRST_RATINGS, _EPISODE_KEY, buckets
        ).create()
        self._known = known_episodes_df.select(_EPISODE_KEY)
        self._log = ChangeLog(spark, self.state_dir, _RATING_LOG)

    def combine(self, episode_stream: DataFrame, rating_stream: DataFrame) -> DataFrame:
        episode_links_df = (
            clean_episode_changes(episode_stream)
            .filter("NOT removed")
            .select(_EPISODE_KEY, *CHANGE_ORDER, "parent_tconst")
        )
        ratings_df = clean_rating_changes(rating_stream).selectExpr(
            f"tconst AS {_EPISODE_KEY}", *CHANGE_ORDER, "average_rating"
        )
        return episode_links_df.unionByName(
            ratings_df.filter(not_null("average_rating")), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        episodes_side, _ = run_concurrently(
            self.spark,
            lambda: JoinSide(self._to_match(batch_df)),
            lambda: self._log.append(
                batch_id, batch_df.filter(not_null("average_rating")).distinct()
            ),
        )
        ratings_df = self._log.before(
            batch_id + 1,
            get_weeks_in_range(episodes_side.rows, "announced_at", ahead=self.wait),
        )
        ratings_in_window_df = episodes_side.join_to_skewed(
            ratings_df, _EPISODE_KEY, ["update_id"], "inner"
        ).filter(
            F.col("changed_at").between(
                F.col("announced_at"), shift_timestamp("announced_at", self.wait)
            )
        )
        first_ratings_df = ratings_in_window_df.groupBy(_EPISODE_KEY).agg(
            F.min(F.struct(*CHANGE_ORDER, "average_rating")).alias("first")
        )
        upserts_df = episodes_side.rows.join(
            first_ratings_df, _EPISODE_KEY, "left"
        ).selectExpr(
            "*",
            "first.changed_at AS first_rated_at",
            "first.average_rating AS first_rating",
        )
        self.table.merge(episodes_side.rows, upserts_df)

    def result(self) -> DataFrame:
        return self.table.read().drop("announcement_id", self.table.bucket_column)

    def _to_match(self, batch_df: DataFrame) -> DataFrame:
        """Return the earliest announcement of each new episode with a batch event at or before the end of its join window."""
        announcement_columns = ["announced_at", "announcement_id", "parent_tconst"]
        episode_links_df = batch_df.filter(not_null("parent_tconst")).select(
            _EPISODE_KEY, *CHANGE_ORDER, "parent_tconst"
        )
        changes_side = JoinSide(
            batch_df.groupBy(_EPISODE_KEY).agg(F.min("changed_at").alias("news_from"))
        )
        announcements_df = (
            changes_side.narrow(self.table.read(), _EPISODE_KEY)
            .select(_EPISODE_KEY, *announcement_columns)
            .union(episode_links_df)
        )
        earliest_df = announcements_df.groupBy(_EPISODE_KEY).agg(
            F.min(F.struct(*announcement_columns)).alias("earliest")
        )
        changed_by_window_end = F.col("news_from") <= shift_timestamp(
            "earliest.announced_at", self.wait
        )
        affected_df = changes_side.join_to(earliest_df, _EPISODE_KEY, "inner").filter(
            changed_by_window_end
        )
        new_episodes_df = affected_df.join(
            changes_side.narrow(self._known, _EPISODE_KEY), _EPISODE_KEY, "left_anti"
        )
        return new_episodes_df.select(_EPISODE_KEY, "earliest.*")
