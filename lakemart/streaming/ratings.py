"""Streaming aggregations over the rating feed: the latest rating per title and daily activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.changes.feeds import get_latest_changes, clean_rating_changes
from lakemart.functions.dates import utc_day
from lakemart.functions.measures import rating_sums, row_count
from lakemart.operators.joins import JoinSide
from lakemart.operators.merge import DEFAULT_BUCKETS, BucketedTable
from lakemart.plans.serving_rules import UNKNOWN_TYPE
from lakemart.runtime import checkpoint_dataframe
from lakemart.schemas import RATING_COLUMNS, Layout
from lakemart.sources.state import ChangeLog, get_weeks_in_range
from lakemart.sources.tables import Table
from lakemart.streaming.job import FeedJob, upsert_aggregates

RATING_LOG = Layout(
    "rating_changes",
    {
        "tconst": "string",
        **RATING_COLUMNS,
        "update_id": "bigint",
        "changed_at": "timestamp",
    },
)
LATEST_RATINGS = Layout(
    "latest_ratings",
    {**RATING_LOG.columns, "change_count": "bigint", "batch_id": "bigint"},
)

_DAILY_SUMS = {
    "change_count": "bigint",
    "title_count": "bigint",
    "rated_count": "bigint",
    "rating_sum": "double",
}
DAILY_ACTIVITY = Layout(
    "daily_activity",
    {
        "change_date": "date",
        "title_type": "string",
        **_DAILY_SUMS,
        "batch_id": "bigint",
        "month": "date",
    },
    partition_by=("month",),
)


class LatestRatings(FeedJob):
    """Maintains the latest rating change (including null ratings) and the change count for each title ID."""

    name = LATEST_RATINGS.name

    def __init__(
        self, spark: SparkSession, output_dir: str, buckets: int = DEFAULT_BUCKETS
    ):
        super().__init__(spark, output_dir)
        self.table = BucketedTable(
            spark, output_dir, LATEST_RATINGS, "tconst", buckets
        ).create()
        self._log = ChangeLog(spark, self.state_dir, RATING_LOG)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_changes_df = self._log.append_unseen(
            batch_id,
            clean_rating_changes(batch_df),
            get_weeks_in_range(batch_df, "changed_at"),
        )
        changes_side = JoinSide(
            get_latest_changes(
                new_changes_df, "tconst", change_count=row_count()
            ).withColumn("batch_id", F.lit(None))
        )
        existing_df = changes_side.look_up(self.table.read(), "tconst").select(
            *changes_side.rows.columns
        )
        merged_df = get_latest_changes(
            existing_df.union(changes_side.rows),
            "tconst",
            total=F.sum("change_count"),
            last_batch=F.max("batch_id"),
        )
        # Skip rows this batch has already updated so that replays are idempotent.
        pending_df = merged_df.filter(f"last_batch IS NULL OR last_batch < {batch_id}")
        upserts_df = checkpoint_dataframe(
            pending_df.withColumns(
                {"change_count": F.col("total"), "batch_id": F.lit(batch_id)}
            )
        )
        self.table.merge(upserts_df, upserts_df)

    def result(self) -> DataFrame:
        return self.table.read().select(*RATING_LOG.columns, "change_count")


class DailyActivity(FeedJob):
    """Maintains change counts and exact distinct title counts per UTC day and title type.

    Late-arriving changes are counted under their event date.
    """

    name = DAILY_ACTIVITY.name

    def __init__(self, spark: SparkSession, output_dir: str, titles: DataFrame):
        super().__init__(spark, output_dir)
        self.table = Table(spark, output_dir, DAILY_ACTIVITY).create()
        self._types = titles.select("tconst", "title_type")
        self._log = ChangeLog(spark, self.state_dir, RATING_LOG)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        weeks = get_weeks_in_range(batch_df, "changed_at")
        change_date = utc_day("changed_at").alias("change_date")
        new_changes_df = self._log.append_unseen(
            batch_id, clean_rating_changes(batch_df), weeks
        )
        titles_side = JoinSide(new_changes_df.select("tconst").distinct())
        daily_title_stats_df = new_changes_df.groupBy("tconst", change_date).agg(
            row_count().alias("change_count"), *rating_sums()
        )
        previous_changes_df = titles_side.narrow(
            self._log.before(batch_id, weeks), "tconst"
        )
        already_counted_df = previous_changes_df.select(
            "tconst", change_date, F.lit(0).alias("title_count")
        ).distinct()
        enriched_df = (
            daily_title_stats_df.join(
                already_counted_df, ["tconst", "change_date"], "left"
            )
            .join(titles_side.narrow(self._types, "tconst"), "tconst", "left")
            .fillna({"title_count": 1, "title_type": UNKNOWN_TYPE})
        )
        key_columns = ["change_date", "title_type"]
        sum_exprs = {name: F.sum(name) for name in _DAILY_SUMS}
        increments_df = enriched_df.groupBy(*key_columns).agg(
            *(expr.alias(name) for name, expr in sum_exprs.items())
        )
        upsert_aggregates(
            self.table,
            key_columns,
            batch_id,
            increments_df.withColumn("month", F.trunc("change_date", "month")),
            **sum_exprs,
        )

    def result(self) -> DataFrame:
        avg_rating = F.try_divide("rating_sum", "rated_count").alias("avg_rating")
        return self.table.read().select(
            "change_date", "title_type", "change_count", "title_count", avg_rating
        )
