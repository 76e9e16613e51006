"""Alerts for activity bursts and sudden swings in the rating feed. Both are corrected when late changes arrive."""

from datetime import date, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.changes.feeds import CHANGE_ORDER, clean_rating_changes
from lakemart.functions import not_null
from lakemart.functions.dates import time_bucket, utc_week
from lakemart.operators.intervals import assign_run_ids, span_window
from lakemart.operators.joins import JoinSide
from lakemart.operators.merge import DEFAULT_BUCKETS, BucketedTable, merge_copy_on_write
from lakemart.operators.ordered import OrderedGroups
from lakemart.runtime import run_concurrently, checkpoint_dataframe
from lakemart.schemas import Layout
from lakemart.sources.state import ChangeLog, KeyedState, get_weeks_in_range
from lakemart.sources.tables import Table
from lakemart.streaming.job import FeedJob
from lakemart.streaming.ratings import RATING_LOG

_SPAN_COLUMNS = {
    "tconst": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "change_count": "bigint",
    "min_rating": "float",
    "max_rating": "float",
}
RATING_BURSTS = Layout("rating_bursts", {**_SPAN_COLUMNS, "batch_id": "bigint"})

RATING_SWINGS = Layout(
    "rating_swings",
    {
        "update_id": "bigint",
        "tconst": "string",
        "changed_at": "timestamp",
        "average_rating": "float",
        "previous_rating": "float",
        "previous_changed_at": "timestamp",
        "week": "date",
    },
    partition_by=("week",),
)
_RATING_EVENT_TYPE = (
    "struct<changed_at: timestamp, update_id: bigint, average_rating: float>"
)
_TRANSITION_LOG = Layout(
    "steps",
    {"tconst": "string", "reading": _RATING_EVENT_TYPE, "previous": _RATING_EVENT_TYPE},
    sort_by=("tconst",),
)
_LATEST_RATING_STATE = Layout(
    "newest", {"tconst": "string", "reading": _RATING_EVENT_TYPE}
)


class RatingBursts(FeedJob):
    """Maintains bursts: runs of at least ``min_changes`` changes to a title, each within ``gap`` of the previous one.

    Shorter runs are not stored. Their duration is bounded, so any that a new change could extend
    are rebuilt from the change log around its event time.
    """

    name = RATING_BURSTS.name

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        gap: timedelta = timedelta(minutes=30),
        min_changes: int = 5,
        buckets: int = DEFAULT_BUCKETS,
    ):
        super().__init__(spark, output_dir)
        self.gap, self.min_changes = gap, min_changes
        self.table = BucketedTable(
            spark, output_dir, RATING_BURSTS, "tconst", buckets
        ).create()
        self._log = ChangeLog(spark, self.state_dir, RATING_LOG)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        search_margin = self.gap * (self.min_changes - 1)
        weeks = get_weeks_in_range(
            batch_df, "changed_at", back=search_margin, ahead=search_margin
        )
        new_changes_df = self._log.append_unseen(
            batch_id, clean_rating_changes(batch_df), weeks
        )
        stored_df = self.table.read()
        # On replay, skip titles whose bursts already include this batch.
        titles_df = (
            new_changes_df.select("tconst")
            .distinct()
            .join(stored_df.filter(f"batch_id >= {batch_id}"), "tconst", "left_anti")
        )

        logged_spans_df = self._slots(self._log.before(batch_id, weeks), "earlier")
        spans_df = stored_df.select(*_SPAN_COLUMNS, F.lit("burst").alias("kind")).union(
            logged_spans_df
        )
        spans_df = JoinSide(titles_df).join_to(
            spans_df.union(self._slots(new_changes_df, "unseen")), "tconst", "left_semi"
        )
        burst_end = F.max(F.expr("CASE WHEN kind = 'burst' THEN ended_at END")).over(
            span_window(["tconst"])
        )
        deduplicated_df = spans_df.withColumn("burst_end", burst_end).filter(
            "kind != 'earlier' OR burst_end IS NULL OR burst_end < started_at"
        )
        runs_df = _merge_spans(
            assign_run_ids(deduplicated_df, ["tconst"], self.gap), "run"
        )
        bursts_df = runs_df.filter(
            F.col("change_count") >= self.min_changes
        ).withColumn("batch_id", F.lit(batch_id))

        # Bursts only grow, so every title with stored bursts to replace also appears in bursts_df.
        bursts_df = checkpoint_dataframe(bursts_df)
        self.table.merge(bursts_df.select("tconst").distinct(), bursts_df)

    def result(self) -> DataFrame:
        return self.table.read().select(*_SPAN_COLUMNS)

    def _slots(self, changes_df: DataFrame, kind: str) -> DataFrame:
        """Pre-aggregate changes into time buckets of length ``gap`` to reduce the row count for hot titles.

        This is safe because a title's changes within one bucket always belong to the same run.
        """
        point_spans_df = changes_df.selectExpr(
            "tconst",
            "changed_at",
            "changed_at",
            "1L",
            "average_rating",
            "average_rating",
        )
        bucketed_df = point_spans_df.toDF(*_SPAN_COLUMNS).withColumn(
            "slot", time_bucket("started_at", self.gap)
        )
        return _merge_spans(bucketed_df, "slot").withColumn("kind", F.lit(kind))


def _merge_spans(spans_df: DataFrame, group_column: str) -> DataFrame:
    merged_df = spans_df.groupBy("tconst", group_column).agg(
        F.min("started_at"),
        F.max("ended_at"),
        F.sum("change_count"),
        F.min("min_rating"),
        F.max("max_rating"),
    )
    return merged_df.drop(group_column).toDF(*_SPAN_COLUMNS)


class RatingSwings(FeedJob):
    """Maintains an alert for each change that moves a title's rating by more than ``min_swing``.

    A late change can raise its own alert and update or retract the alert for the next change. Each
    logged event includes its predecessor, so a title's log is read only from the week of its earliest
    new change onward. If there are no entries in that range, its latest known event is used.
    """

    name = RATING_SWINGS.name

    def __init__(self, spark: SparkSession, output_dir: str, min_swing: float = 0.45):
        super().__init__(spark, output_dir)
        self.min_swing = min_swing
        self.table = Table(spark, output_dir, RATING_SWINGS).create()
        self._log = ChangeLog(spark, self.state_dir, _TRANSITION_LOG)
        self._newest = KeyedState(spark, self.state_dir, _LATEST_RATING_STATE, "tconst")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        transitions_df = checkpoint_dataframe(self._steps(batch_df, batch_id))
        flattened_df = transitions_df.selectExpr("*", "reading.*")
        flagged_df = flattened_df.withColumns(
            {
                "previous_rating": F.col("previous.average_rating"),
                "previous_changed_at": F.col("previous.changed_at"),
                "week": utc_week("changed_at"),
                "swings": F.expr(
                    "abs(double(average_rating) - double(previous.average_rating))"
                )
                > self.min_swing,
            }
        )
        affected_df = flagged_df.filter("swings OR NOT unseen")
        alerts_df = flagged_df.filter("swings")
        run_concurrently(
            self.spark,
            lambda: self._log.append(batch_id, flattened_df),
            lambda: self._newest.update(
                batch_id, transitions_df.filter("unseen AND is_newest")
            ),
            lambda: merge_copy_on_write(
                self.table, "update_id", affected_df, alerts_df
            ),
        )

    def result(self) -> DataFrame:
        return self.table.read().drop("week")

    def _steps(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's new rating events and their immediate successors, each paired with its predecessor."""
        changes_df = clean_rating_changes(batch_df)
        event = F.struct(*CHANGE_ORDER, "average_rating").alias("reading")
        batch_events_df = changes_df.filter(not_null("average_rating")).select(
            "tconst", event
        )

        titles = JoinSide(
            changes_df.groupBy("tconst").agg(
                F.min(utc_week("changed_at")).alias("since")
            )
        )
        recent_df = self._logged_since(titles, batch_id)
        known_events_df = recent_df.selectExpr(
            "tconst", "explode(array(reading, previous)) AS reading"
        ).filter(not_null("reading"))
        known_events_df = known_events_df.union(self._newest.before(batch_id, titles))

        events_df = batch_events_df.withColumn("unseen", F.lit(True)).union(
            known_events_df.withColumn("unseen", F.lit(False))
        )
        deduplicated_df = events_df.groupBy("tconst", "reading").agg(
            F.bool_and("unseen").alias("unseen")
        )
        keys_df = changes_df.select("tconst").union(recent_df.select("tconst"))
        ordered_events = OrderedGroups.of(
            deduplicated_df, ["tconst"], ["reading"], keys_from=keys_df
        ).with_nearby(
            1,
            lambda window: {
                "previous": F.lag("reading").over(window),
                "follows_unseen": F.lag("unseen").over(window),
                "is_newest": F.lead("unseen").over(window).isNull(),
            },
        )
        return ordered_events.rows().filter("unseen OR follows_unseen")

    def _logged_since(self, titles: JoinSide, batch_id: int) -> DataFrame:
        """Read each title's logged transitions from its ``since`` week onward.

        Older weeks are searched only for titles with late changes.
        """
        start_weeks = sorted(
            week for (week,) in titles.rows.select("since").distinct().collect()
        )
        transitions_df = self._log.before(batch_id, set())
        logged_weeks = self._log.weeks()
        for start, end in pairwise([*start_weeks, date.max]):
            if weeks := {week for week in logged_weeks if start <= week < end}:
                lookup_keys = JoinSide(titles.rows.filter(F.col("since") <= start))
                logged_df = self._log.before(batch_id, weeks)
                transitions_df = transitions_df.unionByName(
                    lookup_keys.join_to_skewed(
                        lookup_keys.narrow(logged_df, "tconst"),
                        "tconst",
                        ["reading"],
                        "left_semi",
                    )
                )
        return transitions_df
