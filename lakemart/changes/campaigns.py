"""Detect vote campaigns: periods in which coordinated, biased voting shifted a title's rating.

The feed has no individual votes, but the mean of the votes cast between two rating updates is the
change in ``rating * votes`` divided by the change in ``votes``. A campaign is a short period in which
that mean is biased toward one end of the scale, beyond sampling noise and one-decimal rounding error,
while the vote rate is far above the title's baseline. Both signals are needed: a premiere has the
volume without the bias, and a rating correction has the bias without the volume.

Updates are bucketed into fixed time slots, and each slot's vote rate is compared with the baseline. Nearby
high-rate slots are sessionized, so detection also works for titles with no gaps between updates.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.changes.feeds import get_latest_changes
from lakemart.functions.buckets import clamp
from lakemart.functions.dates import to_microseconds, time_bucket
from lakemart.functions.measures import row_count
from lakemart.operators.intervals import assign_run_ids
from lakemart.plans.enrich import alias_for_join, with_primary_title
from lakemart.schemas import RATING_SCALE

# Published ratings are rounded to one decimal, and individual votes have a standard deviation of about 2.
_RATING_ERROR = 0.05
_VOTE_SPREAD = 2.0


@dataclass(frozen=True)
class CampaignThresholds:
    """Thresholds for flagging a session as a vote campaign.

    Attributes:
        slot: Width of the time bucket used to measure the vote rate.
        pause: Maximum gap between high-rate slots in the same session.
        min_votes: Minimum number of votes added.
        min_shift: Minimum absolute change in rating.
        min_lean: Minimum bias of the added votes' mean, as a fraction of the distance from old rating to scale limit.
        min_z_score: Minimum distance between that mean and the old rating, in standard errors.
        min_surge: Minimum ratio of a slot's vote rate to the title's baseline rate outside that slot.
    """

    slot: timedelta = timedelta(minutes=15)
    pause: timedelta = timedelta(hours=3)
    min_votes: int = 20
    min_shift: float = 0.25
    min_lean: float = 0.5
    min_z_score: float = 4.0
    min_surge: float = 10.0


def vote_campaigns(
    changes: DataFrame,
    ratings: DataFrame,
    titles: DataFrame,
    thresholds: CampaignThresholds = CampaignThresholds(),
) -> DataFrame:
    """Return one row per title and detected vote campaign.

    Charts can show ``rating_before`` instead of the manipulated rating, or adjust a later rating by
    subtracting ``votes_added`` votes with a mean of ``added_mean``.
    """
    surges_df = _slots(changes, ratings, thresholds).filter(
        F.col("surge") >= thresholds.min_surge
    )
    candidates_df = _sessionize_slots(surges_df, thresholds.pause).filter(
        F.col("votes_added") >= max(thresholds.min_votes, 1)
    )
    flagged_df = _with_vote_bias(candidates_df).filter(
        F.col("is_possible")
        & (F.abs("rating_shift") >= thresholds.min_shift)
        & (F.col("lean") >= thresholds.min_lean)
        & (F.col("z_score") >= thresholds.min_z_score)
    )
    return with_primary_title(flagged_df, titles).selectExpr(
        "tconst",
        "primary_title",
        "started_at",
        "ended_at",
        "CASE WHEN rating_shift > 0 THEN 'up' ELSE 'down' END AS direction",
        "votes_before",
        "votes_added",
        "rating_before",
        "average_rating AS rating_after",
        "added_mean",
        "lean",
        "z_score",
        "surge",
    )


def remove_campaign_votes(campaigns: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the latest rating and vote count for each title in ``campaigns``, with and without campaign votes.

    If no votes remain, the adjusted rating falls back to the rating before the first campaign.
    """
    totals_df = campaigns.groupBy("tconst", "primary_title").agg(
        row_count().alias("campaign_count"),
        F.sum("votes_added").alias("campaign_votes"),
        F.sum(F.col("votes_added") * F.col("added_mean")).alias("campaign_points"),
        F.min_by("rating_before", "started_at").alias("first_rating"),
    )
    current_df = totals_df.join(
        get_latest_changes(changes.filter(_is_valid_rating()), "tconst"), "tconst"
    )
    organic_votes = F.greatest(F.col("num_votes") - F.col("campaign_votes"), F.lit(0))
    organic_points = F.col("average_rating").cast("double") * F.col(
        "num_votes"
    ) - F.col("campaign_points")
    organic_mean = clamp(F.try_divide(organic_points, organic_votes), RATING_SCALE)
    return current_df.select(
        *(
            "tconst",
            "primary_title",
            "campaign_count",
            "campaign_votes",
            "average_rating",
            "num_votes",
        ),
        F.when(organic_votes > 0, organic_mean)
        .otherwise(F.col("first_rating"))
        .alias("adjusted_rating"),
        organic_votes.alias("adjusted_votes"),
    )


def _is_valid_rating() -> Column:
    return F.col("average_rating").between(*RATING_SCALE) & (F.col("num_votes") > 0)


def _slots(
    changes: DataFrame, ratings: DataFrame, thresholds: CampaignThresholds
) -> DataFrame:
    """Bucket updates by title and time slot, returning each slot's latest values, prior values and ``surge``."""
    updates_df = changes.filter(_is_valid_rating()).withColumn(
        "slot", time_bucket("changed_at", thresholds.slot)
    )
    slots_df = get_latest_changes(
        updates_df,
        "tconst",
        "slot",
        started_at=F.min("changed_at"),
        ended_at=F.max("changed_at"),
    )
    snapshot_df = alias_for_join(
        ratings.filter(_is_valid_rating()),
        "tconst",
        rating_before="average_rating",
        votes_before="num_votes",
    )
    slot_window = Window.partitionBy("tconst").orderBy("slot")
    # Vote timing is unknown after a long gap between updates, so cap the elapsed time at the session gap.
    elapsed_micros = F.unix_micros("ended_at") - F.unix_micros(
        F.lag("ended_at").over(slot_window)
    )
    lag_cols = {
        "rating_before": F.coalesce(
            F.lag("average_rating").over(slot_window), "rating_before"
        ),
        "votes_before": F.coalesce(
            F.lag("num_votes").over(slot_window), "votes_before"
        ),
        "length": F.greatest(
            F.least(elapsed_micros, F.lit(to_microseconds(thresholds.pause))),
            F.lit(to_microseconds(thresholds.slot)),
        ),
    }
    feed_span = changes.select(
        F.unix_micros(F.max("changed_at")) - F.unix_micros(F.min("changed_at"))
    ).scalar()
    votes_gained = F.greatest(F.col("num_votes") - F.col("votes_before"), F.lit(0))
    baseline_votes = (
        F.sum(votes_gained).over(Window.partitionBy("tconst")) - votes_gained
    )
    baseline_rate = (baseline_votes + 1) / F.greatest(
        feed_span - F.col("length"), F.lit(to_microseconds(thresholds.pause))
    )
    lagged_df = slots_df.join(snapshot_df, "tconst", "left").withColumns(lag_cols)
    return lagged_df.withColumn("surge", votes_gained / F.col("length") / baseline_rate)


def _sessionize_slots(slots: DataFrame, max_gap: timedelta) -> DataFrame:
    """Group slots into sessions, returning each session's latest values, prior values and peak ``surge``."""
    sessions = assign_run_ids(slots, ["tconst"], max_gap).groupBy("tconst", "run")
    return sessions.agg(
        F.min("started_at").alias("started_at"),
        *(F.max(name).alias(name) for name in ("ended_at", "surge")),
        *(
            F.min_by(name, "slot").alias(name)
            for name in ("rating_before", "votes_before")
        ),
        *(
            F.max_by(name, "slot").alias(name)
            for name in ("average_rating", "num_votes")
        ),
    ).withColumn("votes_added", F.col("num_votes") - F.col("votes_before"))


def _with_vote_bias(sessions: DataFrame) -> DataFrame:
    min_rating, max_rating = RATING_SCALE
    rating_before = F.col("rating_before").cast("double")
    votes_added = F.col("votes_added")
    shift = F.col("average_rating").cast("double") - rating_before
    total_to_added_ratio = F.col("num_votes") / votes_added
    added_mean = clamp(rating_before + shift * total_to_added_ratio, RATING_SCALE)
    deviation = F.abs(added_mean - rating_before)
    min_implied_deviation = (F.abs(shift) - 2 * _RATING_ERROR) * total_to_added_ratio
    return sessions.withColumns(
        {
            "rating_shift": shift,
            "added_mean": added_mean,
            "lean": F.try_divide(
                deviation,
                F.when(shift > 0, max_rating - rating_before).otherwise(
                    rating_before - min_rating
                ),
            ),
            "z_score": F.least(deviation, min_implied_deviation)
            * F.sqrt(votes_added)
            / _VOTE_SPREAD,
            # A shift that valid votes could not have caused indicates bad data or a correction.
            "is_possible": min_implied_deviation <= max_rating - min_rating,
        }
    )
