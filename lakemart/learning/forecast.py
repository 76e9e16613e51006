"""Forecast vote counts from each title's historical vote rate."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions import not_null
from lakemart.functions.dates import to_microseconds
from lakemart.learning.evaluation import EvaluationResult, evaluate
from lakemart.runtime import checkpoint_dataframe

# Cap the forecast vote rate at twice the historical rate.
_MAX_VOTE_RATE_RATIO = 2.0


def forecast_votes(
    changes: DataFrame,
    horizon: timedelta = timedelta(hours=336),
    min_eval_changes: int = 20,
) -> EvaluationResult:
    """Forecast each title's final vote count from its changes up to a cutoff one ``horizon`` before the feed ends.

    Historical vote rates include spikes that rarely recur. To correct for this, the forecast is backtested
    one horizon earlier, so that its outcome is known by the cutoff. Each title's rate is then scaled by
    the backtest's median ratio of actual to historical rate for titles in the same activity bucket.
    The error is evaluated on titles with at least ``min_eval_changes`` changes, against a no-change baseline.
    """
    valid_changes = changes.filter("num_votes >= 0")
    observations = valid_changes.selectExpr(
        "tconst", "unix_micros(changed_at) AS at", "update_id", "num_votes"
    )
    start, end = observations.selectExpr(
        "coalesce(min(at), 0)", "coalesce(max(at), 0)"
    ).first()
    horizon_micros = to_microseconds(horizon)
    cutoff = end - horizon_micros

    def votes_as_of(timestamp: int) -> Column:
        return F.max(
            F.when(F.col("at") <= timestamp, F.struct("at", "update_id", "num_votes"))
        )["num_votes"]

    def features_as_of(timestamp: int) -> Column:
        """Compute a title's change count, activity bucket and votes gained per horizon as of ``timestamp``."""
        elapsed_horizons = max(timestamp - start, horizon_micros) / horizon_micros
        change_count = F.count_if(F.col("at") <= timestamp)
        votes_gained = (
            votes_as_of(timestamp)
            - F.min(F.struct("at", "update_id", "num_votes"))["num_votes"]
        )
        return F.struct(
            change_count.alias("changes"),
            F.floor(F.log2(change_count / elapsed_horizons)).alias("activity"),
            (F.greatest(votes_gained, F.lit(0)) / elapsed_horizons).alias("pace"),
        )

    titles = (
        observations.distinct()
        .groupBy("tconst")
        .agg(
            votes_as_of(cutoff - horizon_micros).alias("votes_then"),
            votes_as_of(cutoff).alias("votes_at_cutoff"),
            votes_as_of(end).alias("actual_votes"),
            features_as_of(cutoff - horizon_micros).alias("earlier"),
            features_as_of(cutoff).alias("now"),
        )
    )
    titles = checkpoint_dataframe(titles.filter(not_null("votes_at_cutoff")))

    # Safe to broadcast: at most one row per power-of-two activity bucket.
    rate_ratios = F.broadcast(_median_vote_rate_ratio(titles))
    predicted_votes = F.expr("votes_at_cutoff + now.pace * coalesce(share, 1)")
    forecast = titles.join(
        rate_ratios, F.expr("now.activity = activity"), "left"
    ).withColumn("forecast_votes", predicted_votes)

    actual = F.when(
        F.col("now.changes") >= min_eval_changes, F.col("actual_votes").cast("double")
    )
    return evaluate(
        forecast,
        ["tconst", "votes_at_cutoff", "actual_votes", "forecast_votes"],
        "Median absolute error of the vote count",
        tested=F.count(actual),
        model=F.percentile_approx(F.abs(actual - F.col("forecast_votes")), 0.5),
        baseline=F.percentile_approx(F.abs(actual - F.col("votes_at_cutoff")), 0.5),
    )


def _median_vote_rate_ratio(titles: DataFrame) -> DataFrame:
    rate_ratio = F.expr("(votes_at_cutoff - votes_then) / earlier.pace")
    # Clamp and round to two decimals so that the exact median only counts about 200 distinct values.
    rounded_ratio = F.round(
        F.greatest(F.lit(0.0), F.least(rate_ratio, F.lit(_MAX_VOTE_RATE_RATIO))), 2
    )
    return (
        titles.filter("earlier.pace > 0")
        .groupBy("earlier.activity")
        .agg(F.median(rounded_ratio).alias("share"))
    )
