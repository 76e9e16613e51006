"""Change feed activity metrics: top vote gainers and late, duplicate or out-of-order events."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.changes.feeds import CHANGE_ORDER, get_latest_changes
from lakemart.functions import not_null
from lakemart.functions.dates import to_microseconds, utc_day, utc_week
from lakemart.functions.measures import row_count
from lakemart.functions.parsing import present
from lakemart.operators.ordered import OrderedGroups
from lakemart.operators.ranking import top_n_per_group
from lakemart.plans.enrich import with_primary_title

LATENESS_THRESHOLD = timedelta(hours=1)


def weekly_vote_gainers(
    changes: DataFrame, ratings: DataFrame, titles: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the titles with the largest net vote gain in each UTC week.

    A week's deltas sum to its closing count minus the previous closing count, so only closing counts
    are needed. The baseline for a title's first week is its count in ``ratings``, or 0 if missing.
    """
    votes_df = changes.filter(not_null("num_votes")).withColumn(
        "week_start", utc_week("changed_at")
    )
    closing_df = get_latest_changes(
        votes_df.select("tconst", "week_start", *CHANGE_ORDER, "num_votes"),
        "tconst",
        "week_start",
    )
    weekly_df = closing_df.join(
        ratings.selectExpr("tconst", "num_votes AS dumped_votes"), "tconst", "left"
    )
    previous_votes = F.lag("num_votes").over(
        Window.partitionBy("tconst").orderBy("week_start")
    )
    votes_gained = F.col("num_votes").cast("bigint") - F.coalesce(
        previous_votes, "dumped_votes", F.lit(0)
    )

    gains_df = weekly_df.select(
        "week_start", "tconst", votes_gained.alias("votes_gained")
    )
    charts_df = top_n_per_group(
        gains_df,
        ["week_start"],
        [F.desc("votes_gained"), "tconst"],
        top_n,
        rank="chart_rank",
    )
    enriched_df = with_primary_title(charts_df, titles)
    return enriched_df.select(
        "week_start", "chart_rank", "tconst", "primary_title", "votes_gained"
    )


def feed_lateness(
    feeds: Mapping[str, DataFrame], lateness_threshold: timedelta = LATENESS_THRESHOLD
) -> DataFrame:
    """Report duplicate deliveries, late changes and maximum delay per raw feed and UTC event date.

    ``overtaken_count`` counts out-of-order changes: those that arrived after a later change to the same id.
    """
    # Sort by event time descending, so the running minimum arrival time covers later changes. Break ties
    # by arrival time descending, so changes with the same event time never mark each other as out of order.
    keys = ["feed", "id"]
    order_cols = ["age", "promptness", "update_id"]
    deliveries_df = reduce(
        DataFrame.union, map(_prepare_delivery_events, feeds, feeds.values())
    )
    changes_df = deliveries_df.groupBy(*keys, *order_cols).agg(
        row_count().alias("deliveries")
    )

    delay = -F.col("promptness")
    arrival_time = delay - F.col("age")
    ordered = OrderedGroups.of(changes_df, keys, order_cols, keys_from=deliveries_df)
    arrivals_df = ordered.with_running("first_arrival", F.min, arrival_time).rows()
    return arrivals_df.groupBy(
        "feed", utc_day(F.timestamp_micros(-F.col("age"))).alias("change_date")
    ).agg(
        F.sum("deliveries").alias("delivered_rows"),
        row_count().alias("change_count"),
        F.count_if(delay > to_microseconds(lateness_threshold)).alias("late_count"),
        F.count_if((F.col("id") != "") & (F.col("first_arrival") < arrival_time)).alias(
            "overtaken_count"
        ),
        (F.max(delay) / 1e6).alias("max_delay_seconds"),
    )


def _prepare_delivery_events(name: str, feed: DataFrame) -> DataFrame:
    """Negate each row's event time and delay for descending sorts, and replace missing ids with an empty string."""
    return feed.select(
        F.lit(name).alias("feed"),
        F.coalesce(present("tconst"), F.lit("")).alias("id"),
        F.expr("-unix_micros(changed_at) AS age"),
        F.expr("unix_micros(changed_at) - unix_micros(received_at) AS promptness"),
        "update_id",
    )
