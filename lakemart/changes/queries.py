"""Change feed jobs, each reading its inputs from a directory of Parquet files."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.changes import activity, campaigns, history, refresh, upserts
from lakemart.changes.feeds import read_rating_changes, read_title_changes
from lakemart.changes.rollup import IncrementalRollup, apply_by_month
from lakemart.plans import serving
from lakemart.plans.dump import Dump
from lakemart.plans.lake import Lake
from lakemart.plans.publish import store_reports
from lakemart.plans.queries import FEATURED_SERIES
from lakemart.plans.scratch import (
    create_lake_with_episodes,
    create_lake_with_titles,
    create_scratch_lake,
    create_scratch_store,
    create_store_with_titles,
)
from lakemart.runtime import run_concurrently, create_scratch_dir, checkpoint_dataframe
from lakemart.schemas import FEEDS, RATING_UPDATES, TITLE_UPDATES
from lakemart.sources.tables import Table, read_input
from lakemart.streaming.serving import TitleUpserts

# Arrival times at which the second and third refresh batches start.
BATCH_STARTS = (datetime(2025, 3, 1, tzinfo=UTC), datetime(2025, 4, 1, tzinfo=UTC))

# (genre, min_rating, min_votes) for three searches of increasing selectivity.
Search = tuple[str, float, int]
SEARCHES = (("Drama", 7, 100), ("Western", 6, 1000), ("Thriller", 8, 100_000))


def upsert_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge title inserts, updates and deletes into the lake and return its titles."""
    dump = Dump.from_tables(spark, data_dir)
    lake = create_lake_with_titles(spark, dump)
    upserts.upsert_titles(
        lake, read_input(spark, data_dir, TITLE_UPDATES), dump.ratings
    )
    return lake.titles.fold().read()


def upsert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest ratings into the lake and return each title's rating and rating timestamp."""
    lake = create_lake_with_titles(spark, Dump.from_tables(spark, data_dir))
    upserts.upsert_ratings(lake, read_input(spark, data_dir, RATING_UPDATES))
    titles = lake.titles.fold().read_stored()
    return titles.select(
        "tconst",
        "title_type",
        "decade",
        "average_rating",
        "num_votes",
        "has_rating",
        "rated_at",
    )


def upsert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all three feeds into the lake's episodes table and return its rows."""
    dump = Dump.from_tables(spark, data_dir)
    lake = create_lake_with_episodes(spark, dump)
    feeds = [read_input(spark, data_dir, feed) for feed in FEEDS]
    upserts.upsert_episodes(
        lake,
        dump.titles_with("primary_title", "start_year", "decade"),
        dump.ratings,
        *feeds,
    )
    return lake.episodes.fold().read()


def refresh_published_catalog(
    spark: SparkSession, data_dir: str, series_id: str = FEATURED_SERIES
) -> DataFrame:
    """Apply three batches of changes and return the serving table and report totals after each one."""
    dump = Dump.from_tables(spark, data_dir)
    lake = create_scratch_lake(spark)
    store = create_scratch_store(spark)
    report_dir = create_scratch_dir(spark, "reports")
    feeds = [read_input(spark, data_dir, feed) for feed in FEEDS]
    lake.write(dump)
    serving.build_marts(spark, lake.folder, store.folder)
    store_reports(store, report_dir, series_id)

    totals = []
    batch_no_col = 1 + sum(
        (F.col("received_at") >= start).cast("int") for start in BATCH_STARTS
    )
    for batch_no in range(1, len(BATCH_STARTS) + 2):
        refresh.refresh(
            lake,
            store,
            report_dir,
            series_id,
            dump,
            [feed.filter(batch_no_col == batch_no) for feed in feeds],
        )
        totals.append(
            checkpoint_dataframe(
                refresh.summarize_stored_tables(store, report_dir).select(
                    F.lit(batch_no).alias("batch_no"), "*"
                )
            )
        )
    return reduce(DataFrame.union, totals)


def sync_serving_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving store's totals after each of four loads.

    The sources are the first lake, the second lake, the first with the feeds merged in, and the second truncated.
    """
    dump = Dump.from_tables(spark, data_dir)
    line_dump = Dump.from_line_table(spark, data_dir)
    first_lake = create_scratch_lake(spark)
    second_lake = create_scratch_lake(spark)
    store = create_scratch_store(spark)
    totals = []

    def load_and_record_totals(lake: Lake) -> None:
        serving.build_marts(spark, lake.folder, store.folder)
        totals.append(
            checkpoint_dataframe(
                store.totals().select(F.lit(len(totals) + 1).alias("load_no"), "*")
            )
        )

    run_concurrently(
        spark, partial(first_lake.write, dump), partial(second_lake.write, line_dump)
    )
    load_and_record_totals(first_lake)
    load_and_record_totals(second_lake)
    upserts.upsert_titles(
        first_lake, read_input(spark, data_dir, TITLE_UPDATES), dump.ratings
    )
    upserts.upsert_episodes(
        first_lake,
        first_lake.titles.read(),
        dump.ratings,
        *(read_input(spark, data_dir, feed) for feed in FEEDS),
    )
    load_and_record_totals(first_lake)
    for table in (second_lake.titles, second_lake.episodes):
        table.clear()
    load_and_record_totals(second_lake)
    return reduce(DataFrame.union, totals)


def maintain_search_summaries(
    spark: SparkSession, data_dir: str, searches: Sequence[Search] = SEARCHES
) -> DataFrame:
    """Return match and partition pruning metrics for each search after a load, a merge and an append."""
    dump = Dump.from_tables(spark, data_dir)
    results = []
    store = create_store_with_titles(spark, dump)

    def run_searches() -> None:
        metrics = reduce(
            DataFrame.union,
            run_concurrently(
                spark, *(partial(store.search_costs, *search) for search in searches)
            ),
        )
        results.append(
            checkpoint_dataframe(
                metrics.select(F.lit(len(results) + 1).alias("stage_no"), "*")
            )
        )

    store.refresh_statistics()
    run_searches()
    TitleUpserts(spark, store.folder, dump.ratings).apply(
        read_input(spark, data_dir, TITLE_UPDATES), batch_id=0
    )
    store.fold()
    run_searches()
    store.append_titles(
        create_lake_with_titles(spark, Dump.from_line_table(spark, data_dir))
    )
    run_searches()
    return reduce(DataFrame.union, results)


def incremental_genre_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre rollup after each monthly batch of title and rating changes."""
    dump = Dump.from_tables(spark, data_dir)
    rollup = IncrementalRollup(spark, create_scratch_dir(spark, "rollup"))
    rollup.start(dump.titles, dump.ratings)
    return apply_by_month(
        rollup,
        *(
            read_input(spark, data_dir, feed)
            for feed in (TITLE_UPDATES, RATING_UPDATES)
        ),
    )


def catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net difference between the titles in the dump and the titles after all changes."""
    return history.catalog_diff(
        Dump.from_tables(spark, data_dir).titles, read_title_changes(spark, data_dir)
    )


def title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each title with its validity interval (SCD Type 2)."""
    table = Table(spark, create_scratch_dir(spark, "history"), history.TITLE_HISTORY)
    table.replace(
        history.title_history(
            Dump.from_tables(spark, data_dir).titles,
            read_title_changes(spark, data_dir),
        )
    )
    return table.read()


def month_end_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return month-end snapshots of the ratings table."""
    table = Table(
        spark, create_scratch_dir(spark, "snapshots"), history.MONTH_END_RATINGS
    )
    ratings = Dump.from_tables(spark, data_dir).ratings
    table.replace(
        history.month_end_ratings(ratings, read_rating_changes(spark, data_dir))
    )
    return table.read()


def ratings_with_title_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating change with its title's name, type, decade and genres as of that change."""
    titles = Dump.from_tables(spark, data_dir).titles
    return history.with_title_version(
        read_rating_changes(spark, data_dir),
        titles,
        read_title_changes(spark, data_dir),
    )


def weekly_vote_gainers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by votes gained for each week."""
    dump = Dump.from_tables(spark, data_dir)
    changes = read_rating_changes(spark, data_dir)
    return activity.weekly_vote_gainers(
        changes, dump.ratings, dump.titles_with("primary_title")
    )


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics on late, duplicate and out-of-order changes per feed and day."""
    return activity.feed_lateness(
        {feed.name: read_input(spark, data_dir, feed) for feed in FEEDS}
    )


def detect_vote_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the titles and periods in which a spike of one-sided votes shifted the rating."""
    dump = Dump.from_tables(spark, data_dir)
    changes = read_rating_changes(spark, data_dir)
    return campaigns.vote_campaigns(
        changes, dump.ratings, dump.titles_with("primary_title")
    )


def campaign_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rating of each title that had a vote campaign, with and without the campaign votes."""
    dump = Dump.from_tables(spark, data_dir)
    changes = read_rating_changes(spark, data_dir)
    detected_campaigns = campaigns.vote_campaigns(
        changes, dump.ratings, dump.titles_with("primary_title")
    )
    return campaigns.remove_campaign_votes(detected_campaigns, changes)
