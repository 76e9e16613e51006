"""Incremental refresh: propagate a batch of changes to the lake, serving store, rollup and reports."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.changes import upserts
from lakemart.changes.feeds import (
    CHANGE_ORDER,
    get_latest_changes,
    clean_rating_changes,
)
from lakemart.functions.measures import row_count, total
from lakemart.operators.bitmaps import prefilter_by_keys
from lakemart.operators.joins import JoinSide
from lakemart.operators.merge import KeyedTable
from lakemart.plans.dump import Dump
from lakemart.plans.lake import Lake
from lakemart.plans.publish import REPORTS, get_report_table, store_reports
from lakemart.plans.serving import ServingStore
from lakemart.runtime import run_concurrently, checkpoint_dataframe
from lakemart.schemas import FEEDS
from lakemart.sources.tables import Table, read_input


def upsert_lake(
    spark: SparkSession, raw_dir: str, feed_dir: str, lake_dir: str
) -> dict[str, int]:
    """Merge a batch of the three feeds into a lake built from ``raw_dir``; return the row count written per merge."""
    return merge_batch(
        Lake(spark, lake_dir),
        Dump.from_files(spark, raw_dir),
        _read_feeds(spark, feed_dir),
    )


def refresh_catalog(
    spark: SparkSession,
    raw_dir: str,
    feed_dir: str,
    lake_dir: str,
    serving_dir: str,
    report_dir: str,
    series_id: str,
) -> dict[str, int]:
    """Refresh a published catalog and its reports from a batch of the three feeds; return the report row counts."""
    dump = Dump.from_files(spark, raw_dir)
    batch = _read_feeds(spark, feed_dir)
    return refresh(
        Lake(spark, lake_dir),
        ServingStore(spark, serving_dir),
        report_dir,
        series_id,
        dump,
        batch,
    )


def refresh(
    lake: Lake,
    store: ServingStore,
    report_dir: str,
    series_id: str,
    dump: Dump,
    batch: Sequence[DataFrame],
) -> dict[str, int]:
    """Run :func:`merge_batch`, then propagate the changes to the serving store, its rollup and the reports."""
    merge_batch(lake, dump, batch)
    run_concurrently(
        lake.spark,
        partial(store.titles.follow, lake.titles),
        partial(store.episodes.follow, lake.episodes),
    )
    store.refresh_summaries()
    return store_reports(store, report_dir, series_id)


def merge_batch(lake: Lake, dump: Dump, batch: Sequence[DataFrame]) -> dict[str, int]:
    """Merge raw rows of the title, episode and rating feeds into both tables of a lake built from ``dump``.

    The merge is idempotent and accepts out-of-order batches. To recover an interrupted batch, merge it again.
    Only the ratings are read from the dump, and only for the first batch.
    """
    lake.start_following(dump)
    titles, episodes, ratings = run_concurrently(
        lake.spark,
        *(
            partial(_filter_latest_changes, lake.versions[feed.name], df)
            for feed, df in zip(FEEDS, batch)
        )
    )
    new_ratings = clean_rating_changes(ratings)
    lake.ratings.merge(new_ratings.select("tconst"), new_ratings)
    return {
        "titles": upserts.upsert_titles(lake, titles, lake.ratings.read()),
        "ratings": upserts.upsert_ratings(lake, ratings),
        "episodes": upserts.upsert_episodes(
            lake, lake.titles.read(), lake.ratings.read(), titles, episodes, ratings
        ),
    }


def summarize_stored_tables(store: ServingStore, report_dir: str) -> DataFrame:
    """Return the row count, mean rating and total votes of the three serving tables and each stored report."""

    def summarize_table(table: Table) -> DataFrame:
        rating_col = next(
            name
            for name in table.layout.columns
            if name.startswith(("average_", "avg_"))
        )
        votes_col = next(
            (F.col(name) for name in table.layout.columns if name.endswith("_votes")),
            F.lit(0),
        )
        return table.read().select(
            F.lit(table.layout.name), row_count(), F.avg(rating_col), total(votes_col)
        )

    tables = [
        store.titles,
        store.episodes,
        store.rollup,
        *(get_report_table(store.spark, report_dir, name) for name in REPORTS),
    ]
    return reduce(DataFrame.union, map(summarize_table, tables)).toDF(
        "table_name", "row_count", "mean_rating", "total_votes"
    )


def _filter_latest_changes(versions: KeyedTable, feed: DataFrame) -> DataFrame:
    """Return the latest change per key, dropping stale changes, and record its version in ``versions``.

    A change equal to the stored version is kept so that a replayed batch is applied in full.
    """
    version = F.struct(*CHANGE_ORDER)
    latest_changes = JoinSide(
        get_latest_changes(feed.filter("tconst IS NOT NULL"), "tconst")
    )
    (stored_versions,) = prefilter_by_keys(
        latest_changes,
        "tconst",
        versions.read().select("tconst", version.alias("known")),
    )
    accepted_changes = checkpoint_dataframe(
        latest_changes.rows.join(stored_versions, "tconst", "left").filter(
            F.isnull("known") | (version >= F.col("known"))
        )
    )
    versions.merge(accepted_changes.select("tconst"), accepted_changes)
    return accepted_changes.select(*feed.columns)


def _read_feeds(spark: SparkSession, feed_dir: str) -> list[DataFrame]:
    return [read_input(spark, feed_dir, feed) for feed in FEEDS]
