"""Tests for incrementally refreshing a published catalog from batches of changes."""

import pyarrow.parquet as pq
import pytest

from lakemart.changes import refresh, upserts
from lakemart.operators.merge import KeyedTable
from lakemart.plans.dump import Dump
from lakemart.plans.lake import Lake
from lakemart.plans.loading import ServingTable
from lakemart.plans.publish import get_report_table
from lakemart.plans.serving import ServingStore, build_marts
from lakemart.schemas import FEEDS, RATING_UPDATES
from lakemart.sources.tables import read_input
from lakemart.streaming.ratings import LatestRatings
from tests.rows import (
    make_update,
    make_deletion,
    make_dump,
    episode,
    rating,
    make_rating_update,
    title,
)
from tests.support import assert_same_rows, make_timestamp, list_data_files, create_df


def test_handles_late_replayed_and_interrupted_batches_then_full_reload(
    spark, tmp_path, monkeypatch
):
    dump = make_dump(
        spark,
        [title("s1"), title("m1")],
        [rating("m1"), rating("m2", "6")],
        [episode("e1")],
    )
    lake = Lake(spark, str(tmp_path / "lake"))
    store = ServingStore(spark, str(tmp_path / "serving"))

    def publish_dump() -> None:
        lake.titles.clear()
        lake.write(dump)
        build_marts(spark, lake.folder, store.folder)

    def apply_batch(*batch: list) -> None:
        feeds = [create_df(spark, feed.ddl, rows) for feed, rows in zip(FEEDS, batch)]
        refresh.refresh(lake, store, str(tmp_path), "s1", dump, feeds)

    def simulate_crash(table: ServingTable, source: KeyedTable) -> None:
        raise OSError("stopped")

    publish_dump()
    title_changes = [
        make_deletion(1, "m1", make_timestamp(10)),
        make_update(2, title("s1", year="2011"), make_timestamp(10)),
    ]
    first_batch = (
        title_changes,
        [make_update(1, episode("e2"), make_timestamp(10))],
        [make_rating_update(1, "e2", "9", make_timestamp(10))],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(ServingTable, "follow", simulate_crash)
        apply_batch(*first_batch)
    apply_batch(*first_batch)
    late_updates = [
        make_update(i, title(tconst), make_timestamp())
        for i, tconst in enumerate(["m1", "m2", "e2"], 3)
    ]
    apply_batch(
        late_updates,
        [make_update(2, episode("e2", None), make_timestamp())],
        [make_rating_update(2, "e2", "1", make_timestamp())],
    )

    columns = "tconst", "decade", "average_rating"
    assert_same_rows(
        store.titles.read().select(*columns),
        [("s1", 2010, None), ("m2", 1990, 6.0), ("e2", 1990, 9.0)],
    )
    episodes_df = store.episodes.read().select(
        "episode_tconst", "episode_title", "decade"
    )
    assert_same_rows(episodes_df, [("e1", None, 2010), ("e2", "A Title", 2010)])
    assert_same_rows(
        get_report_table(spark, str(tmp_path), "season_trend").read(), [(1, 9.0, 2)]
    )
    assert_same_rows(store.rollup.read(), [("Drama", 1990, 2, 7.5, 2000)])

    publish_dump()
    assert_same_rows(
        store.titles.read().select(*columns), [("s1", 1990, None), ("m1", 1990, 7.5)]
    )


def test_small_batch_has_bounded_write_amplification(spark, sample_dir, tmp_path):
    feed_df = read_input(spark, sample_dir, RATING_UPDATES)
    latest_df = spark.createDataFrame(
        feed_df.orderBy(feed_df.received_at.desc()).limit(20).toArrow()
    )
    lake = Lake(spark, str(tmp_path))
    live_ratings = LatestRatings(spark, str(tmp_path))
    row_count = lake.titles.replace(Dump.from_tables(spark, sample_dir).wide_titles)
    live_ratings.apply(feed_df.subtract(latest_df), 0)
    live_ratings.table.fold()

    files_before = list_data_files(tmp_path)
    assert upserts.upsert_ratings(lake, latest_df) > 0
    live_ratings.apply(latest_df, 1)
    assert files_before < list_data_files(tmp_path)
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(tmp_path) - files_before
        )
        <= 5 * 20
        < row_count / 50
    )
