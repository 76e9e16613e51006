"""Tests for range partitioning of episodes and the series-to-file index."""

from itertools import chain

import pyarrow.parquet as pq
import pytest

from lakemart.plans.lake import Lake
from lakemart.plans.serving import ServingStore
from lakemart.schemas import LAKE_EPISODES
from lakemart.sources.tables import Table
from tests.rows import make_dump, episode, title
from tests.support import assert_same_rows, list_data_files, collect_tuples

TASKS, DECADES, EPISODE_COUNT = 32, 4, 9000


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> Lake:
    """Write episodes with many tasks to simulate a large table. Series s000 is skewed, with a third of the rows."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", str(TASKS))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    titles = [title(f"s{i:03}", year=str(1980 + i % DECADES * 10)) for i in range(301)]
    parent_ids = (i % 301 if i % 3 else 0 for i in range(EPISODE_COUNT))
    episodes = [
        episode(f"e{i}", f"s{parent_id:03}") for i, parent_id in enumerate(parent_ids)
    ]
    lake = Lake(session, str(tmp_path_factory.mktemp("lake")))
    lake.episodes.replace(make_dump(session, titles, [], episodes).wide_episodes)
    return lake


@pytest.fixture
def store(lake, tmp_path) -> ServingStore:
    store = ServingStore(lake.spark, str(tmp_path))
    store.episodes.load(lake.episodes)
    return store


def read_sort_keys_by_file(table: Table) -> dict:
    """Map each data file to its rows' sort keys, with files ordered by their first row."""
    keys_by_file = {
        path: [
            (path.parent.name, *row)
            for row in collect_tuples(
                pq.ParquetFile(path).read().select(LAKE_EPISODES.sort_by)
            )
        ]
        for path in list_data_files(table.path)
    }
    return dict(sorted(keys_by_file.items(), key=lambda item: item[1]))


def test_files_hold_contiguous_key_ranges_and_skewed_series_is_split(lake, store):
    for table in (lake.episodes, store.episodes):
        file_keys = read_sort_keys_by_file(table).values()
        assert list(chain(*file_keys)) == sorted(chain(*file_keys))
        assert TASKS <= len(file_keys) < TASKS + DECADES
        assert max(map(len, file_keys)) <= 2 * EPISODE_COUNT / TASKS


def test_index_maps_series_to_files_and_lookup_skips_other_files(store):
    store.directory.arrange(12)
    keys_by_file = read_sort_keys_by_file(store.episodes)
    expected = {}
    for file_number, rows in enumerate(keys_by_file.values(), 1):
        for _, series_id, *_ in rows:
            count, first_file, _ = expected.get(series_id, (0, file_number, None))
            expected[series_id] = count + 1, first_file, file_number
    assert 12 <= len(keys_by_file) < 12 + DECADES
    assert_same_rows(
        store.directory.series.read().drop("decade"),
        [(series_id, *row) for series_id, row in expected.items()],
    )

    count, first_file, last_file = expected["s007"]
    for file_number, path in enumerate(keys_by_file, 1):
        if not first_file <= file_number <= last_file:
            path.write_bytes(b"deliberately unreadable")
    assert len(store.directory.lookup("s007").collect()) == count
    assert store.directory.lookup("nobody").collect() == []


def test_lookup_ignores_stale_index(spark, store):
    store.directory.arrange(2)
    store.episodes.append(
        make_dump(spark, episodes=[episode("pilot", "new")]).serving_episodes
    )
    assert store.directory.lookup("new").count() == 1
