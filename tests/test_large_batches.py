"""Tests that change batches too large to broadcast shuffle only a small part of the target table."""

from dataclasses import replace

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.changes import upserts
from lakemart.operators.bitmaps import Bitmap
from lakemart.operators.merge import KeyedTable
from lakemart.plans.lake import Lake
from lakemart.plans.serving import ServingStore
from lakemart.schemas import FEEDS, LAKE_EPISODES, LAKE_TITLES, Layout
from lakemart.sources.tables import Table
from tests.rows import make_rating_update
from tests.support import (
    assert_same_rows,
    make_timestamp,
    create_df,
    session_with_broadcast_threshold,
    shuffling_at_most,
)

ROWS, NAME_BYTES = 5000, 1024
ONE_THIRD_TABLE_BYTES = ROWS * NAME_BYTES // 3
# A synthetic, incompressible name, so that shuffling the rows shows up in the shuffle size.
NAME = f"array_join(transform(sequence(1, {NAME_BYTES // 128}), n -> sha2(concat(id, ' ', n), 512)), '')"
SAMPLE_LAYOUT = Layout(
    "things",
    {"id": "int", "era": "int", "name": "string"},
    partition_by=("era",),
    sort_by=("id",),
)


@pytest.fixture(scope="module")
def session(spark) -> SparkSession:
    return session_with_broadcast_threshold(spark, broadcast_bytes=10_000)


def create_wide_df(
    spark: SparkSession, layout: Layout, **column_exprs: str
) -> DataFrame:
    columns = (
        f"CAST({column_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in layout.columns.items()
    )
    return spark.range(ROWS, numPartitions=2).selectExpr(*columns)


def create_sample_df(spark: SparkSession, era: int, every: int = 1) -> DataFrame:
    """Create rows whose ids are multiples of ``every``, always including one row with a null id."""
    return create_wide_df(
        spark, SAMPLE_LAYOUT, id="nullif(id, 0)", era=str(era), name=NAME
    ).filter(f"nvl(id, 0) % {every} = 0")


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_bitmap_membership_is_exact_per_group(spark, broadcast_bytes):
    session = session_with_broadcast_threshold(spark, broadcast_bytes)
    members = [(1, number) for number in (0, 63, 64, 4095, 4096, 2**40)] + [(2, 1)]
    non_members = [
        (1, number) for number in (1, 31, 32, 65, 4097, 8192, 2**40 + 1)
    ] + [(2, 0), (3, 0)]
    bitmap = Bitmap(
        create_df(session, "kind int, number bigint", members * 2),
        F.col("number"),
        ["kind"],
    )
    matched_df, unmatched_df = bitmap.divide(
        create_df(session, "kind int, number bigint", members + non_members),
        F.col("number"),
    )
    assert_same_rows(matched_df, members)
    assert_same_rows(unmatched_df, non_members)


def test_merge_on_read_applies_large_and_small_batches_without_shuffling_table(
    session, tmp_path
):
    table = KeyedTable(session, str(tmp_path), SAMPLE_LAYOUT, "id")
    table.replace(create_sample_df(session, 1))
    table.merge(
        create_sample_df(session, 2, every=10).select("id"),
        create_sample_df(session, 2, every=20),
    )
    assert table.read().count() == ROWS - ROWS // 20
    table.merge(
        create_sample_df(session, 3, every=40).select("id"),
        create_sample_df(session, 3, every=40),
    )
    table.merge(
        create_df(session, "id int", [(1,), (40,)]),
        create_df(session, SAMPLE_LAYOUT.ddl, [(40, 4, "")]),
    )
    expected_eras = {
        n or None: 1 if n % 10 else 2 if n % 40 else 3
        for n in range(ROWS)
        if n % 20 != 10 and n != 1
    } | {40: 4}

    with shuffling_at_most(session, ONE_THIRD_TABLE_BYTES):
        rows = table.read().toArrow()
    assert_same_rows(rows.select(["id", "era"]), expected_eras.items())
    changed_df = (
        table.changes(table.pending()).filter("NOT cleared").select("id", "era")
    )
    assert_same_rows(
        changed_df, [(key, era) for key, era in expected_eras.items() if era > 1]
    )

    # Simulate an interrupted compaction: the data files are rewritten, but the batches are still pending.
    Table(session, table.root, replace(SAMPLE_LAYOUT, gather=False)).replace(
        session.createDataFrame(rows)
    )
    assert_same_rows(table.read().select("id", "era"), expected_eras.items())


def test_large_rating_batch_shuffles_only_affected_titles_and_episodes(
    session, tmp_path
):
    lake = Lake(session, str(tmp_path))
    lake.titles.replace(
        create_wide_df(session, LAKE_TITLES, tconst="id", primary_title=NAME)
    )
    lake.episodes.replace(
        create_wide_df(
            session,
            LAKE_EPISODES,
            episode_tconst="id",
            parent_tconst="0",
            episode_title=NAME,
        )
    )
    changes = [
        make_rating_update(n, str(n), "9", make_timestamp()) for n in range(0, ROWS, 25)
    ]
    feeds = [
        create_df(session, feed.ddl, rows)
        for feed, rows in zip(FEEDS, ([], [], changes))
    ]

    with shuffling_at_most(session, ONE_THIRD_TABLE_BYTES):
        assert upserts.upsert_ratings(lake, feeds[-1]) == len(changes)
    with shuffling_at_most(session, ONE_THIRD_TABLE_BYTES):
        assert upserts.upsert_episodes(
            lake, lake.titles.read(), lake.titles.read(), *feeds
        ) == len(changes)
    for table in (lake.titles, lake.episodes):
        expected = [(str(n), None if n % 25 else 9.0) for n in range(ROWS)]
        assert_same_rows(table.read().select(table.key, "average_rating"), expected)


def test_compacting_large_batch_does_not_shuffle_unchanged_rows(session, tmp_path):
    table = KeyedTable(session, str(tmp_path), SAMPLE_LAYOUT, "id")
    table.replace(create_sample_df(session, 1))
    table.merge(
        create_sample_df(session, 2, every=10).select("id"),
        create_sample_df(session, 2, every=20),
    )
    with shuffling_at_most(session, ONE_THIRD_TABLE_BYTES):
        table.fold()
    expected = [(n or None, 1 if n % 10 else 2) for n in range(ROWS) if n % 20 != 10]
    assert_same_rows(
        Table(session, table.root, SAMPLE_LAYOUT).read().select("id", "era"), expected
    )


def test_reloading_one_of_two_lakes_does_not_shuffle_titles(session, tmp_path):
    store = ServingStore(session, str(tmp_path))
    lakes = [Lake(session, str(tmp_path / name)) for name in "ab"]
    titles_df = create_wide_df(session, LAKE_TITLES, tconst="id", primary_title=NAME)
    for lake in lakes:
        lake.titles.replace(titles_df)
        store.titles.load(lake.titles)
    lakes[0].titles.replace(titles_df.filter("tconst != '0'"))
    with shuffling_at_most(session, ONE_THIRD_TABLE_BYTES):
        assert store.titles.load(lakes[0].titles).loaded == ROWS - 1
    assert_same_rows(
        store.titles.read().select("tconst"),
        [(str(n),) for n in [*range(ROWS), *range(1, ROWS)]],
    )
