"""Tests for loading the serving store from the lake and building its derived tables."""

from itertools import chain
from unittest import mock

import pyarrow.parquet as pq
import pytest

from lakemart.plans.lake import Lake
from lakemart.plans.loading import LoadCommitLog, LoadReport
from lakemart.plans.serving import ServingStore, TableLoadMetrics, build_marts
from lakemart.plans.serving_rules import TITLE_RULES
from lakemart.schemas import TITLE_UPDATES
from lakemart.sources.folders import Folder
from lakemart.streaming.serving import TitleUpserts
from tests.rows import make_update, make_deletion, make_dump, episode, rating, title
from tests.support import (
    assert_same_rows,
    make_timestamp,
    list_data_files,
    create_df,
    collect_tuples,
)

TITLES = [
    title("m1", genres="Drama,Drama,War"),
    title("m2", kind=None, original=None, adult=None, year=None),
    title("m3", kind="unknown", adult="1", year="5", genres=None),
    title("m4", year="19990412"),
    title("s1", kind="tvSeries", year="2008"),
    title("s2", kind="tvSeries", year="1987"),
]
RATINGS = [
    rating("m1", "7.1", "100"),
    rating("m2", "6.0", None),
    rating("m3"),
    rating("m4"),
]
EPISODES = [
    episode("e1", "s1", "2", "1"),
    episode("e2", "s1", "1", "70000"),
    episode("e3", "s1", None, None),
    episode("e4", "s1", "-1", "1"),
    episode("e5", "s2"),
    episode("e6", "nobody"),
]


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    assert lake.write(make_dump(spark, TITLES, RATINGS, EPISODES)) == {
        "titles": 6,
        "episodes": 6,
    }
    return lake


@pytest.fixture(scope="module")
def loaded(spark, lake, tmp_path_factory) -> ServingStore:
    store = ServingStore(spark, str(tmp_path_factory.mktemp("serving")))
    metrics = build_marts(spark, lake.folder, store.folder)
    assert (
        metrics["titles"]
        == metrics["episodes"]
        == TableLoadMetrics(loaded=5, refused=1, total=5)
    )
    assert metrics["genre_decade_stats"] == TableLoadMetrics(3, 0, 3)
    return store


@pytest.fixture
def store(spark, tmp_path) -> ServingStore:
    return ServingStore(spark, str(tmp_path / "serving"))


def test_later_dump_ignores_series_names_from_stale_lake_titles(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.write(make_dump(spark, [title("s1", "Old Name"), title("s2", "Withdrawn")]))
    later_dump = make_dump(
        spark,
        [title("s1", "New Name", year=None)],
        [],
        [episode("e1", "s1"), episode("e2", "s2")],
    )
    assert lake.write(later_dump) == {"titles": 1, "episodes": 2}
    assert lake.titles.read().count() == 3
    assert_same_rows(
        lake.episodes.read().select("episode_tconst", "series_title"),
        [("e1", "New Name"), ("e2", None)],
    )


def test_load_casts_booleans_to_integers_and_fills_nulls_with_defaults(loaded):
    movies_df = loaded.titles.read().filter("tconst LIKE 'm%'")
    assert_same_rows(
        movies_df.select(
            "tconst", "title_type", "original_title", "is_adult", "decade", "has_rating"
        ),
        [
            ("m1", "movie", "An Original", 0, 1990, 1),
            ("m2", "unknown", "", 0, 0, 1),
            ("m3", "unknown", "An Original", 1, 0, 1),
        ],
    )


def test_conversion_skips_missing_and_unknown_columns(spark):
    assert collect_tuples(
        TITLE_RULES.convert(
            create_df(spark, "decade int, note boolean", [(None, True)])
        )
    ) == [(0, True)]


def test_out_of_range_rows_are_quarantined(loaded):
    assert collect_tuples(loaded.titles.refused.read().select("tconst", "decade")) == [
        ("m4", 19990410)
    ]
    assert collect_tuples(
        loaded.episodes.refused.read().select("episode_tconst", "season_number")
    ) == [("e4", -1)]


def test_episode_files_are_sorted_by_season_and_episode_with_nulls_as_zero(loaded):
    paths = list_data_files(f"{loaded.episodes.path}/decade=2000")
    rows_per_file = [
        collect_tuples(pq.ParquetFile(path).read(["season_number", "episode_number"]))
        for path in paths
    ]
    assert all(rows == sorted(rows) for rows in rows_per_file)
    assert_same_rows(chain(*rows_per_file), [(0, 0), (1, 70000), (2, 1)])


def test_rollup_counts_duplicate_genres_and_keeps_unknown_decade(loaded):
    expected = [
        ("Drama", 0, 1, 6.0, 0),
        ("Drama", 1990, 2, 7.1, 200),
        ("War", 1990, 1, 7.1, 100),
    ]
    assert_same_rows(loaded.rollup.read(), expected, tolerance=1e-6)


def test_repeated_load_is_a_noop(spark, lake, loaded):
    files_before = list_data_files(loaded.titles.path) | list_data_files(
        loaded.episodes.path
    )
    metrics = build_marts(spark, lake.folder, loaded.folder)
    assert (
        metrics["titles"]
        == metrics["episodes"]
        == TableLoadMetrics(loaded=0, refused=0, total=5)
    )
    assert (
        list_data_files(loaded.titles.path) | list_data_files(loaded.episodes.path)
        == files_before
    )
    assert loaded.rollup.read().count() == 3


def test_interrupted_load_resumes_with_remaining_data(lake, loaded, store):
    partial_report = store.episodes.load(lake.episodes, step_bytes=1, max_steps=1)
    files_before = list_data_files(store.episodes.path)
    assert 0 < partial_report.loaded < 5
    assert partial_report + store.episodes.load(lake.episodes) == LoadReport(5, 1)
    assert files_before < list_data_files(store.episodes.path)
    assert_same_rows(store.episodes.read(), loaded.episodes.read())


def test_crash_between_write_and_commit_creates_no_duplicates(
    lake, loaded, store, monkeypatch
):
    def simulate_crash(commit_log, progress, batch_count):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(LoadCommitLog, "enter", simulate_crash)
        store.episodes.load(lake.episodes)
    store.episodes.load(lake.episodes)
    assert_same_rows(store.episodes.read(), loaded.episodes.read())
    assert store.episodes.refused.read().count() == 1


def test_opening_long_commit_log_reads_only_one_entry(spark, tmp_path):
    commit_log = LoadCommitLog(spark, str(tmp_path))
    commit_log.enter({"early": [1, "a"], "late": [1, "b"]}, 0)
    for batch in range(1, 20):
        commit_log.enter({"busy": [batch, "c"]}, batch)
    commit_log.begin(["late"])
    with mock.patch.object(
        Folder, "read_note", autospec=True, side_effect=Folder.read_note
    ) as read_spy:
        reopened_log = LoadCommitLog(spark, str(tmp_path))
    assert reopened_log.partitions == {
        "early": [1, "a"],
        "late": None,
        "busy": [19, "c"],
    }
    assert (reopened_log.batch_count, read_spy.call_count) == (19, 1)


def test_load_syncs_only_changed_lake_partitions(spark, store, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.episodes.replace_partitions(
        make_dump(spark, TITLES, [], EPISODES).wide_episodes
    )
    store.episodes.load(lake.episodes)
    lake.episodes.replace_partitions(
        make_dump(spark, TITLES, [], [episode("e4", "s1")]).wide_episodes
    )
    assert store.episodes.load(lake.episodes) == LoadReport(1, 0)
    assert_same_rows(
        store.episodes.read().select("episode_tconst"), [("e4",), ("e5",), ("e6",)]
    )
    assert store.episodes.refused.read().isEmpty()


def test_append_load_adds_rows_and_keeps_existing_files(spark, lake, store):
    build_marts(spark, lake.folder, store.folder)
    files_before = list_data_files(store.titles.path)
    build_marts(spark, lake.folder, store.folder, append=True)
    assert files_before < list_data_files(store.titles.path)
    assert_same_rows(
        store.summary(),
        [
            ("titles", 10, 4, 2200, 2),
            ("episodes", 10, 2, 0, 2),
            ("genre_decade_stats", 3, 1, 600, 0),
        ],
    )


def create_lake(spark, lake_dir, *titles: tuple) -> Lake:
    lake = Lake(spark, str(lake_dir))
    lake.titles.replace(
        make_dump(spark, titles, [rating(row[0]) for row in titles]).wide_titles
    )
    return lake


def test_rebuilt_lake_replaces_only_its_own_rows_including_dropped_partitions(
    spark, store, tmp_path
):
    store.titles.load(
        create_lake(spark, tmp_path / "a", title("a1"), title("a2", year="1950")).titles
    )
    store.titles.add(create_lake(spark, tmp_path / "b", title("b1")).titles)
    store.titles.load(
        create_lake(spark, tmp_path / "c", title("a1"), title("c1", year="1950")).titles
    )
    rebuilt_lake = create_lake(
        spark, tmp_path / "a", title("a1"), title("a2", year="2000")
    )
    assert store.titles.load(rebuilt_lake.titles) == LoadReport(2)
    expected = [("a1", 1990), ("a1", 1990), ("a2", 2000), ("b1", 1990), ("c1", 1950)]
    assert_same_rows(store.titles.read().select("tconst", "decade"), expected)


def test_load_preserves_streaming_upserts_and_deletes(spark, store, tmp_path):
    titles = [title("kept"), title("moved"), title("deleted")]
    store.titles.load(create_lake(spark, tmp_path / "lake", *titles).titles)
    changes = [
        make_update(1, title("moved", year="2000"), make_timestamp()),
        make_deletion(2, "deleted", make_timestamp()),
        make_update(3, title("new"), make_timestamp()),
    ]
    TitleUpserts(spark, store.folder, make_dump(spark).ratings).apply(
        create_df(spark, TITLE_UPDATES.ddl, changes), 0
    )
    store.titles.load(create_lake(spark, tmp_path / "lake", *titles).titles)
    assert_same_rows(
        store.titles.read().select("tconst", "decade"),
        [("kept", 1990), ("moved", 2000), ("new", 1990)],
    )


def test_load_can_stop_and_resume_within_a_partition(spark, store, tmp_path):
    lake = Lake(spark, str(tmp_path / "lake"))
    for i in range(3):
        lake.titles.append(make_dump(spark, [title(f"t{i}")]).wide_titles)
    assert store.titles.load(lake.titles, step_bytes=1, max_steps=1) == LoadReport(1)
    files_before = list_data_files(store.titles.path)
    assert store.titles.load(lake.titles) == LoadReport(2)
    assert files_before < list_data_files(store.titles.path)
    assert_same_rows(
        store.titles.read().select("tconst"), lake.titles.read().select("tconst")
    )

    create_lake(spark, lake.folder, title("u1")).titles.append(
        make_dump(spark, [title("u2")]).wide_titles
    )
    assert store.titles.load(lake.titles, step_bytes=1) == LoadReport(2)
    assert_same_rows(store.titles.read().select("tconst"), [("u1",), ("u2",)])


def test_search_prunes_partitions_without_missing_matches_after_append_or_upsert(
    spark, store, tmp_path
):
    def run_search() -> tuple[set[str], int]:
        return {row.tconst for row in store.search("War", 7, 1).collect()}, len(
            store.partitions_to_search("War", 7, 1)
        )

    titles = [
        title("t1"),
        title("t2", year="1950"),
        title("t3", year="1960"),
        title("t4", year="1970", genres="War"),
    ]
    store.titles.load(create_lake(spark, tmp_path / "a", *titles).titles)
    store.refresh_statistics()
    assert run_search() == ({"t4"}, 1)
    store.titles.add(
        create_lake(spark, tmp_path / "b", title("t5", genres="War")).titles
    )
    assert run_search() == ({"t4", "t5"}, 2)
    update_df = create_df(
        spark,
        TITLE_UPDATES.ddl,
        [make_update(1, title("t2", year="1950", genres="War"), make_timestamp())],
    )
    TitleUpserts(
        spark, store.folder, make_dump(spark, ratings=[rating("t2")]).ratings
    ).apply(update_df, 0)
    assert run_search() == ({"t2", "t4", "t5"}, 3)


def test_refresh_without_rated_titles_empties_rollup(loaded, store):
    store.create().rollup.replace(loaded.rollup.read())
    assert store.refresh_rollup() == 0
    assert store.rollup.read().isEmpty()


def test_search_thresholds_are_inclusive_and_pruning_keeps_matches(loaded):
    assert collect_tuples(loaded.search("Drama", 7.1, 100).select("tconst")) == [
        ("m1",)
    ]
    assert loaded.search("Dram", 1, 0).isEmpty()
    assert loaded.search("Drama", 7.1, 101).isEmpty()


def test_sql_binds_parameters_to_prevent_injection(loaded):
    statement = "SELECT count(*) FROM episodes WHERE parent_tconst = :series"
    assert collect_tuples(loaded.sql(statement, {"series": "s1"})) == [(3,)]
    assert collect_tuples(loaded.sql(statement, {"series": "s1' OR '1' = '1"})) == [
        (0,)
    ]


def test_external_tables_are_queryable_by_name_and_data_survives_drop(
    spark, lake, store
):
    store.create().declare("catalog_test")
    assert spark.table("catalog_test.titles").isEmpty()
    build_marts(spark, lake.folder, store.folder, database="catalog_test")
    for table in (store.titles, store.episodes, store.rollup):
        assert_same_rows(
            spark.table(f"catalog_test.{table.layout.name}").select(
                *table.layout.columns
            ),
            table.read(),
        )
    spark.sql("DROP TABLE catalog_test.titles")
    assert store.titles.read().count() == 5
