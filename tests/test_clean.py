"""Tests for cleaning the three raw tables and joining them into the wide tables."""

import pytest

from lakemart.plans.clean import TITLE_FIELDS, clean_titles
from lakemart.plans.dump import Dump
from lakemart.schemas import BASICS, LAKE_EPISODES, LAKE_TITLES
from tests.rows import make_dump, episode, rating, title
from tests.support import assert_same_rows, collect_tuples


def test_casts_title_fields(spark):
    raw_row = title(
        "t1",
        "Name",
        adult="1",
        year="1994",
        end="1999",
        runtime=" 90 ",
        genres="Documentary,Short",
    )
    assert collect_tuples(make_dump(spark, [raw_row]).titles) == [
        (
            "t1",
            "movie",
            "Name",
            "An Original",
            True,
            1994,
            1999,
            90,
            ["Documentary", "Short"],
            1990,
        )
    ]


def test_invalid_and_missing_fields_become_null_without_dropping_title(spark):
    raw_row = title(
        "t1",
        "Name",
        kind="",
        original="\\N",
        adult=None,
        year="199?",
        runtime="Documentary",
        genres="\\N",
    )
    assert collect_tuples(make_dump(spark, [raw_row]).titles) == [
        ("t1", None, "Name", None, None, None, None, None, [], None)
    ]


def test_titles_without_id_or_name_are_dropped(spark):
    titles = [
        title("t1"),
        title("t2", None),
        title("t3", ""),
        title(None),
        title("\\N"),
    ]
    assert collect_tuples(make_dump(spark, titles).titles.select("tconst")) == [("t1",)]


def test_ids_are_case_and_whitespace_sensitive(spark):
    assert (
        make_dump(
            spark, [title("t1"), title("t1"), title("T1"), title("t1 ")]
        ).titles.count()
        == 3
    )


def test_deduplication_keeps_max_name_and_breaks_ties_on_raw_strings(spark):
    duplicates = [
        title("t1", None, kind="video"),
        title("t1", "～", kind="video"),
        title("t1", "😀", runtime="120"),
        title("t1", "😀", runtime="95"),
        title("t1", "😀", runtime="\\N"),
    ]
    for rows in (duplicates, duplicates[::-1]):
        deduplicated_df = make_dump(spark, rows).titles.select(
            "primary_title", "title_type", "runtime_minutes"
        )
        assert collect_tuples(deduplicated_df) == [("😀", "movie", 95)]


@pytest.mark.parametrize("column", TITLE_FIELDS)
def test_column_pruning_preserves_values(spark, odd_dir, column):
    raw_df = Dump.from_tables(spark, odd_dir).raw(BASICS)
    assert_same_rows(
        clean_titles(raw_df, [column]), clean_titles(raw_df).select("tconst", column)
    )


def test_cleaning_does_not_depend_on_partitioning(spark, odd_dir):
    raw_df = Dump.from_tables(spark, odd_dir).raw(BASICS)
    assert_same_rows(clean_titles(raw_df.repartition(13)), clean_titles(raw_df))


def test_invalid_ratings_become_null_and_null_ids_are_deduplicated(spark):
    ratings = [
        rating("t1", "8.5", "1000"),
        rating("t2", "NaN", "1,204"),
        rating(None, "6"),
        rating("", "7"),
    ]
    expected = [("t1", 8.5, 1000), ("t2", None, None), (None, 7.0, 1000)]
    assert_same_rows(make_dump(spark, ratings=ratings).ratings, expected)


def test_ratings_are_deduplicated_before_parsing(spark):
    ratings = [
        rating("t1", "10.0"),
        rating("t1", "9.0"),
        rating("t2", "8.0"),
        rating("t2", "n/a"),
    ]
    assert_same_rows(
        make_dump(spark, ratings=ratings).ratings,
        [("t1", 9.0, 1000), ("t2", None, 1000)],
    )


def test_episodes_require_parent_but_allow_null_id(spark):
    episodes = [
        episode("e1", "s1", "S2", "-1"),
        episode("e1", None),
        episode("e2", None),
        episode(None),
        episode(""),
    ]
    assert_same_rows(
        make_dump(spark, episodes=episodes).episodes,
        [("e1", "s1", None, -1), (None, "s1", 1, 1)],
    )


def test_has_rating_requires_valid_rating(spark):
    ratings = [rating("t1", "8.5", None), rating("t2", "n/a"), rating("unknown")]
    wide_df = make_dump(spark, map(title, ["t1", "t2", "t3"]), ratings).wide_titles
    assert wide_df.dtypes == list(LAKE_TITLES.columns.items())
    assert_same_rows(
        wide_df.select("tconst", "average_rating", "num_votes", "has_rating"),
        [("t1", 8.5, None, True), ("t2", None, 1000, False), ("t3", None, None, False)],
    )


def test_episode_keeps_own_name_and_rating_and_inherits_series_decade(spark):
    titles = [
        title("s1", "The Series", year="2008"),
        title("e1", "Finale", year="2013"),
    ]
    wide_df = make_dump(
        spark, titles, [rating("e1", "9.0"), rating("s1", "5.0")], [episode("e1", "s1")]
    ).wide_episodes
    assert wide_df.dtypes == list(LAKE_EPISODES.columns.items())
    assert collect_tuples(wide_df) == [
        ("e1", "s1", "Finale", "The Series", 1, 1, 2008, 2000, 9.0, 1000)
    ]


def test_unmatched_episodes_are_kept_and_null_join_keys_never_match(spark):
    dump = make_dump(
        spark, [], [rating("e1"), rating(None)], [episode("e1"), episode(None)]
    )
    assert_same_rows(
        dump.wide_episodes,
        [
            ("e1", "s1", None, None, 1, 1, None, None, 7.5, 1000),
            (None, "s1", None, None, 1, 1, None, None, None, None),
        ],
    )
