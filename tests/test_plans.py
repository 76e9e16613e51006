"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from lakemart.plans import reports
from lakemart.plans.dump import Dump
from lakemart.plans.scratch import create_scratch_lake, create_scratch_store
from lakemart.plans.serving import ServingStore, build_marts
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def dump(strained, odd_dir) -> Dump:
    return Dump.from_tables(strained, odd_dir)


@pytest.fixture(scope="module")
def store(strained, odd_dir) -> ServingStore:
    lake = create_scratch_lake(strained)
    store = create_scratch_store(strained)
    lake.write(Dump.from_tables(strained, odd_dir))
    build_marts(strained, lake.folder, store.folder)
    return store


def get_plan_details(df, label: str) -> str:
    return " ".join(
        re.findall(rf"^{label}: (.*)$", get_physical_plan(df), re.MULTILINE)
    )


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_wide_titles_shuffle_each_input_once_after_partial_deduplication(dump):
    operators = get_plan_operators(dump.wide_titles)
    assert [
        prev_op for prev_op, op in zip(operators, operators[1:]) if op == "Exchange"
    ] == ["SortAggregate"] * 2


def test_cleaning_primary_title_reads_only_two_raw_columns(dump):
    assert (
        get_plan_details(dump.titles_with("primary_title"), "ReadSchema")
        == "struct<tconst:string,primarytitle:string>"
    )


def test_type_decade_stats_reads_only_two_columns(store):
    stats_df = reports.type_decade_stats(store.titles.read())
    assert (
        get_plan_details(stats_df, "ReadSchema")
        == "struct<average_rating:float,has_rating:int>"
    )


def test_top_movies_prunes_partitions_and_limits_before_shuffle(store):
    top_df = reports.top_movies_per_decade(store.titles.read())
    assert "= movie" in get_plan_details(top_df, "PartitionFilters")
    assert "GreaterThanOrEqual(num_votes,1000)" in get_plan_details(
        top_df, "PushedFilters"
    )
    assert get_plan_operators(top_df).index("WindowGroupLimit") < get_plan_operators(
        top_df
    ).index("Exchange")


def test_series_id_and_search_filters_are_pushed_down(store):
    assert "EqualTo(parent_tconst,s1)" in get_plan_details(
        reports.season_trend(store.episodes.read(), "s1"), "PushedFilters"
    )
    assert "GreaterThanOrEqual(average_rating,7.0)" in get_plan_details(
        store.search("Drama", 7, 100), "PushedFilters"
    )


def test_partition_tags_prune_partitions_without_row_filter(store):
    pruned_df = store.titles.read().filter(
        store.titles.within(['{"title_type":"movie","decade":1990}'])
    )
    assert "Filter" not in get_plan_operators(pruned_df)
    assert pruned_df.select("title_type", "decade").distinct().collect() == [
        ("movie", 1990)
    ]


def test_leaderboards_avoid_global_sort(store):
    assert "TakeOrderedAndProject" in get_plan_operators(
        reports.best_series(store.episodes.read())
    )


def test_series_filter_is_pushed_down_to_raw_titles(dump):
    assert "EqualTo(tconst,s1)" in get_plan_details(
        dump.rated_episodes_of("s1"), "PushedFilters"
    )
