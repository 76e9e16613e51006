"""Tests for thresholds, tie-breaking, null handling and row order in the standard reports."""

from lakemart.plans import reports
from lakemart.schemas import GENRE_ROLLUP
from tests.rows import make_dump, episode, rating, title
from tests.support import create_df, collect_tuples


def test_type_decade_stats_distinguishes_null_from_zero_and_sorts_nulls_first(spark):
    titles = [
        title("t1"),
        title("t2"),
        title("t3", year="5"),
        title("t4", year=None),
        title("t5", kind=None),
    ]
    ratings = [rating("t1", "8"), *map(rating, ["t2", "t3", "t4", "t5"])]
    assert collect_tuples(
        reports.type_decade_stats(
            make_dump(spark, [*titles, title("unrated")], ratings).wide_titles
        )
    ) == [
        (None, 1990, 7.5, 1),
        ("movie", None, 7.5, 1),
        ("movie", 0, 7.5, 1),
        ("movie", 1990, 7.75, 2),
    ]


def test_top_movies_breaks_ties_by_votes_then_id(spark):
    titles = [
        *map(title, "abcde"),
        title("short", kind="short"),
        title("undated", year=None),
    ]
    ratings = [
        *(rating(tconst, "8", "1000") for tconst in ("a", "b", "short")),
        rating("c", "8", "1001"),
        rating("d", "9", "999"),
        *(rating(tconst, "n/a", "5000") for tconst in ("e", "undated")),
    ]
    top_df = reports.top_movies_per_decade(
        make_dump(spark, titles, ratings).serving_titles, count=2
    )
    assert collect_tuples(top_df.select("decade", "tconst")) == [
        (1990, "c"),
        (1990, "a"),
        (0, "undated"),
    ]


def test_rating_trend_excludes_unknown_decade(spark):
    titles = [
        title("a", year="2001"),
        title("b"),
        title("c", year=None),
        title("d", kind=None),
    ]
    assert collect_tuples(
        reports.rating_trend(
            make_dump(spark, titles, map(rating, "abcd")).serving_titles
        )
    ) == [
        ("movie", 1990, 7.5, 1),
        ("movie", 2000, 7.5, 1),
        ("unknown", 1990, 7.5, 1),
    ]


def test_genre_rating_weights_decades_equally(spark):
    rows = [
        ("War", 0, 1, 9.0, 0),
        ("War", 1990, 99, 5.0, 0),
        ("Drama", 1990, 100, 6.0, 0),
        ("Sport", 1990, 3, 8.0, 0),
    ]
    popularity_df = reports.genre_popularity(
        create_df(spark, GENRE_ROLLUP.ddl, rows), count=2
    )
    assert collect_tuples(popularity_df) == [("Drama", 100, 6.0), ("War", 100, 7.0)]


def test_best_series_groups_by_title_and_merges_unknown_series(spark):
    titles = [title("s1", "Twins"), title("s2", "Twins"), title("s3", "Brief")]
    parents = {
        "a": "s1",
        "b": "s2",
        "c": "gone",
        "d": "lost",
        "e": "s3",
        "unrated": "s3",
    }
    ratings = [
        rating("a"),
        rating("b"),
        rating("c", votes=None),
        rating("d", votes=None),
        rating("e", "10"),
    ]
    episodes_df = make_dump(
        spark, titles, ratings, map(episode, parents, parents.values())
    ).serving_episodes
    assert collect_tuples(reports.best_series(episodes_df, min_episodes=2)) == [
        ("Twins", 2, 7.5, 2000),
        (None, 2, 7.5, None),
    ]


def test_season_trend_counts_unrated_episodes_but_excludes_them_from_mean(spark):
    episodes = [
        episode("a"),
        episode("b"),
        episode("c", season=None),
        episode("d", season="10"),
        episode("e", "S1"),
    ]
    episodes_df = make_dump(spark, [], map(rating, "ade"), episodes).serving_episodes
    assert collect_tuples(reports.season_trend(episodes_df, "s1")) == [
        (0, None, 1),
        (1, 7.5, 2),
        (10, 7.5, 1),
    ]
    assert reports.season_trend(episodes_df, "nobody").isEmpty()


def test_runtime_bucket_boundaries(spark):
    rating_by_runtime = {
        -5: 1,
        59: 1,
        60: 2,
        89: 2,
        90: 3,
        119: 3,
        120: 4,
        179: 4,
        180: 5,
        None: 9,
    }
    titles = [
        title(f"t{minutes}", runtime=str(minutes)) for minutes in rating_by_runtime
    ]
    ratings = [
        rating(f"t{minutes}", str(score))
        for minutes, score in rating_by_runtime.items()
    ]
    assert collect_tuples(
        reports.runtime_buckets(make_dump(spark, titles, ratings).serving_titles)
    ) == [
        ("180m+", 5.0, 1),
        ("120-180m", 4.0, 2),
        ("90-120m", 3.0, 2),
        ("60-90m", 2.0, 2),
        ("<60m", 1.0, 2),
    ]
