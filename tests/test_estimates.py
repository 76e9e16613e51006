"""Tests comparing sketches and recommendations with exact counts and brute-force results."""

from collections import Counter, defaultdict

from pyspark.sql import functions as F
from lakemart.analytics import sketches
from lakemart.matching.recommendations import similar_titles
from lakemart.plans.dump import Dump
from lakemart.schemas import MOVIE_TYPE, SERIES_TYPES
from tests.rows import make_dump, rating, title
from tests.support import collect_tuples


def assert_name_estimates_within_margin(
    estimates: list[tuple], exact_counts: Counter
) -> None:
    margin = 0.001 * exact_counts.total()
    assert {name for name, count in exact_counts.items() if count >= 2 * margin} <= {
        name for name, *_ in estimates
    }
    for name, estimate, total_titles in estimates:
        assert total_titles == exact_counts.total()
        assert abs(estimate - exact_counts[name]) <= margin <= exact_counts[name]


def test_frequent_name_estimates_stay_within_margin_when_sketch_overflows(spark):
    name_col = F.expr("string(if(id % 10 = 0, floor(sqrt(id / 10) / 3), -id))")
    titles_df = spark.range(400_000).select(name_col.alias("primary_title"))
    exact_counts = Counter(titles_df.toArrow()["primary_title"].to_pylist())
    assert max(exact_counts.values()) >= 0.002 * exact_counts.total()
    assert_name_estimates_within_margin(
        collect_tuples(sketches.find_frequent_names(titles_df)), exact_counts
    )


def test_recommendations_rank_sequel_first_and_unrelated_title_last(spark):
    titles = [
        title("film", "The Quasar", genres="Sci-Fi,War"),
        title("sequel", "The Quasar Returns", genres="War,Sci-Fi", year="1999"),
        title("contemporary", "The Nebula", genres="Sci-Fi,War"),
        title("half", "The Trench", genres="War", year="1998", runtime="200"),
        title("stranger", "The Kitchen", kind="tvSeries", genres="Comedy", year="1950"),
        title("episode", "The Quasar", kind="tvEpisode", genres="Sci-Fi,War"),
    ]
    similar_df = similar_titles(
        make_dump(spark, titles, [rating("stranger", votes="900000")]).wide_titles
    )
    film_matches = (
        similar_df.filter("tconst = 'film'").orderBy("similar_rank").collect()
    )
    assert [row.similar_tconst for row in film_matches] == [
        "sequel",
        "contemporary",
        "half",
        "stranger",
    ]
    assert film_matches[0].shared == ["word", "genres", "form"]


def test_every_movie_and_series_gets_ten_recommendations_by_descending_similarity(
    spark, data_dir
):
    titles_df = Dump.from_tables(spark, data_dir).wide_titles
    similar_df = similar_titles(titles_df)
    matches_by_title = defaultdict(list)
    for tconst, *entry in collect_tuples(
        similar_df.select("tconst", "similar_rank", "similarity", "similar_tconst")
    ):
        matches_by_title[tconst].append(entry)

    assert (
        len(matches_by_title)
        == titles_df.filter(F.col("title_type").isin(MOVIE_TYPE, *SERIES_TYPES)).count()
    )
    for tconst, entries in matches_by_title.items():
        ranks, scores, similar_ids = zip(*sorted(entries))
        assert ranks == tuple(range(1, 11))
        assert [1, *scores, 0] == sorted([1, *scores, 0], reverse=True)
        assert len({tconst, *similar_ids}) == 11


def test_unrated_close_match_outranks_popular_weak_matches(spark):
    close_matches = [
        title(name, name, year="1971", runtime="200", genres="Drama,War")
        for name in ("one", "other")
    ]
    popular_titles = [
        title(f"hit{i}", f"Hit{i}", year="1979", genres="Drama,War") for i in range(30)
    ]
    dump = make_dump(
        spark,
        close_matches + popular_titles,
        [rating(row[0], votes="900000") for row in popular_titles],
    )
    top_match = (
        similar_titles(dump.wide_titles)
        .filter("tconst = 'one' AND similar_rank = 1")
        .first()
    )
    assert top_match.similar_tconst == "other"
