"""Tests that the models beat their baselines on holdout data, do not leak it, and match reference solutions."""

from collections import Counter
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemart.changes.feeds import read_rating_changes
from lakemart.learning.attributes import impute_runtimes, predict_ratings
from lakemart.learning.effects import adjusted_series_ratings
from lakemart.learning.evaluation import held_out
from lakemart.learning.forecast import forecast_votes
from lakemart.learning.genres import suggest_genres
from lakemart.learning.segments import cluster_series
from lakemart.learning.solver import SolverError, solve
from lakemart.plans.dump import Dump
from tests.rows import make_dump, episode, rating, title
from tests.support import (
    assert_same_rows,
    create_df,
    session_with_broadcast_threshold,
    shuffling_at_most,
    collect_tuples,
)


@pytest.fixture(scope="module")
def sample(spark, sample_dir) -> Dump:
    return Dump.from_tables(spark, sample_dir)


@pytest.fixture(scope="module")
def odd(spark, odd_dir) -> Dump:
    return Dump.from_tables(spark, odd_dir)


def replace_holdout_values(df, column: str, value):
    return df.withColumn(column, F.when(held_out(), value).otherwise(F.col(column)))


def test_predicted_ratings_beat_mean_baseline(sample):
    estimates = predict_ratings(sample.wide_titles, sample.episodes)
    rated_pdf = estimates.rows.toPandas().query("1 <= average_rating <= 10")
    test_pdf = rated_pdf[rated_pdf.held_out]
    train_mean = rated_pdf[~rated_pdf.held_out].average_rating.mean()
    predictions = test_pdf.predicted_rating, train_mean
    errors = [
        np.sqrt(((test_pdf.average_rating - prediction) ** 2).mean())
        for prediction in predictions
    ]
    assert [estimates.tested, estimates.model, estimates.baseline] == pytest.approx(
        [len(test_pdf), *errors], rel=1e-5
    )
    assert estimates.model <= 0.9 * estimates.baseline


def test_predicted_ratings_stay_in_range_and_ignore_holdout_ratings(odd):
    altered_df = replace_holdout_values(
        replace_holdout_values(odd.wide_titles, "average_rating", 2), "num_votes", 7
    )
    before_df, after_df = (
        predict_ratings(df, odd.episodes).rows for df in (odd.wide_titles, altered_df)
    )
    assert_same_rows(before_df.drop("average_rating"), after_df.drop("average_rating"))
    assert (
        before_df.where("predicted_rating BETWEEN 1 AND 10").count()
        == odd.titles.count()
    )


def test_imputed_runtimes_beat_per_type_median_baseline(sample):
    estimates = impute_runtimes(sample.titles, sample.episodes)
    with_type_df = estimates.rows.join(sample.titles_with("title_type"), "tconst")
    valid_pdf = with_type_df.toPandas().query("1 <= runtime_minutes <= 600")
    test_pdf = valid_pdf[valid_pdf.held_out]
    train_pdf = valid_pdf[~valid_pdf.held_out]
    type_medians = test_pdf.title_type.map(
        train_pdf.groupby("title_type").runtime_minutes.median()
    )
    predictions = test_pdf.estimated_minutes, type_medians.fillna(
        train_pdf.runtime_minutes.median()
    )
    errors = [
        (test_pdf.runtime_minutes - prediction).abs().mean()
        for prediction in predictions
    ]
    assert [estimates.tested, estimates.model, estimates.baseline] == pytest.approx(
        [len(test_pdf), *errors]
    )
    assert estimates.model <= 0.9 * estimates.baseline


def test_imputed_runtimes_stay_in_range_and_ignore_holdout_runtimes(odd):
    altered_df = replace_holdout_values(odd.titles, "runtime_minutes", 599)
    before_df, after_df = (
        impute_runtimes(df, odd.episodes).rows.drop("runtime_minutes")
        for df in (odd.titles, altered_df)
    )
    assert_same_rows(before_df, after_df)
    assert (
        before_df.where("estimated_minutes BETWEEN 1 AND 600").count()
        == odd.titles.count()
    )


@pytest.mark.parametrize(("rated", "expected"), [("t5", 5.5), ("t1", 7.5)])
def test_predicts_ratings_with_zero_or_one_training_example(spark, rated, expected):
    dump = make_dump(
        spark,
        [title("t1"), title("t5", kind=None, year=None, genres=None)],
        [rating(rated)],
    )
    predictions_df = predict_ratings(dump.wide_titles, dump.episodes).rows
    assert_same_rows(predictions_df.select("predicted_rating"), [(expected,)] * 2)


def test_suggested_genres_beat_most_frequent_genre_baseline(sample):
    estimates = suggest_genres(sample.titles)
    rows = estimates.rows.join(sample.titles, "tconst").where("labelled").collect()
    ((top_genre, _),) = Counter(
        genre for row in rows if not row.held_out for genre in set(row.genres)
    ).most_common(1)
    test_rows = [row for row in rows if row.held_out]
    assert estimates.model == pytest.approx(
        mean(row.suggested_genre in row.genres for row in test_rows)
    )
    assert estimates.baseline == pytest.approx(
        mean(top_genre in row.genres for row in test_rows)
    )
    assert estimates.model >= 1.2 * estimates.baseline


def test_suggested_genres_ignore_holdout_labels(odd):
    altered_df = replace_holdout_values(odd.titles, "genres", F.array(F.lit("Leaked")))
    before_df, after_df = (
        suggest_genres(df).rows.drop("labelled") for df in (odd.titles, altered_df)
    )
    assert_same_rows(before_df, after_df)
    assert before_df.where("suggested_genre IS NULL").isEmpty()


def test_suggested_genre_is_null_without_training_data(spark):
    suggestions_df = suggest_genres(
        make_dump(spark, [title("t1", genres=None), title("t5")]).titles
    ).rows
    assert_same_rows(
        suggestions_df, [("t1", False, False, None), ("t5", True, True, None)]
    )


def test_forecasts_ignore_vote_counts_after_cutoff(spark, odd_dir):
    changes_df = read_rating_changes(spark, odd_dir).where("num_votes >= 0")
    is_recent = (
        F.col("changed_at")
        > changes_df.selectExpr("max(changed_at) - INTERVAL 336 HOURS").scalar()
    )
    altered_df = changes_df.withColumn(
        "num_votes", F.when(is_recent, 1).otherwise(F.col("num_votes"))
    )
    before_df, after_df = (
        forecast_votes(df).rows.drop("actual_votes") for df in (changes_df, altered_df)
    )
    assert_same_rows(before_df, after_df)
    assert before_df.where("forecast_votes >= 0").count() == before_df.count() > 0


def test_series_are_assigned_to_nearest_centroid(sample):
    series = (
        cluster_series(sample.episode_ratings)
        .toPandas()
        .set_index("parent_tconst")
        .sort_index()
    )
    ratings = (
        sample.episode_ratings.selectExpr(
            "parent_tconst", "double(average_rating) AS rating"
        )
        .toPandas()
        .dropna()
    )
    expected = ratings.groupby("parent_tconst").rating.agg(
        ["count", "mean", lambda values: values.std(ddof=0)]
    )
    np.testing.assert_allclose(
        series.drop(columns="segment"), expected[expected["count"] >= 5], atol=1e-9
    )

    features = np.column_stack(
        [series.avg_rating, series.rating_stddev, np.log(series.rated_count)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(series.segment) == set(range(5))
    centroids = np.array(
        [features[series.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == series.segment).mean() >= 0.97
    assert ((features - centroids[series.segment]) ** 2).sum() <= 0.5 * (
        features**2
    ).sum()


def test_identical_series_share_one_cluster(spark):
    episodes_df = create_df(
        spark,
        "parent_tconst string, average_rating float",
        [("s1", 7.1), ("s2", 7.1)] * 5,
    )
    assert_same_rows(
        cluster_series(episodes_df).select("parent_tconst", "segment"),
        [("s1", 0), ("s2", 0)],
    )


def solve_reference_ridge(dump: Dump) -> list[tuple]:
    """Fit a dense ridge regression on one-hot series and year features.

    Return the ID, rated episode count and adjusted rating of each series.
    """
    year_by_id = dict(collect_tuples(dump.titles.select("tconst", "start_year")))
    rated_df = dump.episode_ratings.where("average_rating BETWEEN 1 AND 10")
    ids, parents, ratings = zip(
        *collect_tuples(
            rated_df.select("episode_tconst", "parent_tconst", "average_rating")
        )
    )
    factors = np.array(parents), np.array(
        [str(year_by_id.get(tconst)) for tconst in ids]
    )
    design = np.hstack(
        [factor[:, None] == np.unique(factor) for factor in factors]
    ).astype(float)
    centred_ratings = np.array(ratings) - mean(ratings)
    effects = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]), design.T @ centred_ratings
    ).tolist()
    return [
        (parent, parents.count(parent), mean(ratings) + effect)
        for parent, effect in zip(sorted(set(parents)), effects)
    ]


@pytest.mark.parametrize("catalog", ["sample", "odd"])
def test_adjusted_ratings_match_reference_ridge_solution(request, catalog):
    dump = request.getfixturevalue(catalog)
    adjusted_df = adjusted_series_ratings(dump.episode_ratings, dump.titles)
    assert_same_rows(adjusted_df.drop("series_title"), solve_reference_ridge(dump))


def test_episodes_with_missing_year_share_one_year_effect(spark):
    titles = [title(f"e{i}", year=str(1990 + i % 2)) for i in range(9)]
    ratings = [rating(f"e{i}", str(1 + i * 7 % 10)) for i in range(12)]
    dump = make_dump(
        spark, titles, ratings, [episode(f"e{i}", f"s{i // 5}") for i in range(12)]
    )
    adjusted_df = adjusted_series_ratings(dump.episode_ratings, dump.titles)
    assert_same_rows(adjusted_df.drop("series_title"), solve_reference_ridge(dump))


def test_solver_raises_when_it_does_not_converge(spark):
    unknowns_df = create_df(
        spark,
        "unknown int, diagonal double, target double",
        [(1, 1.0, 1.0), (2, 5.0, -3.0)],
    )
    entries_df = create_df(
        spark,
        "row int, unknown int, entry double, weight double",
        [(0, 1, 2.0, 1.0), (0, 2, 3.0, 1.0)],
    )
    expected = np.linalg.solve([[5, 6], [6, 14]], [1, -3]).tolist()
    assert_same_rows(solve(unknowns_df, entries_df, 1e-9), enumerate(expected, 1))
    with pytest.raises(SolverError, match="after 2 passes"):
        solve(unknowns_df, entries_df, 1e-9, max_passes=2)


def test_rating_model_fits_coefficients_for_thousands_of_genres(spark):
    genre_ids = [i // 10 for i in range(40_000)]
    titles = [
        title(f"t{i}", genres=f"g{genre_id}") for i, genre_id in enumerate(genre_ids)
    ]
    ratings = [
        rating(f"t{i}", "8.5" if genre_id % 2 else "2.5")
        for i, genre_id in enumerate(genre_ids)
    ]
    dump = make_dump(spark, titles, ratings)
    estimates = predict_ratings(dump.wide_titles, dump.episodes)
    assert estimates.model <= 0.6 * estimates.baseline


def test_weak_feature_decides_between_genres_with_similar_priors(spark):
    counts = {
        ("Day", "Drama"): 520,
        ("Day", "War"): 480,
        ("Night", "Drama"): 490,
        ("Night", "War"): 510,
    }
    titles = [
        title(f"{key}{i}1", key[0], genres=key[1])
        for key in counts
        for i in range(counts[key])
    ]
    suggestions_df = suggest_genres(
        make_dump(spark, [*titles, title("t0", "Night", genres=None)]).titles
    ).rows
    assert suggestions_df.where("tconst = 't0'").first().suggested_genre == "War"


def test_model_too_large_to_broadcast_predicts_genres_with_bounded_shuffle(spark):
    # Every title has eight common tokens that occur with all 99 genres, plus a rare token that identifies its genre.
    titles = [
        title(f"t{i}", f"a b c d e f g h rare{i // 4}", genres=f"g{i // 4 % 99}")
        for i in range(4000)
    ]
    session = session_with_broadcast_threshold(spark, broadcast_bytes=120_000)
    with shuffling_at_most(session, 4_000_000):
        suggestions_df = suggest_genres(make_dump(session, titles).titles).rows
    assert_same_rows(
        suggestions_df.select("tconst", "suggested_genre"),
        [(row[0], row[-1]) for row in titles],
    )
