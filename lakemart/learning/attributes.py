"""Predict missing title ratings and runtimes from title attributes and the parent series."""

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.buckets import clamp, log_bucket
from lakemart.learning.evaluation import EvaluationResult, evaluate, held_out
from lakemart.learning.regression import categorical_feature, with_prediction
from lakemart.operators.joins import JoinSide
from lakemart.runtime import checkpoint_with_metrics
from lakemart.schemas import RATING_SCALE

# In minutes. Runtimes outside this range are excluded from training, and predictions are clamped to it.
VALID_RUNTIME_RANGE = (1, 600)
_DEFAULT_RUNTIME_MINUTES = 30


def predict_ratings(titles: DataFrame, episodes: DataFrame) -> EvaluationResult:
    """Predict a rating for every title in the wide table, using the mean training rating as the baseline."""
    rating = _null_if_out_of_range("average_rating", RATING_SCALE)
    examples, train_metrics = _build_examples(
        titles,
        episodes,
        "average_rating",
        rating,
        length=log_bucket("runtime_minutes", 1.4),
    )
    raw_predictions = with_prediction(
        examples,
        "tconst",
        _build_features(),
        group_prior_rows=2.0,
        default=sum(RATING_SCALE) / 2,
    )
    predictions = raw_predictions.withColumn(
        "predicted_rating", clamp(F.col("estimate"), RATING_SCALE)
    )

    actual = F.when(F.col("held_out"), rating)
    return evaluate(
        predictions,
        ["tconst", "held_out", "average_rating", "predicted_rating"],
        "Root mean squared error of the rating",
        tested=F.count(actual),
        model=F.sqrt(F.avg((actual - F.col("predicted_rating")) ** 2)),
        baseline=F.sqrt(F.avg((actual - F.lit(train_metrics["mean"])) ** 2)),
    )


def impute_runtimes(titles: DataFrame, episodes: DataFrame) -> EvaluationResult:
    """Predict a runtime for every cleaned title, using the median training runtime of its type as the baseline.

    The model is fitted on log runtime because type, genre and series effects are multiplicative.
    """
    minutes = _null_if_out_of_range("runtime_minutes", VALID_RUNTIME_RANGE)
    examples, _ = _build_examples(
        titles, episodes, "runtime_minutes", F.ln(minutes), length=F.lit(0)
    )
    examples = examples.withColumn("title_type", F.col("attributes.title_type"))
    raw_predictions = with_prediction(
        examples,
        "tconst",
        _build_features(),
        group_prior_rows=0.3,
        default=log(_DEFAULT_RUNTIME_MINUTES),
    )

    # An exact median is cheap here: it keeps one count per distinct value, and there are at most 600.
    median = F.median(F.when(~F.col("held_out"), minutes)).alias("type_median")
    medians = JoinSide(examples.groupBy("title_type").agg(median))
    imputed = medians.join_to_skewed(
        raw_predictions, "title_type", ["tconst"]
    ).withColumns(
        {
            "estimated_minutes": clamp(F.exp("estimate"), VALID_RUNTIME_RANGE),
            "type_median": F.coalesce("type_median", examples.select(median).scalar()),
        }
    )

    actual = F.when(F.col("held_out"), minutes)
    return evaluate(
        imputed,
        ["tconst", "held_out", "runtime_minutes", "estimated_minutes"],
        "Mean absolute error of the runtime",
        tested=F.count(actual),
        model=F.avg(F.abs(actual - F.col("estimated_minutes"))),
        baseline=F.avg(F.abs(actual - F.col("type_median"))),
    )


def _build_examples(
    titles: DataFrame,
    episodes: DataFrame,
    target_col: str,
    label: Column,
    length: Column,
) -> tuple[DataFrame, dict]:
    """Return the input for :func:`with_prediction` and metrics with the mean label. Held-out titles get null labels."""
    episode_parents = episodes.selectExpr("episode_tconst AS tconst", "parent_tconst")
    is_episode = F.isnotnull("parent_tconst").alias("is_episode")
    examples = titles.join(episode_parents, "tconst", "left").select(
        "tconst",
        target_col,
        held_out(),
        F.struct(
            is_episode, "title_type", "decade", "genres", length.alias("length")
        ).alias("attributes"),
        F.coalesce("parent_tconst", "tconst").alias("group"),
        F.when(~held_out(), label).alias("label"),
    )
    return checkpoint_with_metrics(examples, mean=F.avg("label"))


def _build_features() -> Column:
    scalar_features = F.array(
        *(
            categorical_feature(name, f"attributes.{name}")
            for name in ("title_type", "decade", "length")
        )
    )
    genre_features = F.transform(
        "attributes.genres", lambda genre: categorical_feature("genre", genre)
    )
    # Episodes get separate coefficients so that one long series cannot dominate the genre coefficients for movies.
    prefix = F.when(F.col("attributes.is_episode"), "episode ").otherwise("title ")
    return F.transform(
        F.concat(scalar_features, genre_features),
        lambda feature: F.concat(prefix, feature),
    )


def _null_if_out_of_range(col_name: str, bounds: tuple[int, int]) -> Column:
    return F.when(F.col(col_name).between(*bounds), F.col(col_name).cast("double"))
