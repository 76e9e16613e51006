"""Predict a title's genre from the words in its names and from its type, decade and runtime."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions.buckets import log_bucket
from lakemart.functions.measures import row_count
from lakemart.functions.text import words
from lakemart.learning.evaluation import EvaluationResult, evaluate, held_out
from lakemart.learning.regression import categorical_feature
from lakemart.operators.dedupe import deduplicate_by_max
from lakemart.operators.joins import JoinSide
from lakemart.operators.skew import spread_join
from lakemart.runtime import checkpoint_with_metrics, get_shuffle_partitions
from lakemart.schemas import EPISODE_TYPE

# Target number of (title, genre) scores per task, small enough to aggregate without spilling.
_SCORES_PER_TASK = 500_000


def suggest_genres(titles: DataFrame, smoothing: float = 3.0) -> EvaluationResult:
    """Predict a genre for every cleaned non-episode title, using the most frequent genre as the baseline.

    A genre's score starts at its prior, its frequency among training titles. Each feature that co-occurred with it
    shifts the score toward its frequency among titles with that feature. ``smoothing`` is a pseudo-count of titles
    that downweights rare features. The model is a table of feature-genre weights and is never collected.
    """
    attributes = F.array(
        categorical_feature("type", "title_type"),
        categorical_feature("decade", "decade"),
        categorical_feature("length", log_bucket("runtime_minutes", 1.6)),
    )
    features = F.concat(
        words(F.concat_ws(" ", "primary_title", "original_title")), attributes
    ).alias("clues")
    examples = titles.filter(~F.col("title_type").eqNullSafe(EPISODE_TYPE)).select(
        "tconst",
        held_out(),
        F.expr("size(genres) > 0 AS labelled"),
        F.array_distinct("genres").alias("genres"),
        features,
    )
    is_training = F.expr("labelled AND NOT held_out")
    examples, metrics = checkpoint_with_metrics(
        examples, works=row_count(), training=F.count_if(is_training)
    )
    train_examples = examples.filter(is_training)

    genre_examples = train_examples.select(F.explode("genres").alias("genre"), "clues")
    priors = JoinSide(
        genre_examples.groupBy("genre").agg(
            (row_count() / max(metrics["training"], 1)).alias("share")
        )
    )
    most_frequent = priors.rows.orderBy(F.desc("share"), "genre").first()
    fallback = F.lit(most_frequent.genre if most_frequent else None).cast("string")

    model = JoinSide(
        _fit_feature_weights(train_examples, genre_examples, priors, smoothing)
    )
    num_partitions = max(
        get_shuffle_partitions(titles.sparkSession),
        metrics["works"] * priors.measured["rows"] // _SCORES_PER_TASK,
    )
    contributions = _join_feature_weights(
        examples.select("tconst", "clues"), model, num_partitions
    ).select("tconst", F.inline("pulls"))
    # Truncate the scores so that floating-point summation order does not break ties.
    scores = contributions.groupBy("tconst", "genre").agg(
        F.expr("bigint((max(share) + sum(pull)) * 1e9) AS score")
    )
    top_genres = deduplicate_by_max(scores, ["tconst"], prefer=["score"])
    predictions = examples.drop("clues").join(top_genres, "tconst", "left")

    def hit_rate(genre: Column) -> Column:
        return F.avg(
            F.when(
                F.expr("held_out AND labelled"),
                F.array_contains("genres", genre).cast("int"),
            )
        )

    return evaluate(
        predictions.withColumn("suggested_genre", F.coalesce("genre", fallback)),
        ["tconst", "held_out", "labelled", "suggested_genre"],
        "Hit rate of the suggested genre",
        tested=F.count_if(F.expr("held_out AND labelled")),
        model=hit_rate(F.col("suggested_genre")),
        baseline=hit_rate(fallback),
    )


def _fit_feature_weights(
    train_examples: DataFrame,
    genre_examples: DataFrame,
    priors: JoinSide,
    smoothing: float,
) -> DataFrame:
    """Return each feature's title count (``uses``) and the prior and weight of each co-occurring genre (``pulls``)."""
    feature = F.explode("clues").alias("clue")
    cooccurrences = (
        genre_examples.select("genre", feature)
        .groupBy("clue", "genre")
        .agg(row_count().alias("together"))
    )
    feature_counts = (
        train_examples.select(feature).groupBy("clue").agg(row_count().alias("uses"))
    )
    weight = F.expr("together - uses * share") / (F.col("uses") + smoothing)
    weights = (
        priors.join_to_skewed(cooccurrences, "genre", ["clue"])
        .join(feature_counts, "clue")
        .withColumn("pull", weight)
    )
    return weights.groupBy("clue", "uses").agg(
        F.collect_list(F.struct("genre", "share", "pull")).alias("pulls")
    )


def _join_feature_weights(
    examples: DataFrame, model: JoinSide, num_partitions: int
) -> DataFrame:
    """Look up the weights (``pulls``) of each title's features, partitioned by title into ``num_partitions``.

    Frequent features co-occur with most genres and appear in most titles. They are broadcast and joined after
    repartitioning, so their weights are never shuffled. Only the weights of the remaining features are.
    """
    if model.is_small:
        title_features = examples.repartition(num_partitions, "tconst").withColumn(
            "clue", F.explode("clues")
        )
        return model.join_to(title_features, "clue", "inner").select("tconst", "pulls")

    frequent_weights, rare_weights = (part.drop("uses") for part in model.split("uses"))
    title_features = examples.select("tconst", F.explode("clues").alias("clue"))
    remaining_features = title_features.join(
        F.broadcast(frequent_weights.select("clue")), "clue", "left_anti"
    )
    rare_matches = spread_join(
        remaining_features, rare_weights, "clue", ["tconst"], "inner"
    ).selectExpr("tconst", "pulls AS fetched")
    repartitioned = examples.unionByName(
        rare_matches, allowMissingColumns=True
    ).repartition(num_partitions, "tconst")
    joined = repartitioned.withColumn("clue", F.explode_outer("clues")).join(
        F.broadcast(frequent_weights), "clue", "left"
    )
    return joined.select("tconst", F.coalesce("pulls", "fetched").alias("pulls"))
