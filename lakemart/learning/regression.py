"""Ridge regression on categorical features with per-group effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions import ColumnOrName, not_null
from lakemart.functions.measures import row_count
from lakemart.learning.solver import solve
from lakemart.operators.joins import JoinSide
from lakemart.operators.skew import spread_join
from lakemart.runtime import checkpoint_dataframe, checkpoint_with_metrics

_RIDGE_PENALTY = 10.0
_TOLERANCE = 0.002


def categorical_feature(name: str, value: ColumnOrName) -> Column:
    """Encode a feature as a ``name=value`` string. Null is treated as a category too, encoded as ``name=``."""
    return F.concat(F.lit(f"{name}="), F.concat_ws("", value))


def with_prediction(
    examples: DataFrame,
    key: str,
    features: Column,
    group_prior_rows: float,
    default: float,
) -> DataFrame:
    """Add an ``estimate`` column to rows with an ``attributes`` struct, a ``group`` and a nullable ``label``.

    First fits a ridge regression on ``features``, an array of strings derived from the attributes. Then adds
    each group's mean residual over its labelled rows, shrunk as if it had ``group_prior_rows`` extra rows
    with zero residual. Unseen features and groups contribute nothing. If there are no labels, the estimate
    is ``default``. ``examples`` is read several times, so checkpoint it if it is expensive to compute.
    """
    ridge_predictions = JoinSide(_fit_predict_ridge(examples, features, default))
    predictions = ridge_predictions.join_to_skewed(examples, "attributes", [key]).drop(
        "attributes"
    )
    group_effects = (
        predictions.filter(not_null("label"))
        .groupBy("group")
        .agg(
            (F.expr("sum(label - estimate)") / (row_count() + group_prior_rows)).alias(
                "effect"
            )
        )
    )
    with_effects = spread_join(
        predictions, group_effects, "group", [key], keys_from=examples
    )
    return with_effects.withColumn(
        "estimate", F.expr("estimate + coalesce(effect, 0)")
    ).drop("effect")


def _fit_predict_ridge(
    examples: DataFrame, features: Column, default: float
) -> DataFrame:
    """Fit a ridge regression and return one ``estimate`` per distinct combination of ``attributes``.

    Each combination is aggregated into one weighted example, which gives the same fit. Every feature gets a
    coefficient, and the coefficients stay in a DataFrame throughout, so there is no limit on their number.
    """
    combinations = examples.groupBy("attributes").agg(
        F.avg("label").alias("label"), F.count("label").alias("weight")
    )
    combinations, metrics = checkpoint_with_metrics(
        combinations.withColumns(
            {
                "row": F.monotonically_increasing_id(),
                "clues": F.array_distinct(features),
            }
        ),
        mean=F.expr("try_divide(sum(label * weight), sum(weight))"),
    )
    if (mean := metrics["mean"]) is None:
        return combinations.select("attributes", F.lit(default).alias("estimate"))

    feature_rows = combinations.select(
        "row", "label", "weight", F.explode("clues").alias("unknown")
    )
    design_matrix = checkpoint_dataframe(
        feature_rows.filter("weight > 0").withColumn("entry", F.lit(1.0))
    )
    targets = design_matrix.groupBy("unknown").agg(
        F.sum((F.col("label") - mean) * F.col("weight")).alias("target")
    )
    coefficients = JoinSide(
        solve(
            targets.withColumn("diagonal", F.lit(_RIDGE_PENALTY)),
            design_matrix,
            _TOLERANCE,
        )
    )
    terms = coefficients.join_to_skewed(feature_rows, "unknown", ["row"], "inner")
    sums = terms.groupBy("row").agg(F.sum("value").alias("sum"))
    return combinations.join(sums, "row", "left").select(
        "attributes", (F.zeroifnull("sum") + mean).alias("estimate")
    )
