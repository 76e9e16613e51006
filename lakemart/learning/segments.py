"""Cluster series by mean rating, rating variability and episode count."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import not_null
from lakemart.functions.measures import row_count
from lakemart.runtime import run_concurrently, checkpoint_with_metrics

_CLUSTER_FEATURES = ("avg_rating", "rating_stddev", "ln(rated_count)")

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_SPREAD_EPSILON = 1e-12


def cluster_series(
    episodes: DataFrame, num_clusters: int = 5, min_episodes: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign a ``segment`` to each series with enough rated episodes, numbered from lowest to highest rating.

    Runs k-means on mean rating, rating standard deviation and log episode count, each standardised to
    unit variance. K-means can converge to a poor local optimum, so the best of ``num_runs`` fits is kept.
    """
    series = (
        episodes.filter(not_null("average_rating"))
        .groupBy("parent_tconst")
        .agg(
            row_count().alias("rated_count"),
            F.avg("average_rating").alias("avg_rating"),
            F.stddev_pop("average_rating").alias("rating_stddev"),
        )
        .filter(F.col("rated_count") >= min_episodes)
    )
    features = [F.expr(feature) for feature in _CLUSTER_FEATURES]
    series, metrics = checkpoint_with_metrics(
        series,
        rows=row_count(),
        means=F.array(*map(F.avg, features)),
        spreads=F.array(*map(F.stddev_pop, features)),
    )
    if not metrics["rows"]:
        return series.withColumn("segment", F.lit(0))

    scaled_features = [
        (feature - mean) / stddev if stddev > _SPREAD_EPSILON else F.lit(0.0)
        for feature, mean, stddev in zip(features, metrics["means"], metrics["spreads"])
    ]
    points = series.withColumn("features", array_to_vector(F.array(*scaled_features)))
    # The default solver fails when there are fewer distinct points than clusters.
    estimators = (
        KMeans(k=num_clusters, seed=seed, maxIter=100, tol=0.01, solver="row")
        for seed in range(num_runs)
    )
    fit_jobs = (partial(estimator.fit, points) for estimator in estimators)
    model = min(
        run_concurrently(series.sparkSession, *fit_jobs),
        key=lambda fitted: fitted.summary.trainingCost,
    )

    centroids = model.clusterCenters()
    clusters_by_rating = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster][0]
    )
    segment = F.array_position(F.lit(clusters_by_rating), F.col("prediction")) - 1
    return model.transform(points).select(
        *series.columns, segment.cast("int").alias("segment")
    )
