"""Exact nearest-neighbour search on shared features, scaling linearly with the number of items."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.operators.dedupe import deduplicate_by_max
from lakemart.operators.ranking import top_n_per_group
from lakemart.operators.skew import spread_join


def find_nearest_neighbours(features: DataFrame, k: int) -> DataFrame:
    """Return each item's ``k`` nearest neighbours with their ``rank``.

    ``features`` has one row per ``item`` and feature (``trait``), with the item's ``popularity`` and the
    feature's ``score`` and ``kind``. The similarity of two items is the highest score among their shared
    features. Ties are broken by higher neighbour popularity, then by lower ID.

    Two pruning steps preserve the all-pairs result. First, only a feature's ``k + 1`` most popular items
    are candidates, since they outrank all others on that feature. Second, a feature with that many
    items already supplies ``k`` neighbours, so an item's lower-scoring features can be skipped.
    """
    top_items = top_n_per_group(
        features.drop("score", "kind"), ["trait"], [F.desc("popularity"), "item"], k + 1
    )
    candidate_struct = F.struct(F.col("item").alias("neighbour"), "popularity")
    candidate_lists = (
        top_items.groupBy("trait")
        .agg(F.collect_list(candidate_struct).alias("holders"))
        .filter("size(holders) > 1")
    )

    joined = spread_join(
        features.drop("popularity"), candidate_lists, "trait", ["item"], "inner"
    )
    score_threshold = F.max(F.when(F.size("holders") > k, F.col("score"))).over(
        Window.partitionBy("item")
    )
    pruned = joined.withColumn("floor", score_threshold).filter(
        "floor IS NULL OR score >= floor"
    )
    candidates = pruned.select("item", "score", "kind", F.inline("holders")).filter(
        "neighbour != item"
    )
    best_matches = deduplicate_by_max(
        candidates, ["item", "neighbour"], prefer=["score"]
    )
    return top_n_per_group(
        best_matches, ["item"], [F.desc("score"), F.desc("popularity"), "neighbour"], k
    )
