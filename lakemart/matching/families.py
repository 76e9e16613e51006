"""Graph-based title grouping: episode hierarchies and clusters of shared names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import not_null
from lakemart.functions.measures import row_count
from lakemart.operators.graph import connected_components, resolve_roots
from lakemart.operators.skew import spread_join
from lakemart.plans.enrich import alias_for_join
from lakemart.runtime import checkpoint_with_metrics
from lakemart.schemas import EPISODE_TYPE


def episode_root_series(episodes: DataFrame, titles: DataFrame) -> DataFrame:
    """Resolve each episode to its root series, following any parent episodes. ``endless`` flags cycles."""
    edges = episodes.selectExpr(
        "episode_tconst AS node", "parent_tconst AS parent"
    ).filter(not_null("node"))
    roots_with_titles = spread_join(
        resolve_roots(edges),
        alias_for_join(titles, "root", root_title="primary_title"),
        "root",
        ["node"],
    )
    return roots_with_titles.selectExpr(
        "node AS episode_tconst",
        "root AS root_tconst",
        "root_title",
        "int(depth) AS depth",
        "root IS NULL AS endless",
    )


def title_alias_clusters(titles: DataFrame) -> DataFrame:
    """Cluster non-episode titles that are connected through shared primary or original names, ignoring case."""
    primary, original = (
        F.nullif(F.lower(F.trim(column)), F.lit(""))
        for column in ("primary_title", "original_title")
    )
    title_names = titles.filter(~F.col("title_type").eqNullSafe(EPISODE_TYPE)).select(
        "tconst", F.coalesce(primary, original).alias("name"), original.alias("alias")
    )
    title_names, metrics = checkpoint_with_metrics(title_names, rows=row_count())
    # Names are the nodes and each title is one edge, so titles that share a name need no pairwise edges.
    return cluster_by_name(
        title_names, title_names.selectExpr("name AS a", "alias AS b"), metrics["rows"]
    )


def cluster_by_name(
    titles: DataFrame, name_edges: DataFrame, known_rows: int | None = None
) -> DataFrame:
    """Cluster titles whose ``name`` values are equal or connected by edges between names ``a`` and ``b``.

    Returns each ``tconst`` with its cluster's minimum id and size. A title with a null name is a singleton cluster.
    """
    components = connected_components(name_edges).toDF("name", "family")
    joined = spread_join(
        titles.select("tconst", "name"),
        components,
        "name",
        ["tconst"],
        known_rows=known_rows,
    )
    members = joined.selectExpr("tconst", "coalesce(family, name) AS family")
    members, metrics = checkpoint_with_metrics(members, rows=row_count())
    clusters = members.groupBy("family").agg(
        F.min("tconst").alias("least_id"), row_count().alias("titles")
    )
    labelled = spread_join(
        members,
        clusters.filter("titles > 1"),
        "family",
        ["tconst"],
        known_rows=metrics["rows"],
    )
    return labelled.selectExpr(
        "tconst",
        "coalesce(least_id, tconst) AS cluster_id",
        "coalesce(titles, 1) AS cluster_size",
    )
