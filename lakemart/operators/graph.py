"""Root resolution and connected components for graphs of any depth, in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.measures import row_count
from lakemart.operators.joins import JoinSide
from lakemart.operators.skew import spread_join, estimate_num_partitions
from lakemart.runtime import checkpoint_with_metrics, materialize_parquet_with_metrics


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Given one ``parent`` per ``node``, find each node's ``root``: its first ancestor not listed as a ``node``.

    ``depth`` is the number of edges to the root. Both are null for nodes in or descended from a cycle.
    Only internal nodes take part in the iteration; leaves are resolved by a single join to the result.
    """
    edges, metrics = checkpoint_with_metrics(edges, rows=row_count())
    parents = edges.selectExpr("parent AS node").distinct()
    internal_edges = edges.join(parents, "node", "left_semi")
    parent_roots = _resolve_by_pointer_doubling(internal_edges).toDF(
        "parent", "root", "depth", "arrived"
    )
    return spread_join(
        edges, parent_roots, "parent", ["node"], known_rows=metrics["rows"]
    ).selectExpr(
        "node",
        "CASE WHEN arrived IS NULL THEN parent WHEN arrived THEN root END AS root",
        "CASE WHEN arrived IS NULL THEN 1L WHEN arrived THEN depth + 1 END AS depth",
    )


def _resolve_by_pointer_doubling(edges: DataFrame) -> DataFrame:
    """Resolve roots by repeatedly replacing each node's pointer with its target's pointer.

    While resolvable nodes remain, the one closest to its root resolves in the next iteration. An
    iteration that resolves nothing therefore leaves only nodes that can never reach a root.
    """
    pointers = edges.selectExpr(
        "node", "parent AS target", "1L AS depth", "false AS arrived"
    )
    num_unresolved = None
    while True:
        pointers, metrics = materialize_parquet_with_metrics(
            pointers, "jumps", under_way=F.count_if(~F.col("arrived"))
        )
        if metrics["under_way"] in (0, num_unresolved):
            return pointers
        num_unresolved = metrics["under_way"]
        next_pointers = pointers.toDF(
            "target", "next_target", "next_depth", "next_arrived"
        )
        advanced = spread_join(
            pointers.filter("NOT arrived"),
            next_pointers,
            "target",
            ["node"],
            known_rows=num_unresolved,
        ).selectExpr(
            "node",
            "coalesce(next_target, target)",
            "depth + coalesce(next_depth, 0)",
            "coalesce(next_arrived, true)",
        )
        pointers = pointers.filter("arrived").union(advanced).hint("rebalance")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each non-isolated ``node``, given undirected ``edges`` between ``a`` and ``b``.

    Uses randomised contraction: each iteration maps every node to a representative, the member of its
    neighbourhood with the lowest hash. This removes a constant fraction of nodes regardless of topology
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). Once no edges remain,
    labels are propagated from the final representatives back to the original nodes.
    """
    edges, metrics = checkpoint_with_metrics(_distinct_edges(edges), edges=row_count())
    contractions = []
    while metrics["edges"] or not contractions:
        num_partitions = estimate_num_partitions(edges.sparkSession, metrics["edges"])
        edges = edges.coalesce(num_partitions)
        leaders = JoinSide(
            _choose_leaders(edges, seed=len(contractions)).coalesce(num_partitions)
        )
        contractions.append(leaders)
        contracted = _distinct_edges(_contract_edges(edges, leaders)).coalesce(
            num_partitions
        )
        edges, metrics = materialize_parquet_with_metrics(
            contracted, "edges", edges=row_count()
        )

    labels = contractions.pop()
    for leaders in reversed(contractions):
        labelled = labels.join_to_skewed(
            leaders.rows.toDF("member", "node"), "node", ["member"]
        )
        labels = JoinSide(
            labelled.selectExpr("member AS node", "coalesce(leader, node) AS leader")
        )
    return labels.rows.toDF("node", "component")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(F.lit(seed), endpoint).alias("lot"),
                F.col(endpoint).alias("id"),
            )
            for endpoint in "ab"
        )
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: JoinSide) -> DataFrame:
    """Replace both endpoints with their leaders. Many edges become duplicates, so salt by the original edge's hash."""
    edges = edges.withColumn("edge", F.xxhash64("a", "b"))
    for endpoint, other in ("ab", "ba"):
        joined = leaders.join_to_skewed(
            edges.withColumnRenamed(endpoint, "node"), "node", ["edge"]
        )
        edges = joined.selectExpr(f"leader AS {endpoint}", other, "edge")
    return edges
