"""Integrity checks on the cleaned tables: orphaned references and episode numbering gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions import not_null
from lakemart.functions.measures import true_condition_names, row_count
from lakemart.operators.ordered import OrderedGroups
from lakemart.operators.skew import spread_join
from lakemart.schemas import EPISODE_TYPE, SERIES_TYPES


def find_referential_violations(
    titles: DataFrame, ratings: DataFrame, episodes: DataFrame
) -> DataFrame:
    """Return one row per ``issue`` and offending ID for the mismatches that the lake's left joins turn into nulls."""
    titles = titles.selectExpr("tconst", "title_type", "true AS is_title")
    ratings = ratings.filter(not_null("tconst")).selectExpr(
        "tconst", "true AS is_rated"
    )
    episode_refs = episodes.selectExpr(
        "episode_tconst AS tconst", "parent_tconst"
    ).filter(not_null("tconst"))
    title_missing = F.isnull("is_title")

    title_checks = {
        "rating_without_title": F.col("is_rated") & title_missing,
        "episode_without_title": F.isnotnull("parent_tconst") & title_missing,
        "episode_without_link": F.isnull("parent_tconst")
        & (F.col("title_type") == EPISODE_TYPE),
    }
    joined_on_id = titles.join(ratings, "tconst", "full").join(
        episode_refs, "tconst", "full"
    )

    parent_checks = {
        "parent_missing": title_missing,
        "parent_not_series": ~title_missing
        & (F.isnull("title_type") | ~F.col("title_type").isin(*SERIES_TYPES)),
    }
    parents = titles.withColumnRenamed("tconst", "parent_tconst")
    joined_on_parent = spread_join(
        episode_refs, parents, "parent_tconst", spread_by=["tconst"]
    )

    return joined_on_parent.select(
        F.explode(true_condition_names(parent_checks)).alias("issue"),
        "tconst",
        "parent_tconst",
    ).union(
        joined_on_id.select(
            F.explode(true_condition_names(title_checks)), "tconst", F.lit(None)
        )
    )


def find_episode_numbering_issues(episodes: DataFrame) -> DataFrame:
    """Find ranges of missing episode numbers (``gap``) and duplicate numbers (``repeat``) in each season.

    Gaps are detected by comparing adjacent existing numbers, so an outlier in the millions adds no cost.
    """
    season_keys = ["parent_tconst", "season_number"]
    numbered_episodes = episodes.filter("season_number >= 1 AND episode_number >= 1")
    number_counts = numbered_episodes.groupBy(*season_keys, "episode_number").agg(
        row_count().alias("uses")
    )
    with_previous = OrderedGroups.of(
        number_counts, season_keys, ["episode_number"]
    ).with_nearby(
        1, lambda window: {"number_before": F.lag("episode_number", 1, 0).over(window)}
    )

    def build_issue(
        kind: str, first_expr: str, last_expr: str, count_expr: str
    ) -> Column:
        field_exprs = {
            "first_number": first_expr,
            "last_number": last_expr,
            "episode_count": count_expr,
        }
        return F.struct(
            F.lit(kind).alias("kind"),
            *(F.expr(expr).alias(name) for name, expr in field_exprs.items())
        )

    gap = build_issue("gap", "number_before + 1", "episode_number - 1", "0L")
    duplicate = build_issue("repeat", "episode_number", "episode_number", "uses")
    issues = F.array(
        F.when(F.expr("episode_number - number_before > 1"), gap),
        F.when(F.expr("uses > 1"), duplicate),
    )
    return with_previous.rows().select(*season_keys, F.inline(F.array_compact(issues)))
