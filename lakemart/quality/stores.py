"""Pre- and post-load checks: constraint violations, overwrite impact and lake-to-serving reconciliation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions import not_null
from lakemart.functions.measures import row_count
from lakemart.operators.joins import JoinSide
from lakemart.plans.serving_rules import COUNT_RANGE, TITLE_RULES, YEAR_RANGE
from lakemart.runtime import checkpoint_dataframe
from lakemart.schemas import LAKE_TITLES

# Serving table constraints: the non-nullable columns and the bounds of the unsigned columns.
TITLE_REQUIRED = ("title_type", "original_title", "is_adult")
TITLE_LIMITS = {
    **dict.fromkeys(("start_year", "end_year", "decade"), YEAR_RANGE),
    **dict.fromkeys(("runtime_minutes", "num_votes"), COUNT_RANGE),
}
EPISODE_REQUIRED = ("episode_tconst",)
EPISODE_LIMITS = {
    **dict.fromkeys(("series_start_year", "decade"), YEAR_RANGE),
    **dict.fromkeys(("season_number", "episode_number", "num_votes"), COUNT_RANGE),
}


def find_serving_violations(titles: DataFrame, episodes: DataFrame) -> DataFrame:
    """Find every lake value that violates a serving constraint, whether a load would repair, accept or reject it."""
    return _find_constraint_violations(
        titles, "titles", "tconst", TITLE_REQUIRED, TITLE_LIMITS
    ).union(
        _find_constraint_violations(
            episodes, "episodes", "episode_tconst", EPISODE_REQUIRED, EPISODE_LIMITS
        )
    )


def _find_constraint_violations(
    df: DataFrame,
    table_name: str,
    id_column: str,
    required: Sequence[str],
    limits: Mapping[str, tuple[int, int]],
) -> DataFrame:
    def build_violation(
        condition: Column, name: str, violation_type: str, value: Column
    ) -> Column:
        fields = (
            F.lit(name).alias("column_name"),
            F.lit(violation_type).alias("problem"),
            value.alias("bad_value"),
        )
        return F.when(condition, F.struct(*fields))

    violations = F.array(
        *(
            build_violation(F.isnull(name), name, "null", F.lit(None).cast("int"))
            for name in required
        ),
        *(
            build_violation(~F.col(name).between(*bounds), name, "range", F.col(name))
            for name, bounds in limits.items()
        ),
    )
    exploded = df.select(
        F.lit(table_name).alias("table_name"),
        F.col(id_column).alias("tconst"),
        F.inline(violations),
    )
    return exploded.filter(not_null("problem"))


def reconcile_titles(
    lake_titles: DataFrame, serving_titles: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Compare lake and serving counts and mean ratings by type and decade, using the serving key values."""

    def aggregate_titles(titles: DataFrame, prefix: str) -> DataFrame:
        groups = titles.groupBy("title_type", "decade")
        return groups.agg(
            row_count().alias(f"{prefix}_count"),
            F.avg("average_rating").alias(f"{prefix}_avg_rating"),
        )

    lake_stats = aggregate_titles(TITLE_RULES.convert(lake_titles), "lake")
    serving_stats = aggregate_titles(serving_titles, "serving")
    joined = lake_stats.join(serving_stats, ["title_type", "decade"], "full").fillna(
        0, ["lake_count", "serving_count"]
    )
    lake_mean = F.col("lake_avg_rating")
    serving_mean = F.col("serving_avg_rating")
    means_match = F.coalesce(
        F.abs(lake_mean - serving_mean) <= tolerance, lake_mean.eqNullSafe(serving_mean)
    )
    is_match = (F.col("lake_count") == F.col("serving_count")) & means_match
    return joined.select(
        "title_type",
        "decade",
        "lake_count",
        "serving_count",
        lake_mean,
        serving_mean,
        is_match.alias("agrees"),
    )


def assess_overwrite_impact(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Report how overwriting the lake partitions present in ``incoming`` would affect each title.

    A title is ``added``, ``changed``, ``lost`` if its partition is overwritten without it, or
    ``doubled`` if it arrives in a different partition while its old partition is retained.
    """
    partition_key = F.struct(*LAKE_TITLES.partition_by)
    attributes = F.struct(*(name for name in LAKE_TITLES.columns if name != "tconst"))
    incoming = checkpoint_dataframe(incoming)
    old_rows = existing.select(
        "tconst", attributes.alias("old"), partition_key.alias("old_partition")
    )
    diff = old_rows.join(
        incoming.select("tconst", attributes.alias("new")), "tconst", "full"
    ).filter("NOT old <=> new")

    replaced_partitions = incoming.select(
        partition_key.alias("old_partition"), F.lit(True).alias("replaced")
    ).distinct()
    effect = (
        F.when(F.isnull("old_partition"), "added")
        .when(F.col("replaced") & F.isnotnull("new"), "changed")
        .when(F.col("replaced"), "lost")
        .when(F.isnotnull("new"), "doubled")
    )
    classified = (
        JoinSide(replaced_partitions)
        .join_to_skewed(diff, "old_partition", ["tconst"])
        .withColumn("effect", effect)
    )
    return classified.filter(not_null("effect")).selectExpr(
        "tconst",
        "effect",
        "old_partition.title_type AS old_title_type",
        "old_partition.decade AS old_decade",
        "new.title_type AS new_title_type",
        "new.decade AS new_decade",
    )
