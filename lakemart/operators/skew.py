"""Salted joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.measures import row_count
from lakemart.runtime import get_shuffle_partitions

SKEW_THRESHOLD_SETTING = "spark.lakemart.hotGroupRows"
DEFAULT_SKEW_THRESHOLD = 20_000

# Salted keys are hash-partitioned, so using several salts per task evens out collisions.
_SALTS_PER_TASK = 8


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD)))


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Estimate the partitions needed for a row count. Late iterations need far fewer than the session default."""
    return min(rows // get_skew_threshold(spark) + 1, get_shuffle_partitions(spark))


def count_rows_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(row_count().alias("_size"))


def find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], threshold: int, keys_per_task: int = 1
) -> DataFrame:
    """Return the largest groups with more than ``threshold`` rows, at most ``keys_per_task`` per shuffle task.

    The limit makes the result safe to broadcast at any scale and leaves little skew: an omitted group
    cannot exceed the average number of rows per task divided by ``keys_per_task``.
    """
    hot_keys = key_counts.filter(F.col("_size") > threshold)
    return hot_keys.orderBy(F.desc("_size"), *keys).limit(
        keys_per_task * get_shuffle_partitions(key_counts.sparkSession)
    )


def spread_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "left",
    *,
    share_rows: int | None = None,
    keys_from: DataFrame | None = None,
    known_rows: int | None = None,
) -> DataFrame:
    """Return ``rows.join(table, key, how)``, salting the hot keys of ``rows`` to distribute them across tasks.

    For each hot key, the matching rows in ``table`` are replicated once per salt. ``table`` is also
    filtered to the keys present in ``rows``, which often makes it small enough for Spark to
    broadcast. Adaptive query execution (AQE) is not a substitute: it skips skew join optimization
    when either side comes directly from an aggregation.

    Args:
        spread_by: Columns that distinguish rows with the same join key. Their hash is the salt.
        share_rows: Target rows per salt, capped at the session's skew threshold. Use for joins that fan out.
        keys_from: A cheaper DataFrame than ``rows`` for counting keys. It must contain every key in ``rows``.
        known_rows: The row count of ``rows``, if known. Hot key detection is skipped when the count
            is too low for any key to be skewed.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the repeated rows of the table")
    spark = rows.sparkSession
    share_rows = (
        min(get_skew_threshold(spark), share_rows)
        if share_rows
        else get_skew_threshold(spark)
    )
    if known_rows is not None and known_rows <= share_rows:
        return rows.join(table, key, how)

    max_salts = F.lit(_SALTS_PER_TASK * get_shuffle_partitions(spark))
    num_salts = F.least(F.ceil(F.col("_size") / share_rows), max_salts)
    key_counts = count_rows_by_key(
        (rows if keys_from is None else keys_from).filter(F.isnotnull(key)), [key]
    )
    # Spark underestimates the size of aggregates. The merge hint stops it from broadcasting a row for every key.
    matched_df = table.join(key_counts.hint("merge"), key)
    replicated_df = matched_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )

    # Null join keys never match, so those rows can take any salt.
    row_num_salts = (
        F.when(F.isnull(key), max_salts).when(F.isnull("_size"), 1).otherwise(num_salts)
    )
    salted_df = rows.join(
        F.broadcast(find_hot_keys(key_counts, [key], share_rows, _SALTS_PER_TASK)),
        key,
        "left",
    )
    salted_df = salted_df.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), row_num_salts)
    )
    return (
        salted_df.drop("_size")
        .join(replicated_df.drop("_size"), [key, "_salt"], how)
        .drop("_salt")
    )
