"""Pre-load profiling of a raw table's contents and the effects of cleaning it."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions import not_null
from lakemart.functions.measures import true_condition_names, row_count, total
from lakemart.functions.parsing import present
from lakemart.operators.joins import JoinSide
from lakemart.operators.skew import count_rows_by_key
from lakemart.plans.clean import normalize_nulls, get_numeric_parsers
from lakemart.plans.dump import Dump
from lakemart.schemas import DATASETS, Dataset


def run_check_on_all_tables(
    dump: Dump, check: Callable[[DataFrame, Dataset], DataFrame]
) -> DataFrame:
    """Run a check on each raw table in a dump and union the results, tagged with ``table_name``."""
    results = (
        check(dump.raw(dataset), dataset).select(
            F.lit(dataset.layout.name).alias("table_name"), "*"
        )
        for dataset in DATASETS
    )
    return reduce(DataFrame.union, results)


def cleaning_row_counts(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count raw rows by cleaning outcome: dropped as a duplicate ID, filtered out as incomplete, or retained."""
    is_complete = not_null(*dataset.required)
    id_stats = (
        normalize_nulls(raw, dataset)
        .groupBy("tconst")
        .agg(row_count().alias("copies"), F.bool_or(is_complete).alias("kept"))
    )
    return id_stats.select(
        total("copies").alias("raw_rows"),
        total(F.col("copies") - 1).alias("repeat_rows"),
        F.count_if(~F.col("kept")).alias("filtered_rows"),
        F.count_if("kept").alias("kept_rows"),
    )


def column_profile(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each column's missing count, exact distinct count, maximum length and most frequent value."""
    unpivoted = normalize_nulls(raw, dataset).unpivot(
        [], dataset.columns, "column_name", "value"
    )
    value_counts = unpivoted.groupBy("column_name", "value").agg(
        row_count().alias("times")
    )
    # Add a zero count per column so that every column is profiled even when the table is empty.
    zero_counts = raw.sparkSession.range(1).select(
        F.explode(F.lit(dataset.columns)), F.lit(None), F.lit(0)
    )

    has_value = F.isnotnull("value")
    most_frequent = F.min(
        F.when(has_value, F.struct(F.negative("times").alias("rarity"), "value"))
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum("times").alias("row_count"),
            F.sum(F.when(~has_value, F.col("times"))).alias("missing_count"),
            F.count("value").alias("distinct_count"),
            F.max(F.length("value")).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
        )
    )


def rejected_numbers(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the non-missing raw values that fail numeric parsing, which cleaning silently converts to null."""
    parsers = get_numeric_parsers(dataset)
    rejected = raw.select(
        *(
            F.when(parse(name).isNull(), present(name)).alias(name)
            for name, parse in parsers.items()
        )
    )
    unpivoted = rejected.unpivot([], list(parsers), "column_name", "raw_value").filter(
        not_null("raw_value")
    )
    return unpivoted.groupBy("column_name", "raw_value").agg(
        row_count().alias("row_count")
    )


def duplicate_keys(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Return each duplicate ID with its row count, distinct row count and conflicting columns."""
    normalized = normalize_nulls(raw, dataset).withColumn(
        "id", F.coalesce("tconst", F.lit(""))
    )
    # Most IDs are unique, so filtering to duplicate IDs first often leaves few rows to compare column by column.
    duplicate_ids = JoinSide(
        count_rows_by_key(normalized, ["id"]).filter("_size > 1").select("id")
    )
    variants = (
        duplicate_ids.narrow(normalized, "id")
        .groupBy(*dataset.columns)
        .agg(row_count().alias("copies"))
    )
    conflict_checks = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, row_count() - 1)
        for name in dataset.columns
        if name != "tconst"
    }
    id_stats = variants.groupBy("tconst").agg(
        F.sum("copies").alias("copies"),
        row_count().alias("variants"),
        true_condition_names(conflict_checks).alias("differing_columns"),
    )
    return id_stats.filter("copies > 1")
