"""Compact the small files created by appends into fewer, sorted files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.measures import row_count, total
from lakemart.operators.ordered import OrderedGroups
from lakemart.plans.lake import Lake
from lakemart.runtime import (
    create_scratch_dir,
    checkpoint_dataframe,
    get_shuffle_partitions,
)
from lakemart.sources.tables import Table

# Roughly a few hundred megabytes per file for the titles table.
DEFAULT_ROWS_PER_FILE = 5_000_000

# Write each staged file as a single row group so it is not split across tasks when copied into the table.
_STAGING_WRITE_OPTIONS = {"parquet.block.size": 1 << 30}


class CompactionError(RuntimeError):
    """Raised when the compacted files do not match the table's rows. The table is left unchanged."""


def compact(table: Table, file_rows: int = DEFAULT_ROWS_PER_FILE) -> DataFrame:
    """Rewrite each partition that has more files than it needs into consecutive sorted files of ``file_rows`` rows.

    The new files are staged in the shared scratch directory. They replace the old files only if row
    counts and checksums match the table's in every partition. Returns ``files_before`` and
    ``files_after`` for each partition, with the partition values in the ``partition`` struct.
    """
    files_before = checkpoint_dataframe(_count_files_per_partition(table.fold()))
    row_counts = (
        table.read().groupBy(_partition_struct(table)).agg(row_count().alias("rows"))
    )
    fragmented_df = files_before.join(row_counts, "partition").filter(
        F.col("files") > F.ceil(F.col("rows") / file_rows)
    )
    if partitions := table.partitions_of(fragmented_df.select("partition.*")):
        source_df = table.read_stored().filter(table.within(partitions))
        staging_table = Table(
            table.spark, create_scratch_dir(table.spark, "compaction"), table.layout
        )
        repartitioned_df = _one_task_per_file(table, source_df, file_rows)
        staging_table.as_dealt(
            maxRecordsPerFile=file_rows, **_STAGING_WRITE_OPTIONS
        ).replace(repartitioned_df)
        _validate_compacted_rows(table, source_df, staging_table.read_stored())
        table.as_dealt(maxRecordsPerFile=file_rows).replace_partitions(
            staging_table.read_stored()
        )

    files_after = _count_files_per_partition(table).selectExpr(
        "partition", "files AS files_after"
    )
    return files_before.selectExpr("partition", "files AS files_before").join(
        files_after, "partition"
    )


def compact_lake(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Apply pending changes to both lake tables and compact them; return partition file counts before and after."""
    lake = Lake(spark, lake_dir)
    title_file_counts, episode_file_counts = (
        compact(table)
        .select(F.lit(table.layout.name).alias("table_name"), "partition.*", "*")
        .drop("partition")
        for table in (lake.titles, lake.episodes)
    )
    return title_file_counts.unionByName(episode_file_counts, allowMissingColumns=True)


def compact_titles(titles: Table, file_rows: int = DEFAULT_ROWS_PER_FILE) -> DataFrame:
    """Compact a titles table and return each partition's row count, id range, total votes and file counts."""
    file_counts = compact(titles, file_rows)
    partition_stats = (
        titles.read()
        .groupBy(_partition_struct(titles))
        .agg(
            row_count().alias("row_count"),
            F.min("tconst").alias("min_tconst"),
            F.max("tconst").alias("max_tconst"),
            total("num_votes").alias("total_votes"),
        )
    )
    return (
        partition_stats.join(file_counts, "partition")
        .select("partition.*", "*")
        .drop("partition")
    )


def _partition_struct(table: Table) -> Column:
    return F.struct(*table.layout.partition_by).alias("partition")


def _count_files_per_partition(table: Table) -> DataFrame:
    return (
        table.files().groupBy(_partition_struct(table)).agg(row_count().alias("files"))
    )


def _one_task_per_file(table: Table, rows: DataFrame, file_rows: int) -> DataFrame:
    keyed_df = rows.select("*", _partition_struct(table))
    ordered_groups = OrderedGroups.of(
        keyed_df,
        ["partition"],
        table.layout.sort_by or rows.columns,
        keys_from=keyed_df,
    )
    numbered_df = ordered_groups.with_position("position").rows()
    return numbered_df.repartition(
        get_shuffle_partitions(table.spark),
        "partition",
        F.expr(f"(position - 1) div {file_rows}"),
    )


def _validate_compacted_rows(table: Table, old: DataFrame, new: DataFrame) -> None:
    def compute_signed_checksums(rows: DataFrame, sign: int) -> DataFrame:
        checksum = F.hash(*rows.columns).cast("decimal(20)") * sign
        return rows.select(
            *table.layout.partition_by,
            F.lit(sign).alias("rows"),
            checksum.alias("checksum"),
        )

    by_partition = (
        compute_signed_checksums(old, -1)
        .union(compute_signed_checksums(new, 1))
        .groupBy(*table.layout.partition_by)
    )
    diff_df = by_partition.agg(
        F.sum("rows").alias("extra_rows"),
        F.sum("checksum").alias("checksum_difference"),
    )
    if mismatch := diff_df.filter(
        "extra_rows != 0 OR checksum_difference != 0"
    ).first():
        raise CompactionError(
            f"The compacted copy of {table.path} differs: {mismatch.asDict()}"
        )
