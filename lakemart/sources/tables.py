"""Parquet tables with a declared layout."""

import json
import logging
import posixpath
import secrets
from collections.abc import Collection, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.measures import row_count
from lakemart.runtime import run_concurrently
from lakemart.schemas import Layout
from lakemart.sources.folders import Folder

log = logging.getLogger(__name__)

# Spark stages new partitions in a hidden directory with this prefix, then moves them into place one by one.
_STAGING_PREFIX = ".spark-staging-"

# A row's physical position: the hash of its file path and its row index within that file.
ROW_POSITION_COLUMNS = {
    "_file": "xxhash64(_metadata.file_path)",
    "_row": "_metadata.row_index",
}


def read_input(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read the input at ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(layout.ddl).parquet(f"{data_dir}/{layout.name}.parquet")


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    return (
        spark.range(1)
        .selectExpr(
            *(
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            )
        )
        .limit(0)
    )


def with_row_position(scan_df: DataFrame) -> DataFrame:
    """Add ``ROW_POSITION_COLUMNS`` to a DataFrame read directly from Parquet files."""
    return scan_df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in ROW_POSITION_COLUMNS.items())
    )


class Table:
    """A Snappy-compressed Parquet table stored at ``<root>/<layout.name>``.

    Every write returns its row count, observed during the write. Existing files are only deleted
    through Spark's own overwrite modes. A partition is identified by its *tag*, the JSON encoding
    of its partition values. Null is a valid partition value.
    """

    def __init__(
        self, spark: SparkSession, root: str, layout: Layout, **write_options: object
    ):
        self.spark = spark
        self._write_options = write_options
        self.root = str(root).rstrip("/")
        self.layout = layout
        self.path = f"{self.root}/{layout.name}"

    def create(self) -> "Table":
        """Make the table, empty, unless it exists. One that was declared with other columns is an error."""
        schema_dir = Folder(self.spark, f"{self.root}/_schemas")
        name = f"{self.layout.name}.ddl"
        if not schema_dir.has(name):
            schema_dir.add_note(name, self.layout.ddl)
        elif (existing_ddl := schema_dir.read_note(name)) != self.layout.ddl:
            raise ValueError(f"{self.path} exists with other columns: {existing_ddl}")
        Folder(self.spark, self.path).create()
        return self.recover()

    def recover(self) -> "Table":
        """Complete a partition overwrite that was interrupted by a crash.

        A crash can leave one partition missing, with its only copy still in the staging directory.
        A job that derives a table's new rows from its existing ones must call this before reading.
        """
        for name in Folder(self.spark, self.path).names():
            if name.startswith(_STAGING_PREFIX):
                staging_table = Table(
                    self.spark, self.path, replace(self.layout, name=name)
                )
                staging_dir = Folder(self.spark, staging_table.path)
                if staging_dir.has("_SUCCESS") and not staging_dir.has("_RECOVERED"):
                    target_table = Table(
                        self.spark, self.root, replace(self.layout, gather=False)
                    )
                    target_table._write(
                        staging_table.read_stored(), "overwrite", "dynamic"
                    )
                    staging_dir.add_note("_RECOVERED", "")
        return self

    def fold(self) -> "Table":
        """Ensure the data files hold the table's full contents. Required before every write."""
        return self.recover()

    def pending(self) -> range:
        """Return the change batches not yet compacted into the data files. Only keyed tables can have any."""
        return range(0)

    def declare(self, database: str) -> None:
        """Register an external table and its current partitions in the catalog. Dropping it keeps the files."""
        name = f"`{database}`.{self.layout.name}"
        partition_by = self.fold().layout.partition_by
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({self.layout.ddl}) USING parquet {partition_clause} LOCATION :path",
            {"path": Folder(self.spark, self.path).absolute_path()},
        )
        self.spark.sql(
            f"REPAIR TABLE {name} SYNC PARTITIONS"
            if partition_by
            else f"REFRESH TABLE {name}"
        )

    def without_gathering(self) -> "Table":
        """Return this table without the pre-write rebalance, for rows already clustered by partition."""
        return Table(self.spark, self.fold().root, replace(self.layout, gather=False))

    def as_dealt(self, **write_options: object) -> "Table":
        """Return this table configured for rows the caller has already repartitioned into the desired file layout."""
        return Table(
            self.spark,
            self.fold().root,
            replace(self.layout, gather=False, by_range=False),
            **write_options,
        )

    def exists(self) -> bool:
        return Folder(self.spark, self.root).has(self.layout.name)

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self.read_stored().drop(*self.layout.hidden)

    def read_stored(self) -> DataFrame:
        """Like :meth:`read`, but include the hidden columns."""
        return self._scan().selectExpr(*self.layout.stored.columns)

    def read_by_file(self) -> DataFrame:
        """Read the data files with a ``file_name`` column. Filtering on it prunes all other files."""
        return self._scan().selectExpr(*self.layout.columns, "_metadata.file_name")

    def files(self) -> DataFrame:
        """List the data files with their ``path``, ``length`` and partition values, without opening them."""
        partition_fields = [
            f"{name} {self.layout.columns[name]}" for name in self.layout.partition_by
        ]
        schema = ", ".join(
            [
                "path string, modificationTime timestamp, length bigint, content binary",
                *partition_fields,
            ]
        )
        files_df = (
            self.spark.read.format("binaryFile")
            .schema(schema)
            .load(self.path)
            .drop("modificationTime", "content")
        )
        # Without partition directories, the reader would treat the partition columns as data columns and fail.
        return (
            files_df
            if self.has_partitions() or not partition_fields
            else files_df.limit(0)
        )

    def has_partitions(self) -> bool:
        return any("=" in name for name in Folder(self.spark, self.path).names())

    def partition_tag(self) -> Column:
        return F.to_json(F.struct(*self.layout.partition_by))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition tags of ``rows``, one short string per partition."""
        partitions_df = rows.select(*self.layout.partition_by).distinct()
        return [tag for (tag,) in partitions_df.select(self.partition_tag()).collect()]

    def within(self, partition_tags: Collection[str]) -> Column:
        """Build a partition-pruning predicate that matches the given partitions.

        Avoids ``to_json``, which is not thread-safe when two jobs sharing the predicate list files concurrently.
        """
        partition_by = self.layout.partition_by

        def encode_partition(values: dict) -> str:
            return "/".join(
                str(values[name]).encode().hex().upper() if name in values else "-"
                for name in partition_by
            )

        partition_key = F.concat_ws(
            "/",
            *(F.expr(f"coalesce(hex(string({name})), '-')") for name in partition_by),
        )
        return partition_key.isin(
            [encode_partition(json.loads(tag)) for tag in partition_tags]
        )

    def append(self, rows: DataFrame) -> int:
        """Append rows without modifying existing files."""
        return self.fold()._write(rows, "append")["rows"]

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the entire table, even if ``rows`` is empty."""
        return self.replace_and_measure(rows)["rows"]

    def clear(self) -> None:
        self.replace(create_empty_df(self.spark, self.layout.columns))

    def replace_and_measure(self, rows: DataFrame, /, **metrics: Column) -> dict:
        """Like :meth:`replace`, but return the observed ``metrics``, plus the row count under ``rows``."""
        return self.fold()._write(
            rows,
            "overwrite",
            "static",
            *(metric.alias(name) for name, metric in metrics.items()),
        )

    def replace_partitions(self, rows: DataFrame) -> int:
        """Dynamically overwrite the partitions present in ``rows``, leaving all others untouched."""
        return self.fold()._write(rows, "overwrite", "dynamic")["rows"]

    def replace_and_read(self, rows: DataFrame) -> tuple[int, DataFrame]:
        """Like :meth:`replace_partitions`, but also read back just the newly written rows."""
        if not self.fold().has_partitions():
            return self.replace_partitions(rows), self.read()
        written_count, written_tags = self._fill_partitions(rows)
        return written_count, self.read().filter(self.within(written_tags))

    def rewrite_partitions(
        self, partition_tags: Collection[str], rows: DataFrame
    ) -> int:
        """Like :meth:`replace_partitions`, but also truncate any listed partition that receives no rows.

        ``rows`` may be derived from this table, because Spark swaps the files only after the last task finishes.
        """
        if not self.fold().has_partitions():
            return self.replace_partitions(rows)
        written_count, written_tags = self._fill_partitions(rows)
        if tags_to_truncate := set(partition_tags) - written_tags:
            self._write_empty(tags_to_truncate)
        return written_count

    def _fill_partitions(self, rows: DataFrame) -> tuple[int, set[str]]:
        """Overwrite the partitions present in ``rows`` and return the row count and those partitions' tags."""
        tags = F.transform(
            F.collect_set(F.struct(*self.layout.partition_by)),
            lambda values: F.to_json(values),
        )
        write_metrics = self._write(rows, "overwrite", "dynamic", tags.alias("tags"))
        return write_metrics["rows"], set(write_metrics["tags"])

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self.layout.stored.ddl).parquet(self.path)

    def _write(
        self,
        rows: DataFrame,
        mode: str,
        overwrite_mode: str = "static",
        *metrics: Column,
    ) -> dict:
        hidden_columns = {
            name: data_type
            for name, data_type in self.layout.hidden.items()
            if name in rows.columns
        }
        columns = {**self.layout.columns, **hidden_columns}
        typed_df = rows.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in columns.items()
            )
        )
        observation = Observation()
        writer = (
            self._arrange(typed_df)
            .observe(observation, row_count().alias("rows"), *metrics)
            .write
        )
        writer = writer.options(
            compression="snappy",
            partitionOverwriteMode=overwrite_mode,
            **_commit_options(),
        )
        writer.options(**self._write_options).parquet(
            self.path, mode=mode, partitionBy=list(self.layout.partition_by)
        )
        write_metrics = observation.get
        log.info("Wrote %d rows to %s", write_metrics["rows"], self.path)
        return write_metrics

    def _arrange(self, rows: DataFrame) -> DataFrame:
        partition_by = self.layout.partition_by
        sort_by = self.layout.sort_by
        if self.layout.by_range or not partition_by:
            return rows.orderBy(*self.layout.order) if sort_by else rows
        if self.layout.gather:
            # Unlike repartition, rebalance lets Spark split a skewed partition across multiple tasks.
            rows = rows.hint("rebalance", *partition_by)
        return rows.sortWithinPartitions(*partition_by, *sort_by)

    def _write_empty(self, partition_tags: Collection[str]) -> None:
        """Overwrite each given partition with an empty file, since dynamic overwrite skips partitions with no rows."""
        partition_by = self.layout.partition_by
        empty_df = self.read().drop(*partition_by).limit(0)
        partitions_df = (
            self.files()
            .filter(self.within(partition_tags))
            .groupBy(*partition_by)
            .agg(F.min("path").alias("path"))
        )
        partition_paths = [
            posixpath.dirname(partition.path) for partition in partitions_df.collect()
        ]
        run_concurrently(
            self.spark,
            *(
                partial(empty_df.write.parquet, path, mode="overwrite")
                for path in partition_paths
            ),
        )


def _commit_options() -> dict[str, str]:
    """Return Hadoop committer options that make writes safe against lost tasks and crashes on any cluster."""
    return {
        # Output becomes visible only after all tasks finish, and a _SUCCESS file marks the commit.
        "mapreduce.fileoutputcommitter.algorithm.version": "1",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        # With the default attempt ID of 0, the commit would also pick up files left by a crashed write.
        "mapreduce.job.application.attempt.id": str(secrets.randbits(31)),
    }
