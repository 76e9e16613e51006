"""Upserts and deletes on a partitioned Parquet table."""

from collections.abc import Sequence
from dataclasses import replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemart.operators.bitmaps import Bitmap, KeyFilter
from lakemart.operators.joins import JoinSide, broadcast_bytes, estimate_size_bytes
from lakemart.schemas import Layout
from lakemart.sources.folders import Folder
from lakemart.sources.state import INITIAL_BATCH_ID, BatchPartitionedTable
from lakemart.sources.tables import ROW_POSITION_COLUMNS, Table, with_row_position

COMPACTION_INTERVAL_SETTING = "spark.lakemart.foldEvery"
DEFAULT_COMPACTION_INTERVAL = 32
DEFAULT_BUCKETS = 16


class KeyedTable(Table):
    """A merge-on-read table, where applying a change batch only costs writing that batch.

    Changes scattered across keys touch every file, so copy-on-write would rewrite the whole table for each batch.
    Instead, batches are stored in ``<root>/_changes/<name>`` and applied on every read. They are compacted into
    the base partitions periodically and before any other kind of write.

    Reads apply changes without shuffling the table. Keys from small batches are broadcast. Rows superseded by
    larger batches are located once, using only their keys, then skipped by file position with a deletion vector.
    """

    def __init__(self, spark: SparkSession, root: str, layout: Layout, key: str):
        super().__init__(spark, root, layout)
        self.key = key
        # A batch holds a tombstone (``cleared``) row for each changed key, plus the new rows for those keys.
        batch_layout = Layout(
            layout.name, {**layout.columns, "cleared": "boolean"}, hidden=layout.hidden
        )
        self._batches = BatchPartitionedTable(
            spark, f"{self.root}/_changes", batch_layout
        )
        self._marks = Folder(spark, f"{self.root}/_changes/{layout.name}.marks")
        self._outdated: dict[str, tuple[set[str], int, Bitmap]] = {}
        self._searching = Lock()

    def merge(self, changed_keys: DataFrame, new_rows: DataFrame) -> int:
        """Replace the rows for ``changed_keys`` with ``new_rows`` and return the number of new rows.

        A changed key with no new row is deleted, and key matching is null-safe. The merge is atomic
        and idempotent.
        """
        batch = new_rows.withColumn("cleared", F.lit(False)).unionByName(
            changed_keys.withColumn("cleared", F.lit(True)), allowMissingColumns=True
        )
        batch_id = self.batch_count()
        metric_exprs = {
            "new": F.count_if(~F.col("cleared")),
            "bytes": estimate_size_bytes(self.layout.columns),
        }
        metrics = self._batches.table(batch_id).replace_and_measure(
            batch, **metric_exprs
        )
        if metrics["rows"]:
            self._marks.add_note(f"{batch_id + 1}.merged", str(metrics["bytes"]))
        if len(self.pending()) >= int(
            self.spark.conf.get(
                COMPACTION_INTERVAL_SETTING, str(DEFAULT_COMPACTION_INTERVAL)
            )
        ):
            self.fold()
        return metrics["new"]

    def fold(self) -> "KeyedTable":
        """Compact pending batches into the base partitions. Reads keep applying them until the commit marker is written."""
        self.recover()
        if pending := self.pending():
            changes = self.changes(pending)
            base_table = Table(self.spark, self.root, self.layout)
            merge_copy_on_write(
                base_table,
                self.key,
                changes.filter("cleared").select(self.key),
                changes.filter("NOT cleared"),
            )
            self._marks.add_note(f"{pending.stop}.folded", "")
        return self

    def read_stored(self) -> DataFrame:
        stored, (large_batch_ids, small_batch_ids) = (
            super().read_stored(),
            self._by_size(self.pending()),
        )
        if large_batch_ids:
            upserts = (
                with_row_position(self._batches.read(large_batch_ids))
                .filter("NOT cleared")
                .drop("cleared")
            )
            versions = (
                with_row_position(stored)
                .withColumn("batch_id", F.lit(INITIAL_BATCH_ID))
                .unionByName(upserts)
            )
            stored = self._without_outdated("table", versions, large_batch_ids).select(
                *stored.columns
            )
        if not small_batch_ids:
            return stored
        tombstones = (
            self._batches.read(small_batch_ids)
            .filter("cleared")
            .select(F.col(self.key).alias("_changed"))
        )
        unchanged = stored.join(
            F.broadcast(tombstones),
            F.col(self.key).eqNullSafe(F.col("_changed")),
            "left_anti",
        )
        return unchanged.union(
            self.changes(small_batch_ids).filter("NOT cleared").select(*stored.columns)
        )

    def changes(self, batch_ids: Sequence[int]) -> DataFrame:
        """Return the net changes of these batches: for each key, the rows from the latest batch that changed it."""
        df = self._batches.read(batch_ids)
        if len(batch_ids) > 1 and self._by_size(batch_ids)[0]:
            df = self._without_outdated("changes", with_row_position(df), batch_ids)
        elif len(batch_ids) > 1:
            latest_batch_id = F.max("batch_id").over(Window.partitionBy(self.key))
            df = df.withColumn("_last", latest_batch_id).filter("batch_id = _last")
        return df.select(*self._batches.layout.stored.columns)

    def batch_count(self) -> int:
        """Return the number of batches merged so far. Batch IDs start at 0."""
        return self._marks.count_numbered(lambda batch_id: f"{batch_id + 1}.merged")

    def pending(self) -> range:
        """Return the IDs of batches that have not been compacted yet."""
        num_merged = num_compacted = self.batch_count()
        while num_compacted and not self._marks.has(f"{num_compacted}.folded"):
            num_compacted -= 1
        return range(num_compacted, num_merged)

    def _by_size(self, batch_ids: Sequence[int]) -> tuple[Sequence[int], Sequence[int]]:
        """Split batches into a prefix and a broadcastable suffix. The split only moves when the suffix exceeds the threshold."""
        threshold = broadcast_bytes(self.spark)
        split_index = 0
        size_bytes = 0.0
        for count, batch_id in enumerate(batch_ids, 1):
            size_bytes += float(
                self._marks.read_note(f"{batch_id + 1}.merged") or "inf"
            )
            if size_bytes > threshold:
                split_index, size_bytes = count, 0.0
        return batch_ids[:split_index], batch_ids[split_index:]

    def _without_outdated(
        self, cache_key: str, df: DataFrame, batch_ids: Sequence[int]
    ) -> DataFrame:
        """Drop rows superseded by a later batch in ``batch_ids``. ``df`` needs row position and ``batch_id`` columns.

        The latest deletion vector is cached per ``cache_key``. It is valid only for the exact files it was built from,
        and is updated incrementally if the only difference is additional batches.
        """
        input_files = set(df.inputFiles())
        row_index = F.col("_row")
        with self._searching:
            cached_files, num_cached_batches, deletion_vector = self._outdated.get(
                cache_key, (None, 0, None)
            )
            if cached_files != input_files:
                if cached_files and cached_files == input_files - set(
                    self._batches.read(batch_ids[num_cached_batches:]).inputFiles()
                ):
                    already_deleted, remaining = deletion_vector.divide(df, row_index)
                    deleted_positions = self._changed_later(
                        remaining, batch_ids[num_cached_batches:]
                    ).union(already_deleted.select(*ROW_POSITION_COLUMNS))
                else:
                    deleted_positions = self._changed_later(df, batch_ids)
                deletion_vector = Bitmap(deleted_positions, row_index, ["_file"])
                self._outdated[cache_key] = input_files, len(batch_ids), deletion_vector
        return deletion_vector.divide(df, row_index)[1].drop(*ROW_POSITION_COLUMNS)

    def _changed_later(self, df: DataFrame, batch_ids: Sequence[int]) -> DataFrame:
        """Return the file positions of rows whose key was changed by a later batch in ``batch_ids``."""
        tombstones = self._batches.read(batch_ids).filter("cleared")
        tombstones = tombstones.selectExpr(
            f"{self.key} AS _changed", "batch_id AS _changed_in"
        )
        candidates = KeyFilter(tombstones.select("_changed")).keep(
            df.filter(f"batch_id < {max(batch_ids)}"), self.key
        )
        is_outdated = F.expr(f"{self.key} <=> _changed AND batch_id < _changed_in")
        # Spark underestimates the size of one column of a wide file. Force a sort-merge join so the keys are not broadcast.
        return candidates.join(
            tombstones.hint("merge"), is_outdated, "left_semi"
        ).select(*ROW_POSITION_COLUMNS)


class BucketedTable(KeyedTable):
    """A keyed table that is hash-partitioned and sorted by its key, for data with no natural partition column.

    The bucket count is part of the partition column's name, so opening the table with a different count fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Layout,
        key: str,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.buckets = buckets
        self.bucket_column = f"bucket_of_{buckets}"
        bucketed_layout = replace(
            layout,
            columns={**layout.columns, self.bucket_column: "int"},
            sort_by=(key,),
        )
        super().__init__(
            spark,
            root,
            replace(bucketed_layout, partition_by=(self.bucket_column,), by_range=True),
            key,
        )

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.bucket_column,
            F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"),
        )

    def merge(self, changed_keys: DataFrame, new_rows: DataFrame) -> int:
        return super().merge(changed_keys.select(self.key), self.with_bucket(new_rows))


def merge_copy_on_write(
    table: Table, key: str, changed_keys: DataFrame, new_rows: DataFrame
) -> int:
    """Merge like :meth:`KeyedTable.merge`, but rewrite partitions directly. Return the total number of rows written.

    Only partitions that lose or gain rows are rewritten. A row that changes partition leaves no stale
    copy, even if its old partition becomes empty.

    If ``changed_keys`` includes the partition columns, they identify the affected partitions, which avoids
    a scan of the stored keys. Both DataFrames are read twice, so checkpoint them if they are expensive.
    """
    if not table.fold().has_partitions():
        return table.replace_partitions(new_rows)

    partition_by = table.layout.partition_by
    stored = table.read_stored()
    keys_side = JoinSide(changed_keys.select(F.col(key).alias("_changed")))

    if set(partition_by) <= set(changed_keys.columns):
        affected_partitions = table.partitions_of(changed_keys)
        _, unchanged = _split_by_changed_keys(
            stored.filter(table.within(affected_partitions)), key, keys_side
        )
    else:
        outdated, unchanged = _split_by_changed_keys(stored, key, keys_side)
        affected_partitions = table.partitions_of(
            outdated.select(*partition_by).union(new_rows.select(*partition_by))
        )
    if not affected_partitions:
        return 0

    unchanged = unchanged.filter(table.within(affected_partitions))
    new_rows = new_rows.select(*stored.columns)
    if table.layout.gather and not table.layout.by_range and not keys_side.is_small:
        # Rebalance only the new rows: there are enough for separate files, and unchanged rows are already clustered by partition.
        table = table.without_gathering()
        new_rows = new_rows.hint("rebalance", *partition_by)
    return table.rewrite_partitions(
        affected_partitions, unchanged.unionByName(new_rows)
    )


def _split_by_changed_keys(
    stored: DataFrame, key: str, changed_keys: JoinSide
) -> list[DataFrame]:
    """Split stored rows into (changed, unchanged) by key, shuffling only candidate keys and row positions."""
    is_changed = F.col(key).eqNullSafe(F.col("_changed"))
    if changed_keys.is_small:
        return [
            changed_keys.join_to(stored, is_changed, how)
            for how in ("left_semi", "left_anti")
        ]
    with_positions = with_row_position(stored)
    keys_df = changed_keys.rows.select(
        F.col("_changed").cast(stored.schema[key].dataType)
    )
    outdated = changed_keys.join_to(
        KeyFilter(keys_df).keep(with_positions, key), is_changed, "left_semi"
    )
    return [
        df.drop(*ROW_POSITION_COLUMNS)
        for df in Bitmap(outdated, F.col("_row"), ["_file"]).divide(
            with_positions, F.col("_row")
        )
    ]
