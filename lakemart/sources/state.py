"""Persistent state for jobs that run in numbered batches.

Batch *n* reads only the output of earlier batches and writes only to directories with its own batch ID.
Replaying it is therefore idempotent, regardless of where a crash occurred. State is stored as
plain Parquet on shared storage, so it can exceed executor capacity and needs no watermark.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.dates import shift_timestamp, utc_week
from lakemart.operators.dedupe import deduplicate_by_max
from lakemart.operators.joins import JoinSide
from lakemart.schemas import Layout
from lakemart.sources.folders import Folder
from lakemart.sources.tables import Table, create_empty_df

# Batch ID for a job's initial state, which precedes batch 0.
INITIAL_BATCH_ID = -1


class BatchPartitionedTable:
    """Stores one small table per batch, in ``<root>/<layout.name>/batch_id=<n>``."""

    def __init__(self, spark: SparkSession, root: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self.folder = Folder(spark, f"{root}/{layout.name}")

    def table(self, batch_id: int) -> Table:
        return Table(
            self.spark,
            self.folder.path,
            replace(self.layout, name=f"batch_id={batch_id}"),
        )

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch's rows, overwriting any earlier attempt, and read them back."""
        table = self.table(batch_id)
        table.replace(df)
        return table.read()

    def read(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch_id`` column."""
        names = [f"batch_id={batch_id}" for batch_id in batch_ids]
        return _read_folders(
            self.spark,
            self.folder.path,
            names,
            {**self.layout.stored.columns, "batch_id": "bigint"},
        )

    def last_complete(self, before: float = float("inf")) -> int | None:
        """Return the highest committed batch ID below ``before``, or None if there is none."""
        batch_ids = [
            int(name.removeprefix("batch_id="))
            for name in self.folder.names()
            if name.startswith("batch_id=")
        ]
        descending_ids = sorted(
            (batch_id for batch_id in batch_ids if batch_id < before), reverse=True
        )
        return next(
            (
                batch_id
                for batch_id in descending_ids
                if self.folder.has(f"batch_id={batch_id}/_SUCCESS")
            ),
            None,
        )


class KeyedState:
    """Tracks the latest row for each key.

    A batch writes only the keys it changes. A full snapshot is written every ``snapshot_every``
    batches, so a read opens at most one snapshot and that many deltas. Snapshots are sorted by
    key, so a lookup of a few keys skips nearly all of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Layout,
        key: str,
        snapshot_every: int = 32,
    ):
        self.key = key
        self.snapshot_every = snapshot_every
        self._changes = BatchPartitionedTable(
            spark, f"{root}/{layout.name}", replace(layout, name="changes")
        )
        snapshot_layout = replace(layout, name="snapshots", sort_by=(key,))
        self._snapshots = BatchPartitionedTable(
            spark, f"{root}/{layout.name}", snapshot_layout
        )

    def start_with(self, df: DataFrame) -> DataFrame:
        return self._snapshots.write(INITIAL_BATCH_ID, df)

    def versions(self, batch_id: int, keys: JoinSide | None = None) -> DataFrame:
        """Read the latest snapshot and subsequent deltas before ``batch_id``, optionally filtered to ``keys``."""
        snapshot_id = self._snapshots.last_complete(before=batch_id)
        versions_df = self._changes.read(
            range(0 if snapshot_id is None else snapshot_id + 1, batch_id)
        )
        if snapshot_id is not None:
            versions_df = versions_df.union(self._snapshots.read([snapshot_id]))
        return versions_df if keys is None else keys.look_up(versions_df, self.key)

    def before(self, batch_id: int, keys: JoinSide | None = None) -> DataFrame:
        """Return the state before ``batch_id``: the latest of each key's :meth:`versions`."""
        return deduplicate_by_max(
            self.versions(batch_id, keys), [self.key], prefer=["batch_id"]
        ).drop("batch_id")

    def update(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Upsert a batch's rows and read them back. ``df`` must have at most one row per key."""
        stored_df = self._changes.write(batch_id, df)
        if (
            batch_id + 1
        ) % self.snapshot_every == 0 and self._snapshots.last_complete() != batch_id:
            self._snapshots.write(batch_id, self.before(batch_id + 1))
        return stored_df


class ChangeLog:
    """A change log partitioned by the UTC week of ``changed_at``, so a batch reads only the weeks it needs."""

    def __init__(self, spark: SparkSession, root: str, layout: Layout):
        self.spark = spark
        columns = {**layout.columns, "week": "date", "batch_id": "bigint"}
        partitioned_layout = replace(
            layout, columns=columns, partition_by=("week", "batch_id"), gather=False
        )
        self._table = Table(spark, root, partitioned_layout)

    def weeks(self) -> set[date]:
        """Return the start date (Monday) of each week that has changes."""
        names = Folder(self.spark, self._table.path).names()
        return {
            date.fromisoformat(name.removeprefix("week="))
            for name in names
            if name.startswith("week=")
        }

    def before(self, batch_id: int, weeks: set[date]) -> DataFrame:
        """Read the changes in ``weeks`` that were logged before ``batch_id``."""
        return (
            self._read(weeks).filter(f"batch_id < {batch_id}").drop("week", "batch_id")
        )

    def append(self, batch_id: int, changes_df: DataFrame) -> int:
        entries_df = changes_df.withColumns(
            {"week": utc_week("changed_at"), "batch_id": F.lit(batch_id)}
        )
        return self._table.replace_partitions(entries_df)

    def append_unseen(
        self, batch_id: int, changes_df: DataFrame, weeks: set[date]
    ) -> DataFrame:
        """Append and return the distinct changes not logged by an earlier batch. ``weeks`` must cover them all.

        A redelivered change keeps its original event time, so only those weeks are checked for duplicates.
        """
        logged_df = self.before(batch_id, weeks)
        if weeks & self.weeks():
            logged_df = JoinSide(changes_df.select("update_id")).narrow(
                logged_df, "update_id"
            )
        self.append(
            batch_id, changes_df.distinct().join(logged_df, "update_id", "left_anti")
        )
        return (
            self._read(weeks).filter(f"batch_id = {batch_id}").drop("week", "batch_id")
        )

    def _read(self, weeks: set[date]) -> DataFrame:
        names = [f"week={week}" for week in sorted(weeks & self.weeks())]
        return _read_folders(
            self.spark, self._table.path, names, self._table.layout.columns
        )


def get_weeks_in_range(
    df: DataFrame,
    timestamp_column: str,
    back: timedelta = timedelta(),
    ahead: timedelta = timedelta(),
) -> set[date]:
    """Return the UTC weeks from ``back`` before to ``ahead`` after any row's timestamp.

    The collected result is bounded by the number of calendar weeks, not the number of rows.
    """
    ranges_df = df.select(
        utc_week(shift_timestamp(timestamp_column, -back)),
        utc_week(shift_timestamp(timestamp_column, ahead)),
    ).toDF("first", "last")
    return {
        first_week + timedelta(days=days)
        for first_week, last_week in ranges_df.distinct().collect()
        for days in range(0, (last_week - first_week).days + 1, 7)
    }


def _read_folders(
    spark: SparkSession,
    base_path: str,
    names: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    if not names:
        return create_empty_df(spark, columns)
    reader = spark.read.schema(Layout(base_path, columns).ddl).option(
        "basePath", base_path
    )
    return reader.parquet(*(f"{base_path}/{name}" for name in names)).selectExpr(
        *columns
    )
