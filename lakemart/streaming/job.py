"""Base class and shared helpers for the Structured Streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from lakemart.runtime import checkpoint_dataframe
from lakemart.schemas import RATING_UPDATES, Layout
from lakemart.sources.folders import Folder
from lakemart.sources.tables import Table


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set a processing-time trigger such as ``"10 minutes"``, or ``availableNow`` if no interval is given."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


class FeedJob(ABC):
    """Base class for jobs that stream Parquet files from ``<landing_dir>/<feed name>`` into tables in ``output_dir``.

    The checkpoint and state are also stored in ``output_dir``, so a new instance resumes where the last one stopped.
    """

    name: str
    feeds: tuple[Layout, ...] = (RATING_UPDATES,)

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.state_dir = f"{output_dir}/_state/{self.name}"

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Combine the job's feeds into one stream. The default expects a single feed and returns it unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as a failed batch is replayed with the same rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(
        self,
        landing_dir: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        streams = [
            self.spark.readStream.schema(feed.ddl)
            .options(
                **({"maxFilesPerTrigger": files_per_batch} if files_per_batch else {})
            )
            .parquet(
                Folder(self.spark, f"{landing_dir}/{feed.name}").create().path,
                recursiveFileLookup=True,
            )
            for feed in self.feeds
        ]
        writer = self.combine(*streams).writeStream.option(
            "checkpointLocation", f"{self.state_dir}/checkpoint"
        )
        return with_trigger(writer.foreachBatch(self.apply), every).start()

    def catch_up(self, landing_dir: str, files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last run, then stop."""
        self.start(landing_dir, files_per_batch=files_per_batch).awaitTermination()


def upsert_aggregates(
    table: Table,
    key_columns: Sequence[str],
    batch_id: int,
    increments_df: DataFrame,
    **merge_exprs: Column,
) -> None:
    """Upsert a batch's partial aggregates (one row per key), combining them with existing rows using ``merge_exprs``.

    Each stored row records the last batch applied to it in ``batch_id``. A replayed batch skips
    rows it has already updated, so counts stay correct even if only some partitions were written.
    """
    increments_df = increments_df.withColumn("batch_id", F.lit(batch_id))
    if not table.has_partitions():
        table.replace_partitions(increments_df)
        return

    increments_df = checkpoint_dataframe(increments_df)
    if affected_partitions := table.partitions_of(increments_df):
        existing_df = table.read().filter(table.within(affected_partitions))
        pending_df = increments_df.join(
            existing_df.filter(f"batch_id >= {batch_id}"),
            list(key_columns),
            "left_anti",
        )
        grouped = existing_df.unionByName(pending_df).groupBy(
            *key_columns, *table.layout.partition_by
        )
        agg_exprs = {**merge_exprs, "batch_id": F.max("batch_id")}
        table.replace_partitions(
            grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        )
