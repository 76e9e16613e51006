"""Streaming ingestion of export files into raw tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakemart.functions.measures import row_count
from lakemart.schemas import DATASETS, Dataset
from lakemart.sources.delimited import stream_export
from lakemart.streaming.job import with_trigger


class ExportIngest:
    """Ingests each file in ``<landing_dir>/<dataset>`` exactly once, adding the file name to its rows.

    Spark's file source tracks processed files and its file sink tracks committed files, so a restart
    neither skips nor duplicates any. Use ``Dump(ingest.raw)`` to load the raw tables into the lake.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.folder = output_dir

    def start(self, landing_dir: str, every: str | None = None) -> list[StreamingQuery]:
        """Start one query per dataset."""

        def start_query(dataset: Dataset) -> StreamingQuery:
            writer = stream_export(self.spark, landing_dir, dataset).writeStream.format(
                "parquet"
            )
            checkpoint_dir = f"{self.folder}/_state/{dataset.layout.name}/checkpoint"
            return with_trigger(writer, every).start(
                self._path(dataset), checkpointLocation=checkpoint_dir
            )

        return [start_query(dataset) for dataset in DATASETS]

    def run(self, landing_dir: str, every: str | None = None) -> None:
        """Ingest the files that arrived since the last run, and keep running if the trigger interval ``every`` is set.

        If one dataset's query fails, the others are stopped and its error is raised.
        """
        queries = self.start(landing_dir, every)
        try:
            while not all([query.awaitTermination(timeout=1) for query in queries]):
                pass
        finally:
            for query in queries:
                query.stop()

    def raw(self, dataset: Dataset) -> DataFrame:
        return self.spark.read.schema(
            f"{dataset.layout.ddl}, file_name string"
        ).parquet(self._path(dataset))

    def result(self) -> DataFrame:
        """Return the row count, distinct ID count and null field count for each ingested file."""

        def count_null_fields(dataset: Dataset) -> DataFrame:
            null_count_expr = " + ".join(
                f"int({name} IS NULL)" for name in dataset.columns
            )
            return self.raw(dataset).selectExpr(
                f"'{dataset.name}' AS dataset",
                "file_name",
                "tconst",
                f"{null_count_expr} AS null_fields",
            )

        grouped_by_file = reduce(
            DataFrame.union, map(count_null_fields, DATASETS)
        ).groupBy("dataset", "file_name")
        return grouped_by_file.agg(
            row_count().alias("row_count"),
            F.count_distinct("tconst").alias("id_count"),
            F.sum("null_fields").alias("null_fields"),
        )

    def _path(self, dataset: Dataset) -> str:
        return f"{self.folder}/{dataset.layout.name}"
