"""Cluster episodes by series and index the files that contain each series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import row_count
from lakemart.operators.joins import JoinSide
from lakemart.runtime import checkpoint_dataframe
from lakemart.schemas import Layout
from lakemart.sources.tables import Table

SERIES_DIRECTORY = Layout(
    "series_directory",
    {
        "parent_tconst": "string",
        "decade": "int",
        "episode_count": "bigint",
        "first_file": "int",
        "last_file": "int",
    },
    sort_by=("parent_tconst",),
)
EPISODE_FILES = Layout(
    "episode_files", {"file_no": "int", "decade": "int", "file_name": "string"}
)


class SeriesDirectory:
    """File index for an episodes table: its files numbered in sort order, and each series' first and last file."""

    def __init__(self, episodes: Table):
        self.episodes = episodes
        self.series = Table(episodes.spark, episodes.root, SERIES_DIRECTORY)
        self.files = Table(episodes.spark, episodes.root, EPISODE_FILES)

    def arrange(self, target_file_count: int) -> None:
        """Rewrite the episodes as ``target_file_count`` range partitions of similar size and rebuild the index.

        Each range produces one file per decade it covers. A very long series spans several ranges.
        """
        layout = self.episodes.layout
        repartitioned_df = (
            self.episodes.fold()
            .read_stored()
            .repartitionByRange(target_file_count, *layout.order)
        )
        self.episodes.as_dealt().replace_partitions(repartitioned_df)

        by_series = self.episodes.read_by_file().groupBy(
            "decade", "file_name", "parent_tconst"
        )
        series_file_stats = checkpoint_dataframe(
            by_series.agg(
                row_count().alias("episodes"),
                F.min(F.struct(*layout.order)).alias("first"),
            )
        )
        file_min_keys = series_file_stats.groupBy("decade", "file_name").agg(
            F.min("first").alias("first")
        )
        # The unpartitioned window sees one row per file: at most the target file count plus the number of decades.
        numbered_files = JoinSide(
            file_min_keys.withColumn(
                "file_no", F.row_number().over(Window.orderBy("first"))
            ).drop("first")
        )
        self.series.replace(
            numbered_files.join_to(series_file_stats, ["decade", "file_name"], "inner")
            .groupBy("parent_tconst", "decade")
            .agg(F.sum("episodes"), F.min("file_no"), F.max("file_no"))
            .toDF(*SERIES_DIRECTORY.columns)
        )
        self.files.replace(numbered_files.rows)

    def lookup(self, series_id: str) -> DataFrame:
        """Read a series' episodes from its indexed files only, falling back to a full scan if the index is stale."""
        series_filter = F.col("parent_tconst") == series_id
        if not self.is_current():
            return self.episodes.read().filter(series_filter)
        series_files = self.files.read().join(
            self.series.read().filter(series_filter), "decade"
        )
        series_files = series_files.filter(
            "file_no BETWEEN first_file AND last_file"
        ).collect()
        file_filter = F.col("decade").isin({file.decade for file in series_files})
        file_filter &= F.col("file_name").isin(
            {file.file_name for file in series_files}
        )
        return (
            self.episodes.read_by_file()
            .filter(file_filter & series_filter)
            .drop("file_name")
        )

    def is_current(self) -> bool:
        if self.episodes.pending() or not self.files.exists():
            return False
        current_files = self.episodes.files().select(
            "decade", F.substring_index("path", "/", -1)
        )
        return current_files.subtract(
            self.files.read().select("decade", "file_name")
        ).isEmpty()
