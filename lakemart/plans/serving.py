"""The serving store: typed, sorted tables and the rollup that reports and dashboards read."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.measures import row_count, total
from lakemart.operators.merge import KeyedTable
from lakemart.plans import marts
from lakemart.plans.directory import SeriesDirectory
from lakemart.plans.lake import Lake
from lakemart.plans.loading import LoadReport, ServingTable
from lakemart.plans.serving_rules import EPISODE_RULES, TITLE_RULES, UNKNOWN
from lakemart.runtime import run_concurrently, checkpoint_dataframe
from lakemart.schemas import GENRE_ROLLUP, SERVING_TITLES
from lakemart.sources.tables import Table, create_empty_df

log = logging.getLogger(__name__)

_PARTITION_COLUMNS = list(SERVING_TITLES.partition_by)


@dataclass(frozen=True)
class TableLoadMetrics:
    """Row counts for a table load: rows loaded, rows rejected and the table's resulting total."""

    loaded: int
    refused: int
    total: int


class ServingStore:
    """The tables stored under a serving directory."""

    def __init__(self, spark: SparkSession, serving_dir: str):
        self.spark = spark
        self.folder = serving_dir
        self.titles = ServingTable(spark, serving_dir, TITLE_RULES, "tconst")
        self.episodes = ServingTable(
            spark, serving_dir, EPISODE_RULES, "episode_tconst"
        )
        self.rollup = Table(spark, serving_dir, GENRE_ROLLUP)
        self.title_genres = Table(spark, serving_dir, marts.TITLE_GENRES)
        self.statistics = Table(spark, serving_dir, marts.PARTITION_STATISTICS)
        self.directory = SeriesDirectory(self.episodes)

    def create(self) -> "ServingStore":
        """Create the titles, episodes and rollup tables if they do not exist."""
        for table in (self.titles, self.episodes, self.rollup):
            table.create()
        return self

    def refresh_rollup(self) -> int:
        """Rebuild and overwrite the entire rollup from the stored titles."""
        return self.rollup.replace(marts.build_genre_rollup(self.titles.read()))

    def refresh_title_genres(self) -> int:
        return self.title_genres.replace(marts.title_genres(self.titles.read()))

    def refresh_statistics(self) -> None:
        """Recompute statistics for the title partitions whose files changed since the last refresh."""
        partition_stats = checkpoint_dataframe(self._partitions_with_statistics())
        stale_partitions = self.titles.partitions_of(
            partition_stats.filter("NOT is_current")
        )
        new_stats = marts.compute_partition_statistics(
            self.titles.read_by_file().filter(self.titles.within(stale_partitions))
        )
        new_stats = new_stats.join(
            partition_stats.select(*_PARTITION_COLUMNS, "fingerprint"),
            _PARTITION_COLUMNS,
        )
        all_stats = checkpoint_dataframe(
            partition_stats.filter("is_current")
            .select(*new_stats.columns)
            .union(new_stats)
        )
        row_share = F.col("row_count") / all_stats.select(F.sum("row_count")).scalar()
        self.statistics.replace(all_stats.withColumn("row_share", row_share))

    def refresh_summaries(self) -> int:
        """Refresh the rollup and statistics after the titles change, and return the rollup's row count."""
        return run_concurrently(
            self.spark, self.refresh_rollup, self.refresh_statistics
        )[0]

    def fold(self) -> None:
        """Compact merged changes into the partitions so that plain Parquet readers and the statistics see them."""
        tables = self.titles, self.titles.refused, self.episodes, self.episodes.refused
        run_concurrently(self.spark, *(table.fold for table in tables))
        self.refresh_statistics()

    def append_titles(self, lake: Lake) -> LoadReport:
        """Append the titles from another lake and rebuild the rollup over all stored titles."""
        report = self.titles.add(lake.titles)
        total_rows, _ = run_concurrently(
            self.spark, self.titles.read().count, self.refresh_summaries
        )
        log.info("%s now holds %d rows", self.titles.path, total_rows)
        return report

    def search(self, genre: str, min_rating: float, min_votes: int) -> DataFrame:
        """Search the stored titles, pruning partitions that cannot contain a match."""
        return self._search_in(
            self.partitions_to_search(genre, min_rating, min_votes),
            genre,
            min_rating,
            min_votes,
        )

    def partitions_to_search(
        self, genre: str, min_rating: float, min_votes: int
    ) -> list[str]:
        """List partitions to scan. One is pruned only if current statistics exclude it and no pending row matches."""
        stats = self._partitions_with_statistics()
        candidates = stats.filter(
            ~F.col("is_current")
            | marts.partition_may_match(genre, min_rating, min_votes)
        )
        pending_matches = marts.search_titles(
            self.titles.changes(self.titles.pending()), genre, min_rating, min_votes
        )
        return self.titles.partitions_of(
            candidates.select(_PARTITION_COLUMNS).union(
                pending_matches.select(_PARTITION_COLUMNS)
            )
        )

    def search_costs(self, genre: str, min_rating: float, min_votes: int) -> DataFrame:
        """Return one row of search metrics: matches, their votes, non-empty partitions and partitions scanned."""
        scanned_partitions = self.partitions_to_search(genre, min_rating, min_votes)
        partitions = self.titles.read().select(_PARTITION_COLUMNS).distinct()
        return self._search_in(scanned_partitions, genre, min_rating, min_votes).select(
            F.lit(genre).alias("genre"),
            row_count().alias("match_count"),
            total("num_votes").alias("total_votes"),
            partitions.select(row_count()).scalar().alias("partition_count"),
            partitions.filter(self.titles.within(scanned_partitions))
            .select(row_count())
            .scalar()
            .alias("partitions_read"),
        )

    def declare(self, database: str) -> None:
        """Register the three tables in the Spark catalog so that other applications can query them by name."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database}
        )
        for table in (self.titles, self.episodes, self.rollup):
            table.declare(database)

    def sql(
        self, statement: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Run Spark SQL over ``titles``, ``episodes`` and ``genre_decade_stats``, binding ``:name`` markers."""
        for table in (self.titles, self.episodes, self.rollup):
            table.read().createOrReplaceTempView(table.layout.name)
        return self.spark.sql(statement, args=parameters)

    def summary(self) -> DataFrame:
        """Count rows, unknown-decade rows, votes and rejected rows for each stored table."""

        def summarize_table(
            table: Table, votes_column: str, rejected_table: Table | None = None
        ) -> DataFrame:
            metrics = table.read().select(
                F.lit(table.layout.name).alias("table_name"),
                row_count().alias("row_count"),
                F.count_if(F.col("decade") == UNKNOWN).alias("unknown_decade_count"),
                total(votes_column).alias("total_votes"),
            )
            rejected_count = (
                rejected_table.read().select(row_count()).scalar()
                if rejected_table
                else F.lit(0)
            )
            return metrics.withColumn("refused_count", rejected_count.cast("bigint"))

        summaries = [
            summarize_table(table, "num_votes", table.refused)
            for table in (self.titles, self.episodes)
        ]
        return reduce(
            DataFrame.union, [*summaries, summarize_table(self.rollup, "total_votes")]
        )

    def totals(self) -> DataFrame:
        """Count rows, distinct IDs and votes for each stored table. An ID loaded from two lakes is stored twice."""

        def compute_totals(table: Table, key: str, votes_column: str) -> DataFrame:
            return table.read().select(
                F.lit(table.layout.name),
                row_count(),
                F.count_distinct(key),
                total(votes_column),
            )

        table_totals = [
            compute_totals(table, table.key, "num_votes")
            for table in (self.titles, self.episodes)
        ]
        all_totals = reduce(
            DataFrame.union,
            [*table_totals, compute_totals(self.rollup, "genre", "total_votes")],
        )
        return all_totals.toDF("table_name", "row_count", "id_count", "total_votes")

    def _search_in(
        self, partitions: list[str], genre: str, min_rating: float, min_votes: int
    ) -> DataFrame:
        titles = self.titles.read().filter(self.titles.within(partitions))
        return marts.search_titles(titles, genre, min_rating, min_votes)

    def _partitions_with_statistics(self) -> DataFrame:
        """Return each title partition with its file ``fingerprint``, plus its statistics if ``is_current``."""
        fingerprint = F.bit_xor(
            F.xxhash64(F.substring_index("path", "/", -1), "length")
        ).alias("fingerprint")
        partitions = self.titles.files().groupBy(_PARTITION_COLUMNS).agg(fingerprint)
        columns = self.statistics.layout.stored.columns
        stored_stats = (
            self.statistics.read_stored()
            if self.statistics.exists()
            else create_empty_df(self.spark, columns)
        )
        partition_stats = partitions.join(
            stored_stats, [*_PARTITION_COLUMNS, "fingerprint"], "left"
        )
        return partition_stats.withColumn("is_current", F.isnotnull("row_count"))


def build_marts(
    spark: SparkSession,
    lake_dir: str,
    serving_dir: str,
    append: bool = False,
    database: str | None = None,
) -> dict[str, TableLoadMetrics]:
    """Load both lake tables into ``serving_dir``, rebuild the rollup and return load metrics per table.

    Rows sourced from this lake are synced with it, so the job is restartable and idempotent, and one
    store can sync from several lakes. With ``append``, the lake is instead treated as an additional delivery
    whose rows are appended permanently. With ``database``, the tables are also registered in the Spark catalog.
    """
    lake = Lake(spark, lake_dir)
    store = ServingStore(spark, serving_dir).create()

    def load_table(target: ServingTable, source: KeyedTable) -> TableLoadMetrics:
        report = target.add(source) if append else target.load(source)
        return TableLoadMetrics(report.loaded, report.refused, target.read().count())

    load_actions = partial(load_table, store.titles, lake.titles), partial(
        load_table, store.episodes, lake.episodes
    )
    title_metrics, episode_metrics = run_concurrently(spark, *load_actions)
    rollup_count = store.refresh_summaries()
    if database:
        store.declare(database)
    return {
        "titles": title_metrics,
        "episodes": episode_metrics,
        GENRE_ROLLUP.name: TableLoadMetrics(rollup_count, 0, rollup_count),
    }
