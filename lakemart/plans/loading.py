"""Incrementally load a lake table into its serving table."""

import hashlib
import json
import logging
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakemart.operators.conform import ConformanceRules
from lakemart.operators.merge import KeyedTable
from lakemart.runtime import run_concurrently
from lakemart.sources.folders import Folder
from lakemart.sources.tables import Table

log = logging.getLogger(__name__)

# Approximate bytes loaded between commits, which bounds the work lost in a crash.
LOAD_BATCH_BYTES = 1 << 38


@dataclass(frozen=True)
class LoadReport:
    """Counts of loaded and rejected rows."""

    loaded: int = 0
    refused: int = 0

    def __add__(self, other: "LoadReport") -> "LoadReport":
        return LoadReport(self.loaded + other.loaded, self.refused + other.refused)


class LoadCommitLog:
    """Append-only log of what a serving table has loaded from one lake. The latest entry holds the full state.

    A partition's *progress* is the count and fingerprint of its loaded files, which are loaded in name order.
    It is null during a write, so a restarted load knows that the partition may be partially written.
    """

    def __init__(self, spark: SparkSession, log_dir: str):
        self._folder = Folder(spark, log_dir)
        self._entries = self._folder.count_numbered(_entry_file_name)
        self.partitions, self.batch_count = {}, 0
        if self._entries:
            latest_entry = json.loads(
                self._folder.read_note(_entry_file_name(self._entries - 1))
            )
            self.partitions = latest_entry["progress"]
            self.batch_count = latest_entry["batch_count"]

    def begin(self, partitions: Iterable[str]) -> None:
        self._add(dict.fromkeys(partitions), self.batch_count)

    def enter(self, progress: Mapping[str, list], batch_count: int) -> None:
        """Commit partition progress and the number of the lake's merged batches that the table now reflects."""
        self._add(progress, batch_count)

    def _add(self, progress: Mapping[str, list | None], batch_count: int) -> None:
        partitions = {**self.partitions, **progress}
        entry = {"progress": partitions, "batch_count": batch_count}
        self._folder.add_note(_entry_file_name(self._entries), json.dumps(entry))
        self.partitions, self.batch_count, self._entries = (
            partitions,
            batch_count,
            self._entries + 1,
        )


class ServingTable(KeyedTable):
    """A serving table with its conformance rules and rejected rows. Each row records its source lake."""

    def __init__(
        self, spark: SparkSession, serving_dir: str, rules: ConformanceRules, key: str
    ):
        super().__init__(spark, serving_dir, rules.target, key)
        self.rules = rules
        self.refused = KeyedTable(
            spark,
            f"{self.root}/refused",
            replace(rules.target, sort_by=(), by_range=False),
            key,
        )

    def create(self) -> "ServingTable":
        self.refused.create()
        super().create()
        return self

    def load(
        self,
        source: KeyedTable,
        step_bytes: int = LOAD_BATCH_BYTES,
        max_steps: int | None = None,
    ) -> LoadReport:
        """Sync this table with the lake table ``source``, loading only what is missing.

        Each step appends a group of files and records it in the commit log; a large partition takes several steps.
        If loaded files are no longer in the lake, or a step was interrupted, this lake's rows in that partition are
        replaced, so restarts never lose or duplicate rows. ``max_steps`` stops the run early; the next call resumes it.

        Rows from other lakes and appended deliveries are preserved. So are all changes from live feeds, since
        a change is treated as newer than any dump.
        """
        commit_log = self.create()._ledger(source)
        files = self._files_by_partition(source.fold())
        stale_partitions = {
            tag
            for tag, progress in commit_log.partitions.items()
            if progress is None
            or progress
            != _compute_partition_progress(files.get(tag, [])[: progress[0]])
        }
        if deleted_partitions := stale_partitions - files.keys():
            commit_log.begin(deleted_partitions)
            self._store(
                source,
                source.read().limit(0),
                deleted_partitions,
                replacing=deleted_partitions,
            )
            commit_log.enter(
                dict.fromkeys(deleted_partitions, _compute_partition_progress([])),
                commit_log.batch_count,
            )

        loaded_file_counts = {
            tag: progress[0]
            for tag, progress in commit_log.partitions.items()
            if tag not in stale_partitions
        }
        report = LoadReport()
        steps = _steps(files, loaded_file_counts, step_bytes)
        for step in islice(steps, max_steps):
            commit_log.begin(step)
            report += self._store(
                source,
                self._rows_of(source, files, step),
                step,
                stale_partitions & step.keys(),
            )
            commit_log.enter(
                {
                    tag: _compute_partition_progress(files[tag][: file_range.stop])
                    for tag, file_range in step.items()
                },
                commit_log.batch_count,
            )
            stale_partitions -= step.keys()
        if next(steps, None) is None and commit_log.batch_count != source.batch_count():
            commit_log.enter({}, source.batch_count())
        return report

    def follow(self, source: KeyedTable) -> LoadReport:
        """Apply the batches merged into the previously loaded lake table ``source`` since the last call or load."""
        commit_log = self.create()._ledger(source)
        batch_count = source.batch_count()
        if commit_log.batch_count == batch_count:
            return LoadReport()
        changes = source.changes(range(commit_log.batch_count, batch_count)).withColumn(
            "lake_id", F.lit(_get_lake_id(source))
        )
        upserts = changes.filter("NOT cleared")
        # Mark these partitions as stale: their new rows come from no loaded file, so the next load must replace them.
        commit_log.begin(self.partitions_of(self.rules.convert(upserts)))
        report = self.take_changes(
            changes.filter("cleared").select(self.key, "lake_id"), upserts
        )
        commit_log.enter({}, batch_count)
        return report

    def add(self, source: Table) -> LoadReport:
        """Append the lake table of an additional delivery without merging or deduplicating rows."""
        return self.create()._write_both(
            source.read(), lambda table, df: table.without_gathering().append(df)
        )

    def take_changes(self, changed_keys: DataFrame, lake_df: DataFrame) -> LoadReport:
        """Merge rows in the lake schema. Rows that become invalid move to ``refused``, and back once corrected."""
        return self._write_both(
            lake_df, lambda table, df: table.merge(changed_keys, df)
        )

    def _ledger(self, source: Table) -> LoadCommitLog:
        return LoadCommitLog(
            self.spark, f"{self.root}/_loaded/{self.layout.name}/{_get_lake_id(source)}"
        )

    def _files_by_partition(self, source: Table) -> dict[str, list[Row]]:
        """Collect each file's ``name`` and ``bytes`` by partition. This is smaller than Spark's own file listing."""
        file_name = F.substring_index("path", "/", -1).alias("name")
        by_file = self.rules.convert(source.files()).groupBy(
            self.partition_tag().alias("tag"), file_name
        )
        files = {}
        for file in sorted(by_file.agg(F.sum("length").alias("bytes")).collect()):
            files.setdefault(file.tag, []).append(file)
        return files

    def _rows_of(
        self, source: Table, files: Mapping[str, list[Row]], step: Mapping[str, range]
    ) -> DataFrame:
        """Read the files in a load step. Only the step's first and last partitions can be partial."""
        df = self.rules.convert(source.read_by_file())
        partial_tags = [
            tag for tag, file_range in step.items() if len(file_range) < len(files[tag])
        ]
        scans = [df.filter(self.within(step.keys() - partial_tags))]
        for tag in partial_tags:
            first_file, last_file = (
                files[tag][step[tag][index]].name for index in (0, -1)
            )
            scans.append(
                df.filter(
                    self.within([tag])
                    & F.col("file_name").between(first_file, last_file)
                )
            )
        return reduce(DataFrame.union, scans)

    def _store(
        self,
        source: Table,
        df: DataFrame,
        partitions: Collection[str],
        replacing: Collection[str],
    ) -> LoadReport:
        """Append ``df`` to ``partitions``, overwriting this lake's existing rows in those listed in ``replacing``."""
        lake_id = F.lit(_get_lake_id(source))
        if batch_count := self.batch_count():
            feed_changes = self.changes(range(batch_count)).filter(
                "cleared AND lake_id IS NULL"
            )
            df = df.join(feed_changes.select(self.key), self.key, "left_anti")

        def write_partitions(table: Table, new_df: DataFrame) -> int:
            if not replacing:
                return table.without_gathering().append(new_df)
            is_replaced = F.col("lake_id").eqNullSafe(lake_id) & self.within(replacing)
            retained_df = (
                table.fold()
                .read_stored()
                .filter(self.within(partitions) & ~is_replaced)
            )
            retained_count = retained_df.count()
            combined_df = retained_df.union(new_df.select(*retained_df.columns))
            return (
                table.without_gathering().rewrite_partitions(partitions, combined_df)
                - retained_count
            )

        return self._write_both(df.withColumn("lake_id", lake_id), write_partitions)

    def _write_both(
        self, lake_df: DataFrame, write_fn: Callable[[KeyedTable, DataFrame], int]
    ) -> LoadReport:
        """Convert rows to the serving schema, then write valid rows to this table and the rest to ``refused``."""
        converted_df = self.rules.convert(lake_df)
        is_valid = self.rules.fits()
        writes = partial(write_fn, self, converted_df.filter(is_valid)), partial(
            write_fn, self.refused, converted_df.filter(~is_valid)
        )
        report = LoadReport(*run_concurrently(self.spark, *writes))
        log.info(
            "Loaded %d rows into %s and refused %d",
            report.loaded,
            self.path,
            report.refused,
        )
        return report


def _entry_file_name(number: int) -> str:
    return f"{number:09d}.json"


def _get_lake_id(source: Table) -> str:
    """Derive the lake id from its path, so a lake rebuilt at the same path replaces its previously loaded rows."""
    return _digest(Folder(source.spark, source.root).absolute_path())


def _compute_partition_progress(files: list[Row]) -> list:
    return [len(files), _digest([(file.name, file.bytes) for file in files])]


def _digest(value: object) -> str:
    return hashlib.sha256(json.dumps(value).encode()).hexdigest()[:16]


def _steps(
    files: Mapping[str, list[Row]],
    loaded_file_counts: Mapping[str, int],
    step_bytes: int,
) -> Iterator[dict[str, range]]:
    """Yield index ranges of unloaded files by partition, in steps that end once they reach ``step_bytes``."""
    step, total_bytes = {}, 0
    for tag, partition_files in files.items():
        for file_index in range(loaded_file_counts.get(tag, 0), len(partition_files)):
            step[tag] = range(
                step[tag].start if tag in step else file_index, file_index + 1
            )
            total_bytes += partition_files[file_index].bytes
            if total_bytes >= step_bytes:
                yield step
                step, total_bytes = {}, 0
    if step:
        yield step
