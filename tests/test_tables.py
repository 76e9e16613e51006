"""Tests for table write modes, merges and compaction."""

from dataclasses import replace
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from lakemart.operators.merge import (
    COMPACTION_INTERVAL_SETTING,
    KeyedTable,
    merge_copy_on_write,
)
from lakemart.plans import compaction
from lakemart.schemas import Layout
from lakemart.sources.folders import Folder
from lakemart.sources.tables import Table
from tests.support import assert_same_rows, list_data_files, create_df

LAYOUT = Layout(
    "things",
    {"id": "int", "kind": "string", "era": "int"},
    partition_by=("kind", "era"),
    sort_by=("id",),
)
EDGE_CASE_PARTITION_VALUES = [
    None,
    "01",
    "a/b c",
    "100%",
    "%41",
    "x=y",
    "it's",
    "[a]*",
    "+",
    "a:b",
]


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a store"), LAYOUT)


@pytest.fixture
def things(spark):
    return lambda *rows: create_df(spark, LAYOUT.ddl, rows)


def test_partition_values_round_trip(table, things):
    rows = [
        (row_id, kind, None if row_id % 2 else -10)
        for row_id, kind in enumerate(EDGE_CASE_PARTITION_VALUES)
    ]
    assert table.replace(things(*rows)) == len(rows)
    assert_same_rows(table.read(), rows)


def test_files_are_snappy_compressed_and_sorted(table, things):
    table.replace(things(*((i * 7 % 50, "a", i % 2) for i in range(50))))
    assert len(list_data_files(table.path)) == 2
    for path in list_data_files(table.path):
        parquet_file = pq.ParquetFile(path)
        ids = parquet_file.read()["id"].to_pylist()
        assert ids == sorted(ids)
        assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    skewed_df = session.range(200_000, numPartitions=16).selectExpr(
        "id", "if(id % 100 = 0, 'rare', 'hot') kind", "1 era"
    )
    Table(session, str(tmp_path), LAYOUT).replace(skewed_df)
    assert len(list_data_files(tmp_path / "things" / "kind=hot")) >= 8
    assert len(list_data_files(tmp_path / "things" / "kind=rare")) == 1


def test_partition_overwrite_preserves_files_in_other_partitions(table, things):
    table.replace(things((1, "a", 1), (2, "a", None), (3, "b", 1)))
    unaffected_files = list_data_files(f"{table.path}/kind=b") | list_data_files(
        f"{table.path}/kind=a/era=1"
    )
    table.replace_partitions(things((4, "a", None)))
    assert_same_rows(table.read(), [(1, "a", 1), (4, "a", None), (3, "b", 1)])
    assert unaffected_files < list_data_files(table.path)


def test_overwrite_with_empty_dataframe_truncates_table(table, things):
    table.replace(things((1, "a", 1)))
    assert table.replace(things()) == 0
    assert table.read().isEmpty()


def test_create_preserves_existing_rows_and_rejects_schema_mismatch(
    spark, table, things
):
    assert table.create().read().isEmpty()
    table.append(things((1, "a", 1)))
    assert table.create().read().count() == 1
    with pytest.raises(ValueError, match="other columns"):
        Table(
            spark,
            table.root,
            replace(LAYOUT, columns={**LAYOUT.columns, "id": "string"}),
        ).create()


def test_task_retries_do_not_lose_or_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(1000, numPartitions=2).selectExpr(
        "int(id) id", "'a' kind", "int(id % 3) era"
    )
    assert (
        table.without_gathering().replace_partitions(
            df.mapInArrow(fail_first_attempt, LAYOUT.ddl)
        )
        == 1000
    )
    assert_same_rows(table.read(), df)


def test_append_ignores_temporary_files_from_failed_append(spark, table, things):
    Table(spark, f"{table.path}/_temporary/0", replace(LAYOUT, name="task_1")).replace(
        things((1, "a", 1))
    )
    table.append(things((1, "a", 1), (2, "a", 1)))
    assert_same_rows(table.read(), [(1, "a", 1), (2, "a", 1)])


def test_merge_upserts_across_partitions_and_deletes_idempotently(table, things):
    table.replace(
        things((1, "a", 1), (2, "a", 1), (3, "b", 1), (None, "b", 1), (4, "c", 1))
    )
    unaffected_files = list_data_files(f"{table.path}/kind=c")
    changed_keys_df = things(*((key, None, None) for key in (1, 3, None, 5, 6))).select(
        "id"
    )
    for _ in range(2):
        merge_copy_on_write(
            table, "id", changed_keys_df, things((1, "d", 2), (5, "a", 1))
        )
        assert_same_rows(
            table.read(), [(1, "d", 2), (2, "a", 1), (4, "c", 1), (5, "a", 1)]
        )
    assert list_data_files(f"{table.path}/kind=c") == unaffected_files


def test_merge_recovers_interrupted_partition_swap_once_and_ignores_incomplete_write(
    spark, table, things
):
    table.replace(things((1, "moved", 1), (2, "waiting", 1)))
    for name, rows in {
        "complete": [(3, "waiting", 1), (4, "taken out", 1)],
        "unfinished": [(5, "moved", 1)],
    }.items():
        Table(
            spark, table.path, replace(LAYOUT, name=f".spark-staging-{name}")
        ).replace(things(*rows))
    Path(table.path, ".spark-staging-unfinished", "_SUCCESS").unlink()

    for row_id in (6, 7):
        merge_copy_on_write(
            table,
            "id",
            things((row_id, "taken out", 1)),
            things((row_id, "taken out", 1)),
        )
    assert_same_rows(table.read().select("id"), [(1,), (3,), (4,), (6,), (7,)])


def test_merge_empties_partitions_with_edge_case_values(table, things):
    df = things(
        *((row_id, kind, 1) for row_id, kind in enumerate(EDGE_CASE_PARTITION_VALUES))
    )
    table.replace(df.union(things((99, "A", 1))))
    merge_copy_on_write(table, "id", df, things())
    assert_same_rows(table.read(), [(99, "A", 1)])


def test_merged_batches_are_visible_immediately_and_compacted_later(
    spark, tmp_path, things, monkeypatch
):
    session = spark.newSession()
    session.conf.set(COMPACTION_INTERVAL_SETTING, "3")
    table = KeyedTable(session, str(tmp_path), LAYOUT, "id")
    table.replace(things((1, "a", 1), (2, "a", 1), (None, "b", 1)))
    base_files = list_data_files(table.path)
    expected = [(1, "d", 1), (1, "e", 1), (2, "a", 1)]

    def merge_batch(keys: list, *rows: tuple) -> None:
        table.merge(create_df(spark, "id int", zip(keys)), things(*rows))

    def fail_on_compaction_marker(folder: Folder, name: str, text: str) -> None:
        if name.endswith(".folded"):
            raise OSError("stopped")
        folder.add_file(name, b"")

    merge_batch([1, 3], (1, "c", 1), (3, "c", 1))
    merge_batch([])
    merge_batch([1, 3, None], *expected[:2])
    assert_same_rows(table.read(), expected)
    assert list_data_files(table.path) == base_files

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "add_note", fail_on_compaction_marker)
        merge_batch([4])
    assert_same_rows(table.read(), expected)
    table.append(things((3, "a", 1)))
    assert_same_rows(Table(spark, table.root, LAYOUT).read(), [*expected, (3, "a", 1)])
    assert not table.pending()


def test_compaction_writes_one_file_for_low_row_count_regardless_of_row_size(
    spark, tmp_path
):
    table = Table(
        spark,
        str(tmp_path),
        replace(LAYOUT, columns={**LAYOUT.columns, "name": "string"}),
    )
    long_name_expr = "array_join(transform(sequence(1, 40), n -> sha2(concat(id, ' ', n), 512)), '') name"
    table.without_gathering().append(
        spark.range(30_000, numPartitions=4).selectExpr(
            "id", "'a' kind", "1 era", long_name_expr
        )
    )
    assert compaction.compact(table).first().files_after == 1


def test_compaction_preserves_rows_and_skips_already_compact_partitions(table, things):
    rows = [(row_id, None, 1) for row_id in (3, 1, 1, 2)] + [(9, "b", 1)]
    for row in rows:
        table.append(things(row))
    unaffected_files = list_data_files(f"{table.path}/kind=b")
    file_counts_df = compaction.compact(table).select(
        "partition.kind", "files_before", "files_after"
    )
    assert_same_rows(file_counts_df, [(None, 4, 1), ("b", 1, 1)])
    assert_same_rows(table.read(), rows)
    (compacted_file,) = list_data_files(table.path) - unaffected_files
    assert pq.ParquetFile(compacted_file).read()["id"].to_pylist() == [1, 1, 2, 3]


def test_compaction_splits_large_partition_into_multiple_files(spark, table):
    df = spark.range(24_000, numPartitions=12).selectExpr(
        "int(id) id", "'a' kind", "1 era"
    )
    table.without_gathering().append(df)
    file_counts = compaction.compact(table, file_rows=9000).first()
    assert (file_counts.files_before, file_counts.files_after) == (12, 3)
    ids_per_file = sorted(
        pq.ParquetFile(path).read()["id"].to_pylist()
        for path in list_data_files(table.path)
    )
    assert ids_per_file == [
        list(range(24_000)[start : start + 9000]) for start in (0, 9000, 18_000)
    ]
    assert_same_rows(table.read(), df)


def test_compaction_aborts_on_row_loss_without_modifying_table(
    table, things, monkeypatch
):
    for row_id in range(2):
        table.append(things((row_id, "a", 1)))
    original_files = list_data_files(table.path)
    monkeypatch.setattr(
        compaction,
        "_one_task_per_file",
        lambda table, df, file_rows: df.filter("id > 0"),
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact(table)
    assert list_data_files(table.path) == original_files


def test_count_numbered_is_correct_for_varying_entry_counts(spark, tmp_path):
    assert Folder(spark, str(tmp_path / "missing")).count_numbered(str) == 0
    for count in range(35):
        assert Folder(spark, str(tmp_path)).count_numbered(str) == count
        (tmp_path / str(count)).touch()


def test_pending_batches_are_found_without_scanning_all_markers(
    spark, tmp_path, monkeypatch
):
    marker_dir = tmp_path / "_changes" / "things.marks"
    marker_dir.mkdir(parents=True)
    for name in [
        *(f"{count}.merged" for count in range(1, 5001)),
        "32.folded",
        "4992.folded",
    ]:
        (marker_dir / name).touch()
    monkeypatch.setattr(
        Folder, "names", lambda folder: pytest.fail(f"{folder.path} was listed")
    )
    with mock.patch.object(
        Folder, "has", autospec=True, side_effect=Folder.has
    ) as mock_has:
        assert KeyedTable(spark, str(tmp_path), LAYOUT, "id").pending() == range(
            4992, 5000
        )
    assert mock_has.call_count < 40
