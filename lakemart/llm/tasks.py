"""Helpers for running Python functions over size-bounded Arrow batches on executors."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lakemart.runtime import create_scratch_dir
from lakemart.sources.folders import Folder

Batches = Iterator[pa.RecordBatch]

# Bytes of text processed at a time. Operators need about twenty times this much memory.
SLICE_BYTES = 4 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_supplied_contexts, _supplying = WeakSet(), Lock()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``df.mapInArrow``, first shipping this package in case the executors do not have it installed."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def derive_columns(
    df: DataFrame,
    input_columns: Sequence[str],
    output_types: Mapping[str, str],
    compute: Callable[..., Sequence[pa.Array]],
) -> DataFrame:
    """Add or replace the columns in ``output_types`` (name: type) by applying ``compute`` to ``input_columns``.

    ``compute`` takes and returns Arrow arrays with one value per row. The first input must be a string or binary
    column, and its size determines how many rows are passed per call.
    """
    output_names = {name.lower() for name in output_types}
    passthrough_indices = [
        i for i, name in enumerate(df.columns) if name.lower() not in output_names
    ]
    input_indices = [
        [name.lower() for name in df.columns].index(name.lower())
        for name in input_columns
    ]

    def append_columns(batches: Batches) -> Batches:
        for batch in slice_batches(batches, input_indices[0]):
            columns = [
                *(batch.column(i) for i in passthrough_indices),
                *compute(*(batch.column(i) for i in input_indices)),
            ]
            yield pa.record_batch(columns, names=_positional_column_names(len(columns)))

    # Use positional column names to avoid name collisions and quoting.
    positional_df = df.toDF(*_positional_column_names(len(df.columns)))
    output_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in output_types.items()
    )
    schema = positional_df.selectExpr(
        *(positional_df.columns[i] for i in passthrough_indices), *output_exprs
    ).schema
    return map_batches(positional_df, append_columns, schema).toDF(
        *(df.columns[i] for i in passthrough_indices), *output_types
    )


def slice_batches(batches: Iterable[pa.RecordBatch], column: int | str) -> Batches:
    """Split batches so that each slice holds about :data:`SLICE_BYTES` in ``column``, or one oversized value."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        )
        start = 0
        while start < len(cumulative_bytes):
            consumed_bytes = cumulative_bytes[start - 1] if start else 0
            end = max(
                start + 1,
                int(np.searchsorted(cumulative_bytes, consumed_bytes + SLICE_BYTES)),
            )
            yield batch.slice(start, end - start)
            start = end
            pa.default_memory_pool().release_unused()


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array by splitting ``data`` at ``offsets``, given in elements rather than bytes."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def group_member_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within that group."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def _positional_column_names(count: int) -> list[str]:
    return [f"c{i}" for i in range(count)]


def _ship_package(spark: SparkSession) -> None:
    with _supplying:
        # If the package was imported from an archive, it has already been shipped to Spark.
        if spark.sparkContext in _supplied_contexts or not _PACKAGE_DIR.is_dir():
            return
        archive = io.BytesIO()
        with zipfile.ZipFile(archive, "w") as zip_file:
            for module_path in _PACKAGE_DIR.rglob("*.py"):
                zip_file.writestr(
                    module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module_path.read_bytes(),
                )
        folder = Folder(spark, create_scratch_dir(spark, "code"))
        archive_name = f"lakemart-{uuid.uuid4().hex}.zip"
        folder.add_file(archive_name, archive.getvalue())
        spark.sparkContext.addPyFile(f"{folder.absolute_path()}/{archive_name}")
        _supplied_contexts.add(spark.sparkContext)
