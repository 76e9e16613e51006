"""Readers for TSV exports, stored as files or as a table of raw lines.

Fields are read by position, as strings. Headers and blank lines are skipped, missing fields are
null and extra fields are dropped. Quotes are treated as literal characters: some names contain
unbalanced quotes, which would make a quote-aware parser shift later fields into the wrong columns.

Files are read with the text reader because Spark's CSV reader always uses some quote character
and treats lines containing only control characters as blank.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.parsing import present
from lakemart.runtime import get_shuffle_partitions
from lakemart.schemas import Dataset
from lakemart.sources.folders import Folder


def read_export(spark: SparkSession, raw_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset from ``raw_dir``, where it is stored as a single file or a directory of files.

    Gzip is not splittable, so a large dataset should be delivered as a directory of many files. A
    single file is repartitioned before parsing, so that its read task only has to decompress it.
    """
    folder = Folder(spark, raw_dir)
    paths = [
        f"{folder.path}/{name}"
        for name in (dataset.file_name, dataset.name)
        if folder.has(name)
    ]
    if not paths:
        raise FileNotFoundError(
            f"{raw_dir} holds neither {dataset.file_name} nor a folder {dataset.name}"
        )
    text_df = spark.read.text(paths, recursiveFileLookup=True)
    lines_df = _skip_headers(text_df)
    return _split_into_columns(
        (
            lines_df.repartition(get_shuffle_partitions(spark))
            if len(text_df.inputFiles()) == 1
            else lines_df
        ),
        dataset,
    )


def stream_export(spark: SparkSession, landing_dir: str, dataset: Dataset) -> DataFrame:
    """Stream rows from the dataset's landing directory, adding the source ``file_name``.

    An export too large for one task may arrive as a directory of part files, each with a header.
    In that case ``file_name`` is the name of the directory.
    """
    folder = Folder(spark, f"{landing_dir}/{dataset.name}").create()
    depth = folder.file_system.makeQualified(folder.hadoop_path).depth()
    segments = F.split(F.parse_url("_metadata.file_path", F.lit("PATH")), "/")
    file_name = F.url_decode(F.replace(segments[depth + 1], F.lit("+"), F.lit("%2B")))
    text_df = spark.readStream.text(folder.path, recursiveFileLookup=True)
    return _split_into_columns(
        _skip_headers(text_df, file_name.alias("file_name")), dataset, "file_name"
    )


def is_header() -> Column:
    return F.col("line_no") == 1


def is_blank() -> Column:
    return F.btrim("line", F.lit(" \t")) == ""


def split_line_fields() -> Column:
    return F.split("line", "\t")


def parse_lines(lines_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Parse one dataset's raw rows from a DataFrame with ``dataset``, ``line_no`` and ``line`` columns."""
    return _split_into_columns(
        lines_df.filter((F.col("dataset") == dataset.name) & ~is_header()), dataset
    )


def _split_into_columns(
    lines_df: DataFrame, dataset: Dataset, *passthrough_columns: str
) -> DataFrame:
    records_df = lines_df.filter(~is_blank()).select(
        split_line_fields().alias("fields"), *passthrough_columns
    )
    fields = (
        present(F.get("fields", index)).alias(name)
        for index, name in enumerate(dataset.columns)
    )
    return records_df.select(*fields, *passthrough_columns)


def _skip_headers(text_df: DataFrame, *passthrough_columns: Column) -> DataFrame:
    """Drop the first line of each text file and return the rest in a ``line`` column.

    A task reads its files sequentially, so a change of file marks a header. SQL expressions cannot access the
    previous row without a shuffle, so this uses a UDF. Only one hash per line is sent to Python, not the text.
    """

    @F.arrow_udf("boolean")
    def differs_from_previous(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous = pa.nulls(1, pa.int64())
        for values in batches:
            yield pc.not_equal(
                values, pa.concat_arrays([previous, values[:-1]])
            ).fill_null(True)
            previous = values[-1:]

    offset = F.col("_metadata.file_block_start")
    is_block_start = differs_from_previous.asNondeterministic()(
        F.xxhash64("_metadata.file_path", offset)
    )
    flagged_df = text_df.select(
        F.col("value").alias("line"),
        *passthrough_columns,
        (is_block_start & (offset == 0)).alias("is_header"),
    )
    return flagged_df.filter("NOT is_header").drop("is_header")
