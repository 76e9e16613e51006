"""Tests for reading tab-separated exports."""

import pytest

from lakemart.schemas import DUMP_LINES, RATINGS
from lakemart.sources.delimited import parse_lines, read_export
from lakemart.streaming.exports import ExportIngest
from tests.support import assert_same_rows, create_df, write_export

HEADER = "any\theader"

# Synthetic, deliberately malformed lines mapped to their expected fields.
LINE_CASES = {
    "t1\t7.5\t10": ("t1", "7.5", "10"),
    't2\t"unclosed\t10': ("t2", '"unclosed', "10"),
    '"t3"\t"a""b"\t\\"': ('"t3"', '"a""b"', '\\"'),
    "t4\t\\N\t": ("t4", None, None),
    "t5": ("t5", None, None),
    "t6\t1\t2\textra\tfields": ("t6", "1", "2"),
    "\t NULL \t0047": (None, " NULL ", "0047"),
    "#t7\tback\\\tЗима😀": ("#t7", "back\\", "Зима😀"),
    f"t8\t{'long ' * 20_000}\t1": ("t8", "long " * 20_000, "1"),
    "t9\t\0A\tB\0": ("t9", "\0A", "B\0"),
    "\0\t\0A": ("\0", "\0A", None),
    "\f": ("\f", None, None),
    "\x01\t\x1f": ("\x01", "\x1f", None),
    HEADER: ("any", "header", None),
}
BLANK_LINES = ["", " \t \t"]


def test_splits_fields_on_tabs_only(spark, tmp_path):
    write_export(tmp_path / RATINGS.file_name, [HEADER, *BLANK_LINES, *LINE_CASES])
    assert_same_rows(read_export(spark, str(tmp_path), RATINGS), LINE_CASES.values())


def test_parse_lines_matches_file_reader(spark):
    lines = [
        (line_number, "f", "ratings", line_number, line)
        for line_number, line in enumerate([HEADER, *BLANK_LINES, *LINE_CASES], 1)
    ]
    other_dataset_row = (0, "g", "basics", 2, "t9\tmovie")
    assert_same_rows(
        parse_lines(
            create_df(spark, DUMP_LINES.ddl, [*lines, other_dataset_row]), RATINGS
        ),
        LINE_CASES.values(),
    )


def test_blank_first_line_is_header_in_batch_and_streaming_reads(spark, tmp_path):
    write_export(tmp_path / "landing" / RATINGS.name / "a.tsv.gz", ["", *LINE_CASES])
    assert_same_rows(
        read_export(spark, str(tmp_path / "landing"), RATINGS), LINE_CASES.values()
    )
    ingest = ExportIngest(spark, str(tmp_path / "raw"))
    ingest.run(str(tmp_path / "landing"))
    assert_same_rows(ingest.raw(RATINGS).drop("file_name"), LINE_CASES.values())


def test_skips_header_once_when_file_spans_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "100")
    (tmp_path / RATINGS.name).mkdir()
    (tmp_path / RATINGS.name / "plain.tsv").write_text("\n".join(map(str, range(300))))
    assert {
        int(row.tconst)
        for row in read_export(session, str(tmp_path), RATINGS).collect()
    } == set(range(1, 300))


def test_reads_dataset_directory_and_keeps_duplicates(spark, tmp_path):
    for file_name in ("a.tsv.gz", "later/b.tsv.gz"):
        write_export(tmp_path / RATINGS.name / file_name, [HEADER, "t1\t7.5\t10"])
    write_export(tmp_path / RATINGS.name / "header-only.tsv.gz", [HEADER])
    assert_same_rows(
        read_export(spark, str(tmp_path), RATINGS), [("t1", "7.5", "10")] * 2
    )


def test_missing_dataset_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=RATINGS.file_name):
        read_export(spark, str(tmp_path), RATINGS)
