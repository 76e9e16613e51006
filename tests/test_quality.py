"""Tests for what the data quality checks persist, in addition to the rows they return."""

from lakemart.plans.dump import Dump
from lakemart.quality import profiling
from lakemart.quality.quarantine import Quarantine, validate_lines
from lakemart.schemas import DUMP_LINES
from lakemart.sources.tables import read_input
from tests.support import assert_same_rows, create_df, collect_tuples


def test_line_gets_first_matching_rejection_reason(spark):
    # Synthetic lines, deliberately malformed for this test.
    expected_reasons = {
        "e1\ts1\t\\N\t -1 ": None,
        " \t\t\t": "blank",
        "\ts1": "too_few_fields",
        "\t\tS2\t1\t": "too_many_fields",
        "\\N\t\tS2\t1": "missing_id",
        "e1\t\tS2\t1": "missing_parent",
        "e1\ts1\tS2\t1": "bad_number",
    }
    lines = [
        (line_no, "f", "episodes", line_no, line)
        for line_no, line in enumerate(["header", *expected_reasons], 1)
    ]
    assert (
        dict(
            collect_tuples(
                validate_lines(create_df(spark, DUMP_LINES.ddl, lines)).select(
                    "line", "reason"
                )
            )
        )
        == expected_reasons
    )


def test_each_line_is_stored_once_and_accepted_lines_parse_cleanly(
    spark, odd_dir, tmp_path
):
    lines_df = read_input(spark, odd_dir, DUMP_LINES)
    quarantine = Quarantine(spark, str(tmp_path))
    quarantine.sort(lines_df)
    stored_df = (
        quarantine.accepted()
        .select("line_id")
        .union(quarantine.faulty().select("line_id"))
    )
    assert_same_rows(
        stored_df,
        lines_df.filter("line_no > 1 AND dataset != 'names'").select("line_id"),
    )
    assert profiling.run_check_on_all_tables(
        Dump.from_lines(quarantine.accepted()), profiling.rejected_numbers
    ).isEmpty()
