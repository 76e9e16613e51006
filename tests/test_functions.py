"""Unit tests for column expressions."""

from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, SparkSession

from lakemart.functions.buckets import clamp, decade_of, log_bucket, range_label
from lakemart.functions.dates import (
    in_utc_month,
    shift_timestamp,
    utc_day,
    utc_month,
    utc_week,
)
from lakemart.functions.measures import rounded_mean, total
from lakemart.functions.parsing import (
    decimal_number,
    flag,
    present,
    split_list,
    whole_number,
)
from lakemart.functions.text import jaccard, plain_name, trigrams, words
from tests.support import make_timestamp, create_df, collect_tuples


def assert_column_results(
    spark: SparkSession,
    column_fn: Callable[[str], Column],
    data_type: str,
    expected: Mapping,
) -> None:
    input_df = create_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert (
        dict(
            collect_tuples(input_df.select("value", column_fn("value").alias("result")))
        )
        == expected
    )


def test_only_empty_string_and_null_token_become_null(spark):
    assert_column_results(
        spark,
        present,
        "string",
        {"": None, "\\N": None, None: None, " ": " ", "\\n": "\\n", "NULL": "NULL"},
    )


def test_parses_integers(spark):
    valid = {
        "90": 90,
        " 90 ": 90,
        "\f90\v": 90,
        "+7": 7,
        "-1": -1,
        "0047": 47,
        "2147483647": 2**31 - 1,
    }
    invalid = [
        "90.7",
        "90.0",
        "1e3",
        "",
        " ",
        "-",
        "2147483648",
        "Documentary",
        "1,204",
        "９０",
        "\x0190",
        "90\xa0",
        None,
    ]
    assert_column_results(spark, whole_number, "string", valid | dict.fromkeys(invalid))


def test_parses_floats(spark):
    valid = {
        "8.5": 8.5,
        " 7 ": 7.0,
        "8.": 8.0,
        ".5": 0.5,
        "-25e-2": -0.25,
        "+1E1": 10.0,
        "10.5": 10.5,
    }
    invalid = [
        "n/a",
        "7,5",
        "NaN",
        "Infinity",
        "-inf",
        "1e39",
        "-1e39",
        "7.5f",
        "7d",
        "0x1p3",
        ".",
        "e1",
        "",
        None,
    ]
    assert_column_results(
        spark, decimal_number, "string", valid | dict.fromkeys(invalid)
    )


def test_integer_parsing_is_unchanged_without_ansi_mode(spark):
    non_ansi_session = spark.newSession()
    non_ansi_session.conf.set("spark.sql.ansi.enabled", "false")
    assert_column_results(
        non_ansi_session,
        whole_number,
        "string",
        {"90": 90, "90.7": None, "99999999999": None},
    )


def test_flag_is_true_only_for_literal_one(spark):
    assert_column_results(
        spark,
        flag,
        "string",
        {"1": True, "0": False, "true": False, " 1": False, None: None},
    )


def test_split_list_preserves_order_whitespace_duplicates_and_empty_elements(spark):
    assert_column_results(
        spark,
        split_list,
        "string",
        {"b,a": ["b", "a"], "a, a,,a,": ["a", " a", "", "a", ""], None: []},
    )


def test_decades_round_down(spark):
    assert_column_results(
        spark,
        decade_of,
        "int",
        {1994: 1990, 1990: 1990, 5: 0, 0: 0, -1: -10, None: None, -(2**31): None},
    )


def test_range_label_upper_bounds_are_exclusive(spark):
    expected = {
        -5: "short",
        59: "short",
        60: "usual",
        119: "usual",
        120: "long",
        None: None,
    }
    assert_column_results(
        spark,
        lambda value: range_label(value, {120: "usual", 60: "short"}, "long"),
        "int",
        expected,
    )


def test_log_bucket_is_null_for_non_positive_values(spark):
    assert_column_results(
        spark,
        lambda value: log_bucket(value, 2),
        "int",
        {1: 0, 3: 1, 5: 2, 0: None, -4: None},
    )


def test_clamp_preserves_null(spark):
    assert_column_results(
        spark,
        lambda value: clamp(value, (1, 10)),
        "double",
        {0.5: 1.0, 5.5: 5.5, 11.0: 10.0, None: None},
    )


def test_date_functions_use_utc_regardless_of_session_time_zone(strained):
    monday = make_timestamp(days=33)
    end_of_sunday = make_timestamp(days=33) - timedelta(microseconds=1)
    pre_epoch = datetime(1969, 12, 31, 23, tzinfo=UTC)
    day_cases = {
        monday: date(2025, 2, 3),
        end_of_sunday: date(2025, 2, 2),
        pre_epoch: date(1969, 12, 31),
    }
    assert_column_results(strained, utc_day, "timestamp", day_cases)
    assert_column_results(
        strained,
        utc_week,
        "timestamp",
        {monday: date(2025, 2, 3), end_of_sunday: date(2025, 1, 27)},
    )
    assert_column_results(
        strained,
        utc_month,
        "timestamp",
        {
            make_timestamp(): date(2025, 1, 1),
            make_timestamp(minutes=-1): date(2024, 12, 1),
        },
    )
    february_cases = {
        make_timestamp(-1, days=31): False,
        make_timestamp(days=31): True,
        make_timestamp(-1, days=59): True,
        make_timestamp(days=59): False,
    }
    assert_column_results(
        strained,
        lambda value: in_utc_month(value, date(2025, 2, 1)),
        "timestamp",
        february_cases,
    )


def test_shift_timestamp_ignores_dst_transition(strained):
    assert_column_results(
        strained,
        lambda value: shift_timestamp(value, timedelta(days=7)),
        "timestamp",
        {make_timestamp(days=64): make_timestamp(days=71)},
    )


def test_name_normalization_keeps_unicode_letters_and_digits(spark):
    assert_column_results(
        spark,
        plain_name,
        "string",
        {"The 2nd-Act!": "the2ndact", "ЗИМА 😀": "зима", "Café": "café"},
    )


def test_words_are_distinct_and_lowercase(spark):
    assert_column_results(
        spark, words, "string", {"New York, new york": ["new", "york"], "?!": []}
    )


def test_trigrams_split_by_code_point(spark):
    assert_column_results(
        spark,
        trigrams,
        "string",
        {"ababa": ["aba", "bab"], "ab": [], "𠀀𠀁𠀂x": ["𠀀𠀁𠀂", "𠀁𠀂x"], "𠀀𠀁": []},
    )


def test_jaccard_similarity(spark):
    sets_df = create_df(
        spark, "a array<int>, b array<int>", [([1, 2, 3], [2, 3, 4]), ([], [])]
    )
    assert collect_tuples(sets_df.select(jaccard("a", "b"))) == [(0.5,), (None,)]


def test_rounded_mean_rounds_half_away_from_zero_and_total_is_never_null(spark):
    df = create_df(
        spark,
        "up float, down float, votes int",
        [(7.0, -7.0, None), (7.25, -7.25, None)],
    )
    assert collect_tuples(
        df.select(rounded_mean("up"), rounded_mean("down"), total("votes"))
    ) == [(7.13, -7.13, 0)]
