"""Deduplicate and parse raw text rows into one typed row per id.

Duplicates are resolved on the raw text, before parsing or filtering. The ``*_FIELDS`` mappings
contain only the parsing rules, so the change feeds can reuse them.
"""

from collections.abc import Callable, Collection, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.functions import ColumnOrName, not_null
from lakemart.functions.buckets import decade_of
from lakemart.functions.parsing import (
    decimal_number,
    flag,
    present,
    split_list,
    whole_number,
)
from lakemart.operators.dedupe import deduplicate_by_max
from lakemart.schemas import BASICS, EPISODES, RATINGS, Dataset


class FieldMapping(NamedTuple):
    """The raw source field and the parser for a cleaned column."""

    field: str
    parse: Callable[[str], Column] = F.col


TITLE_FIELDS = {
    "title_type": FieldMapping("titletype"),
    "primary_title": FieldMapping("primarytitle"),
    "original_title": FieldMapping("originaltitle"),
    "is_adult": FieldMapping("isadult", flag),
    "start_year": FieldMapping("startyear", whole_number),
    "end_year": FieldMapping("endyear", whole_number),
    "runtime_minutes": FieldMapping("runtimeminutes", whole_number),
    "genres": FieldMapping("genres", split_list),
    "decade": FieldMapping("startyear", lambda field: decade_of(whole_number(field))),
}
RATING_FIELDS = {
    "average_rating": FieldMapping("averagerating", decimal_number),
    "num_votes": FieldMapping("numvotes", whole_number),
}
EPISODE_FIELDS = {
    "parent_tconst": FieldMapping("parenttconst"),
    "season_number": FieldMapping("seasonnumber", whole_number),
    "episode_number": FieldMapping("episodenumber", whole_number),
}


def clean_titles(
    raw_df: DataFrame, columns: Collection[str] = tuple(TITLE_FIELDS)
) -> DataFrame:
    """Return one typed row per title that has an id and a name, including its genre list and decade.

    Requesting fewer ``columns`` returns the same titles and values while scanning and shuffling less data.
    """
    fields = {name: TITLE_FIELDS[name] for name in columns}
    return _deduplicate_and_filter(raw_df, BASICS, fields).select(
        "tconst", *build_typed_columns(fields)
    )


def clean_ratings(raw_df: DataFrame) -> DataFrame:
    """Return one typed rating per id. Null ids are deduplicated to one row, and ranges are not validated."""
    return _deduplicate_and_filter(raw_df, RATINGS, RATING_FIELDS).select(
        "tconst", *build_typed_columns(RATING_FIELDS)
    )


def clean_episodes(raw_df: DataFrame) -> DataFrame:
    """Return one typed row per episode that has a parent id, whether or not the parent title exists."""
    episode_id = F.col("tconst").alias("episode_tconst")
    return _deduplicate_and_filter(raw_df, EPISODES, EPISODE_FIELDS).select(
        episode_id, *build_typed_columns(EPISODE_FIELDS)
    )


def build_typed_columns(fields: Mapping[str, FieldMapping]) -> list[Column]:
    """Build the expressions that parse raw fields into typed columns."""
    return [parse(field).alias(name) for name, (field, parse) in fields.items()]


def normalize_nulls(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Make the dataset's empty fields and null tokens null; other columns pass through."""
    return raw_df.withColumns({name: present(name) for name in dataset.columns})


def get_numeric_parsers(
    dataset: Dataset,
) -> dict[str, Callable[[ColumnOrName], Column]]:
    """Map each numeric field of the dataset to its parser."""
    return {
        field: parse
        for field, parse in (TITLE_FIELDS | RATING_FIELDS | EPISODE_FIELDS).values()
        if field in dataset.columns and parse in (whole_number, decimal_number)
    }


def _deduplicate_and_filter(
    raw_df: DataFrame, dataset: Dataset, fields: Mapping[str, FieldMapping]
) -> DataFrame:
    """Keep the maximum row per id, comparing required fields first, and drop rows missing a required field.

    Fields after the last requested one in the sort order only break ties between duplicates that agree
    on all requested fields, so they are not read. Spark cannot prune these columns on its own.
    """
    sort_columns = [
        name
        for name in dict.fromkeys([*dataset.required, *dataset.columns])
        if name != "tconst"
    ]
    last_requested_index = max(
        sort_columns.index(mapping.field) for mapping in fields.values()
    )
    normalized_df = normalize_nulls(raw_df, dataset)
    # Nulls sort lowest, so filtering first gives the same result with a smaller shuffle.
    valid_df = normalized_df.filter(not_null(*dataset.required))
    return deduplicate_by_max(
        valid_df.selectExpr("tconst", *sort_columns[: last_requested_index + 1]),
        ["tconst"],
    )
