"""Validate a delivery line by line and quarantine the invalid lines."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.parsing import present
from lakemart.plans.clean import get_numeric_parsers
from lakemart.schemas import DATASETS, DUMP_LINES, Dataset, Layout
from lakemart.sources.delimited import is_blank, is_header, split_line_fields
from lakemart.sources.tables import Table

# Maps each required field to the rejection reason reported when it is missing.
MISSING_REASONS = {
    "tconst": "missing_id",
    "primarytitle": "missing_title",
    "parenttconst": "missing_parent",
}

VALIDATED_LINES = Layout(
    "checked_lines",
    {
        **DUMP_LINES.columns,
        "field_count": "int",
        "reason": "string",
        "outcome": "string",
    },
    partition_by=("outcome",),
    gather=False,
)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines of known datasets with ``field_count`` and first rejection ``reason`` (null if valid)."""
    records = lines.filter(
        F.col("dataset").isin([dataset.name for dataset in DATASETS]) & ~is_header()
    )
    fields = F.col("fields")
    reasons = (
        F.when(
            F.col("dataset") == dataset.name, _first_rejection_reason(fields, dataset)
        )
        for dataset in DATASETS
    )
    return (
        records.withColumn("fields", split_line_fields())
        .withColumns({"field_count": F.size(fields), "reason": F.coalesce(*reasons)})
        .drop("fields")
    )


def _first_rejection_reason(fields: Column, dataset: Dataset) -> Column:
    values = {
        name: present(F.get(fields, index))
        for index, name in enumerate(dataset.columns)
    }
    parse_failures = (
        values[name].isNotNull() & parse(values[name]).isNull()
        for name, parse in get_numeric_parsers(dataset).items()
    )
    rejection_rules = {
        "blank": is_blank(),
        "too_few_fields": F.size(fields) < len(values),
        "too_many_fields": F.size(fields) > len(values),
        **{
            reason: values[name].isNull()
            for name, reason in MISSING_REASONS.items()
            if name in values
        },
        "bad_number": reduce(or_, parse_failures),
    }
    return F.coalesce(
        *(F.when(condition, reason) for reason, condition in rejection_rules.items())
    )


class Quarantine:
    """A delivery's lines, stored in accepted and quarantined partitions."""

    def __init__(self, spark: SparkSession, quarantine_dir: str):
        self.table = Table(spark, quarantine_dir, VALIDATED_LINES)

    def sort(self, lines: DataFrame) -> int:
        """Validate and write the lines. A single job writes both partitions, so each line is in exactly one."""
        outcome = F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
        return self.table.replace(validate_lines(lines).withColumn("outcome", outcome))

    def accepted(self) -> DataFrame:
        """Return the valid lines, ready for ``Dump.from_lines``."""
        return (
            self.table.read().filter("outcome = 'accepted'").select(*DUMP_LINES.columns)
        )

    def faulty(self) -> DataFrame:
        quarantined = self.table.read().filter("outcome = 'quarantined'")
        return quarantined.select(
            "line_id", "file_name", "line_no", "reason", "field_count", "line"
        )
