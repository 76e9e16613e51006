"""Conform rows to a stricter target schema: non-null keys, numeric flags and in-range values."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.schemas import Layout


@dataclass(frozen=True)
class ConformanceRules:
    """Casting and validation rules for loading rows into the ``target`` table.

    ``defaults`` replace nulls. ``ranges`` define inclusive bounds, and rows with an out-of-range value
    are rejected. Nulls always pass range checks.
    """

    target: Layout
    defaults: Mapping[str, object]
    ranges: Mapping[str, tuple[int, int]]

    def fits(self) -> Column:
        checks = (
            F.isnull(name) | F.col(name).between(*bounds)
            for name, bounds in self.ranges.items()
        )
        return reduce(and_, checks, F.lit(True))

    def convert(self, df: DataFrame) -> DataFrame:
        """Cast the target columns present in ``df`` and fill nulls with defaults. Other columns pass through."""
        conversions = {}
        for name, source_type in df.dtypes:
            target_type = self.target.columns.get(name, source_type)
            if name in self.defaults:
                conversions[name] = F.coalesce(
                    F.col(name).cast(target_type), F.lit(self.defaults[name])
                )
            elif target_type != source_type:
                conversions[name] = F.col(name).cast(target_type)
        return df.withColumns(conversions)

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the valid rows, converted to the target schema and column order."""
        return self.convert(df.filter(self.fits())).selectExpr(*self.target.columns)

    def refused(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail a range check, unchanged."""
        return df.filter(~self.fits())
