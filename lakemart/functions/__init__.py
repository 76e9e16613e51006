"""Column expressions. All use only Spark's built-in functions, so they run entirely in the JVM."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    return F.col(col) if isinstance(col, str) else col


def not_null(*cols: ColumnOrName) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this predicate is pushed down to Parquet."""
    return reduce(and_, (as_column(col).isNotNull() for col in cols), F.lit(True))
