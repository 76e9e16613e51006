"""The named queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakemart.analytics import queries as analytics
from lakemart.changes import queries as changes
from lakemart.learning import queries as learning
from lakemart.matching import queries as matching
from lakemart.plans import queries as plans
from lakemart.quality import queries as quality

# A query takes a session and the folder of the Parquet inputs.
Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, quality, changes, analytics, matching, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
