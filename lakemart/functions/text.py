"""Text functions for name matching. All operate on the full string, on Unicode code points in any script."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions import ColumnOrName


def plain_name(name: ColumnOrName) -> Column:
    """Normalize a name to lowercase letters and digits only. Accents are not folded."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", "")


def words(text: ColumnOrName) -> Column:
    """Tokenize the text into distinct lowercase words."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    )


def trigrams(text: ColumnOrName) -> Column:
    """Return the distinct character trigrams; empty if the text has fewer than three code points."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))."), 1))


def jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two sets: intersection size divided by union size."""
    intersection_size = F.size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.size(left) + F.size(right) - intersection_size
    )
