"""Native Spark SQL array expressions that scale almost linearly on very long documents."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def expand_struct(struct: Column) -> Column:
    """Expand an expensive struct into columns, blocking filter pushdown and projection collapsing."""
    return F.inline(F.array(struct))


def index_range(count: Column) -> Column:
    """Return the integers from 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def in_blocks(values: Column) -> Column:
    """Split a non-empty array of n values into about sqrt(n) blocks of sqrt(n) values."""

    def split_blocks(block_size: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.size(values), block_size),
            lambda start: F.slice(values, start, block_size),
        )

    return let(F.ceil(F.sqrt(F.size(values))).cast("int"), split_blocks)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-empty array of non-negative integers.

    Appending to an array copies it, so the scan runs within blocks first and then across them.
    """

    def scan(block: Column) -> Column:
        return F.aggregate(
            block,
            F.array(F.lit(0)),
            lambda acc, item: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), item))
            ),
        )

    def propagate_carries(blocks: Column) -> Column:
        carries = F.slice(
            scan(F.transform(blocks, lambda block: F.element_at(block, -1))),
            1,
            F.size(blocks),
        )
        return F.flatten(F.zip_with(blocks, carries, add_carry))

    def add_carry(block: Column, carry: Column) -> Column:
        return F.transform(
            F.slice(block, 2, F.size(block)), lambda item: combine(carry, item)
        )

    return let(F.transform(let(values, in_blocks), scan), propagate_carries)
