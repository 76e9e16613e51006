"""Bitmap-backed sets that stay small enough to broadcast even when their source rows are not."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.measures import row_count
from lakemart.operators.joins import JoinSide, broadcast_bytes
from lakemart.runtime import checkpoint_with_metrics

_BLOCK_WORDS = 64
_BLOCK_BITS = 64 * _BLOCK_WORDS
_WORD_INDEX_EXPR = "int(_bit DIV 64)"
# Approximate size of one block in a broadcast hash table.
_BLOCK_BYTES = 8 * _BLOCK_WORDS + 96

# Gives KeyFilter a false positive rate of about 1 in 30.
_BITS_PER_KEY = 32


class Bitmap:
    """An exact set of the ``number`` values in ``rows``, per ``group_cols`` group. Values must be non-negative."""

    def __init__(self, rows: DataFrame, number: Column, group_cols: Sequence[str] = ()):
        self._keys = [*group_cols, "_block"]
        # This is the only shuffle, and it moves two bytes per member.
        members = (
            _with_bit_address(rows, number)
            .groupBy(self._keys)
            .agg(F.collect_set("_bit").alias("_members"))
        )
        bits = members.select(
            *self._keys, F.explode("_members").alias("_bit")
        ).withColumn("_word", F.expr(_WORD_INDEX_EXPR))
        words = bits.groupBy(*self._keys, "_word").agg(
            F.expr("bit_or(shiftleft(1L, _bit % 64)) AS _bits")
        )
        sparse = words.groupBy(self._keys).agg(
            F.expr("map_from_entries(collect_list(struct(_word, _bits))) AS _set")
        )
        dense = F.expr(
            f"transform(sequence(0, {_BLOCK_WORDS - 1}), word -> try_element_at(_set, word)) AS _words"
        )
        blocks, metrics = checkpoint_with_metrics(
            sparse.select(*self._keys, dense), blocks=row_count()
        )
        self._blocks = (
            F.broadcast(blocks)
            if metrics["blocks"] <= _max_broadcast_blocks(rows.sparkSession)
            else blocks
        )

    def mark(self, df: DataFrame, number: Column, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether each row's ``number`` is in the set."""
        is_set = F.expr(f"getbit(_words[{_WORD_INDEX_EXPR}], _bit % 64) <=> 1").alias(
            output_col
        )
        return (
            _with_bit_address(df, number)
            .join(self._blocks, self._keys, "left")
            .select(*df.columns, is_set)
        )

    def divide(self, df: DataFrame, number: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into (matched, unmatched) rows by whether ``number`` is in the set."""
        flagged = self.mark(df, number, "_is_set")
        return flagged.filter("_is_set").drop("_is_set"), flagged.filter(
            "NOT _is_set"
        ).drop("_is_set")


class KeyFilter:
    """A single-hash Bloom filter over the only column of ``keys_df``, including null. Must be followed by an exact join.

    Its size is capped so it can always be broadcast; past that cap, more keys raise the false positive rate.
    """

    def __init__(self, keys_df: DataFrame):
        (key,) = keys_df.columns
        (num_keys,) = keys_df.select(F.approx_count_distinct(key)).first()
        self._bits = _BLOCK_BITS * min(
            num_keys * _BITS_PER_KEY // _BLOCK_BITS + 1,
            _max_broadcast_blocks(keys_df.sparkSession),
        )
        self._hashes = Bitmap(keys_df, self._hash(key))

    def mark(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether each row's key passes the filter."""
        return self._hashes.mark(df, self._hash(key), output_col)

    def keep(self, df: DataFrame, key: str) -> DataFrame:
        return self._hashes.divide(df, self._hash(key))[0]

    def _hash(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self._bits))


def prefilter_by_keys(side: JoinSide, key: str, *dfs: DataFrame) -> list[DataFrame]:
    """Drop most rows with no matching key in ``side`` from each DataFrame, reducing join shuffle for a side of any size."""
    if side.is_small:
        return [side.narrow(df, key) for df in dfs]
    key_filter = KeyFilter(side.rows.select(key))
    return [key_filter.keep(df, key) for df in dfs]


def _with_bit_address(rows: DataFrame, number: Column) -> DataFrame:
    address = {
        "_block": F.expr(f"_number DIV {_BLOCK_BITS}"),
        "_bit": F.expr(f"smallint(_number % {_BLOCK_BITS})"),
    }
    return rows.withColumn("_number", number).withColumns(address)


def _max_broadcast_blocks(spark: SparkSession) -> int:
    return max(broadcast_bytes(spark) // _BLOCK_BYTES, 1)
