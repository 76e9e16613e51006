"""Exact top-k search by inner product over a bit-sliced index.

The index stores one bitmap for each bit of each quantised component, with one position per row. A query sums those
bitmaps into bit-sliced scores using AND, OR and XOR, 64 rows at a time. The top rows are then selected starting from
the most significant slice (Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic", 2001).
"""

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import row_count
from lakemart.llm.tasks import Batches, map_batches, group_member_indices
from lakemart.runtime import (
    checkpoint_dataframe,
    checkpoint_with_metrics,
    get_shuffle_partitions,
)

# Components are stored as offsets from ``low``, using ``depth`` bits each.
_INDEX_BLOCK_SCHEMA = "ids binary, low bigint, depth int, slices binary"
_QUERY_BLOCK_SCHEMA = "query_ids binary, weights binary"


def quantise(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantise each component x of ``embedding`` to floor(scale * x), returning ``vec_id`` and ``cells``.

    Drops rows with a null id or vector, or a null or non-finite component. Also drops vectors whose squared
    norm would overflow 64 bits, which guarantees that the inner product of any two remaining vectors fits.
    """
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    scaled_vectors = vectors.select(
        F.col("vec_id").cast("bigint").alias("vec_id"), scaled.alias("scaled")
    )
    squared_norm_bound = F.aggregate(
        "scaled",
        F.lit(0.0),
        lambda acc, component: acc + F.pow(F.abs(component) + 1, 2),
    )
    valid_vectors = scaled_vectors.filter(
        F.isnotnull("vec_id") & (squared_norm_bound < float(2**63))
    )
    return valid_vectors.select(
        "vec_id",
        F.transform("scaled", lambda component: F.floor(component)).alias("cells"),
    )


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    block_rows: int = 32_768,
    block_queries: int = 256,
) -> DataFrame:
    """Return the top ``k`` ``vec_id`` values by ``score`` for each ``query_id``, with a 1-based ``rank``.

    Both inputs must be quantised. Ties go to the smaller id. Rows with the query's own id are excluded, and if there
    are fewer than ``k`` candidates, all are returned. Shorter vectors are zero-padded. Duplicate rows are ranked
    separately. Queries are deduplicated by id, keeping the greatest vector.

    Each pair of query block and index block forms a tile, which emits at most ``k`` rows per query.
    """
    if k < 1:
        raise ValueError("k must be positive")
    index_blocks, index_partitions = _pack_blocks(
        vectors, block_rows, _pack_index_block, _INDEX_BLOCK_SCHEMA
    )
    unique_queries = queries.groupBy("vec_id").agg(F.max("cells").alias("cells"))
    query_blocks, query_partitions = _pack_blocks(
        unique_queries, block_queries, _pack_query_block, _QUERY_BLOCK_SCHEMA
    )

    num_tiles = index_partitions * query_partitions
    index_blocks = index_blocks.withColumn(
        "tile",
        F.expr(
            f"explode(sequence(part * {query_partitions}, (part + 1) * {query_partitions} - 1))"
        ),
    )
    query_blocks = query_blocks.withColumn(
        "tile",
        F.expr(f"explode(sequence(part, {num_tiles}L - 1, {query_partitions}L))"),
    )
    # Tiles are small but CPU-intensive, so use a fixed partition count instead of one based on data size.
    num_partitions = get_shuffle_partitions(vectors.sparkSession)
    index_blocks, query_blocks = (
        side.drop("part").repartition(num_partitions, "tile")
        for side in (index_blocks, query_blocks)
    )

    def search(batches: Batches) -> Batches:
        return (
            _search_tile(*batch.slice(row, 1).to_pylist(), k)
            for batch in batches
            for row in range(len(batch))
        )

    candidates = map_batches(
        index_blocks.join(query_blocks.hint("merge"), "tile"),
        search,
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def weighted_sum(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Return the weighted sum of the attributes in ``slices[attribute, bit]`` as bitmaps, least significant first.

    Each set bit of a non-negative weight adds a shifted copy of the attribute's bitmaps. Full adders then reduce
    three bitmaps at a bit position to a sum and a carry into the next position, until one remains per position.
    """
    _, depth, num_words = slices.shape
    addends = [
        slices[(weights >> bit) & 1 == 1]
        for bit in range(int(weights.max(initial=0)).bit_length())
    ]
    zero = np.zeros((1, num_words), np.uint64)
    sum_slices = []
    carries = []
    for position in count():
        if not carries and position >= len(addends) + depth:
            return sum_slices
        shifted = [
            addend[:, position - bit]
            for bit, addend in enumerate(addends)
            if 0 <= position - bit < depth
        ]
        operands = np.concatenate([zero[:0], *carries, *shifted])
        carries = []
        while len(operands) > 1:
            if len(operands) == 2:
                operands = np.concatenate([operands, zero])
            num_adders = len(operands) // 3
            a = operands[:num_adders]
            b = operands[num_adders : 2 * num_adders]
            c = operands[2 * num_adders : 3 * num_adders]
            a_xor_b = a ^ b
            carries.append(a & b | a_xor_b & c)
            c ^= a_xor_b
            operands = operands[2 * num_adders :]
        sum_slices.append(operands[0] if len(operands) else zero[0])


def top_k_indices(
    sum_slices: list[np.ndarray], candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` candidates with the highest sums. Ties at the cutoff go to the lowest index."""
    selected, tied = np.zeros_like(candidates), candidates
    for bitmap in reversed(sum_slices):
        tentative = selected | tied & bitmap
        if np.bitwise_count(tentative).sum() > k:
            tied = tied & bitmap
        else:
            selected, tied = tentative, tied & ~bitmap
    indices = [
        np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
        for bitmap in (selected, tied)
    ]
    return np.concatenate(indices)[:k]


def _pack_blocks(
    vectors: DataFrame,
    block_size: int,
    pack: Callable[[np.ndarray, np.ndarray], dict],
    schema: str,
) -> tuple[DataFrame, int]:
    """Pack vectors into blocks of at most ``block_size`` rows, distributed evenly across partitions.

    Returns the blocks, each with its partition id in ``part``, and the number of partitions.
    """

    def iter_blocks(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            while sum(map(len, buffer)) >= block_size:
                combined = pa.concat_batches(buffer)
                yield build_block(combined[:block_size])
                buffer = [combined[block_size:]]
        if sum(map(len, buffer)):
            yield build_block(pa.concat_batches(buffer))

    def build_block(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.sort_by("vec_id")
        lengths = batch["cells"].value_lengths().to_numpy()
        components = np.zeros((len(batch), lengths.max()), np.int64)
        components[group_member_indices(lengths)] = batch["cells"].flatten().to_numpy()
        return pa.RecordBatch.from_pylist(
            [pack(batch["vec_id"].to_numpy(), components)]
        )

    vectors, metrics = checkpoint_with_metrics(
        vectors.select("vec_id", "cells"), rows=row_count()
    )
    num_partitions = metrics["rows"] // block_size + 1
    packed = map_batches(vectors.repartition(num_partitions), iter_blocks, schema)
    return (
        checkpoint_dataframe(
            packed.withColumn("part", F.spark_partition_id().cast("bigint"))
        ),
        num_partitions,
    )


def _pack_index_block(ids: np.ndarray, cells: np.ndarray) -> dict:
    low = int(cells.min(initial=0))
    offsets = (cells - low).T
    depth = max(int(offsets.max(initial=0)).bit_length(), 1)
    slices = np.stack(
        [_pack_bitmaps((offsets >> bit) & 1 == 1) for bit in range(depth)], axis=1
    )
    return {
        "ids": ids.tobytes(),
        "low": low,
        "depth": np.int32(depth),
        "slices": slices.tobytes(),
    }


def _pack_query_block(ids: np.ndarray, cells: np.ndarray) -> dict:
    return {"query_ids": ids.tobytes(), "weights": cells.tobytes()}


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(np.uint64)


def _search_tile(tile: dict, k: int) -> pa.RecordBatch:
    ids = np.frombuffer(tile["ids"], np.int64)
    query_ids = np.frombuffer(tile["query_ids"], np.int64)
    low, depth = tile["low"], tile["depth"]
    slices = np.frombuffer(tile["slices"], np.uint64).reshape(
        -1, depth, -(-len(ids) // 64)
    )
    queries = np.frombuffer(tile["weights"], np.int64).reshape(len(query_ids), -1)[
        :, : len(slices)
    ]

    # For a negative weight, add the attribute's bitwise complement, which equals subtraction up to a constant.
    slices = np.concatenate([slices[: queries.shape[1]], ~slices[: queries.shape[1]]])
    pos_weights = np.maximum(queries, 0)
    neg_weights = np.maximum(-queries, 0)
    score_offsets = low * queries.sum(axis=1) - (2**depth - 1) * neg_weights.sum(axis=1)
    results = []
    for query_id, weights, score_offset in zip(
        query_ids, np.hstack([pos_weights, neg_weights]), score_offsets
    ):
        sum_slices = weighted_sum(slices, weights)
        indices = top_k_indices(sum_slices, _pack_bitmaps(ids != query_id), k)
        # Every final score fits in 64 bits, so any intermediate overflow cancels out.
        bits = (
            np.stack(sum_slices[:64]).view(np.int64)[:, indices // 64] >> indices % 64
        ) & 1
        scores = (bits << np.arange(len(bits))[:, None]).sum(axis=0) + score_offset
        results.append([np.full(len(indices), query_id), ids[indices], scores])
    return pa.record_batch(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )
