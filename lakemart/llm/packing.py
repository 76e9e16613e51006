"""Best-fit bin packing of documents into training sequences, in bulk-synchronous passes.

Each pass range-partitions the pending pieces together with the gaps (the remaining capacity of open sequences) by
descending size. Each task sweeps one partition, pushing gaps onto a stack, so the top is always the smallest gap
that fits the next piece. Pieces read while the stack is empty are matched, in rank order, to the unused gaps of
earlier partitions. The gap sizes are then updated for the next pass.

Any piece can be assigned to a gap in any partition, so the number of sequences does not depend on the
partitioning. Only counts are collected to the driver: one per size and two per partition.
"""

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from lakemart.llm.corpus import pack_row_struct
from lakemart.llm.tasks import (
    Batches,
    sizes_to_offsets,
    from_buffer,
    map_batches,
    group_member_indices,
    slice_batches,
)
from lakemart.llm.tokens import library_encoder, resident, broadcast_tokenizer
from lakemart.operators.skew import estimate_num_partitions
from lakemart.runtime import checkpoint_with_metrics, materialize_parquet

# Output columns of a sweep. A piece row has a sequence if placed, or else its rank among the unplaced pieces. A gap row
# has its free slot count and the rank of its first free slot. A final summary row, with null piece and sequence, holds
# the partition's totals of unplaced pieces and free slots.
_SWEEP_COLUMNS = ("piece", "sequence", "size", "gap", "rank", "slots")
_SWEEP_BATCH_ROWS = 10_000


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split it into pieces of ``capacity`` tokens plus a remainder.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text yields one piece containing only ``eos_id``.
    Every row is processed, including duplicates and rows with a null ``doc_id``.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def split_into_pieces(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            ids, offsets = resident(library_encoder, tokenizer_bc.value).ids(
                batch["text"]
            )
            ids = np.insert(ids, offsets[1:], eos_id)
            sizes = np.diff(offsets) + 1
            doc_idx, piece_idx = group_member_indices(-(-sizes // capacity))
            lengths = np.minimum(sizes[doc_idx] - piece_idx * capacity, capacity)
            position_cols = {
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    **position_cols,
                    "ids": from_buffer(ids, sizes_to_offsets(lengths)),
                }
            )

    texts_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").alias("text")
    )
    return map_batches(
        texts_df,
        split_into_pieces,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_best_fit(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Pack rows by ``length`` into sequences of size ``capacity``, adding ``sequence_id`` and ``offset``.

    Sequences are filled contiguously from offset 0. Every row gets its own position, including duplicates;
    rows of equal length are placed in input order. A row whose length is null, non-positive or over ``capacity``
    gets nulls. The passes shuffle only ids and sizes, but all columns are checkpointed and shuffled once.
    """
    length = F.col("length").try_cast("bigint")
    size = F.when(length.between(1, capacity), length).alias("size")
    indexed_df = pack_row_struct(
        pieces.drop("sequence_id", "offset"),
        F.monotonically_increasing_id().alias("piece"),
        size,
    )
    indexed_df, metrics = checkpoint_with_metrics(indexed_df, last=F.max("piece"))
    next_sequence_id = (metrics["last"] or 0) + 1

    # No two pieces of over half the capacity can share a sequence, so each of them starts its own.
    is_large = F.col("size") * 2 > capacity
    entries_df = indexed_df.filter(F.col("size") < capacity).select(
        F.when(~is_large, F.col("piece")).alias("piece"),
        F.when(is_large, F.col("piece")).alias("sequence"),
        F.when(is_large, capacity - F.col("size"))
        .otherwise(F.col("size"))
        .alias("size"),
    )
    placements_df = indexed_df.filter(is_large).selectExpr(
        "piece", "piece AS sequence_id", "0L AS offset"
    )
    while True:
        piece_counts, gap_counts = _count_sizes(entries_df, capacity)
        if not piece_counts.any():
            return indexed_df.join(placements_df.hint("merge"), "piece", "left").select(
                "row.*", "sequence_id", "offset"
            )
        sizes = np.flatnonzero(piece_counts)
        num_new = _min_additional_sequences(piece_counts, gap_counts)
        new_sequences_df = pieces.sparkSession.range(
            next_sequence_id, next_sequence_id + num_new
        )
        next_sequence_id += num_new
        entries_df = entries_df.filter(F.col("size") >= int(sizes[0])).union(
            new_sequences_df.select(F.lit(None), "id", F.lit(capacity))
        )
        num_partitions = estimate_num_partitions(
            pieces.sparkSession, int(piece_counts.sum() + gap_counts.sum()) + num_new
        )
        matched_df = _match_pieces_to_gaps(entries_df, int(sizes[-1]), num_partitions)
        updated_df = materialize_parquet(
            _update_gaps(matched_df, capacity).coalesce(num_partitions), "packing"
        )
        placements_df = placements_df.union(
            updated_df.filter("offset IS NOT NULL").select(
                "piece", "sequence", "offset"
            )
        )
        entries_df = updated_df.filter("offset IS NULL").drop("offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``length``, concatenated ``ids`` and ``pieces``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "piece", "length", "ids"))
    )
    grouped = packed_df.filter("sequence_id IS NOT NULL").groupBy("sequence_id")
    return grouped.agg(F.sum("length").alias("length"), parts.alias("parts")).select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
    )


def _count_sizes(entries_df: DataFrame, capacity: int) -> np.ndarray:
    """Return size histograms of the pending pieces (row 0) and the gaps (row 1)."""
    counts = np.zeros((2, capacity + 1), np.int64)
    for is_gap, size, count in (
        entries_df.groupBy(F.isnull("piece"), "size").count().collect()
    ):
        counts[int(is_gap), size] = count
    return counts


def _min_additional_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of additional sequences needed.

    Pieces of at least a given size need enough gaps of at least that size, both by count and by total volume.
    """
    capacity = len(piece_counts) - 1
    sizes = np.arange(len(piece_counts))
    lower_bound = 0
    for min_size in np.flatnonzero(piece_counts):
        excess_count = piece_counts[min_size:].sum() - gap_counts @ (sizes // min_size)
        excess_volume = (piece_counts - gap_counts)[min_size:] @ sizes[min_size:]
        lower_bound = max(
            lower_bound,
            -(-excess_count // (capacity // min_size)),
            -(-excess_volume // capacity),
        )
    return int(lower_bound)


def _match_pieces_to_gaps(
    entries_df: DataFrame, max_piece_size: int, num_partitions: int
) -> DataFrame:
    """Run one matching pass and return all pieces and gaps. Matched pieces get a ``sequence`` and its ``gap`` size."""
    spark = entries_df.sparkSession
    sort_cols = [F.desc("size"), F.asc_nulls_first("piece"), F.asc("sequence")]
    sorted_df = entries_df.repartitionByRange(
        num_partitions, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    sweep_df = map_batches(
        sorted_df,
        lambda batches: _to_record_batches(_sweep_partition(batches, max_piece_size)),
        _bigint_schema(_SWEEP_COLUMNS),
    )
    totals = F.collect_set(F.when(F.isnull("size"), F.struct("range", "rank", "slots")))
    sweep_df, metrics = checkpoint_with_metrics(
        sweep_df.withColumn("range", F.spark_partition_id()), totals=totals
    )

    output_cols = ["piece", "sequence", "size", "gap"]
    allocations = _allocate_slots_across_partitions(sorted(metrics["totals"]))
    if not allocations:
        return sweep_df.filter("size IS NOT NULL").select(output_cols)

    # Safe to broadcast: there are fewer than two allocations per partition, since each one exhausts either a
    # partition's unplaced pieces (``borrower``) or a partition's free slots (``lender``).
    allocations = F.broadcast(spark.createDataFrame(pa.Table.from_pylist(allocations)))
    piece_condition = F.expr(
        "range = borrower AND rank >= first_piece AND rank < first_piece + number"
    )
    unplaced_df = sweep_df.filter("piece IS NOT NULL AND sequence IS NULL").join(
        allocations, piece_condition, "left"
    )
    unplaced_df = unplaced_df.selectExpr("piece", "size", "range AS borrower", "rank")
    slot_condition = F.expr(
        "range = lender AND rank < first_slot + number AND rank + slots > first_slot"
    )
    first_offset = "greatest(rank - first_slot, 0)"
    last_offset = "least(rank + slots - first_slot, number) - 1"
    ranks_sql = f"sequence(first_piece + {first_offset}, first_piece + {last_offset})"
    free_slots_df = sweep_df.filter("sequence IS NOT NULL AND slots > 0").join(
        allocations, slot_condition
    )
    free_slots_df = free_slots_df.selectExpr(
        "sequence", "gap", "borrower", f"explode({ranks_sql}) AS rank"
    )
    joined_df = unplaced_df.join(
        free_slots_df.hint("merge"), ["borrower", "rank"], "left"
    )
    return (
        sweep_df.filter("sequence IS NOT NULL")
        .select(output_cols)
        .union(joined_df.select(output_cols))
    )


def _sweep_partition(batches: Batches, max_piece_size: int) -> Iterator[tuple]:
    """Assign each piece in a sorted partition to the smallest preceding gap with a free slot.

    A gap gets one slot per ``max_piece_size`` that fits in it, with a minimum of one, so it cannot overflow.
    """
    stack, num_unplaced = [], 0
    for batch in batches:
        for piece, sequence, size in zip(*batch.to_pydict().values()):
            if piece is None:
                stack.append((sequence, size, max(size // max_piece_size, 1)))
            elif not stack:
                yield piece, None, size, None, num_unplaced, None
                num_unplaced += 1
            else:
                sequence, gap, slots = stack.pop()
                yield piece, sequence, size, gap, None, None
                if slots > 1:
                    stack.append((sequence, gap, slots - 1))
                else:
                    yield None, sequence, 0, gap, None, 0
    free_slots = 0
    for sequence, gap, slots in reversed(stack):
        yield None, sequence, 0, gap, free_slots, slots
        free_slots += slots
    yield None, None, None, None, num_unplaced, free_slots


def _allocate_slots_across_partitions(partition_totals: Iterable[Row]) -> list[dict]:
    """Allocate free slots from earlier partitions to unplaced pieces, using only per-partition counts."""
    allocations, slot_stack = [], []
    for partition_id, num_unplaced, free_slots in partition_totals:
        first_piece = 0
        while first_piece < num_unplaced and slot_stack:
            slot_partition_id, first_slot, available = slot_stack.pop()
            count = min(num_unplaced - first_piece, available)
            allocations.append(
                dict(
                    borrower=partition_id,
                    first_piece=first_piece,
                    lender=slot_partition_id,
                    first_slot=first_slot,
                    number=count,
                )
            )
            first_piece += count
            if count < available:
                slot_stack.append(
                    (slot_partition_id, first_slot + count, available - count)
                )
        if free_slots:
            slot_stack.append((partition_id, 0, free_slots))
    return allocations


def _update_gaps(matched_df: DataFrame, capacity: int) -> DataFrame:
    """Compute each placed piece's ``offset``, and set each gap's ``size`` to its remaining capacity."""
    window = Window.partitionBy(F.expr("coalesce(sequence, -1 - piece)")).orderBy(
        F.desc("size"), "piece"
    )
    remaining = F.col("gap") - F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return matched_df.withColumn("left", remaining).selectExpr(
        "piece",
        "sequence",
        "if(piece IS NULL, left, size) AS size",
        f"if(piece IS NULL, NULL, {capacity} - left - size) AS offset",
    )


def _to_record_batches(rows: Iterator[tuple]) -> Batches:
    while batch_rows := list(islice(rows, _SWEEP_BATCH_ROWS)):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*batch_rows)],
            names=_SWEEP_COLUMNS,
        )


def _bigint_schema(column_names: Iterable[str]) -> str:
    return ", ".join(f"{name} bigint" for name in column_names)
