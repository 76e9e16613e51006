"""Hamming-distance similarity search over 64-bit fingerprints, using the pigeonring filter.

Split the bits into a ring of d + 1 segments. If two fingerprints differ in at most d bits, there is a segment from
which every chain of l consecutive segments differs in at most l * d / (d + 1) bits (Qin and Xiao, "Pigeonring: a
principle for faster thresholded similarity search", 2018). The chain of length 1 must match exactly, so it serves
as the bucket key. The longer chains prune each bucket's candidate pairs before the full distance is computed.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.tasks import Batches, map_batches
from lakemart.operators.joins import JoinSide
from lakemart.runtime import get_shuffle_partitions

_ALL_BITS = -1
_MAX_SUPPORTED_DISTANCE = 7

# Longest run of equal keys that is compared pairwise. A longer run has enough varying bits to split with a new ring.
_RUN_ROWS = 2 ** (_MAX_SUPPORTED_DISTANCE + 1)


def build_hamming_edges(
    fingerprints: DataFrame, max_distance: int = 3, max_bucket_rows: int = 1_000_000
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect near-duplicates among the distinct ``fingerprint`` values.

    The connected components match those of all pairs within ``max_distance``, but each bucket emits only a tree
    per component. A bucket larger than ``max_bucket_rows`` is split repeatedly, using a new ring over the bits
    not yet in its key. This bounds task memory without losing connectivity.
    """
    num_segments = max_distance + 1
    if (
        not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE
        or max_bucket_rows < 2**num_segments
    ):
        raise ValueError(
            f"max_distance must be 0 to {_MAX_SUPPORTED_DISTANCE}, and bucket_rows at least {2**num_segments}"
        )
    pending_df = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", f"bigint({_ALL_BITS}) AS ring"
    )
    rings, level_dfs = {_ALL_BITS}, []
    while True:
        bucketed_df = _bucket_by_segment(pending_df, rings, num_segments)
        oversized = JoinSide(
            bucketed_df.groupBy("bucket")
            .count()
            .filter(F.col("count") > max_bucket_rows)
            .select("bucket")
        )
        if oversized.is_empty:
            break
        level_dfs.append(
            oversized.join_to_skewed(
                bucketed_df, "bucket", ["fingerprint"], "left_anti"
            )
        )
        pending_df = oversized.join_to_skewed(
            bucketed_df, "bucket", ["fingerprint"], "left_semi"
        )
        pending_df = pending_df.selectExpr(
            "fingerprint", "bucket", "ring & ~segment AS ring"
        )
        rings = {
            ring & ~segment
            for ring in rings
            for segment in ring_segments(ring, num_segments)
        }

    def emit_edges(batches: Batches) -> Batches:
        for ring, segment, buckets, values in _iter_complete_buckets(batches):
            roots = _cluster_fingerprints(values, buckets, ring, segment, max_distance)
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"a": values[roots[non_roots]], "b": values[non_roots]}
            )

    bucketed_df = reduce(DataFrame.unionByName, level_dfs, bucketed_df).select(
        "ring", "segment", "bucket", "fingerprint"
    )
    partitioned_df = bucketed_df.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "bucket"
    ).sortWithinPartitions(bucketed_df.columns)
    return map_batches(partitioned_df, emit_edges, "a bigint, b bigint")


def ring_segments(ring: int, count: int) -> list[int]:
    """Split the set bits of ``ring`` into ``count`` consecutive masks of nearly equal size, all signed 64-bit."""
    bits = [
        bit for bit in (*(1 << shift for shift in range(63)), -(1 << 63)) if ring & bit
    ]
    return [
        sum(bits[start:end])
        for start, end in pairwise(len(bits) * i // count for i in range(count + 1))
    ]


def chain_budgets(
    ring: int, first_segment: int, max_distance: int
) -> list[tuple[int, int]]:
    """Return (mask, maximum differing bits) for each chain of two or more segments, excluding the full ring."""
    segments = ring_segments(ring, max_distance + 1)
    start = segments.index(first_segment)
    chains = accumulate(segments[start:] + segments[:start])
    return [
        (chain, length * max_distance // len(segments))
        for length, chain in enumerate(chains, 1)
    ][1:-1]


def _bucket_by_segment(df: DataFrame, rings: set[int], num_segments: int) -> DataFrame:
    """Explode each row by the segments of its ring, and bucket it by the fingerprint's bits in each segment."""
    masks_json = json.dumps({ring: ring_segments(ring, num_segments) for ring in rings})
    masks_by_ring = F.from_json(F.lit(masks_json), "map<string, array<bigint>>").cast(
        "map<bigint, array<bigint>>"
    )
    exploded_df = df.withColumn("segment", F.explode(masks_by_ring[F.col("ring")]))
    return exploded_df.withColumn(
        "bucket", F.expr("xxhash64(bucket, segment, fingerprint & segment)")
    )


def _iter_complete_buckets(
    batches: Batches,
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Regroup sorted batches into chunks of complete buckets with the same ring and first segment."""
    buffer = np.empty((4, 0), np.int64)
    while True:
        batch = next(batches, None)
        if batch is None:
            complete = buffer
        else:
            buffer = np.concatenate(
                [buffer, [column.to_numpy() for column in batch.columns]], axis=1
            )
            complete, buffer = np.split(buffer, _run_bounds(buffer[2])[-2:-1], axis=1)
        for start, end in pairwise(
            np.union1d(_run_bounds(complete[0]), _run_bounds(complete[1]))
        ):
            yield int(complete[0, start]), int(complete[1, start]), complete[
                2, start:end
            ], complete[3, start:end]
        if batch is None:
            return


def _cluster_fingerprints(
    values: np.ndarray, keys: np.ndarray, ring: int, segment: int, max_distance: int
) -> np.ndarray:
    """Cluster fingerprints within runs of equal ``keys``, labelling each with the lowest index in its component."""
    bounds = _run_bounds(keys)
    sizes = np.diff(bounds)
    run_ends = np.repeat(bounds[1:], sizes)
    filters = [*chain_budgets(ring, segment, max_distance), (_ALL_BITS, max_distance)]
    edges = [np.empty((2, 0), np.int64)]
    active = np.flatnonzero(np.repeat(sizes <= _RUN_ROWS, sizes))
    step = 1
    while len(active := active[active + step < run_ends[active]]):
        candidates = active
        diff_bits = values[active] ^ values[active + step]
        for mask, threshold in filters:
            within_threshold = (
                np.bitwise_count((diff_bits & mask).view(np.uint64)) <= threshold
            )
            candidates = candidates[within_threshold]
            diff_bits = diff_bits[within_threshold]
        edges.append([candidates, candidates + step])
        step += 1

    for run in np.flatnonzero(sizes > _RUN_ROWS):
        start = bounds[run]
        members = values[bounds[run] : bounds[run + 1]]
        varying_bits = int(np.bitwise_or.reduce(members ^ members[0]))
        for key_mask in ring_segments(varying_bits, max_distance + 1):
            order = np.argsort(members & key_mask, kind="stable")
            roots = _cluster_fingerprints(
                members[order],
                members[order] & key_mask,
                varying_bits,
                key_mask,
                max_distance,
            )
            edges.append([start + order, start + order[roots]])
    return _label_components(len(values), *np.concatenate(edges, axis=1))


def _label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its connected component, given edges between ``src`` and ``dst``."""
    roots = np.arange(num_nodes)
    while len(unmerged := np.flatnonzero(roots[src] != roots[dst])):
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
    return roots


def _run_bounds(keys: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])
