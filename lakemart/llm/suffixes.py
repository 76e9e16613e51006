"""Remove duplicate passages using a word-level sparse suffix array.

For each window of ``min_words`` words, only the suffix at its minimiser is sampled: the position whose next
``seed_words`` words have the smallest hash. Identical windows select the same position, so sampling about one suffix
in twenty is enough to find every duplicate.

The sampled suffixes are range-partitioned and sorted, and adjacent rows are compared. When their seeds match, the
match is extended in both directions across all windows that selected the suffix. Usually the whole span matches, and
the later occurrence is flagged as a duplicate. Partial matches are expanded into their individual windows, which are
sorted and compared in a second pass. This is robust to skew: a seed shared by a third of all documents is just a long
run in the sort order, so no pairs are generated and no single task has to hold it.

As usual for sparse suffix sorting, word spans are compared by their Karp-Rabin fingerprints. A false positive
requires two independent 64-bit collisions, or one among suffixes with the same seed.
"""

from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.corpus import (
    document_key,
    is_space,
    reattach_text,
    detach_text,
    iter_word_batches,
)
from lakemart.llm.tasks import (
    Batches,
    as_bytes,
    sizes_to_offsets,
    derive_columns,
    map_batches,
    group_member_indices,
    slice_batches,
)
from lakemart.runtime import (
    checkpoint_dataframe,
    materialize_parquet,
    get_shuffle_partitions,
)

_HASH_BASE = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(0xFFFFFFFF)

# A span of consecutive words in a document.
_WORD_SPAN_SCHEMA = "id bigint, version int, start int, length int"
_SPANS_ARROW_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_OUTPUT_COLUMNS = {
    "text": "string",
    "removed_words": "bigint",
    "removed_spans": "array<struct<start: bigint, end: bigint>>",
}


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 50, seed_words: int = 12
) -> DataFrame:
    """Remove from ``text`` every word in a sequence of ``min_words`` words that also occurs earlier.

    Occurrences are ordered by ``doc_id`` (nulls first), then by position in the document, so the first occurrence of
    a passage is kept. Words must match exactly, but the whitespace between them is ignored. Whitespace around a
    removed span is preserved. Adds ``removed_words`` and ``removed_spans``, the latter as end-exclusive code point
    offsets into the original text.

    Null texts and texts with too few words are unchanged. Rows with the same id and text are treated as one
    document and get the same result. Different texts with the same id are ordered by their hashes.

    Args:
        seed_words: Affects performance only. A shorter seed samples fewer suffixes, but more of them match by chance.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("seed_words must be from 1 to min_words")
    texts = docs.select(document_key().alias("key"), F.col("text").alias("text"))
    suffixes = map_batches(
        texts,
        lambda batches: (
            _sample_suffixes(batch, min_words, seed_words)
            for batch in slice_batches(batches, "text")
        ),
        f"seed bigint, right bigint, left bigint, {_WORD_SPAN_SCHEMA}",
    )
    matches = _flag_adjacent_duplicates(
        materialize_parquet(suffixes, "suffixes"),
        ["seed", "right", "left"],
        partial=True,
    )
    matches = checkpoint_dataframe(matches.drop("right", "left"))

    # Both joins below read the same columns so that they reuse a single shuffle of the texts.
    keyed_docs = detach_text(docs.drop("removed_words", "removed_spans")).withColumn(
        "key", document_key()
    )
    unresolved_docs = keyed_docs.join(
        _group_spans_by_document(matches.filter("NOT repeated"), "seed"), "key"
    )
    windows = map_batches(
        unresolved_docs,
        lambda batches: (
            _extend_seeds(batch, min_words) for batch in slice_batches(batches, "text")
        ),
        f"seed bigint, words bigint, {_WORD_SPAN_SCHEMA}",
    )
    window_matches = _compare_partition_boundaries(
        _flag_adjacent_duplicates(windows, ["seed", "words"], partial=False),
        ["seed", "words"],
    )
    repeated_spans = matches.unionByName(window_matches.drop("words")).filter(
        "repeated"
    )
    deduplicated = derive_columns(
        keyed_docs.join(_group_spans_by_document(repeated_spans), "key", "left"),
        ["text", "stretches"],
        _OUTPUT_COLUMNS,
        _remove_spans_from_texts,
    )
    return reattach_text(deduplicated, "removed_words", "removed_spans")


class _WordSpanIndex:
    """Prefix hashes over the concatenated words of several texts, for constant-time span fingerprints."""

    def __init__(self, texts: pa.Array):
        words_per_text = (
            chain.from_iterable(iter_word_batches(text)) for text in as_bytes(texts)
        )
        hashes_per_text = [
            np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
            for words in words_per_text
        ]
        self.bounds = sizes_to_offsets(
            [len(word_hashes) for word_hashes in hashes_per_text]
        )
        hashes = np.concatenate([np.zeros(1, np.uint64), *hashes_per_text])
        self._sums = np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
        )
        self._inverses = np.cumprod(
            np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def fingerprints(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return ((self._sums[ends] - self._sums[starts]) * self._inverses[starts]).view(
            np.int64
        )


def _sample_suffixes(
    batch: pa.RecordBatch, min_words: int, seed_words: int
) -> pa.RecordBatch:
    """Return the suffix at each minimiser, with the span covered by the windows that selected it."""
    span_index = _WordSpanIndex(batch["text"])
    positions = np.arange(span_index.bounds[-1] - seed_words + 1)
    seeds = span_index.fingerprints(positions, positions + seed_words)

    # Pack the position into the low bits of each hash so that a sliding minimum finds the leftmost smallest seed.
    minima = seeds.view(np.uint64) & ~_POSITION_MASK | positions.view(np.uint64)
    width = 1
    seeds_per_window = min_words - seed_words + 1
    while step := min(width, seeds_per_window - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step

    doc_idx, offsets = group_member_indices(
        np.maximum(np.diff(span_index.bounds) - min_words + 1, 0)
    )
    window_starts = span_index.bounds[doc_idx] + offsets
    minimisers = (minima[window_starts] & _POSITION_MASK).view(np.int64)
    run_starts = np.flatnonzero(np.diff(minimisers, prepend=-1))
    anchors = minimisers[run_starts]
    starts = window_starts[run_starts]
    lengths = np.diff(run_starts, append=len(minimisers)) + min_words - 1
    context_hashes = {
        "right": span_index.fingerprints(anchors, starts + lengths),
        "left": span_index.fingerprints(starts, anchors),
    }
    return pa.record_batch(
        {
            "seed": seeds[anchors],
            **context_hashes,
            **_build_span_columns(
                batch, doc_idx[run_starts], offsets[run_starts], lengths
            ),
        }
    )


def _extend_seeds(batch: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    """Expand each listed suffix into one fingerprinted row per window of ``min_words`` words in its span."""
    span_index = _WordSpanIndex(batch["text"])
    starts, lengths, seeds = (
        field.to_numpy() for field in batch["stretches"].flatten().flatten()
    )
    suffix_idx, shifts = group_member_indices(lengths - min_words + 1)
    doc_idx = group_member_indices(batch["stretches"].value_lengths().to_numpy())[0][
        suffix_idx
    ]
    offsets = starts[suffix_idx] + shifts
    window_starts = span_index.bounds[doc_idx] + offsets
    span_columns = _build_span_columns(
        batch, doc_idx, offsets, np.full(len(doc_idx), min_words)
    )
    hash_columns = {
        "seed": seeds[suffix_idx],
        "words": span_index.fingerprints(window_starts, window_starts + min_words),
    }
    return pa.record_batch(hash_columns | span_columns)


def _build_span_columns(
    batch: pa.RecordBatch, doc_idx: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> dict:
    ids, versions = batch["key"].take(doc_idx).flatten()
    return {
        "id": ids,
        "version": versions,
        "start": starts.astype(np.int32),
        "length": lengths.astype(np.int32),
    }


def _flag_adjacent_duplicates(
    stretches: DataFrame, hash_columns: Sequence[str], partial: bool
) -> DataFrame:
    """Sort by ``hash_columns`` and position, and flag rows whose hashes match the previous row as ``repeated``.

    Other rows are returned only if they need further checks: the first and last distinct rows of each partition,
    which may have duplicates in an adjacent one, and, with ``partial``, rows that share only a seed with a neighbour.
    """
    sort_columns = [*hash_columns, "id", "version", "start"]

    def flag_duplicates(batches: Batches) -> Batches:
        last_row = last_distinct = None
        last_is_unresolved = True
        for batch in batches:
            num_carried = 0 if last_row is None else 1
            rows = pa.concat_batches([last_row, batch]) if num_carried else batch
            is_duplicate = _equals_previous(rows, hash_columns)[num_carried:]
            yield _with_repeated_flag(
                batch.filter(
                    is_duplicate & ~_equals_previous(rows, sort_columns)[num_carried:]
                ),
                True,
            )

            distinct_rows = (
                pa.concat_batches([last_distinct, batch.filter(~is_duplicate)])
                if num_carried
                else batch.filter(~is_duplicate)
            )
            shares_seed = _equals_previous(distinct_rows, ["seed"]) & partial
            is_unresolved = shares_seed | np.append(shares_seed[1:], False)
            is_unresolved[0] |= last_is_unresolved
            yield _with_repeated_flag(
                distinct_rows[:-1].filter(is_unresolved[:-1]), False
            )
            last_row = batch[-1:]
            last_distinct = distinct_rows[-1:]
            last_is_unresolved = is_unresolved[-1]
        if last_distinct is not None:
            yield _with_repeated_flag(last_distinct, False)

    sorted_spans = stretches.repartitionByRange(
        get_shuffle_partitions(stretches.sparkSession), *sort_columns
    ).sortWithinPartitions(*sort_columns)
    return map_batches(
        sorted_spans, flag_duplicates, f"{stretches.schema.toDDL()}, repeated boolean"
    )


def _compare_partition_boundaries(
    flagged_spans: DataFrame, hash_columns: Sequence[str]
) -> DataFrame:
    """Flag duplicates across partition boundaries. Rows already flagged get their own window partitions."""
    position = F.struct("id", "version", "start")
    window = Window.partitionBy(
        *hash_columns, F.when(F.col("repeated"), F.hash(position))
    ).orderBy("id", "version", "start")
    return flagged_spans.withColumn(
        "repeated", F.col("repeated") | (F.rank().over(window) > 1)
    )


def _equals_previous(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    is_equal = np.arange(len(batch)) > 0
    for name in columns:
        previous = batch[name][:-1]
        current = batch[name][1:]
        both_null = pc.and_(previous.is_null(), current.is_null())
        is_equal[1:] &= pc.coalesce(pc.equal(previous, current), both_null).to_numpy(
            zero_copy_only=False
        )
    return is_equal


def _with_repeated_flag(batch: pa.RecordBatch, repeated: bool) -> pa.RecordBatch:
    return batch.append_column("repeated", pa.array(np.full(len(batch), repeated)))


def _group_spans_by_document(spans: DataFrame, *extra_columns: str) -> DataFrame:
    """Collect each document's spans into ``stretches``, whose size is at most twice the document's word count."""
    grouped = spans.groupBy("id", "version").agg(
        F.collect_list(F.struct("start", "length", *extra_columns)).alias("stretches")
    )
    return grouped.select(F.struct("id", "version").alias("key"), "stretches").hint(
        "merge"
    )


def _remove_spans_from_texts(
    texts: pa.Array, stretches: pa.ListArray
) -> list[pa.Array]:
    output_texts = texts.cast(pa.large_binary()).to_pylist()
    removed_counts = np.zeros(len(output_texts), np.int64)
    removed_spans = [[] for _ in output_texts]
    bounds = sizes_to_offsets(stretches.value_lengths().fill_null(0))
    starts, lengths = (field.to_numpy() for field in stretches.flatten().flatten())
    for i in np.flatnonzero(np.diff(bounds)):
        span_slice = slice(bounds[i], bounds[i + 1])
        output_texts[i], removed_counts[i], removed_spans[i] = _remove_word_spans(
            output_texts[i],
            starts[span_slice],
            starts[span_slice] + lengths[span_slice],
        )
    return [
        pa.array(output_texts, pa.binary()).view(pa.string()),
        pa.array(removed_counts),
        pa.array(removed_spans, _SPANS_ARROW_TYPE),
    ]


def _remove_word_spans(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[bytes, int, list[tuple]]:
    """Return the text without the given word spans, the removed word count, and the removed spans in code points."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    starts = starts[np.append(True, has_gap)]
    ends = ends[np.append(has_gap, True)]

    data = np.frombuffer(text, np.uint8)
    word_bounds = np.flatnonzero(np.diff(is_space(data), prepend=True, append=True))
    byte_spans = np.column_stack([word_bounds[2 * starts], word_bounds[2 * ends - 1]])
    remaining_text = b"".join(
        text[start:end]
        for start, end in zip([0, *byte_spans[:, 1]], [*byte_spans[:, 0], len(text)])
    )
    char_spans = byte_spans - np.searchsorted(
        np.flatnonzero(data & 0xC0 == 0x80), byte_spans
    )
    return remaining_text, (ends - starts).sum(), list(map(tuple, char_spans.tolist()))
