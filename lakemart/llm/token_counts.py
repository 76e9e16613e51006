"""Token counts by field or section that sum to the document's total.

Tokenizing sections separately would change the tokens at their boundaries. Instead, each document is tokenized once
and its tokens are assigned to sections by character offset.
"""

import operator
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.arrays import let, prefix_scan
from lakemart.llm.corpus import text_or_empty
from lakemart.llm.tasks import sizes_to_offsets, derive_columns, group_member_indices
from lakemart.llm.tokens import (
    ChunkCache,
    Chunks,
    load_tokenizer,
    resident,
    broadcast_tokenizer,
)

SECTIONS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"
CROSSING_RULES = ("most", "first", "last")

_COUNTED_SECTIONS_TYPE = "array<struct<name: string, start: bigint, end: bigint, n_tokens: bigint, n_crossing: bigint>>"


def count_tokens(
    docs: DataFrame, sections: Column, tokenizer_path: str, crossing: str = "most"
) -> DataFrame:
    """Add ``n_tokens`` for ``text``, ``sections`` with per-section counts, and ``n_outside`` for unassigned tokens.

    Each section gains ``n_tokens`` and ``n_crossing``, the number of its tokens that also overlap another section.
    No shuffle is needed: tokens and sections are joined within the task that tokenizes the document.

    Null text and null section arrays are treated as empty. A section that is null, empty or missing a bound gets no
    tokens. Where sections overlap, characters belong to the one that starts first, with ties broken by array order.
    Duplicate rows are preserved.

    Args:
        sections: An array of (name, start, end), using zero-based, end-exclusive code point offsets.
        crossing: How to assign a token that overlaps several sections: to the one with ``most`` of its characters
            (the earlier one on a tie), or to the ``first`` or ``last`` of them.
    """
    if crossing not in CROSSING_RULES:
        raise ValueError(f"crossing must be one of {CROSSING_RULES}")
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(
        texts: pa.Array, section_lists: pa.ListArray
    ) -> list[pa.Array]:
        token_starts, token_ends, token_bounds, text_bounds = _token_spans(
            texts, resident(_build_offset_encoder, tokenizer_broadcast.value)
        )
        section_bounds = sizes_to_offsets(section_lists.value_lengths())
        flat_sections = section_lists.flatten()
        order, section_starts, section_ends = _disjoint_spans(
            flat_sections, section_bounds, text_bounds
        )
        assignments, is_crossing = _assign_tokens_to_sections(
            token_starts, token_ends, section_starts, section_ends, crossing
        )
        counts = [
            np.bincount(order[section_idx], minlength=len(flat_sections))
            for section_idx in (assignments, assignments[is_crossing])
        ]
        field_names = [*flat_sections.type.names, "n_tokens", "n_crossing"]
        counted_sections = pa.StructArray.from_arrays(
            [*flat_sections.flatten(), *counts], field_names
        )
        totals = np.diff(token_bounds)
        assigned_counts = np.diff(sizes_to_offsets(counts[0])[section_bounds])
        return [
            pa.array(totals),
            pa.ListArray.from_arrays(section_bounds, counted_sections),
            pa.array(totals - assigned_counts),
        ]

    docs_with_sections = docs.withColumn(
        "sections",
        F.coalesce(sections.cast(SECTIONS_TYPE), F.array().cast(SECTIONS_TYPE)),
    )
    output_types = {
        "n_tokens": "bigint",
        "sections": _COUNTED_SECTIONS_TYPE,
        "n_outside": "bigint",
    }
    return derive_columns(
        docs_with_sections, ["text", "sections"], output_types, count_batch_tokens
    )


def line_sections() -> Column:
    """Return one section per line of ``text``, including its line feed and named by its 1-based line number.

    An empty text has one empty line.
    """

    def build_sections(lengths: Column) -> Column:
        ends = prefix_scan(lengths, operator.add)
        return F.transform(
            ends, lambda end, i: F.struct((i + 1).cast("string"), end - lengths[i], end)
        )

    return let(
        F.transform(
            F.split(text_or_empty(), r"(?<=\n)(?!\z)"), lambda line: F.length(line)
        ),
        build_sections,
    )


def concat_fields_with_sections(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate columns, treating nulls as empty, and return the text along with one section per column."""
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    start, sections = F.lit(0), []
    for name, value in zip(fields, values):
        end = start + F.length(value)
        sections.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return F.concat_ws(separator, *values), F.array(*sections)


def _build_offset_encoder(definition: str) -> ChunkCache:
    """Build a cached encoder that maps each chunk to a flat list of its tokens' start and end offsets."""
    tokenizer = load_tokenizer(definition)

    def tokenize(chunks: list[str]) -> pa.ListArray:
        encodings = (
            tokenizer.encode(chunk, add_special_tokens=False) for chunk in chunks
        )
        return pa.array(
            [list(chain.from_iterable(encoding.offsets)) for encoding in encodings],
            pa.list_(pa.int32()),
        )

    return ChunkCache(tokenize)


def _token_spans(texts: pa.Array, cache: ChunkCache) -> tuple[np.ndarray, ...]:
    """Return token starts and ends in the concatenated texts, and the text boundaries in tokens and characters."""
    chunks = Chunks.of(texts)
    tokens = cache.tokens(chunks.values)
    token_counts = tokens.value_lengths().to_numpy() // 2
    chunk_starts = sizes_to_offsets(pc.utf8_length(chunks.values.view(pa.string())))
    base_offsets = np.repeat(chunk_starts[:-1], token_counts)
    offsets = tokens.flatten().to_numpy()
    starts = base_offsets + offsets[0::2]
    ends = base_offsets + offsets[1::2]
    return (
        starts,
        ends,
        sizes_to_offsets(token_counts)[chunks.bounds],
        chunk_starts[chunks.bounds],
    )


def _disjoint_spans(
    sections: pa.StructArray, section_bounds: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Trim overlapping sections and return the indices, starts and ends of the non-empty ones, sorted by position."""
    doc_idx, _ = group_member_indices(np.diff(section_bounds))
    _, starts, ends = sections.flatten()
    starts, ends = (
        starts.fill_null(np.iinfo(np.int64).max).to_numpy(),
        ends.fill_null(0).to_numpy(),
    )
    abs_starts, abs_ends = (
        text_bounds[doc_idx] + np.clip(offsets, 0, np.diff(text_bounds)[doc_idx])
        for offsets in (starts, ends)
    )
    order = np.flatnonzero(abs_starts < abs_ends)
    order = order[np.lexsort((starts[order], doc_idx[order]))]
    abs_starts = abs_starts[order]
    abs_ends = abs_ends[order]
    abs_starts[1:] = np.maximum(abs_starts[1:], np.maximum.accumulate(abs_ends)[:-1])
    is_nonempty = abs_starts < abs_ends
    return order[is_nonempty], abs_starts[is_nonempty], abs_ends[is_nonempty]


def _assign_tokens_to_sections(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Interval-join tokens to sections, returning each matched token's section and whether it overlaps several."""
    first = np.searchsorted(section_ends, token_starts, side="right")
    last = np.searchsorted(section_starts, token_ends) - 1
    assignments = (last if rule == "last" else first).copy()
    if rule == "most":
        crossing_idx = np.flatnonzero(last > first)
        candidate_counts = (last - first + 1)[crossing_idx]
        group_idx, offsets = group_member_indices(candidate_counts)
        token_idx = crossing_idx[group_idx]
        section_idx = first[token_idx] + offsets
        overlap = np.minimum(
            token_ends[token_idx], section_ends[section_idx]
        ) - np.maximum(token_starts[token_idx], section_starts[section_idx])
        assignments[crossing_idx] = section_idx[
            np.lexsort((section_idx, -overlap, token_idx))[
                sizes_to_offsets(candidate_counts)[:-1]
            ]
        ]
    has_section = last >= first
    return assignments[has_section], (last > first)[has_section]
