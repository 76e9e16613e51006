"""Detect and redact credentials in native Spark SQL, without a shuffle.

Three regular expressions match known formats. A :class:`RandomnessModel` also detects keys that have no known format
and are not preceded by a credential-like name.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemart.llm.arrays import expand_struct, in_blocks, let, prefix_scan
from lakemart.llm.corpus import text_or_empty
from lakemart.llm.secret_model import RandomnessModel

# Patterns for credential assignments, cloud access key IDs and long hexadecimal strings.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{14,}"
HEX_PATTERN = "[0-9a-f]{16,}"
MIN_VALUE_LENGTH = 12

PATTERN_KINDS = ("assign", "access", "hex")
MODEL_KIND = "random"


def find_secrets(
    docs: DataFrame, model: RandomnessModel, min_length: int = 16, min_bits: float = 0.5
) -> DataFrame:
    """Add a ``secrets`` array with the ``kind``, ``start`` and ``end`` of each match in ``text``, sorted by start and kind.

    Offsets are zero-based, in code points, with an exclusive end. Matches of one kind are leftmost and non-overlapping;
    matches of different kinds may overlap. An assignment span covers both the name and the value. A run of key
    characters is ``random`` if any substring of at least ``min_length`` scores over ``min_bits`` per character. The
    span covers the whole run, since the model cannot tell exactly where a key begins.

    A null or empty text has no secrets. Duplicate rows are preserved.
    """
    detectors = [
        (
            ASSIGNMENT_PATTERN,
            lambda match: F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))
            >= MIN_VALUE_LENGTH,
        ),
        (ACCESS_KEY_PATTERN, lambda match: F.lit(True)),
        (HEX_PATTERN, lambda match: F.lit(True)),
        (
            f"[A-Za-z0-9+/_=-]{{{min_length},}}",
            lambda match: model.has_random_stretch(match, min_length, min_bits),
        ),
    ]
    spans = F.concat(
        *(
            _find_match_spans(text_or_empty(), kind, *detector)
            for kind, detector in enumerate(detectors)
        )
    )
    kind_names = F.lit([*PATTERN_KINDS, MODEL_KIND])
    labelled_spans = F.transform(
        F.sort_array(spans),
        lambda span: F.struct(
            kind_names[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return docs.drop("secrets").select(
        "*", expand_struct(F.struct(labelled_spans.alias("secrets")))
    )


def redact(scanned: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Replace ``secrets`` in ``text`` with ``placeholder``, merging overlapping or adjacent spans. Null text stays null."""
    text, secrets = F.col("text"), F.col("secrets")

    def find_gaps(running_max_ends: Column) -> Column:
        """Return the spans of text before, between and after the secrets."""
        starts = F.concat(F.array(F.lit(0)), running_max_ends)
        ends = F.concat(secrets["start"], F.array(F.length(text)))
        gaps = F.zip_with(
            starts,
            ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )
        return F.filter(
            gaps,
            lambda gap, i: (gap.start < gap.end) | (i == 0) | (i == F.size(secrets)),
        )

    def extract_gap_texts(gaps: Column) -> Column:
        """Extract each gap's text. Slice out the block first, since locating a code point scans from the string's start."""
        block_start = gaps[0].start
        return let(
            F.substr(text, block_start + 1, F.element_at(gaps, -1).end - block_start),
            lambda block: F.transform(
                gaps,
                lambda gap: F.substr(
                    block, gap.start - block_start + 1, gap.end - gap.start
                ),
            ),
        )

    gaps = let(prefix_scan(secrets["end"], F.greatest), find_gaps)
    redacted = F.array_join(
        F.flatten(F.transform(let(gaps, in_blocks), extract_gap_texts)), placeholder
    )
    return scanned.withColumn(
        "text", F.when(F.size(secrets) > 0, redacted).otherwise(text)
    )


def _find_match_spans(
    text: Column, kind: int, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return spans of ``pattern`` matches that satisfy ``predicate``. Offsets are derived from match and gap lengths."""

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + match.length),
            operator.add,
        )
        spans = F.zip_with(matches, ends, build_span)
        has_valid_match = F.exists(matches, lambda match: match.passes)
        return F.when(
            has_valid_match, F.filter(spans, lambda span: span.isNotNull())
        ).otherwise(F.array())

    def build_span(match: Column, end: Column) -> Column:
        start = end - match.length
        return F.when(
            match.passes,
            F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")),
        )

    def evaluate_match(match: Column) -> Column:
        return F.struct(
            F.length(match).alias("length"), predicate(match).alias("passes")
        )

    return let(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), evaluate_match),
        compute_spans,
    )
