"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from collections.abc import Mapping

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.tasks import as_bytes, derive_columns

UNDETERMINED_LANGUAGE = "und"

# Each language adds a dictionary on every executor and a compression pass over every text.
MAX_LANGUAGES = 500

# Compress in independent blocks, since a long text would otherwise match itself better than any dictionary.
_BLOCK_BYTES = 1024

# Minimum margin to accept the fast classifier's prediction. The thorough fallback is thirty times slower.
_CONFIDENT_MARGIN = 0.1

# zstd stores incompressible blocks raw, which hides the dictionary matches of a short text. Padding prevents that.
_PADDING = bytes(40)

_LETTER_PATTERN = regex.compile(r"\p{L}")
_ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS)
)


def train_dictionaries(
    docs: DataFrame, sample_docs: int = 500, dictionary_chars: int = 64_000
) -> dict[str, bytes]:
    """Build a raw-content dictionary per ``lang`` from hash-sampled excerpts, most frequent language first.

    Rows with no label or no letters are ignored, and texts are deduplicated. At most ``sample_docs`` excerpts
    and ``dictionary_chars`` characters per language are collected to the driver.
    """
    labelled_df = docs.filter(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN.pattern)
    )
    labelled_df = labelled_df.select(
        F.col("lang").cast("string").alias("lang"),
        "text",
        F.xxhash64("text").alias("lot"),
    )
    counts = (
        labelled_df.groupBy("lang")
        .agg(F.approx_count_distinct("lot"))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"There are more than {MAX_LANGUAGES} language labels")
    if not counts:
        return {}

    # Prefilter to about twice the sample size so that no task has to sort all documents of a language.
    doc_count = F.create_map(*(F.lit(value) for row in counts for value in row))[
        F.col("lang")
    ]
    excerpt_len = F.floor(dictionary_chars / F.least(doc_count, F.lit(sample_docs)))
    start = (
        F.pmod(F.hash("lot"), F.greatest(F.length("text") - excerpt_len, F.lit(0)) + 1)
        + 1
    )
    candidates_df = labelled_df.filter(F.pmod("lot", doc_count) < 2 * sample_docs)
    excerpts_df = candidates_df.select(
        "lang", "lot", F.substr("text", start, excerpt_len).alias("excerpt")
    ).distinct()
    ranked_df = excerpts_df.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("lang").orderBy("lot", "excerpt")),
    )
    sample_df = ranked_df.filter(
        (F.col("rank") <= sample_docs)
        & (F.col("rank") * excerpt_len <= dictionary_chars)
    )
    excerpts_by_lang = {}
    for row in sorted(sample_df.collect()):
        excerpts_by_lang.setdefault(row.lang, []).append(row.excerpt)
    sorted_languages = (
        language for language, _ in sorted(counts, key=lambda row: (-row[1], row[0]))
    )
    return {
        language: _normalize_text(" ".join(excerpts_by_lang.get(language, [])))
        for language in sorted_languages
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected``, computed only from the full ``text``, with no shuffle.

    ``score`` is the margin, from 0 to 1: the fraction of bytes that the best dictionary saves over the second best,
    or over no dictionary if there is only one. A text is ``rejected`` if its score is below ``min_margin``. Ties go
    to the language listed first.

    A text that is null or has no letters is labelled ``und`` with score 0 and rejected, as is every text when
    ``dictionaries`` is empty. Duplicate rows are preserved.
    """
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(dict(dictionaries))

    def classify(texts: pa.Array) -> list[pa.Array]:
        fast_model, thorough_model = (
            _CompressionClassifier(dictionaries_bc.value, thorough)
            for thorough in (False, True)
        )
        languages, margins = zip(
            *(
                _detect_language(text, fast_model, thorough_model)
                for text in as_bytes(texts)
            )
        )
        rejected = [
            language is None or margin < min_margin
            for language, margin in zip(languages, margins)
        ]
        return [
            pa.array(languages, pa.string()).fill_null(UNDETERMINED_LANGUAGE),
            pa.array(margins),
            pa.array(rejected),
        ]

    return derive_columns(
        docs,
        ["text"],
        {"lang_pred": "string", "score": "double", "rejected": "boolean"},
        classify,
    )


class _CompressionClassifier:
    """Classifies text by compressed size, using one zstd compressor per language."""

    def __init__(self, dictionaries: Mapping[str, bytes], thorough: bool):
        self.languages = list(dictionaries)
        contents = (
            [*dictionaries.values(), None]
            if len(dictionaries) == 1
            else dictionaries.values()
        )
        self._compressors = [
            _build_compressor(content, thorough) for content in contents
        ]
        self._overhead = len(_build_compressor(None, thorough).compress(_PADDING))

    def winner(self, data: bytes) -> tuple[str, float]:
        """Return the language whose dictionary compresses ``data`` best, and its margin."""
        blocks = [
            data[start : start + _BLOCK_BYTES] + _PADDING
            for start in range(0, len(data), _BLOCK_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, blocks)))
            for compressor in self._compressors
        ]
        best_idx = min(range(len(self.languages)), key=sizes.__getitem__)
        best_size = sizes.pop(best_idx)
        baseline_size = min(sizes)
        return self.languages[best_idx], min(
            max(baseline_size - best_size, 0)
            / max(baseline_size - self._overhead * len(blocks), 1),
            1.0,
        )


def _detect_language(
    raw: bytes,
    fast_model: _CompressionClassifier,
    thorough_model: _CompressionClassifier,
) -> tuple[str | None, float]:
    text = raw.decode(errors="replace")
    if not fast_model.languages or not _LETTER_PATTERN.search(text):
        return None, 0.0
    normalized = _normalize_text(text)
    language, margin = fast_model.winner(normalized)
    return (
        (language, margin)
        if margin >= _CONFIDENT_MARGIN
        else thorough_model.winner(normalized)
    )


def _normalize_text(text: str) -> bytes:
    """Lowercase ``text`` and collapse ASCII non-letters into single spaces.

    Case, digits, markup and layout carry no language signal, but would match any dictionary.
    """
    return b" %b " % b" ".join(
        text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
    )


def _build_compressor(
    dictionary: bytes | None, thorough: bool
) -> zstandard.ZstdCompressor:
    """Build a zstd compressor tuned for word-length matches and minimal frame overhead."""
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        strategy=zstandard.STRATEGY_BTOPT if thorough else zstandard.STRATEGY_LAZY,
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=7 if thorough else 3,
        min_match=3 if thorough else 4,
        write_content_size=False,
        write_dict_id=False,
    )
    if dictionary is None:
        return zstandard.ZstdCompressor(compression_params=params)
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=zstd_dict, compression_params=params)
