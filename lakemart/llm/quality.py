"""Text quality filters in native Spark SQL: repetition counts and distance from a per-language reference.

Prose has a stable distribution of character classes and common words, while menus, symbol noise, all-caps text and
keyword lists do not. Both distributions are compared with a reference using the Jensen-Shannon distance (0 to 1).

Common words are the most frequent words that together cover half of a language's word occurrences. They are grouped
into a few frequency bands: with one bin per word, a short text would leave most bins empty and score like gibberish.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.measures import row_count
from lakemart.llm.arrays import expand_struct, let, index_range
from lakemart.llm.corpus import WHITESPACE_CHARS, pack_row_struct, text_or_empty
from lakemart.operators.joins import JoinSide
from lakemart.runtime import checkpoint_dataframe

# Character classes besides lowercase or caseless letters and whitespace. Any remaining character counts as a symbol.
_RARE_CHAR_CLASSES = (r"\p{Lu}", r"\p{N}", r""".,;:?'"\p{Pd}\p{Pi}\p{Pf}()¿、。，""")
_CLASS_COUNT = len(_RARE_CHAR_CLASSES) + 3
_COMMON_LETTERS = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"
_MARKUP_SYMBOLS = "#*$%&|<>"

_ALPHABETIC_WORD_PATTERN = r"^[\p{L}\p{M}]+\z"
_COMMON_SHARE, _WORD_BANDS = 0.5, 5
# Exclude words so rare that their rank could be sampling noise, or that most book-length texts would not contain them.
_LEAST_USES, _LEAST_SHARE = 10, 1e-6
_WORDS_PER_BUCKET = 2

# Under sampling noise alone, squared distance times sample size is a chi-squared variable scaled by this factor.
_SAMPLING_DIVERGENCE_FACTOR = 1 / (8 * math.log(2))
_QUARTILE_Z_SCORE = 0.6745

_WINDOW_WORDS = 5
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_OUTPUT_COLUMNS = (
    *_COUNT_COLUMNS,
    "base_failed",
    "kept",
    "class_distance",
    "word_distance",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document. Below the minimum sizes, texts skip distance checks and references are ignored.

    A word distance within ``max_word_distance`` still fails if it is ``max_word_deviations`` above the median for
    documents of the same language and similar length, unless it is within ``harmless_word_distance``.
    """

    min_words: int = 10
    max_repeated_percent: int = 20
    max_class_distance: float = 0.25
    max_word_distance: float = 0.3
    min_chars_for_classes: int = 100
    min_words_for_words: int = 30
    min_reference_words: int = 1000
    max_word_deviations: float = 4.0
    harmless_word_distance: float = 0.15


def build_language_references(docs: DataFrame) -> DataFrame:
    """Compute reference statistics for each ``lang`` in ``docs``. Duplicate texts count once.

    - ``class_shares``: the median share of each character class across documents, which is robust to junk.
    - ``common_words``: alphabetic words, most frequent first, that cover half of the language's ``n_words``.
    - ``word_bands``: a hash table from each common word to its frequency band.
    - ``word_shares``: the share of each band, followed by the share of all other words.
    - ``word_spreads``: for each power-of-two length bucket, the lower quartile and median of the documents' word
      distances, scaled by the square root of their length. Low-quality documents fall above both.

    The row with a null ``lang`` holds the ``class_shares`` and ``n_words`` of the whole corpus, including unlabelled
    documents. Empty texts are ignored.
    """
    texts = docs.select(_language_column(), text_or_empty().alias("text")).filter(
        "text != ''"
    )
    texts = texts.withColumn("digest", F.xxhash64("lang", "text"))
    vocabularies = checkpoint_dataframe(
        _build_vocabularies(texts.filter("lang IS NOT NULL"))
    )
    joined = JoinSide(vocabularies.drop("common_words")).join_to_skewed(
        texts, "lang", ["digest"]
    )

    def compute_metrics(parts: Column) -> Column:
        return F.struct(
            _normalize_counts(_count_char_classes(parts)).alias("shares"),
            F.size(parts.words).alias("size"),
            _word_distance(
                parts.words, F.col("word_bands"), F.col("word_shares")
            ).alias("distance"),
        )

    metrics = joined.select(
        "lang", "digest", expand_struct(_let_text_parts(F.col("text"), compute_metrics))
    )
    metrics = checkpoint_dataframe(metrics.distinct())

    # An exact percentile keeps a count for each distinct value, so rounding bounds its memory use.
    medians = (F.median(F.round(F.col("shares")[i], 3)) for i in range(_CLASS_COUNT))
    by_lang = (
        metrics.filter("lang IS NOT NULL")
        .union(metrics.withColumn("lang", F.lit(None)))
        .groupBy("lang")
    )
    class_stats = by_lang.agg(
        F.array(*medians).alias("medians"), F.sum("size").alias("n_words")
    )
    quartiles = F.percentile(
        F.round(F.col("distance") * F.sqrt("size"), 2), [0.25, 0.5]
    ).alias("quartiles")
    by_length = metrics.filter("distance IS NOT NULL").groupBy(
        "lang", _length_bucket(F.col("size")).alias("length")
    )
    quartile_map = F.map_from_entries(
        F.collect_list(F.struct("length", "quartiles"))
    ).alias("word_spreads")
    spreads = by_length.agg(quartiles).groupBy("lang").agg(quartile_map)

    references = class_stats.join(vocabularies, "lang", "left").join(
        spreads, "lang", "left"
    )
    return references.withColumn(
        "class_shares", _normalize_counts(F.col("medians"))
    ).drop("medians")


def score_quality(
    docs: DataFrame,
    references: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add counts, distances and pass/fail flags to documents with ``text`` and ``lang`` columns.

    - ``n_words``: word count; ``word_chars``: code points in words; ``n_symbols``: count of ``#*$%&|<>`` characters.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a 5-gram that occurs more than once, including its first occurrence.
    - ``base_failed``: the document has too few words or too many repeated words.
    - ``class_distance`` and ``word_distance``: distances from the language's reference. If ``lang`` is null, or its
      reference is missing or too small, they fall back to the corpus-wide character classes and the nearest language's
      vocabulary, so prose in a language with no reference also fails. Each is null, and does not fail the document, if
      the text is too short or there is nothing to compare with (the corpus is too small or has no common words).
    - ``kept``: ``base_failed`` is false, neither distance exceeds its threshold by more than sampling noise, and the
      word distance is not an outlier among documents of the same language and similar length.

    A null text has no words and fails. Duplicate rows are preserved.
    """
    joined = _with_reference(
        pack_row_struct(docs.drop(*_OUTPUT_COLUMNS), _language_column()),
        references,
        thresholds,
    )
    joined = joined.withColumn("text", F.coalesce("row.text", F.lit("")))
    text = F.col("text")

    def compute_metrics(parts: Column) -> Column:
        words = parts.words
        class_counts = _count_char_classes(parts)
        n_words, n_chars = F.size(words), parts.n_chars
        counts = [n_words, parts.word_chars, _count_chars(parts.rest, _MARKUP_SYMBOLS)]
        counts += [_count_duplicate_lines(text), _count_repeated_words(words)]
        has_min_chars = n_chars >= thresholds.min_chars_for_classes
        has_min_words = n_words >= thresholds.min_words_for_words
        fits = F.transform(
            "usual.vocabularies",
            lambda vocabulary: _word_distance_and_limit(words, vocabulary, thresholds),
        )
        return F.struct(
            *(
                count.cast("bigint").alias(name)
                for count, name in zip(counts, _COUNT_COLUMNS)
            ),
            n_chars.alias("n_chars"),
            F.when(
                has_min_chars,
                jensen_shannon_distance(class_counts, F.col("usual.class_shares")),
            ).alias("class_distance"),
            F.when(has_min_words, F.array_min(fits)).alias("fit"),
        )

    metrics = joined.select(
        "row", expand_struct(_let_text_parts(text, compute_metrics))
    )
    metrics = metrics.withColumn("word_distance", F.col("fit.distance"))
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeated_percent * n_words
    )
    class_threshold = _adjust_for_sampling_noise(
        thresholds.max_class_distance, F.lit(_CLASS_COUNT), F.col("n_chars")
    )
    is_outlier = (F.col("class_distance") > class_threshold) | (
        F.col("word_distance") > F.col("fit.limit")
    )
    passed = ~(base_failed | F.coalesce(is_outlier, F.lit(False)))
    return metrics.withColumns({"base_failed": base_failed, "kept": passed}).select(
        "row.*", *_OUTPUT_COLUMNS
    )


def jensen_shannon_distance(counts: Column, probabilities: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between a histogram and a distribution over the same bins."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)))

    terms = F.zip_with(
        _normalize_counts(counts),
        probabilities,
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.abs(_array_sum(terms)) / 2)


def _with_reference(
    df: DataFrame, references: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Join each ``row`` to its reference, a ``usual`` struct of ``class_shares`` and candidate ``vocabularies``."""
    eligible = checkpoint_dataframe(
        references.filter(F.col("n_words") >= thresholds.min_reference_words)
    )
    class_shares = F.col("class_shares")
    vocabulary = F.struct("word_bands", "word_shares", "word_spreads")

    def build_reference(class_shares: Column, vocabularies: Column) -> Column:
        return F.struct(
            class_shares.alias("class_shares"), vocabularies.alias("vocabularies")
        )

    per_lang = eligible.filter("lang IS NOT NULL").select(
        _language_column(),
        build_reference(class_shares, F.array(vocabulary)).alias("own"),
    )
    corpus_class_shares = F.first(
        F.when(F.isnull("lang"), class_shares), ignorenulls=True
    )
    vocabularies = F.collect_list(F.when(F.isnotnull("word_bands"), vocabulary))
    fallback = F.broadcast(
        eligible.agg(
            build_reference(corpus_class_shares, vocabularies).alias("general")
        )
    )
    df = JoinSide(per_lang).join_to_skewed(df, "lang", ["row.text"]).crossJoin(fallback)
    return df.select("row", F.coalesce("own", "general").alias("usual"))


def _build_vocabularies(texts: DataFrame) -> DataFrame:
    """Compute ``common_words``, ``word_bands`` and ``word_shares`` for each ``lang``."""
    # Duplicates share a total weight of 1, which avoids shuffling the texts to deduplicate them.
    duplicate_counts = JoinSide(
        texts.groupBy("digest").agg(row_count().alias("copies")).filter("copies > 1")
    )
    weighted = duplicate_counts.join_to_skewed(
        texts.withColumn("part", F.spark_partition_id()), "digest", ["part"]
    )
    weighted = weighted.select(
        "lang",
        F.expr("1 / ifnull(copies, 1) AS weight"),
        _split_words(F.col("text")).alias("words"),
    )

    # Prepend a null sentinel to each text's words so the same aggregation yields the total word count.
    word = F.explode(F.array_prepend("words", F.lit(None))).alias("word")
    words = weighted.withColumn("size", F.size("words")).select(
        "lang", "weight", "size", word
    )
    counts = words.groupBy("lang", "word").agg(
        F.expr("bigint(rint(sum(weight * if(word IS NULL, size, 1)))) AS uses")
    )
    word = F.col("word")
    frequency = F.col("uses")
    n_words = F.col("n_words")
    counts = checkpoint_dataframe(
        counts.filter(
            word.isNull()
            | ((frequency >= _LEAST_USES) & word.rlike(_ALPHABETIC_WORD_PATTERN))
        )
    )
    totals = counts.filter(word.isNull()).select("lang", frequency.alias("n_words"))
    frequent_words = JoinSide(totals).join_to_skewed(
        counts.filter(word.isNotNull()), "lang", ["word"]
    )

    cumulative_share = (
        F.sum(frequency).over(
            Window.partitionBy("lang").orderBy(frequency.desc(), word)
        )
        - frequency
    ) / n_words
    band = F.floor(cumulative_share * (_WORD_BANDS / _COMMON_SHARE)).cast("int")
    ranked = frequent_words.filter(frequency >= _LEAST_SHARE * n_words).withColumn(
        "band", band
    )
    common_words = ranked.filter(F.col("band") < _WORD_BANDS)
    common_words = checkpoint_dataframe(
        common_words.withColumn(
            "slots",
            F.ceil(row_count().over(Window.partitionBy("lang")) / _WORDS_PER_BUCKET),
        )
    )
    band_counts = (
        F.sum(F.when(F.col("band") == i, frequency).otherwise(0))
        for i in range(_WORD_BANDS)
    )
    word_lists = common_words.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct(-frequency, word)))["word"].alias(
            "common_words"
        ),
        F.array(*band_counts).alias("uses"),
    )
    vocabularies = totals.join(word_lists, "lang", "left").join(
        _build_band_lookup_tables(common_words), "lang", "left"
    )
    return vocabularies.withColumn(
        "word_shares", _normalize_counts(_append_remainder(frequency, n_words))
    ).drop("uses", "n_words")


def _build_band_lookup_tables(common_words: DataFrame) -> DataFrame:
    """Build ``word_bands`` for each ``lang`` as one small map per hash bucket, since Spark map lookups are linear scans."""
    entries = common_words.select(
        "lang", _hash_bucket(F.col("word"), F.col("slots")), F.struct("word", "band")
    )
    empty_buckets = (
        common_words.select("lang", "slots")
        .distinct()
        .select("lang", F.explode(index_range(F.col("slots"))), F.lit(None))
    )
    buckets = (
        entries.union(empty_buckets)
        .toDF("lang", "slot", "entry")
        .groupBy("lang", "slot")
    )
    sorted_buckets = F.sort_array(F.collect_list(F.struct("slot", "entries")))
    band_table = F.transform(
        sorted_buckets, lambda bucket: F.map_from_entries(bucket.entries)
    ).alias("word_bands")
    return (
        buckets.agg(F.collect_list("entry").alias("entries"))
        .groupBy("lang")
        .agg(band_table)
    )


def _hash_bucket(word: Column, n_buckets: Column) -> Column:
    return F.pmod(F.hash(word), n_buckets)


def _word_distance(words: Column, band_table: Column, word_shares: Column) -> Column:
    def count_by_band(bands: Column) -> Column:
        return F.array(
            *(
                F.size(bands) - F.size(F.array_remove(bands, band))
                for band in range(_WORD_BANDS)
            )
        )

    def look_up_bands(table: Column) -> Column:
        return F.transform(
            words, lambda word: F.get(table, _hash_bucket(word, F.size(table)))[word]
        )

    return jensen_shannon_distance(
        _append_remainder(
            let(F.array_compact(let(band_table, look_up_bands)), count_by_band),
            F.size(words),
        ),
        word_shares,
    )


def _word_distance_and_limit(
    words: Column, vocabulary: Column, thresholds: QualityThresholds
) -> Column:
    """Return the word ``distance`` from one language's vocabulary and its ``limit`` for a text of this length."""
    n_words = F.size(words)
    n_bins = F.lit(_WORD_BANDS + 1)
    quartiles = F.try_element_at(vocabulary.word_spreads, _length_bucket(n_words))
    # Use sampling noise as a lower bound on the median and deviation, in case documents are few or very similar.
    median = F.greatest(
        quartiles[1], F.lit(math.sqrt(_WORD_BANDS * _SAMPLING_DIVERGENCE_FACTOR))
    )
    deviation = F.greatest(
        (quartiles[1] - quartiles[0]) / _QUARTILE_Z_SCORE,
        F.lit(math.sqrt(_SAMPLING_DIVERGENCE_FACTOR / 2)),
    )
    outlier_threshold = F.try_divide(
        median + thresholds.max_word_deviations * deviation, F.sqrt(n_words)
    )
    outlier_threshold = F.greatest(
        outlier_threshold, F.lit(thresholds.harmless_word_distance)
    )
    return F.struct(
        _word_distance(words, vocabulary.word_bands, vocabulary.word_shares).alias(
            "distance"
        ),
        F.least(
            outlier_threshold,
            _adjust_for_sampling_noise(thresholds.max_word_distance, n_bins, n_words),
        ).alias("limit"),
    )


def _adjust_for_sampling_noise(
    threshold: float, n_bins: Column, sample_size: Column
) -> Column:
    """Widen a distance threshold by twice the divergence expected from sampling noise."""
    return F.sqrt(
        threshold**2
        + 2 * _SAMPLING_DIVERGENCE_FACTOR * F.try_divide(n_bins - 1, sample_size)
    )


def _length_bucket(n_words: Column) -> Column:
    return F.length(F.bin(n_words))


def _language_column() -> Column:
    return F.col("lang").cast("string").alias("lang")


def _normalize_whitespace(text: Column) -> Column:
    """Replace each whitespace character with a space. Splitting on spaces is much cheaper than matching words."""
    return F.regexp_replace(text, r"[\x09-\x0D]", " ")


def _split_words(text: Column) -> Column:
    return F.array_remove(F.split(_normalize_whitespace(text), " "), "")


def _let_text_parts(text: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to a struct of ``words``, ``n_chars``, ``word_chars`` and ``rest`` (all but common letters and spaces)."""

    def build_parts(normalized: Column, tokens: Column, other_chars: Column) -> Column:
        n_removed = F.octet_length(normalized) - F.octet_length(other_chars)
        return F.struct(
            F.array_remove(tokens, "").alias("words"),
            F.length(text).alias("n_chars"),
            (n_removed + F.length(other_chars) - (F.size(tokens) - 1)).alias(
                "word_chars"
            ),
            F.regexp_replace(other_chars, f"[{_COMMON_LETTERS}]+", "").alias("rest"),
        )

    def split_and_apply(normalized: Column) -> Column:
        # Explicitly listed characters match by table lookup, so strip them before applying the slower Unicode classes.
        other_chars = F.regexp_replace(normalized, f"[{ascii_lowercase} ]+", "")
        parsed = F.struct(
            F.split(normalized, " ").alias("pieces"), other_chars.alias("others")
        )
        return let(
            parsed,
            lambda parsed: let(
                build_parts(normalized, parsed.pieces, parsed.others), func
            ),
        )

    return let(_normalize_whitespace(text), split_and_apply)


def _count_chars(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _count_char_classes(parts: Column) -> Column:
    """Count common letters, whitespace, each rare character class and symbols, in that order."""
    n_letters = parts.word_chars - F.length(parts.rest)
    n_spaces = parts.n_chars - parts.word_chars
    rare_counts = (
        _count_chars(parts.rest, char_class) for char_class in _RARE_CHAR_CLASSES
    )
    return _append_remainder(F.array(n_letters, n_spaces, *rare_counts), parts.n_chars)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return let(lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Only n-grams with a duplicate hash are built and compared as text."""

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return F.struct(text.alias("text"), start.alias("place"))

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(_WINDOW_WORDS)
                ),
            )
        )

    candidates = F.transform(
        let(_window_hashes(words), _duplicate_hash_positions), build_ngram
    )
    duplicates = _find_duplicate_entries(
        candidates, lambda left, right: left.text == right.text
    )
    return let(F.sort_array(duplicates["place"]), count_covered_words)


def _window_hashes(words: Column) -> Column:
    """Return a 32-bit hash per sliding window (at least one). Each word hashes to a byte, so a window is a short slice."""

    def hash_windows(codes: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(codes) - _WINDOW_WORDS + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.hash(F.substring(codes, start, _WINDOW_WORDS))
        )

    ascii_codes = F.transform(
        words, lambda word: F.char(F.xxhash64(word).bitwiseAND(0x7F))
    )
    return let(F.array_join(ascii_codes, "").cast("binary"), hash_windows)


def _duplicate_hash_positions(hashes: Column) -> Column:
    """Return the indices of hashes that occur more than once. Hash and index are packed into a bigint for fast sorting."""
    packed = F.transform(
        hashes, lambda value, i: F.shiftleft(value.cast("bigint"), 32).bitwiseOR(i)
    )
    duplicates = _find_duplicate_entries(
        packed, lambda left, right: F.shiftright(left.bitwiseXOR(right), 32) == 0
    )
    positions = F.transform(
        duplicates, lambda entry: entry.bitwiseAND(0xFFFFFFFF).cast("int")
    )
    return F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes), positions
    ).otherwise(F.array())


def _find_duplicate_entries(
    entries: Column, are_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return every entry that has a duplicate according to ``are_equal``. Duplicates must be adjacent after sorting."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, i: Column) -> Column:
            return are_equal(entry, F.get(sorted_entries, i - 1)) | are_equal(
                entry, F.get(sorted_entries, i + 1)
            )

        return F.filter(sorted_entries, has_duplicate)

    return let(F.sort_array(entries), select_duplicates)


def _append_remainder(counts: Column, total: Column) -> Column:
    return let(
        counts, lambda counts: F.concat(counts, F.array(total - _array_sum(counts)))
    )


def _normalize_counts(counts: Column) -> Column:
    def divide_by_total(counts: Column) -> Column:
        return let(
            _array_sum(counts),
            lambda total: F.transform(counts, lambda count: F.try_divide(count, total)),
        )

    return let(counts, divide_by_total)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
