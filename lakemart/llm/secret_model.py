"""Distinguish random strings from ordinary identifiers with two character-level Markov models in native Spark SQL."""

import json
import math
from collections import Counter
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.llm.arrays import let, index_range

_SEPARATORS = "+/_=-"

# Characters used in keys and identifiers. State 0 represents the start of a string and any other character.
ALPHABET = ascii_letters + digits + _SEPARATORS
_STATE_COUNT = len(ALPHABET) + 1

# Common key encodings: hexadecimal, base32, base36, base62, and standard and URL-safe base64.
_KEY_ALPHABETS = (
    digits + "abcdef",
    digits + "ABCDEF",
    ascii_uppercase + "234567",
    ascii_lowercase + digits,
    ascii_letters + digits,
    ascii_letters + digits + "+/",
    ascii_letters + digits + "-_",
)

# Words that are common in identifiers, regardless of the language of the surrounding text.
_CODE_WORDS = """
    abstract access account add address application array attribute auth backup block buffer build button by cache
    callback change check child class client close column commit config connection container content context count
    create current data default delete directory display document download element empty engine error event exception
    execute export factory field file filter find format frame from function get group handler header http id
    identifier image index info input instance item java job json key layout length library license link list load
    local lock manager map max message method module name network next node null number object of offset open option
    output package page parse password path policy process property provider proxy public query queue read remove
    request resource response result row schema security select server service session set size socket source start
    status storage stream string style system table target task test text thread time to token type update url user
    util value version view widget window work write
""".split()

_IDENTIFIERS_PER_TEXT = 20
_UNIFORM_SMOOTHING_WEIGHT = 0.05

# Penalty for a substring boundary that is not at a separator, since part of a long identifier may look random by chance.
_CUT_BITS = 8.0


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios, in bits, of each character bigram in random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> "RandomnessModel":
        """Fit the model by counting transitions in ``token`` for each ``is_random`` label. Rows with a null are ignored.

        Collects one count per label and bigram to the driver. With no samples, every score is 0.
        """
        bigrams = samples.select(
            "is_random", F.explode(_encode_transitions(F.col("token"))).alias("pair")
        )
        counts = {True: Counter(), False: Counter()}
        for is_random, bigram, count in (
            bigrams.dropna().groupBy("is_random", "pair").count().collect()
        ):
            counts[is_random][bigram] = count
        probabilities = zip(
            _transition_probabilities(counts[True]),
            _transition_probabilities(counts[False]),
        )
        return cls(
            tuple(
                round(math.log2(p_random / p_identifier), 2)
                for p_random, p_identifier in probabilities
            )
        )

    def score(self, token: Column) -> Column:
        """Return the log-likelihood ratio in bits per character, or null for a null or empty string."""
        total_bits = F.aggregate(
            self._bits(token), F.lit(0.0), lambda acc, bits: acc + bits
        )
        return F.try_divide(total_bits, F.length(token))

    def has_random_stretch(
        self, token: Column, min_length: int, min_bits: float
    ) -> Column:
        """Check in one pass whether any substring of at least ``min_length`` scores over ``min_bits`` per character."""
        gains = F.transform(self._bits(token), lambda bits: bits - min_bits)
        penalties = F.transform(
            F.split(token, ""), lambda char: F.when(~char.isin(*_SEPARATORS), _CUT_BITS)
        )

        def get_or_zero(values: Column, i: Column) -> Column:
            return F.ifnull(F.get(values, i), F.lit(0.0))

        def build_state(
            window_gain: Column, suffix_gain: Column, best_gain: Column
        ) -> Column:
            """Pack the gains of the minimum-length window ending here, the best substring ending here and the best so far."""
            return F.struct(
                window_gain.alias("shortest"),
                suffix_gain.alias("ending"),
                best_gain.alias("best"),
            )

        def has_positive_subarray(gains: Column, penalties: Column) -> Column:
            def update_state(acc: Column, i: Column) -> Column:
                before_window = i - min_length
                window_gain = (
                    acc.shortest + gains[i] - get_or_zero(gains, before_window)
                )
                suffix_gain = F.greatest(
                    acc.ending + gains[i],
                    F.when(
                        before_window >= -1,
                        window_gain - get_or_zero(penalties, before_window),
                    ),
                )
                return build_state(
                    window_gain,
                    suffix_gain,
                    F.greatest(acc.best, suffix_gain - get_or_zero(penalties, i + 1)),
                )

            initial_state = build_state(
                F.lit(0.0), F.lit(None).cast("double"), F.lit(0.0)
            )
            return (
                F.aggregate(
                    index_range(F.size(gains)), initial_state, update_state
                ).best
                > 0
            )

        return let(
            gains,
            lambda gains: let(
                penalties, lambda penalties: has_positive_subarray(gains, penalties)
            ),
        )

    def _bits(self, token: Column) -> Column:
        ratios = F.from_json(F.lit(json.dumps(self.log_ratios)), "array<double>")
        return F.transform(_encode_transitions(token), lambda bigram: ratios[bigram])


def build_labelled_samples(docs: DataFrame, size: int = 40_000) -> DataFrame:
    """Generate up to ``size`` synthetic training rows per label for a corpus with no labelled secrets.

    Random strings are drawn from common key alphabets. Identifiers follow common naming conventions, with half built
    from programming terms and half from plain words in a sample of the texts, so that no language in the corpus is
    scored as random.
    """
    spark = docs.sparkSession
    n_word_lists = max(size // (2 * _IDENTIFIERS_PER_TEXT), 1)
    doc_hash = F.xxhash64("doc_id")
    sampled_docs = docs.filter(
        F.pmod(doc_hash, F.lit(max(docs.count(), 1))) < 2 * n_word_lists
    )
    plain_words = F.regexp_extract_all(
        "text", F.lit("(?<![A-Za-z0-9+/_=-])[A-Za-z][a-z]{0,29}(?![A-Za-z0-9+/_=-])"), 0
    )
    text_identifiers = sampled_docs.select(
        doc_hash.alias("lot"),
        _generate_identifiers(plain_words, doc_hash).alias("tokens"),
    )
    code_identifiers = spark.range(n_word_lists).select(
        _generate_identifiers(F.split(F.lit(" ".join(_CODE_WORDS)), " "), F.col("id"))
    )
    identifiers = (
        text_identifiers.orderBy("lot", "tokens")
        .limit(n_word_lists)
        .select("tokens")
        .union(code_identifiers)
    )
    return _generate_random_strings(spark, size).union(
        identifiers.select(F.explode("tokens"), F.lit(False))
    )


def _generate_random_strings(spark: SparkSession, count: int) -> DataFrame:
    alphabet = F.lit(list(_KEY_ALPHABETS))[F.col("id") % len(_KEY_ALPHABETS)]

    def sample_char(i: Column) -> Column:
        return F.substr(
            alphabet, F.pmod(F.xxhash64("id", i), F.length(alphabet)) + 1, F.lit(1)
        )

    token = F.array_join(F.transform(index_range(F.lit(32)), sample_char), "")
    return spark.range(count).select(
        token.alias("token"), F.lit(True).alias("is_random")
    )


def _generate_identifiers(words: Column, seed: Column) -> Column:
    def build_identifier(words: Column, index: Column) -> Column:
        sampled_words = F.transform(
            index_range(F.lit(3)),
            lambda i: words[F.pmod(F.hash(seed, index, i), F.size(words))],
        )
        return let(sampled_words, lambda parts: apply_naming_style(parts, index))

    def apply_naming_style(parts: Column, index: Column) -> Column:
        numeric_part = F.pmod(F.hash(seed, index), F.lit(100_000_000)).cast("string")
        styles = [
            F.array_join(parts, ""),
            F.concat(parts[0], F.initcap(parts[1]), F.initcap(parts[2])),
            F.concat(
                F.initcap(parts[0]),
                F.initcap(parts[1]),
                F.initcap(parts[2]),
                F.left(numeric_part, F.lit(2)),
            ),
            F.upper(F.array_join(parts, "")),
            F.upper(F.array_join(parts, "_")),
            *(F.array_join(parts, separator) for separator in "_-/"),
            *(
                F.concat_ws(separator, parts[0], numeric_part, parts[1])
                for separator in "_-"
            ),
        ]
        return F.array(*styles)[index % len(styles)]

    def build_identifiers(words: Column) -> Column:
        count = F.when(F.size(words) > 0, _IDENTIFIERS_PER_TEXT).otherwise(0)
        return F.transform(
            index_range(count), lambda index: build_identifier(words, index)
        )

    return let(words, build_identifiers)


def _encode_transitions(token: Column) -> Column:
    """Encode each character and its predecessor as a single bigram index."""

    def encode_bigrams(states: Column) -> Column:
        return F.transform(
            states,
            lambda state, i: F.ifnull(F.get(states, i - 1), F.lit(0)) * _STATE_COUNT
            + state,
        )

    return let(
        F.transform(F.split(token, ""), lambda char: F.position(char, F.lit(ALPHABET))),
        encode_bigrams,
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return transition probabilities, smoothed so that one unseen bigram cannot dominate a string's score."""
    probabilities = []
    for row_start in range(0, _STATE_COUNT**2, _STATE_COUNT):
        smoothed_counts = [
            counts[bigram] + 0.1
            for bigram in range(row_start, row_start + _STATE_COUNT)
        ]
        scale = (1 - _UNIFORM_SMOOTHING_WEIGHT) / sum(smoothed_counts)
        probabilities += [
            count * scale + _UNIFORM_SMOOTHING_WEIGHT / _STATE_COUNT
            for count in smoothed_counts
        ]
    return probabilities
