"""Test quality metrics against a pure Python reference, and distribution distances on clean and low-quality text."""

import random
import re
from collections import Counter
from string import ascii_lowercase

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.corpus import WORD_PATTERN
from lakemart.llm.quality import (
    jensen_shannon_distance,
    score_quality,
    build_language_references,
)
from lakemart.runtime import checkpoint_dataframe
from tests.llm.texts import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    preserves_conflicting_columns,
    has_no_python_udfs,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df

CORPUS = [
    (generate_prose(seed, 200, language), language)
    for seed in range(30)
    for language in LANGUAGES
]
VOCABULARY = [
    "".join(random.Random(rank).choices(ascii_lowercase, k=6)) for rank in range(5000)
]


def generate_zipf_words(seed: int, size: int) -> list[str]:
    """Sample synthetic words from a Zipf-like distribution to mimic natural language."""
    return random.Random(seed).choices(
        VOCABULARY, [1 / (rank + 5) for rank in range(len(VOCABULARY))], k=size
    )


def create_labelled_df(spark, rows: list[tuple]) -> DataFrame:
    return create_df(
        spark,
        "doc_id int, text string, lang string",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )


@pytest.fixture(scope="module")
def references(strained) -> DataFrame:
    return checkpoint_dataframe(
        build_language_references(
            create_labelled_df(
                strained,
                [*CORPUS, (None, "en"), (" ", "xx"), (generate_prose(1, 50), None)],
            )
        )
    )


def reference_counts(text: str) -> list:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    counts = [
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    ]
    return [*counts, n_repeated, len(words) < 10 or 100 * n_repeated > 20 * len(words)]


def reference_bands(word_counts: Counter) -> list[list[str]]:
    bands = [[] for _ in range(5)]
    cumulative_count = 0
    for word in sorted(word_counts, key=lambda word: (-word_counts[word], word)):
        if (
            word.isalpha()
            and word_counts[word] >= 10
            and 2 * cumulative_count < word_counts.total()
        ):
            bands[10 * cumulative_count // word_counts.total()].append(word)
            cumulative_count += word_counts[word]
    return bands


def test_counts_match_reference_implementation(strained, references):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "é\n", "#|", " \n", "\r", "😀 "], k=size))
        for size in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_prose(1, 100_000) + " " + generate_prose(1, 30),
        "x " * 20_000,
    ]
    scored_df = score_quality(
        create_labelled_df(strained, [(text, "en") for text in texts]), references
    )
    for text, row in zip(
        texts, collect_sorted_by_id(scored_df.drop("text", "lang")), strict=True
    ):
        assert [*row.values()][1:7] == reference_counts(text or "")
        assert not (row["base_failed"] and row["kept"])


def test_ngrams_differing_by_one_word_are_not_duplicates(strained, references):
    # Synthetic data with more than 256 distinct endings, to force hash collisions between different n-grams.
    similar_ngrams = " ".join(
        f"it is of the {word} {index} {-index}"
        for index, word in enumerate(VOCABULARY[:600])
    )
    texts = [
        similar_ngrams,
        f"{similar_ngrams} it is of the {VOCABULARY[300]}",
        "a b c d e\ta\vb\fc\rd\n\ne",
        "ab c d e f a bc d e f",
    ]
    rows = collect_sorted_by_id(
        score_quality(
            create_labelled_df(strained, [(text, "en") for text in texts]), references
        )
    )
    assert [row["n_repeat_words"] for row in rows] == [0, 10, 10, 0]


def test_unique_ngrams_are_not_concatenated(strained, references, monkeypatch):
    original_concat_ws = F.concat_ws

    def concat_repeated_ngram_or_fail(separator: str, *words):
        ngram = original_concat_ws(separator, *words)
        return F.when(ngram == "and so it goes on", ngram).otherwise(
            F.raise_error(ngram)
        )

    monkeypatch.setattr(F, "concat_ws", concat_repeated_ngram_or_fail)
    passages = [" ".join(VOCABULARY[start : start + 100]) for start in (0, 100, 200)]
    docs_df = create_labelled_df(
        strained,
        [
            (separator.join(passages), "en")
            for separator in (" ", " and so it goes on ")
        ],
    )
    assert [
        row["n_repeat_words"]
        for row in collect_sorted_by_id(score_quality(docs_df, references))
    ] == [0, 10]


def test_references_aggregate_word_counts_across_documents(references):
    word_counts = Counter(
        word for text, language in CORPUS if language == "de" for word in text.split()
    )
    bands = reference_bands(word_counts)
    german = references.filter("lang = 'de'").first()
    assert (german.common_words, german.n_words) == (
        sum(bands, []),
        word_counts.total(),
    )
    assert german.word_shares[:-1] == pytest.approx(
        [sum(map(word_counts.get, band)) / word_counts.total() for band in bands]
    )


def test_common_words_cover_half_of_corpus_despite_duplicates_and_symbols(strained):
    texts = [" ".join(generate_zipf_words(seed, 500)) for seed in range(60)] + [
        " | ".join(VOCABULARY[2000:2400])
    ]
    word_counts = Counter(" ".join(texts).split())
    docs_df = create_labelled_df(
        strained, [(text, "en") for text in texts + texts[-2:] * 29]
    )
    english = build_language_references(docs_df).filter("lang = 'en'").first()
    assert (english.common_words, english.n_words) == (
        sum(reference_bands(word_counts), []),
        word_counts.total(),
    )
    assert english.word_shares[-1] == pytest.approx(0.5, abs=0.005)


def test_rejects_low_quality_text_of_typical_length(spark):
    sizes, rng = (50, 100, 200, 300), random.Random(3)
    corpus = [
        (" ".join(generate_zipf_words(seed, size)), "en")
        for seed, size in enumerate(sizes * 60)
    ]
    clean = [
        " ".join(generate_zipf_words(seed, size))
        for seed, size in enumerate(sizes * 10, 1000)
    ]
    # Synthetic keyword lists, gibberish, menus and prose with its most frequent words removed.
    low_quality = [
        separator.join(rng.sample(VOCABULARY, size))
        for size in sizes
        for separator in (" ", " | ")
    ]
    low_quality += [
        " ".join("".join(rng.choices(ascii_lowercase, k=6)) for _ in range(size))
        for size in sizes
    ]
    uncommon_words = [
        word for word in generate_zipf_words(2000, 500) if word not in VOCABULARY[:16]
    ]
    low_quality += [" ".join(uncommon_words[:size]) for size in sizes]
    references = build_language_references(create_labelled_df(spark, corpus))
    rows = collect_sorted_by_id(
        score_quality(
            create_labelled_df(spark, [(text, "en") for text in clean + low_quality]),
            references,
        )
    )
    assert not any(row["base_failed"] for row in rows)
    assert [row["kept"] for row in rows] == [True] * len(clean) + [False] * len(
        low_quality
    )


def test_word_distance_threshold_adapts_to_language_variance(spark):
    def generate_with_rare_words(seed: int, n_rare: int) -> str:
        return " ".join(
            generate_zipf_words(seed, 400 - n_rare)
            + random.Random(seed).sample(VOCABULARY[1000:], n_rare)
        )

    corpus = [(generate_with_rare_words(seed, 120), "steady") for seed in range(80)]
    corpus += [
        (generate_with_rare_words(seed, 3 * seed), "varied") for seed in range(80)
    ]
    docs_df = create_labelled_df(
        spark,
        [
            (generate_with_rare_words(100, 250), language)
            for language in ("steady", "varied")
        ],
    )
    rows = collect_sorted_by_id(
        score_quality(
            docs_df, build_language_references(create_labelled_df(spark, corpus))
        )
    )
    assert [row["kept"] for row in rows] == [False, True]


def test_keeps_clean_prose_and_rejects_low_quality_text(strained, references):
    clean = [
        (generate_prose(1000 + n_words, n_words, language), language)
        for n_words in range(10, 400, 9)
        for language in LANGUAGES
    ]
    # Deliberately corrupted synthetic prose.
    words = generate_prose(2000, 300).split()
    low_quality = [
        " ".join(words).upper(),
        "### ".join(words),
        " ".join(word for word in words if len(word) > 4),
    ]
    low_quality += [" ".join(map(str, range(300))), generate_prose(2000, 300, "ru")]
    rows = collect_sorted_by_id(
        score_quality(
            create_labelled_df(
                strained, clean + [(text, "en") for text in low_quality]
            ),
            references,
        )
    )
    assert [row["kept"] for row in rows] == [True] * len(clean) + [False] * len(
        low_quality
    )


def test_only_short_texts_skip_distance_checks(strained, references):
    rows = [
        ("A B C D E F G H I J", "en"),
        (generate_prose(1, 99), "new"),
        (generate_prose(1, 99), "xx"),
        (generate_prose(1, 99, "de"), None),
    ]
    scored_df = score_quality(
        with_conflicting_columns(
            create_labelled_df(strained, rows * 2), "kept", "usual", "n_chars"
        ),
        references,
    )
    results = [
        (row["kept"], row["class_distance"] is None, row["word_distance"] is None)
        for row in collect_sorted_by_id(scored_df)
    ]
    assert results == [(True, True, True), *[(True, False, False)] * 3] * 2
    assert preserves_conflicting_columns(scored_df)


def test_rejects_low_quality_text_with_unknown_language(strained, references):
    # Deliberately corrupted synthetic prose and gibberish.
    low_quality = [
        "&&& ".join(generate_prose(2000, 150).split()),
        generate_prose(2000, 150).upper(),
        " ".join(VOCABULARY[:150]),
    ]
    docs_df = create_labelled_df(
        strained,
        [(text, language) for text in low_quality for language in (None, "new", "xx")],
    )
    results = [
        (row["base_failed"], row["kept"])
        for row in collect_sorted_by_id(score_quality(docs_df, references))
    ]
    assert results == [(False, False)] * 9


def test_unlabelled_prose_is_scored_against_its_own_language(strained, references):
    pairs = [
        (generate_prose(2000, 150, language), label)
        for language in LANGUAGES
        for label in (language, None)
    ]
    rows = collect_sorted_by_id(
        score_quality(create_labelled_df(strained, pairs), references)
    )
    assert [row["word_distance"] for row in rows[::2]] == [
        row["word_distance"] for row in rows[1::2]
    ]
    assert all(row["kept"] for row in rows)


def test_unlabelled_corpus_is_scored_by_character_classes(spark):
    # The last text is deliberately corrupted synthetic prose.
    docs_df = create_labelled_df(
        spark,
        [
            *((text, None) for text, _ in CORPUS),
            ("&&& ".join(generate_prose(2000, 150).split()), None),
        ],
    )
    rows = collect_sorted_by_id(
        score_quality(docs_df, build_language_references(docs_df))
    )
    assert [row["kept"] for row in rows] == [True] * len(CORPUS) + [False]


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([2, 2], [0.5, 0.5]), ([3, 0], [0.0, 1.0]), ([1, 0], [0.5, 0.5])]
    distances = (
        spark.range(1)
        .select(
            *(
                jensen_shannon_distance(F.lit(counts), F.lit(probabilities))
                for counts, probabilities in pairs
            )
        )
        .first()
    )
    assert list(distances) == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_uses_no_python_udfs_and_handles_empty_input(spark):
    docs_df = create_labelled_df(spark, CORPUS[:2])
    empty_df = create_labelled_df(spark, [])
    assert has_no_python_udfs(
        build_language_references(docs_df)
    ) and has_no_python_udfs(score_quality(docs_df, build_language_references(docs_df)))
    assert score_quality(empty_df, build_language_references(empty_df)).isEmpty()
