"""Test sparse suffix array deduplication against a brute-force set of all n-grams."""

import random
import re

import pytest

from lakemart.llm.corpus import WORD_PATTERN
from lakemart.llm.suffixes import remove_repeated_spans
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, get_physical_plan


def assert_matches_brute_force(
    texts: list[str | None], rows: list[dict], min_words: int
) -> None:
    seen = set()
    for text, row in zip(texts, rows, strict=True):
        words, repeated_indices = re.findall(WORD_PATTERN, text or ""), set()
        for start in range(len(words) - min_words + 1):
            ngram = tuple(words[start : start + min_words])
            repeated_indices.update(
                range(start, start + min_words) if ngram in seen else ()
            )
            seen.add(ngram)
        assert re.findall(WORD_PATTERN, row["text"] or "") == [
            word for index, word in enumerate(words) if index not in repeated_indices
        ]
        assert row["removed_words"] == len(repeated_indices)
        for span in reversed(row["removed_spans"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert text == row["text"]


def test_removes_only_repeated_spans_of_at_least_fifty_words(choppy):
    passages = [
        generate_prose(length, length, "ru") for length in (49, 50, 51, 64, 200)
    ]
    texts = [
        f"{generate_prose(seed, seed % 40, 'de')} {passages[seed % 5]} {generate_prose(-seed - 99, seed % 7)}"
        for seed in range(90)
    ]
    texts += [*EDGE_CASE_TEXTS, passages[4].replace(" ", " \t"), "again " * 300]
    rows = collect_sorted_by_id(
        remove_repeated_spans(create_documents_df(choppy, texts))
    )
    assert_matches_brute_force(texts, rows, 50)
    assert [row["removed_words"] for row in rows[:10]] == [
        0,
        0,
        0,
        0,
        0,
        0,
        50,
        51,
        64,
        200,
    ]


@pytest.mark.parametrize(("min_words", "seed_words"), [(11, 2), (10, 10), (12, 5)])
def test_matches_brute_force_when_every_seed_is_a_hot_key(
    choppy, min_words, seed_words
):
    rng = random.Random(min_words)
    texts = [" ".join(rng.choices("aé", k=rng.randrange(60))) for _ in range(40)]
    assert_matches_brute_force(
        texts,
        collect_sorted_by_id(
            remove_repeated_spans(
                create_documents_df(choppy, texts), min_words, seed_words
            )
        ),
        min_words,
    )


def test_removes_repeated_span_at_end_of_very_long_text(spark):
    texts = [
        generate_prose(1, 60),
        f"{generate_prose(2, 700_000)} {generate_prose(1, 60)}",
    ]
    assert [
        row["removed_words"]
        for row in collect_sorted_by_id(
            remove_repeated_spans(create_documents_df(spark, texts))
        )
    ] == [0, 60]


def test_treats_duplicate_rows_as_one_document_and_preserves_extra_columns(spark):
    a = generate_prose(1, 50)
    b = generate_prose(2, 50)
    docs_df = create_df(
        spark,
        "doc_id bigint, text string",
        [(1, a), (1, a), (2, a), (2, a), (None, b), (1, b)],
    )
    deduplicated_df = remove_repeated_spans(
        with_conflicting_columns(docs_df, "stretches", "removed_words")
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, a), (1, a), (2, ""), (2, ""), (None, b), (1, "")],
    )
    assert preserves_conflicting_columns(deduplicated_df)


def test_reuses_text_shuffle_exchange(strained):
    deduplicated_df = remove_repeated_spans(
        create_documents_df(
            strained, [generate_prose(1, 80), f"Before {generate_prose(1, 80)}"]
        )
    )
    deduplicated_df.collect()
    assert "ReusedExchange" in get_physical_plan(deduplicated_df)


def test_empty_input(spark):
    assert remove_repeated_spans(create_documents_df(spark, [])).isEmpty()
