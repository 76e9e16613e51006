"""Test language identification on texts held out from dictionary training."""

import random
from string import ascii_lowercase

import pytest

from lakemart.llm.language import (
    MAX_LANGUAGES,
    UNDETERMINED_LANGUAGE,
    identify_language,
    train_dictionaries,
)
from tests.llm.texts import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df

LABELLED_TEXTS = [
    (generate_prose(seed, 80, language), language)
    for seed in range(60)
    for language in LANGUAGES
]
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def dictionaries(spark) -> dict[str, bytes]:
    return train_dictionaries(
        create_df(
            spark,
            LABELLED_SCHEMA,
            [*LABELLED_TEXTS, (None, "xx"), ("123", "xx"), ("unlabelled", None)],
        )
    )


def test_identifies_held_out_texts_regardless_of_length_and_case(choppy, dictionaries):
    cases = [
        (generate_prose(1000 + num_words, num_words, language), language)
        for num_words in (*range(5, 45), 50_000)
        for language in LANGUAGES
    ]
    cases += [(text.upper(), language) for text, language in cases[:30]]
    rows = collect_sorted_by_id(
        identify_language(
            create_documents_df(choppy, [text for text, _ in cases]), dictionaries
        )
    )
    assert [(row["lang_pred"], row["rejected"]) for row in rows] == [
        (language, False) for _, language in cases
    ]


def test_predicts_from_full_text_and_rejects_unknown_language(spark, dictionaries):
    gibberish = "".join(random.Random(1).choices(ascii_lowercase + "    ", k=3000))
    texts = [
        generate_prose(1000, 2000, "en") + generate_prose(1001, 6000, "de"),
        gibberish,
    ]
    mixed_row, unknown_row = collect_sorted_by_id(
        identify_language(create_documents_df(spark, texts), dictionaries)
    )
    assert mixed_row["lang_pred"] == "de"
    assert unknown_row["rejected"] and unknown_row["lang_pred"] in LANGUAGES


def test_only_texts_without_letters_are_undetermined(spark, dictionaries):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15 😀"] * 2
    predictions_df = identify_language(
        with_conflicting_columns(create_documents_df(spark, texts), "score"),
        dictionaries,
    )
    for text, row in zip(texts, collect_sorted_by_id(predictions_df), strict=True):
        if any(map(str.isalpha, text or "")):
            assert row["lang_pred"] in LANGUAGES and 0 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == (
                UNDETERMINED_LANGUAGE,
                0,
                True,
            )
    assert preserves_conflicting_columns(predictions_df)


def test_training_enforces_limits_and_ignores_row_order_and_duplicates(spark):
    baseline = train_dictionaries(
        create_df(spark, LABELLED_SCHEMA, LABELLED_TEXTS), 10, 1000
    )
    assert baseline == train_dictionaries(
        create_df(
            spark, LABELLED_SCHEMA, LABELLED_TEXTS[::-1] + LABELLED_TEXTS[:1] * 200
        ),
        10,
        1000,
    )
    assert all(500 < len(content.decode()) <= 1011 for content in baseline.values())
    with pytest.raises(ValueError, match="language labels"):
        train_dictionaries(
            create_df(
                spark,
                LABELLED_SCHEMA,
                [("a", str(label)) for label in range(MAX_LANGUAGES + 1)],
            )
        )


def test_handles_empty_input_single_language_and_tied_scores(spark, dictionaries):
    def predict(**language_dictionaries: bytes) -> tuple:
        row = identify_language(
            create_documents_df(spark, [generate_prose(1000, 50)]),
            language_dictionaries,
        ).first()
        return row.lang_pred, row.rejected

    assert train_dictionaries(create_df(spark, LABELLED_SCHEMA, [])) == {}
    assert predict() == (UNDETERMINED_LANGUAGE, True)
    assert predict(en=dictionaries["en"]) == ("en", False)
    assert (
        predict(**train_dictionaries(create_df(spark, LABELLED_SCHEMA, [("a", "en")])))[
            0
        ]
        == "en"
    )
    assert predict(us=dictionaries["en"], gb=dictionaries["en"]) == ("us", True)
    assert identify_language(create_documents_df(spark, []), dictionaries).isEmpty()
