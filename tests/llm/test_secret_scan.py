"""Test secret patterns against Python's regular expressions, and the Markov models on unseen strings."""

import random
import re
from itertools import groupby
from string import ascii_letters, ascii_uppercase, digits

import pytest

from lakemart.llm.secret_model import RandomnessModel, build_labelled_samples
from lakemart.llm.secret_scan import (
    ASSIGNMENT_PATTERN,
    MODEL_KIND,
    find_secrets,
    redact,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    has_no_python_udfs,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df

# Fragments of fake credentials.
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "secret",
        "ſecret",
        "=",
        ": ",
        '" = "',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        ".",
    ),
    *("AKIA", "EXAMPLE0123456", "deadbeef", "01234567", "abcdefghijk"),
]


@pytest.fixture(scope="module")
def model(spark) -> RandomnessModel:
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_prose(seed, 100, language)
            for seed in range(50)
            for language in ("en", "de")
        ),
    ]
    return RandomnessModel.train(
        build_labelled_samples(create_documents_df(spark, texts), size=8000)
    )


@pytest.fixture(scope="module")
def jumbles() -> list[str | None]:
    rng = random.Random(1)
    handcrafted_texts = [
        "token=secret: abcdefghijklmnop",
        "token=0123456789abcdef",
        "é0123456789abcdef " * 20_000,
    ]
    return [
        *EDGE_CASE_TEXTS,
        *handcrafted_texts,
        *("".join(rng.choices(FRAGMENTS, k=80)) for _ in range(300)),
    ]


def find_regex_spans(text: str) -> list[tuple]:
    spans = [
        ("assign", *match.span())
        for match in re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def flagged_fraction(spark, model: RandomnessModel, tokens: list[str]) -> float:
    scanned_df = find_secrets(
        create_documents_df(spark, [f"Siehe {token}, danke." for token in tokens]),
        model,
    )
    return scanned_df.filter(
        f"array_contains(secrets.kind, '{MODEL_KIND}')"
    ).count() / len(tokens)


def test_pattern_spans_match_python_regex(spark, model, jumbles):
    for text, row in zip(
        jumbles,
        collect_sorted_by_id(find_secrets(create_documents_df(spark, jumbles), model)),
        strict=True,
    ):
        actual = [
            tuple(secret.values())
            for secret in row["secrets"]
            if secret["kind"] != MODEL_KIND
        ]
        assert actual == find_regex_spans(text or "")


def test_redacts_exactly_the_detected_spans(spark, model, jumbles):
    for text, row in zip(
        jumbles,
        collect_sorted_by_id(
            redact(find_secrets(create_documents_df(spark, jumbles), model), "#")
        ),
        strict=True,
    ):
        secret_offsets = {
            offset
            for secret in row["secrets"]
            for offset in range(secret["start"], secret["end"])
        }
        runs = groupby(range(len(text or "")), secret_offsets.__contains__)
        expected = "".join(
            "#" if is_secret else "".join(text[offset] for offset in run)
            for is_secret, run in runs
        )
        assert row["text"] == (text and expected)


def test_flags_unseen_keys_but_not_unseen_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        ascii_letters + digits,
        ascii_letters + digits + "+/",
        ascii_uppercase + digits,
        digits + "ABCDEF",
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 44)))
        for alphabet in alphabets * 100
    ]
    identifiers = [
        "".join(re.findall("[a-z]+", generate_prose(seed, 6)))
        for seed in range(1000, 1200)
    ]
    identifiers += """AbstractSingletonProxyFactoryBean internationalization MAX_RETRY_ATTEMPTS_EXCEEDED 4111111111111111
        SPDX-License-Identifier usr/local/share/applications getElementsByTagName ================""".split()
    assert flagged_fraction(spark, model, keys) >= 0.98
    assert flagged_fraction(spark, model, identifiers) == 0


@pytest.mark.parametrize(
    "form",
    [
        "aws_secret_access_key={}",
        "storage_account_access_key={}",
        "service/account/{}/download",
        "accesskey{}",
    ],
)
def test_redacts_keys_with_long_prefixes(spark, model, form):
    # Randomly generated fake keys.
    rng = random.Random(3)
    alphabets = [
        ascii_letters + digits + extra_chars for extra_chars in ("", "+/", "-_")
    ]
    keys = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets * 20
        for size in (20, 24, 32)
    ]
    redacted_df = redact(
        find_secrets(
            create_documents_df(
                spark, [f"Use {form.format(key)} here." for key in keys]
            ),
            model,
        )
    )
    assert redacted_df.filter("text = 'Use [SECRET] here.'").count() >= 0.98 * len(keys)


def test_ignores_long_setting_names_with_plain_or_short_values(spark, model):
    # Fake configuration settings.
    settings = [
        "storage_account_access_key=default_value",
        "storage_account_container_name=x7Qz",
    ]
    assert flagged_fraction(spark, model, settings) == 0


def test_model_learns_from_provided_labels(spark):
    samples = [
        ("abababab", True),
        ("aaaabbbb", False),
        (None, True),
        ("", False),
        ("abab", None),
    ]
    trained_model = RandomnessModel.train(
        create_df(spark, "token string, is_random boolean", samples * 20)
    )
    assert [
        flagged_fraction(spark, trained_model, [token])
        for token in ("ab" * 10, "a" * 20)
    ] == [1, 0]


def test_preserves_duplicate_rows_and_extra_columns_without_python_udfs(spark, model):
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", [(None, "f" * 16)] * 2),
        "secrets",
    )
    redacted_df = redact(find_secrets(docs_df, model))
    assert [row.text for row in redacted_df.collect()] == ["[SECRET]"] * 2
    assert (
        preserves_conflicting_columns(redacted_df)
        and has_no_python_udfs(redacted_df)
        and has_no_python_udfs(build_labelled_samples(docs_df))
    )


def test_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    assert find_secrets(
        docs_df, RandomnessModel.train(build_labelled_samples(docs_df, size=100))
    ).isEmpty()
