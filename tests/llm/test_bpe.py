"""Test byte-pair encoding and decoding against the tokenizers library as the reference implementation."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from lakemart.llm import bpe, tokens
from lakemart.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def path(request) -> str:
    return tokens.resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(library) -> bpe.Codec:
    return bpe.Codec(library.to_str())


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def test_document_round_trip_matches_reference(choppy, path, library):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_prose(1, 30_000),
        generate_prose(2, 300, "de"),
        generate_prose(3, 300, "ru"),
        "xyz" * 30_000,
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(bpe.round_trip(create_documents_df(choppy, texts), path)),
        strict=True,
    ):
        expected_ids = library.encode(text or "", add_special_tokens=False).ids
        assert (row["n_tokens"], unpacked(row["ids"])) == (
            len(expected_ids),
            expected_ids,
        )
        assert row["decoded"] == library.decode(expected_ids, skip_special_tokens=False)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from(" \n\xa0 'sΣé")),
        min_size=1,
    )
)
def test_encoding_arbitrary_unicode_matches_reference(codec, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert list(map(unpacked, codec.encode(pa.array(texts))[1].to_pylist())) == expected


@settings(database=None)
@given(
    st.lists(st.integers(0, 2)),
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), unique=True),
)
def test_priority_queue_merge_matches_brute_force(word, pairs):
    merges = {pair: (rank, 3 + rank) for rank, pair in enumerate(pairs)}
    symbols = list(word)
    while candidates := [
        (merges[pair], index)
        for index, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in merges
    ]:
        (_, merged), index = min(candidates)
        symbols[index : index + 2] = [merged]
    assert bpe.merge_symbols(word, merges) == symbols


def test_encoder_cache_handles_overflow_and_hash_collisions(library, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 5000)
    monkeypatch.setattr(tokens.xxhash, "xxh3_64_intdigest", len)
    encoder = tokens.library_encoder(library.to_str())
    for text in (generate_prose(seed, 80) for seed in range(6)):
        assert (
            encoder.ids(pa.array([text]))[0].tolist()
            == library.encode(text, add_special_tokens=False).ids
        )


def test_byte_level_round_trip_is_lossless(spark):
    path = tokens.resolve_tokenizer_path(BYTE_TOKENIZER)
    decoded_df = bpe.decode(
        bpe.encode(
            with_conflicting_columns(
                create_documents_df(spark, EDGE_CASE_TEXTS), "IDS", "decoded"
            ),
            path,
        ),
        path,
    )
    assert [row["decoded"] for row in collect_sorted_by_id(decoded_df)] == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    assert preserves_conflicting_columns(decoded_df)


def test_decode_skips_unknown_ids_and_replaces_truncated_characters(
    spark, path, library
):
    token_ids = [64, 2**32 - 1, 127, 60_000, 65]
    encoded_df = create_df(
        spark,
        "doc_id int, ids binary",
        [(0, np.array(token_ids, "<u4").tobytes()), (1, None)],
    )
    assert [
        row["decoded"] for row in collect_sorted_by_id(bpe.decode(encoded_df, path))
    ] == [library.decode(token_ids), ""]


def test_round_trip_handles_empty_input(spark, path):
    assert bpe.round_trip(create_documents_df(spark, []), path).isEmpty()


def test_rejects_tokenizer_that_depends_on_cross_word_context(spark, path, tmp_path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.normalizer = normalizers.Prepend("start")
    tokenizer.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="beyond the next white space"):
        bpe.encode(create_documents_df(spark, []), str(tmp_path / "other.json"))
