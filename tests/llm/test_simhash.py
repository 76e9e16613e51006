"""Test SimHash fingerprints, pigeonring search and near-duplicate clustering against brute-force references."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemart.llm import corpus
from lakemart.llm.hamming import chain_budgets, build_hamming_edges, ring_segments
from lakemart.llm.simhash import drop_near_duplicates, fingerprint, find_near_duplicates
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    preserves_conflicting_columns,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_tuples


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        corpus.WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def find_pairs_within_distance(
    fingerprints: list[int], max_distance: int
) -> list[list[int]]:
    values = np.array(fingerprints, np.int64).view(np.uint64)
    return np.argwhere(
        np.triu(np.bitwise_count(values[:, None] ^ values) <= max_distance, 1)
    ).tolist()


def label_connected_components(n_nodes: int, edges: list) -> list[int]:
    labels = list(range(n_nodes))
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_fingerprints_are_independent_of_chunk_size(monkeypatch):
    monkeypatch.setattr(corpus, "_STRETCH_BYTES", 3)
    for text in [*EDGE_CASE_TEXTS, generate_prose(1, 200, "de"), "one two three four"]:
        assert fingerprint((text or "").encode()) == plain_fingerprint(text)


@settings(database=None)
@given(st.sets(st.integers(0, 63), max_size=7), st.integers(0, 7))
def test_every_pair_within_distance_has_a_chain_within_budget(bits, distance):
    diff_mask, distance = sum(1 << bit for bit in bits), max(distance, len(bits))
    matching_segments = [
        segment
        for segment in ring_segments(-1, distance + 1)
        if not diff_mask & segment
    ]
    chains = (chain_budgets(-1, segment, distance) for segment in matching_segments)
    assert any(
        all((diff_mask & mask).bit_count() <= budget for mask, budget in chain)
        for chain in chains
    )


def test_budgets_increase_with_chain_length():
    assert chain_budgets(-1, 0xFFFF, 3) == [(0xFFFF_FFFF, 1), (0xFFFF_FFFF_FFFF, 2)]


@pytest.mark.parametrize(
    ("distance", "bucket_rows"), [(3, 10_000), (3, 500), (1, 10_000)]
)
def test_connected_components_match_brute_force_with_skewed_buckets(
    spark, distance, bucket_rows
):
    rng = random.Random(1)

    def flip_random_bits(centre: int, bits: range, max_flips: int) -> int:
        return centre ^ sum(
            1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips))
        )

    centres = [rng.getrandbits(64) - 2**63 for _ in range(100)]
    hot_bucket = {flip_random_bits(centres[0], range(16, 63), 7) for _ in range(1500)}
    fingerprints = sorted(
        hot_bucket | {flip_random_bits(centre, range(63), 3) for centre in centres * 5}
    )
    fingerprint_pairs = collect_tuples(
        build_hamming_edges(
            create_df(spark, "fingerprint bigint", zip(fingerprints)),
            distance,
            bucket_rows,
        )
    )
    index_by_fingerprint = {value: index for index, value in enumerate(fingerprints)}
    edges = [
        (index_by_fingerprint[a], index_by_fingerprint[b]) for a, b in fingerprint_pairs
    ]
    assert label_connected_components(
        len(fingerprints), edges
    ) == label_connected_components(
        len(fingerprints), find_pairs_within_distance(fingerprints, distance)
    )
    assert len(edges) < 8 * len(fingerprints)


def test_clusters_exact_and_near_duplicates(choppy):
    original = generate_prose(1, 600)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(seed, 60) for seed in range(20)),
        *[original.upper()] * 20,
    ]
    texts += [f"{original} {generate_prose(seed, seed)}" for seed in range(1, 25)]
    fingerprints = list(map(plain_fingerprint, texts))
    labels = label_connected_components(
        len(texts), find_pairs_within_distance(fingerprints, 3)
    )
    assert len(set(labels)) < len(set(fingerprints))
    docs_df = with_conflicting_columns(
        create_documents_df(choppy, texts), "fingerprint"
    )
    assert_same_rows(
        find_near_duplicates(docs_df), zip(range(len(texts)), fingerprints, labels)
    )


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    a = generate_prose(1, 50)
    b = generate_prose(2, 50)
    c = generate_prose(3, 50)
    long_text = generate_prose(4, 300_000)
    rows = [
        (5, a),
        (5, a),
        (6, a),
        (None, a),
        (5, b),
        (None, c),
        (None, c),
        (8, None),
        (9, ""),
        (11, long_text),
        (10, long_text),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            create_df(spark, "doc_id bigint, text string", rows), "first"
        )
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(5, a), (5, b), (None, c), (8, None), (10, long_text)],
    )
    assert preserves_conflicting_columns(deduplicated_df)


def test_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).isEmpty()
