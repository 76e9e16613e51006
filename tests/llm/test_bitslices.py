"""Test bit-sliced top-k search against a brute-force inner product search."""

import math
import random

import numpy as np
import pytest

from lakemart.llm.bitslices import quantise, top_k
from tests.llm.texts import with_conflicting_columns
from tests.support import assert_same_rows, create_df

VECTOR_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_search(rows: list[tuple], k: int) -> list[tuple]:
    quantised = [
        (vec_id, [math.floor(1024 * float(np.float32(x))) for x in vector])
        for vec_id, vector in rows
    ]
    results = []
    for query_id, query in dict(sorted(quantised)).items():
        scores = [
            (-sum(map(math.prod, zip(query, candidate))), vec_id)
            for vec_id, candidate in quantised
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


@pytest.mark.parametrize("block_rows", [50, 1000])
def test_top_k_handles_ties_duplicates_and_extreme_values_across_block_sizes(
    choppy, block_rows
):
    rng = random.Random(1)
    vectors = [[rng.gauss(0, 0.2) for _ in range(9)] for _ in range(120)]
    vectors += [[rng.choice([-0.001, 0, 0.001]) for _ in range(9)] for _ in range(30)]
    vectors += [
        *[vectors[0]] * 70,
        [0] * 9,
        [],
        [0.5],
        [-0.3] * 12,
        [9e5] * 9,
        [-9e5] * 9,
        [8e5] * 9,
    ]
    rows = list(zip(rng.sample(range(-100, 1000), len(vectors)), vectors))
    rows += [rows[3], (rows[4][0], vectors[5])]
    quantised_df = quantise(
        with_conflicting_columns(create_df(choppy, VECTOR_SCHEMA, rows), "cells")
    )
    assert_same_rows(
        top_k(quantised_df, quantised_df, 10, block_rows, block_queries=100),
        brute_force_search(rows, 10),
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [1.0, -0.0001]), (1, [-1.0, 2.0])]
    invalid_rows = [
        (2, None),
        (3, [None, 1.0]),
        (4, [math.nan, 1.0]),
        (5, [-math.inf, 1.0]),
        (6, [1e30]),
        (None, [1.0]),
    ]
    quantised_df = quantise(create_df(spark, VECTOR_SCHEMA, valid_rows + invalid_rows))
    assert_same_rows(
        top_k(quantised_df, quantised_df), brute_force_search(valid_rows, 10)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, []), (1, [])]])
def test_top_k_handles_empty_input_single_vector_and_empty_vectors(spark, rows):
    quantised_df = quantise(create_df(spark, VECTOR_SCHEMA, rows))
    assert_same_rows(top_k(quantised_df, quantised_df), brute_force_search(rows, 10))
